"""Key-matching and key-set operators.

Set logic over product keys is written as joins so Spark distributes it:
semi joins keep matching rows once, anti joins keep non-matching rows, and a
full outer join lines up keys from either side. Spark's adaptive execution
picks a broadcast join at run time only when the measured key set is small,
and splits skewed partitions of hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, col: str) -> DataFrame:
    """The distinct non-null values of ``col``."""
    return df.where(F.col(col).isNotNull()).select(col).distinct()


def match_keys(child: DataFrame, parent: DataFrame, on: str, present: bool = True,
               parent_on: str | None = None) -> DataFrame:
    """Rows of ``child`` whose key is (``present``) or is not in ``parent``; NULL keys never match."""
    parent_keys = distinct_keys(parent, parent_on or on)
    if parent_on and parent_on != on:
        parent_keys = parent_keys.withColumnRenamed(parent_on, on)
    child = child.where(F.col(on).isNotNull())
    return child.join(parent_keys, on, "left_semi" if present else "left_anti")


def key_difference(left: DataFrame, right: DataFrame, col: str, right_col: str | None = None) -> DataFrame:
    """Distinct non-null keys of ``left`` that ``right`` lacks (``EXCEPT DISTINCT``)."""
    r = distinct_keys(right, right_col or col).select(F.col(right_col or col).alias(col))
    return distinct_keys(left, col).subtract(r)


def mark_listed(keys: DataFrame, key: str, catalogue: DataFrame, catalogue_key: str = "asin",
                flag: str = "listed") -> DataFrame:
    """``keys`` with a boolean ``flag``: whether the key appears in ``catalogue``."""
    listed = distinct_keys(catalogue, catalogue_key).select(
        F.col(catalogue_key).alias(key), F.lit(True).alias(flag))
    return keys.join(listed, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# Largest key set broadcast after a size check: a million product keys of about
# 20 bytes is some 20 MB per executor.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(keys: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """A key set materialised once, marked for broadcast only if its size is checked to be small.

    The set is checkpointed (see :func:`reviewlens.session.materialise`), so
    counting it and joining with it do not compute it twice. Beyond
    ``max_rows`` it is returned unmarked and Spark joins with a shuffle.
    """
    from ..session import materialise
    keys = materialise(keys)
    return F.broadcast(keys) if keys.count() <= max_rows else keys
