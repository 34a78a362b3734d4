"""Numbering rows without sending them through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialise

_IN_PARTITION = 33  # bits that Spark's increasing ids leave for the place in a partition


def numbered(df: DataFrame, name: str = "number") -> DataFrame:
    """Add ``name``: 0, 1, 2 and so on, in the order of the partitions and their rows.

    After ``sort``, that is the order of the whole table. Each partition is counted once,
    and what lies before it is added, so only one row per partition is sent around.
    """
    marked = materialise(df.withColumn("_place", F.monotonically_increasing_id()))
    partition = F.shiftright("_place", _IN_PARTITION)
    before = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    starts = (marked.groupBy(partition.alias("_partition")).agg(F.count(F.lit(1)).alias("_rows"))
              .select("_partition", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    place = F.col("_place").bitwiseAND(F.lit((1 << _IN_PARTITION) - 1))
    return (marked.join(F.broadcast(starts), partition == F.col("_partition"))
            .withColumn(name, F.col("_start") + place).drop("_place", "_partition", "_start"))
