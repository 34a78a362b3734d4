"""Exact deduplication by progressive refinement.

Rows are grouped by length first, then by a hash of their beginning, then by a
digest of their whole text. Each level looks only at the rows that still share
a group after the level before, so the whole text is hashed only for rows that
may have a copy. Texts never move between executors: what does is a digest, the
id and the other columns that the caller selects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import lower_ascii

#: Surviving groups are kept as hash buckets, so what is broadcast has at most this many rows of one number.
BUCKETS = 1 << 20
PREFIX_CHARS = 256


def _bucket(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))


def _with_company(df: DataFrame, bucket: str, flag: str) -> DataFrame:
    """Add ``flag``: whether another row shares this row's bucket. NULL buckets have no company."""
    shared = (df.where(F.col(bucket).isNotNull()).groupBy(bucket).agg(F.count("*").alias("_rows"))
              .where("_rows > 1").select(F.col(bucket).alias("_shared")))
    return (df.join(F.broadcast(shared), F.col(bucket) == F.col("_shared"), "left")
            .withColumn(flag, F.col("_shared").isNotNull()).drop("_shared"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every input row with ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when identical after lower-casing A-Z. Of equal texts the
    row with the largest id stays. NULL text equals empty text. Rows that repeat
    both id and text count in ``group_size`` and share one verdict. Rows
    without an id stay only if no copy has one. An empty table gives an empty
    result. Input columns named like a result column are replaced.

    When there are far more groups than hash buckets, more rows than necessary
    reach the last level; the result is the same.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    docs = docs.drop(*({"keep_id", "group_size", "kept"} - {id_col, text_col}))
    by_length = _with_company(docs.withColumn("_b1", _bucket(F.octet_length(text))), "_b1", "_same_length")
    head = F.xxhash64(F.octet_length(text), lower_ascii(F.substring(text, 1, PREFIX_CHARS)))
    by_head = _with_company(
        by_length.withColumn("_head", F.when(F.col("_same_length"), head)).withColumn("_b2", _bucket(F.col("_head")))
        .withColumn("_b2", F.when(F.col("_same_length"), F.col("_b2"))), "_b2", "_same_head")
    digest = F.when(F.col("_same_head"), F.sha2(lower_ascii(text), 256))
    rows = by_head.withColumn("_digest", digest).drop("_b1", "_b2", "_head", "_same_length")

    groups = (rows.where("_same_head").groupBy("_digest")
              .agg(F.max(f"`{id_col}`").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1").withColumnRenamed("_digest", "_group"))
    # Rows that are alone get keys of their own, so that they spread over all partitions of the join.
    key = F.coalesce(F.col("_digest"), F.xxhash64(F.col(f"`{id_col}`")).cast("string"))
    return (rows.withColumn("_key", key).join(groups, F.col("_key") == F.col("_group"), "left")
            .withColumn("keep_id", F.when(F.col("_group").isNull(), F.col(f"`{id_col}`")).otherwise(F.col("keep_id")))
            .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("long")))
            .withColumn("kept", F.col(f"`{id_col}`").eqNullSafe(F.col("keep_id")))
            .drop("_key", "_group", "_digest", "_same_head"))
