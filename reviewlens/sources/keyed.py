"""Tables stored in buckets by key, so that joins on the key need no shuffle.

Reviews meet the catalogue in most analyses. Stored once in equally many buckets by product
key, both tables have the rows of a product in the same bucket, and Spark joins bucket
with bucket. The table's definition lives in the session's catalogue (a metastore on a
cluster), its files in the given folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def store_by_key(df: DataFrame, table: str, path: str, key: str, buckets: int = 200) -> DataFrame:
    """Save ``df`` as ``table`` under ``path``, in ``buckets`` by ``key``, and return it read back.

    Tables to be joined need the same number of buckets; one bucket should fit a task, as it is read by one.
    Each bucket is one file, sorted by key. Rows without a key share a bucket. ``table`` and ``path`` must be new.
    """
    (df.repartition(buckets, key).write.format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(table))
    return df.sparkSession.table(table)
