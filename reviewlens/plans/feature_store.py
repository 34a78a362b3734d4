"""Stored rating features that follow added and withdrawn reviews without a rebuild.

The store is a folder of versions. Version 0 has every product; each later one has only the
products that a change set names, with their new values. The newest version of a product
is its current state, so products that no change names stay as they are. Rows lie in
buckets by key: a refresh reads only the buckets of the products it changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning import is_known
from ..operators.keys import distinct_keys
from ..session import materialise

BUCKETS = 32
SCHEMA = "asin string, ratings long, total double, version long, bucket int"


def _bucket() -> Column:
    return F.pmod(F.xxhash64("asin"), F.lit(BUCKETS)).cast("int").alias("bucket")


def _sums(reviews: DataFrame) -> DataFrame:
    """(asin, ratings, total): the number and the sum of each product's known ratings."""
    return reviews.where(F.col("asin").isNotNull() & is_known("overall")).groupBy("asin").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("overall").alias("total"))


def _write(rows: DataFrame, path: str, version: int) -> None:
    # Unfinished files of an interrupted run are never visible, so writing again by appending is safe.
    rows.select("asin", "ratings", "total", _bucket()).repartition("bucket").write.mode("append").partitionBy("bucket").parquet(
        f"{path}/version={version}")


def _versions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def _current(versions: DataFrame) -> DataFrame:
    latest = versions.groupBy("asin").agg(F.max_by(F.struct("ratings", "total"), "version").alias("v"))
    return latest.select("asin", "v.ratings", "v.total")


def create_store(products: DataFrame, reviews: DataFrame, path: str) -> None:
    """Version 0: one row per listed product, from all ``reviews``. ``path`` must be new."""
    rows = distinct_keys(products, "asin").join(_sums(reviews), "asin", "left").fillna(0, ["ratings", "total"])
    _write(rows, path, 0)


def apply_changes(spark: SparkSession, path: str, version: int, added: DataFrame | None = None,
                  withdrawn: DataFrame | None = None) -> bool:
    """Store ``version``: the products named by ``added`` or ``withdrawn`` reviews, with these counted in or out.

    Versions go up by one. A version that is stored already is skipped and gives False, so a repeated run
    never counts a change twice. Reviews of products that the store lacks change nothing.
    """
    last = _versions(spark, path).agg(F.max("version")).first()[0]
    if version <= last:
        return False
    if version != last + 1:
        raise ValueError(f"version {last + 1} comes next")
    signed = [_sums(reviews).select("asin", (sign * F.col("ratings")).alias("more"), (sign * F.col("total")).alias("higher"))
              for reviews, sign in ((added, 1), (withdrawn, -1)) if reviews is not None]
    if not signed:
        raise ValueError("there are neither added nor withdrawn reviews")
    changes = signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])
    changes = materialise(changes.groupBy("asin").agg(F.sum("more").alias("more"), F.sum("higher").alias("higher")).withColumn("bucket", _bucket()))
    touched = [r.bucket for r in changes.select("bucket").distinct().collect()]  # at most one row per bucket
    stored = _current(_versions(spark, path).where(F.col("bucket").isin(touched)).join(changes.select("asin"), "asin", "left_semi"))
    _write(stored.join(changes, "asin").select("asin", (F.col("ratings") + F.col("more")).alias("ratings"),
                                               (F.col("total") + F.col("higher")).alias("total")), path, version)
    return True


def stored_features(spark: SparkSession, path: str) -> DataFrame:
    """The current features: per listed product, mean and count of its known ratings (both NULL when none)."""
    count = F.nullif(F.col("ratings"), F.lit(0))
    return _current(_versions(spark, path)).select("asin", (F.col("total") / count).alias("meanRating"), count.alias("countRating"))
