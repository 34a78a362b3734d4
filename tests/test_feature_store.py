"""Stored rating features after changes equal a full rebuild."""

from __future__ import annotations

import random

import pytest

from reviewlens.plans import feature_store
from reviewlens.plans.features import rating_features

SCHEMA = "reviewerID string, asin string, overall double"


def _rows(seed: int, products: int, many: int) -> list[tuple]:
    choose = random.Random(seed)
    return [(f"r{choose.randrange(9)}", choose.choice([None, *[f"p{i}" for i in range(products)]]), choose.choice([None, float("nan"), 1.0, 3.5, 5.0]))
            for _ in range(many)]


def _sorted(df):
    return sorted(((r.asin, r.meanRating, r.countRating) for r in df.collect()))


@pytest.mark.parametrize("portions", [1, 3])
def test_changes_equal_a_rebuild(spark, tmp_path, portions):
    products = spark.createDataFrame([(f"p{i}",) for i in range(60)] * 2 + [("unrated",)], "asin string")
    old, new = _rows(1, 70, 300), _rows(2, 20, 60)
    gone = [r for r in old + new if r[0] == "r3"]
    path = str(tmp_path / "store")
    feature_store.create_store(products, spark.createDataFrame(old, SCHEMA), path)
    version = 0
    for rows, name in ((new, "added"), (gone, "withdrawn")):
        for i in range(portions):
            version += 1
            change = {name: spark.createDataFrame(rows[i::portions], SCHEMA)}
            assert feature_store.apply_changes(spark, path, version, **change)
            assert not feature_store.apply_changes(spark, path, version, **change)  # a repeated run counts nothing twice
    left = spark.createDataFrame([r for r in old + new if r[0] != "r3"], SCHEMA)
    assert _sorted(feature_store.stored_features(spark, path)) == [
        (a, pytest.approx(m) if m is not None else None, n) for a, m, n in _sorted(rating_features(products, left))]


def test_only_named_products_are_read_and_written(spark, tmp_path):
    products = spark.createDataFrame([(f"p{i}",) for i in range(500)], "asin string")
    path = str(tmp_path / "store")
    feature_store.create_store(products, spark.createDataFrame([], SCHEMA), path)
    feature_store.apply_changes(spark, path, 1, added=spark.createDataFrame([("r", "p7", 4.0), ("r", "not listed", 4.0)], SCHEMA))
    written = spark.read.parquet(f"{path}/version=1").collect()
    assert [(r.asin, r.ratings, r.total) for r in written] == [("p7", 1, 4.0)]
    with pytest.raises(ValueError, match="version 2 comes next"):
        feature_store.apply_changes(spark, path, 5, added=spark.createDataFrame([("r", "p7", 4.0)], SCHEMA))
