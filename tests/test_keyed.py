"""Tables stored by product key: the join needs no shuffle and gives the same rows."""

from __future__ import annotations

import uuid

import pytest

from reviewlens import jobs
from reviewlens.plans import integrity
from reviewlens.sources.keyed import store_by_key

from .compare import same_rows, spark_rows


@pytest.fixture()
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_of_stored_tables_has_no_shuffle(spark, sf0001, tmp_path, no_broadcast):
    raw = {"reviews": jobs.raw_reviews(spark, sf0001), "products": jobs.raw_products(spark, sf0001)}
    stored = {n: store_by_key(df, f"{n}_{uuid.uuid4().hex}", str(tmp_path / n), "asin", 6) for n, df in raw.items()}
    joined = integrity.review_product_join(stored["reviews"], stored["products"])
    plain = integrity.review_product_join(raw["reviews"], raw["products"])
    assert "Exchange" not in _plan(joined) and "Exchange" in _plan(plain)
    ok, why = same_rows(spark_rows(joined), spark_rows(plain))
    assert ok, why


def test_job_returns_the_joined_reviews(spark, sf0001):
    ok, why = same_rows(spark_rows(jobs.review_product_join_stored(spark, sf0001)), spark_rows(jobs.review_product_join(spark, sf0001)))
    assert ok, why
