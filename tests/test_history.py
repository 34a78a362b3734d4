"""The rating model built from raw reviews: laws of its predictions."""

from __future__ import annotations

import json
import glob

import pytest
from pyspark.sql import functions as F

from reviewlens import jobs
from reviewlens.plans.history import CUTOFF, rating_model_from_reviews
from reviewlens.session import output_path


def _by_key(rows) -> dict:
    found = {}
    for r in rows:
        found.setdefault((r.reviewerID, r.asin, r.unixReviewTime), set()).add(r.prediction)
    return found


def test_model_predicts_every_later_rating(spark, sf001):
    reviews = jobs.raw_reviews(spark, sf001)
    rows = jobs.rating_model_from_reviews(spark, sf001).collect()
    later = reviews.where((F.col("unixReviewTime") >= CUTOFF) & ~F.isnan("unixReviewTime") & F.col("asin").isNotNull() & ~F.isnan("overall"))
    assert len(rows) == later.where("overall IS NOT NULL").count() > 0
    assert all(r.prediction is not None and 1 <= r.prediction <= 5 for r in rows)
    assert all(len(p) == 1 for p in _by_key(rows).values())
    error = (sum((r.overall - r.prediction) ** 2 for r in rows) / len(rows)) ** 0.5
    mean = reviews.where(~F.isnan("overall") & (F.col("unixReviewTime") < CUTOFF)).agg(F.avg("overall")).first()[0]
    assert error <= 1.1 * (sum((r.overall - mean) ** 2 for r in rows) / len(rows)) ** 0.5
    reports = sorted(glob.glob(output_path(spark, sf001, "reports", "rating_model_from_reviews", "*", "*.json").removeprefix("file:")))
    assert json.load(open(reports[-1])) == {"test_rmse": pytest.approx(error)}


def test_later_ratings_change_no_earlier_prediction(spark, sf001):
    reviews, products = jobs.raw_reviews(spark, sf001), jobs.raw_products(spark, sf001)
    changed_from = CUTOFF + 60 * 86400
    other = reviews.withColumn("overall", F.when(F.col("unixReviewTime") >= changed_from, F.lit(1.0)).otherwise(F.col("overall")))
    before, after = (_by_key(rating_model_from_reviews(r, products)[0].where(F.col("unixReviewTime") <= changed_from).collect())
                     for r in (reviews, other))
    assert before.keys() <= after.keys() and all(after[k] == p for k, p in before.items())


def test_without_older_ratings(spark, sf0001):
    scored, _ = rating_model_from_reviews(jobs.raw_reviews(spark, sf0001), jobs.raw_products(spark, sf0001), cutoff=0.0)
    assert {r.prediction for r in scored.collect()} == {3.0}
