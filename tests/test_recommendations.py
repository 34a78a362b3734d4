"""Recommendations: laws of the result, and predictions that beat the product mean on ratings held out."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reviewlens import jobs
from reviewlens.plans import recommendations
from reviewlens.plans.models import rmse_value, unit_hash


@pytest.mark.parametrize("k,shallow", [(10, 1000), (3, 4)])
def test_lists_hold_the_best_products_not_reviewed(spark, sf0001, monkeypatch, k, shallow):
    monkeypatch.setattr(recommendations, "SHALLOW", shallow)
    reviews = jobs.raw_reviews(spark, sf0001)
    rated, reviewed, raters = set(), defaultdict(set), set()
    for r in reviews.select("reviewerID", "asin", "overall").collect():
        reviewed[r.reviewerID].add(r.asin)
        if r.asin is not None and r.overall is not None and r.overall == r.overall:
            rated.add(r.asin)
            raters.add(r.reviewerID)
    model = recommendations.fit_tastes(recommendations.reviewer_ratings(reviews))
    lists = defaultdict(list)
    for r in model.recommend(reviews.where("asin IS NOT NULL"), k).orderBy("reviewerID", "rank").collect():
        lists[r.reviewerID].append((r.rank, r.asin, r.score))
    assert set(lists) == raters
    some = sorted(raters, key=lambda r: -len(reviewed[r]))[:3] + sorted(raters)[:3]
    pairs = spark.createDataFrame([(r, a) for r in some for a in rated - reviewed[r]], "reviewerID string, asin string")
    predictions = defaultdict(list)
    for r in model.predict(pairs).collect():
        predictions[r.reviewerID].append(r.prediction)
    for reviewer, rows in lists.items():
        asins = {a for _, a, _ in rows}
        assert [rank for rank, *_ in rows] == list(range(1, len(rows) + 1)) and len(asins) == len(rows)
        assert asins <= rated - reviewed[reviewer] and len(rows) == min(k, len(rated - reviewed[reviewer]))
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))
    for reviewer in some:
        assert [s for *_, s in lists[reviewer]] == pytest.approx(sorted(predictions[reviewer], reverse=True)[:k])


def _errors(spark, ratings) -> tuple[float, float]:
    """Error on a fifth of the ratings that is held out: of the model, and of each product's mean."""
    held = unit_hash(F.concat("reviewerID", "asin"), 3) < 0.2
    train, test = ratings.where(~held), ratings.where(held)
    scored = recommendations.fit_tastes(train).predict(test).withColumnRenamed("rating", "overall")
    means = train.groupBy("asin").agg(F.avg("rating").alias("prediction"))
    plain = test.join(means, "asin", "left").fillna(train.agg(F.avg("rating")).first()[0], ["prediction"]).withColumnRenamed("rating", "overall")
    return rmse_value(scored), rmse_value(plain)


def test_predictions_beat_the_product_mean(spark, sf001):
    model, mean = _errors(spark, recommendations.reviewer_ratings(jobs.raw_reviews(spark, sf001)))
    assert model < mean


def test_tastes_are_learned(spark):
    """Made-up reviewers who like either even or odd products: no product or reviewer mean can tell."""
    choose = random.Random(2)
    rows = [(f"r{i}", f"p{p}", 5.0 if (i + p) % 2 == 0 else 1.0) for i in range(120) for p in choose.sample(range(40), 15)]
    model, mean = _errors(spark, spark.createDataFrame(rows, "reviewerID string, asin string, rating double"))
    assert model < 0.5 * mean


def test_no_ratings(spark, sf0001):
    assert recommendations.product_recommendations(jobs.raw_reviews(spark, sf0001).limit(0)).collect() == []
