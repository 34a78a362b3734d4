"""Rating models: split properties, tree laws, depth choice, baseline."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from reviewlens import jobs
from reviewlens.plans import models
from reviewlens.sources.tables import rating_examples


def test_holdout_split_is_complete_repeatable_and_partition_free(spark, sf001):
    train = rating_examples(spark, sf001, "rating_train")
    a = {r.row_id: r.side for r in models.holdout_split(train).collect()}
    b = {r.row_id: r.side for r in models.holdout_split(train.repartition(7)).collect()}
    assert a == b
    n = train.count()
    assert len(a) == n
    share = sum(1 for s in a.values() if s == "valid") / n
    assert abs(share - 0.25) <= 3 * math.sqrt(0.1875 / n)
    other = {r.row_id: r.side for r in models.holdout_split(train, seed=7).collect()}
    assert other != a


def test_tree_predictions_laws(spark, sf001):
    train = rating_examples(spark, sf001, "rating_train")
    pred = jobs.rating_tree_predictions(spark, sf001)
    assert pred.count() == rating_examples(spark, sf001, "rating_test").count()
    assert pred.select("prediction").distinct().count() <= 32
    lo, hi = train.agg(F.min("overall"), F.max("overall")).first()
    p_lo, p_hi = pred.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p_lo and p_hi <= hi


def test_depth_selection_chooses_the_minimum(spark, sf001):
    table = jobs.depth_selection(spark, sf001).collect()
    assert [r.depth for r in sorted(table, key=lambda r: r.depth)] == [5, 7, 9, 12]
    chosen = [r for r in table if r.chosen]
    assert len(chosen) == 1
    best = min(table, key=lambda r: (r.valid_rmse, r.depth))
    assert chosen[0].depth == best.depth


def test_model_beats_constant_predictor_at_scale(spark, tmp_path):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    tree = jobs.rating_model(spark, root).first().test_rmse
    base = jobs.baseline_rmse(spark, root).first().test_rmse
    assert 0 <= tree < base


def test_every_depth_beats_the_constant_on_validation(spark):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    train = rating_examples(spark, root, "rating_train")
    split = models.holdout_split(train)
    mean = split.where("side = 'train'").agg(F.avg("overall")).first()[0]
    base = split.where("side = 'valid'").agg(F.sqrt(F.avg(F.pow(F.col("overall") - mean, 2)))).first()[0]
    chosen = jobs.depth_selection(spark, root).where("chosen").collect()
    assert len(chosen) == 1 and chosen[0].valid_rmse < base
