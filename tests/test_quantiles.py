"""Exact quantiles by order-statistic selection agree with sorting everything."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reviewlens.operators.quantiles import exact_quantiles
from reviewlens.operators.stats import describe


@pytest.mark.parametrize("distinct", [3, 50, 997])
def test_selection_matches_numpy(spark, distinct):
    rng = random.Random(distinct)
    values = [rng.randrange(distinct) / 7.0 for _ in range(3000)] + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    known = np.array([v for v in values if v is not None and v == v])
    expected = np.percentile(known, [p * 100 for p in probs], method="linear")
    # A tiny per-task budget forces the bucketed selection path.
    got = exact_quantiles(df, "v", probs, max_values_per_task=8)
    assert np.allclose(got, expected, rtol=0, atol=1e-12)
    assert np.allclose(exact_quantiles(df, "v", probs), expected, rtol=0, atol=1e-12)


def test_describe_paths_agree(spark):
    rng = random.Random(3)
    rows = [(float(rng.randrange(5)), rng.random() * 100) for _ in range(2000)]
    df = spark.createDataFrame(rows, "small double, wide double")
    one = {r.column_name: r for r in describe(df, ["small", "wide"]).collect()}
    split = {r.column_name: r for r in describe(df, ["small", "wide"], max_values_per_task=64).collect()}
    for c in ("small", "wide"):
        for f in ("count", "mean", "std", "min", "p25", "p50", "p75", "max"):
            assert one[c][f] == pytest.approx(split[c][f], abs=1e-12)


def test_empty_column_gives_nulls(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "v double")
    assert exact_quantiles(df, "v", [0.5]) == [None]
    r = describe(df, ["v"]).first()
    assert r["count"] == 0 and r.p50 is None and r.mean is None
