"""Nearest vectors and similar products, against an exact search."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlens import jobs
from reviewlens.operators import neighbours
from reviewlens.operators.neighbours import nearest_vectors
from reviewlens.plans.similar import similar_products


def _right_share(vectors: np.ndarray, found: dict[int, list[tuple[int, float]]], k: int) -> float:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = total = 0
    for i, near in found.items():
        cosines = unit @ unit[i]
        ids, given = [j for j, _ in near], np.array([c for _, c in near])
        assert len(ids) == len(set(ids)) == min(k, len(vectors) - 1) and i not in ids
        assert given == pytest.approx(cosines[ids], abs=1e-6) and (np.diff(given) <= 1e-12).all()
        cosines[i] = -2
        right += int((cosines[ids] >= np.sort(cosines)[-len(ids)] - 1e-6).sum())
        total += len(ids)
    return right / total


@pytest.mark.parametrize("rows,block", [(2, 4096), (9, 4096), (700, 50), (3000, 4096)])
def test_most_neighbours_are_the_nearest(spark, monkeypatch, rows, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    draw = np.random.default_rng(rows)
    vectors = draw.normal(size=(rows, 16)) + 2 * draw.normal(size=(20, 16))[draw.integers(0, 20, rows)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = {r.id: [(f.id, 1 - f.distance) for f in r.found] for r in nearest_vectors(df, 10).collect()}
    assert len(found) == rows
    assert _right_share(vectors, found, 10) >= 0.9


def test_products_with_equal_titles(spark):
    """More products than places in the list share one vector; others are alone or point the other way."""
    vectors = [[1.0, 0.0]] * 15 + [[2.0, 0.0], [1.0, 0.1], [0.0, 3.0], [-1.0, 0.0]]
    df = spark.createDataFrame([(f"p{i:02d}", v) for i, v in enumerate(vectors)], "asin string, titleVector array<double>")
    rows = similar_products(df, 10).collect()
    found = {int(r.asin[1:]): [(int(a[1:]), s) for a, s in zip(r.similar_asins, r.similarities)] for r in rows}
    assert len(found) == len(rows) == len(vectors)
    assert _right_share(np.array(vectors), found, 10) == 1.0


def test_one_product(spark):
    df = spark.createDataFrame([("a", [1.0, 2.0])], "asin string, titleVector array<double>")
    assert [tuple(r) for r in similar_products(df).collect()] == [("a", [1.0, 2.0], [], [])]
    assert similar_products(df.limit(0)).collect() == []


def test_job_finds_the_nearest_titles(spark, sf001):
    rows = jobs.similar_products(spark, sf001).collect()
    place = {r.asin: i for i, r in enumerate(rows)}
    found = {place[r.asin]: [(place[a], s) for a, s in zip(r.similar_asins, r.similarities)] for r in rows}
    assert len(place) == len(rows) > 100
    assert _right_share(np.array([r.titleVector for r in rows]), found, 10) >= 0.9
