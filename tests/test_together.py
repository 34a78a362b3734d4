"""Products reviewed together and the dense core, against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from reviewlens.plans.together import core_reviews, products_reviewed_together


def _made_up_reviews(seed: int) -> list[tuple]:
    """Reviewers with few products, and some who reviewed nearly everything."""
    choose = random.Random(seed)
    products = [f"p{i:02d}" for i in range(40)]
    rows = [(f"r{i}", choose.choice(products[:choose.choice([4, 10, 40])])) for i in range(80) for _ in range(choose.randrange(8))]
    rows += [(f"busy{i}", p) for i in range(seed % 8) for p in products if choose.random() < 0.9]
    return rows + rows[:30] + [("r1", None), ("busy0", None)]


@pytest.mark.parametrize("seed,least", [(1, 5), (6, 5), (7, 3), (7, 1), (5, 2)])
def test_pairs_equal_all_pairs_of_every_reviewer(spark, seed, least):
    rows = _made_up_reviews(seed)
    owned, reviewers = defaultdict(set), defaultdict(set)
    for reviewer, asin in rows:
        if asin:
            owned[reviewer].add(asin)
            reviewers[asin].add(reviewer)
    expected = {}
    for a, b in combinations(sorted(reviewers), 2):
        both = len(reviewers[a] & reviewers[b])
        if both >= least:
            expected[a, b] = (both, pytest.approx(both * len(owned) / (len(reviewers[a]) * len(reviewers[b]))))
    found = products_reviewed_together(spark.createDataFrame(rows, "reviewerID string, asin string").repartition(3), least)
    assert {(r.asin_a, r.asin_b): (r.reviewers, r.lift) for r in found.collect()} == expected


def _peeled(rows: list[tuple], k: int) -> list[tuple]:
    rows = [r for r in rows if r[1] is not None]
    while True:
        reviewers, products = defaultdict(set), defaultdict(set)
        for reviewer, asin in rows:
            reviewers[reviewer].add(asin)
            products[asin].add(reviewer)
        kept = [(r, p) for r, p in rows if len(reviewers[r]) >= k and len(products[p]) >= k]
        if len(kept) == len(rows):
            return sorted(kept)
        rows = kept


@pytest.mark.parametrize("seed,k", [(2, 2), (3, 3), (4, 4), (6, 5), (1, 30)])
def test_core_equals_plain_peeling(spark, seed, k):
    rows = _made_up_reviews(seed)
    core = core_reviews(spark.createDataFrame(rows, "reviewerID string, asin string").repartition(3), k)
    found = sorted((r.reviewerID, r.asin) for r in core.collect())
    assert found == _peeled(rows, k)
    assert core_reviews(core, k).count() == len(found)


def test_core_of_a_long_chain_is_empty(spark):
    """Each removal uncovers the next one."""
    rows = [(f"r{i}", f"p{i + d}") for i in range(12) for d in (0, 1)]
    assert core_reviews(spark.createDataFrame(rows, "reviewerID string, asin string"), 2).count() == 0


def test_no_reviews(spark):
    empty = spark.createDataFrame([], "reviewerID string, asin string")
    assert products_reviewed_together(empty).count() == 0 and core_reviews(empty).count() == 0
