"""The category tree summary against a plain version over the decoded literals."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from reviewlens import jobs

from .literals import categories


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_every_level_equals_its_own_count(spark, sample, sf001, odd):
    root = {"sf0.01": sf001, "odd": odd}[sample]
    reviews, ratings, total, nodes = Counter(), Counter(), Counter(), defaultdict(set)
    for r in jobs.raw_reviews(spark, root, ["asin", "overall"]).collect():
        reviews[r.asin] += 1
        if r.overall is not None and r.overall == r.overall:
            ratings[r.asin] += 1
            total[r.asin] += r.overall
    for r in jobs.raw_products(spark, root, ["asin", "categories"]).collect():
        for path in categories(r.categories) or []:
            for depth in range(1, len(path) + 1):
                nodes[tuple(path[:depth])].add(r.asin)
    expected = {}
    for node, asins in nodes.items():
        n = sum(ratings[a] for a in asins)
        expected[node] = (len(node), len(asins), sum(reviews[a] for a in asins), pytest.approx(sum(total[a] for a in asins) / n) if n else None)
    found = jobs.category_tree_summary(spark, root).collect()
    assert len(found) == len(expected)
    assert {tuple(r.category_path): (r.depth, r.products, r.reviews, r.mean_rating) for r in found} == expected
