"""Link ranks against a direct solution of their equations."""

import ast

import numpy as np

from reviewlens import jobs
from reviewlens.__main__ import job_parameters
from reviewlens.plans import links
from reviewlens.plans.links import product_link_rank
from reviewlens.sources.tables import raw_products


def solved(rows) -> dict:
    nodes = sorted({r.asin for r in rows})
    at = {a: i for i, a in enumerate(nodes)}
    links = set()
    for r in rows:
        try:
            related = ast.literal_eval(r.related or "{}")
        except (SyntaxError, ValueError):
            related = {}
        links |= {(at[r.asin], at[b]) for ids in related.values() for b in ids if b in at and b != r.asin}
    n = len(nodes)
    follow = np.zeros((n, n))
    for a, b in links:
        follow[b, a] = 1
    out = follow.sum(axis=0)
    follow = np.where(out > 0, follow / np.maximum(out, 1), 1 / n)
    rank = np.linalg.solve(np.eye(n) - 0.85 * follow, np.full(n, 0.15 / n))
    return {a: (sum(1 for _, b in links if b == i), rank[i]) for a, i in at.items()}


def test_link_rank_solves_its_equations(spark, odd, sf0001):
    for root in (odd, sf0001):
        products = raw_products(spark, root)
        expected = solved(products.select("asin", "related").collect())
        got = {r.asin: r for r in product_link_rank(products).collect()}
        assert got.keys() == expected.keys()
        for asin, (links_in, rank) in expected.items():
            assert got[asin].links_in == links_in
            assert abs(got[asin].link_rank - rank) <= 1e-4 * rank


def test_link_rank_of_an_empty_catalogue(spark, sf0001):
    assert product_link_rank(raw_products(spark, sf0001).limit(0)).collect() == []


def test_passes_do_not_move_the_links(spark, sf0001, monkeypatch):
    plans, materialise = [], links.materialise
    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialise(df)
    monkeypatch.setattr(links, "materialise", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        product_link_rank(raw_products(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    passes = [plan.splitlines() for plan in plans if "moved#" in plan]
    assert len(passes) > 3
    for lines in passes:
        # The joined links are read in place: what is dealt out by key are ranks and their sums.
        join = next(i for i, line in enumerate(lines) if "Generate explode(targets" in line)
        read = next(i for i, line in enumerate(lines) if i > join and "InMemoryTableScan" in line and "targets" in line)
        assert not any("Exchange" in line for line in lines[join:read])


def test_command_line_settings_follow_annotations():
    assert job_parameters(jobs.title_synonyms, ["words=a,b,c"]) == {"words": ["a", "b", "c"]}
    assert job_parameters(jobs.catalog_preview, ["n=3"]) == {"n": 3}
