"""Queries that decode nested literals, checked against plain-Python versions on the dirty sample."""

from __future__ import annotations

import math
import os
import statistics
from collections import Counter, defaultdict

import pandas as pd
import pytest

from reviewlens import jobs

from . import literals
from .compare import same_rows, spark_rows


@pytest.fixture(scope="module")
def tables(odd):
    reviews = pd.read_parquet(os.path.join(odd, "user_reviews.parquet"))
    products = pd.read_parquet(os.path.join(odd, "products.parquet"))
    return ([tuple(r) for r in reviews.astype(object).where(reviews.notna(), None).itertuples(index=False)],
            [tuple(r) for r in products.astype(object).where(products.notna(), None).itertuples(index=False)])


def _nan(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


# user_reviews columns: 0 reviewerID, 1 asin, 2 reviewerName, 3 helpful, 4 reviewText, 5 overall,
# 6 summary, 7 unixReviewTime, 8 reviewTime.
# products columns: 0 asin, 1 salesRank, 2 imUrl, 3 categories, 4 title, 5 description, 6 price,
# 7 related, 8 brand.

def _check(spark, odd, job, expected, **tol):
    actual = spark_rows(job(spark, odd))
    ok, why = same_rows(actual, [tuple(r) for r in expected], rel=1e-9, abs_=1e-9, **tol)
    assert ok, why


def test_category_counts(spark, odd, tables):
    _, products = tables
    counts = Counter(literals.top_category(p[3]) for p in products)
    counts.pop(None, None)
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))
    _check(spark, odd, jobs.category_counts, expected, ordered=True)


def test_sales_rank_features(spark, odd, tables):
    _, products = tables
    expected = []
    for p in products:
        cat = literals.top_category(p[3], empty_as_null=True)
        ranks = literals.sales_rank(p[1]) or {}
        expected += [(p[0], cat, k, v) for k, v in ranks.items()] or [(p[0], cat, None, None)]
    _check(spark, odd, jobs.sales_rank_features, expected)


def test_best_sales_rank(spark, odd, tables):
    _, products = tables
    expected = []
    for p in products:
        ranks = literals.sales_rank(p[1])
        if ranks:
            k, v = min(ranks.items(), key=lambda kv: (kv[1], kv[0].encode()))
            expected.append((p[0], k, v))
    _check(spark, odd, jobs.best_sales_rank, expected)


def _also_viewed(p):
    rel = literals.related(p[7]) or {}
    return rel.get("also_viewed") or []


def test_also_viewed_features(spark, odd, tables):
    _, products = tables
    ids = defaultdict(list)
    for p in products:
        ids[p[0]] += _also_viewed(p)
    prices = defaultdict(list)
    for p in products:
        if _nan(p[6]) is not None:
            prices[p[0]].append(p[6])
    expected = []
    for p in products:
        mine = ids[p[0]]
        pair_prices = [x for i in mine for x in prices.get(i, [])]
        expected.append((p[0], len(mine) or None, statistics.fmean(pair_prices) if pair_prices else None))
    _check(spark, odd, jobs.also_viewed_features, expected)


def test_related_edges(spark, odd, tables):
    _, products = tables
    expected = [(p[0], rel, i, x) for p in products for rel, xs in (literals.related(p[7]) or {}).items()
                for i, x in enumerate(xs)]
    _check(spark, odd, jobs.related_edges, expected)


def test_related_prices(spark, odd, tables):
    _, products = tables
    by_asin = defaultdict(list)
    for p in products:
        by_asin[p[0]].append(_nan(p[6]))
    expected = [(p[0], i, price) for p in products for i in _also_viewed(p) for price in (by_asin.get(i) or [None])]
    _check(spark, odd, jobs.related_prices, expected)


def test_also_viewed_popularity(spark, odd, tables):
    _, products = tables
    listed = {p[0] for p in products}
    mentions, referrers = Counter(), defaultdict(set)
    for p in products:
        for i in _also_viewed(p):
            mentions[i] += 1
            referrers[i].add(p[0])
    expected = [(i, n, len(referrers[i]), i in listed) for i, n in mentions.items()]
    _check(spark, odd, jobs.also_viewed_popularity, expected)


def _all_ids(p):
    return [x for xs in (literals.related(p[7]) or {}).values() for x in xs]


def test_referenced_product_ids(spark, odd, tables):
    _, products = tables
    listed = {p[0] for p in products}
    referrers = defaultdict(set)
    for p in products:
        for i in _all_ids(p):
            referrers[i].add(p[0])
    expected = [(i, i in listed, len(r)) for i, r in referrers.items()]
    _check(spark, odd, jobs.referenced_product_ids, expected)


def test_reviewed_never_referenced(spark, odd, tables):
    reviews, products = tables
    named = {i for p in products for i in _all_ids(p)}
    counts = Counter(r[1] for r in reviews if r[1] is not None)
    expected = [(a, n) for a, n in counts.items() if a not in named]
    _check(spark, odd, jobs.reviewed_never_referenced, expected)


def test_related_resolution_and_dangling_related(spark, odd, tables):
    _, products = tables
    listed = {p[0] for p in products}
    expected, none_resolved, some_dangling = [], 0, 0
    for p in products:
        rel = literals.related(p[7])
        if rel is None:
            continue
        ids = [x for xs in rel.values() for x in xs]
        resolved = sum(1 for x in ids if x in listed)
        expected.append((p[0], len(rel), len(ids), resolved, len(ids) - resolved))
        none_resolved += bool(rel) and resolved == 0
        some_dangling += len(ids) > resolved
    _check(spark, odd, jobs.related_resolution, expected)
    _check(spark, odd, jobs.dangling_related,
           [(int(none_resolved > 0), int(some_dangling > 0), none_resolved, some_dangling)])


def test_review_product_join(spark, odd, tables):
    reviews, products = tables
    by_asin = defaultdict(list)
    for p in products:
        by_asin[p[0]].append((_nan(p[6]), literals.top_category(p[3])))
    expected = [(r[0], r[1], r[5], price, cat) for r in reviews if r[1] is not None
                for price, cat in by_asin.get(r[1], [])]
    _check(spark, odd, jobs.review_product_join, expected)


def test_category_price_summary(spark, odd, tables):
    _, products = tables
    groups = defaultdict(list)
    for p in products:
        cat = literals.top_category(p[3])
        if cat is not None:
            groups[cat].append(_nan(p[6]))
    expected = []
    for cat, prices in groups.items():
        known = [x for x in prices if x is not None]
        n = len(known)
        expected.append((cat, n, statistics.fmean(known) if n else None, statistics.stdev(known) if n > 1 else None,
                         min(known) if n else None, statistics.median(known) if n else None,
                         max(known) if n else None))
    _check(spark, odd, jobs.category_price_summary, expected)


def test_category_rating_summary(spark, odd, tables):
    reviews, products = tables
    cats = defaultdict(set)
    prices = defaultdict(list)
    for p in products:
        cat = literals.top_category(p[3], empty_as_null=True)
        if cat is not None:
            cats[cat].add(p[0])
            if _nan(p[6]) is not None:
                prices[cat].append(p[6])
    by_asin = defaultdict(list)
    for r in reviews:
        if r[1] is not None:
            by_asin[r[1]].append(_nan(r[5]))
    expected = []
    for cat, asins in cats.items():
        rows = [x for a in asins for x in by_asin.get(a, [])]
        rated = [x for x in rows if x is not None]
        expected.append((cat, len(asins), len(rows), statistics.fmean(rated) if rated else None,
                         statistics.fmean(prices[cat]) if prices[cat] else None))
    _check(spark, odd, jobs.category_rating_summary, expected)


def test_processed_products_tokens_and_vocabulary(spark, odd, tables):
    _, products = tables
    processed = []
    for p in products:
        cat = literals.top_category(p[3], empty_as_null=True)
        if cat is not None:
            processed.append((p[0], "unknown" if p[4] in (None, "") else p[4], cat))
    _check(spark, odd, jobs.processed_products, processed)
    tokens = [(a, t.lower().split(" ")) for a, t, _ in processed]
    _check(spark, odd, jobs.title_tokens, [(a, tuple(w)) for a, w in tokens])
    counts = Counter(w for _, ws in tokens for w in ws)
    _check(spark, odd, lambda s, r: jobs.title_vocabulary(s, r, min_count=5),
           [(w, n) for w, n in counts.items() if n >= 5])


def test_category_index(spark, odd, tables):
    _, products = tables
    counts = Counter(c for c in (literals.top_category(p[3], True) for p in products) if c is not None)
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    _check(spark, odd, jobs.category_index, [(c, n, i) for i, (c, n) in enumerate(order)])


def test_nested_decode_errors(spark, odd, tables):
    reviews, products = tables

    def count(values, decode):
        present = [v for v in values if v is not None]
        return len(present), sum(1 for v in present if decode(v) is None)

    expected = [("user_reviews", "helpful", *count([r[3] for r in reviews], literals.votes)),
                ("products", "salesRank", *count([p[1] for p in products], literals.sales_rank)),
                ("products", "categories", *count([p[3] for p in products], literals.categories)),
                ("products", "related", *count([p[7] for p in products], literals.related))]
    _check(spark, odd, jobs.nested_decode_errors, expected)


def test_ingest_products(spark, odd, tables):
    _, products = tables

    def txt(v):
        return None if v is None or v in literals.MISSING else v

    def lists(v):
        return None if v is None else tuple(tuple(x) for x in v)

    def maps(v, nested_lists=False):
        if v is None:
            return None
        return tuple(sorted((k, tuple(x) if nested_lists else x) for k, x in v.items()))

    expected = [(p[0], maps(literals.sales_rank(p[1])), txt(p[2]), lists(literals.categories(p[3])), txt(p[4]),
                 txt(p[5]), _nan(p[6]), maps(literals.related(p[7]), True), txt(p[8])) for p in products]
    df = jobs.ingest_products(spark, odd)
    actual = [(r.asin, maps(r.salesRank), r.imUrl, lists(r.categories), r.title, r.description, r.price,
               maps(r.related, True), r.brand) for r in df.collect()]
    ok, why = same_rows(actual, expected)
    assert ok, why


def test_ingest_reviews(spark, odd, tables):
    reviews, _ = tables

    def txt(v):
        return None if v is None or v in literals.MISSING else v

    expected = [(txt(r[0]), txt(r[1]), txt(r[2]), None if literals.votes(r[3]) is None else tuple(literals.votes(r[3])),
                 txt(r[4]), _nan(r[5]), txt(r[6]), _nan(r[7]), txt(r[8])) for r in reviews]
    _check(spark, odd, jobs.ingest_reviews, expected)


def test_ingest_counts_undecodable_values_in_the_write(spark, odd, tables):
    from reviewlens.plans import ingest
    from reviewlens.sources.tables import raw_products
    rows, observation = ingest.observed_ingest(raw_products(spark, odd), ingest.clean_products,
                                               ingest.PRODUCT_NESTED, "test_decoding")
    rows.write.format("noop").mode("overwrite").save()
    got = {(r.column_name, r.present, r.undecodable) for r in ingest.decoding_metrics_table(
        spark, "products", ingest.PRODUCT_NESTED, observation.get).collect()}
    expected = {(r.column_name, r.present, r.undecodable) for r in jobs.nested_decode_errors(spark, odd).collect()
                if r.table_name == "products"}
    assert got == expected


def test_category_price_rating_correlation(spark, odd, tables):
    reviews, products = tables
    by_asin = defaultdict(list)
    for r in reviews:
        if r[1] is not None and _nan(r[5]) is not None:
            by_asin[r[1]].append(r[5])
    pairs = defaultdict(list)
    for p in products:
        cat, price = literals.top_category(p[3]), _nan(p[6])
        if cat is not None and price is not None:
            pairs[cat] += [(x, price) for x in by_asin.get(p[0], [])]
    expected = []
    for cat, xy in pairs.items():
        if not xy:
            continue
        xs, ys = [a for a, _ in xy], [b for _, b in xy]
        corr = None
        if len(xy) >= 2 and len(set(xs)) > 1 and len(set(ys)) > 1:
            corr = statistics.correlation(xs, ys)
        expected.append((cat, len(xy), corr))
    actual = spark_rows(jobs.category_price_rating_correlation(spark, odd))
    ok, why = same_rows(actual, expected, rel=1e-7, abs_=1e-9)
    assert ok, why
