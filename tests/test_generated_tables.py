"""Whole generated tables (all made up for the tests) against plain-Python definitions."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reviewlens.plans import audit, features, profiles
from reviewlens.schemas import RAW_PRODUCTS, RAW_REVIEWS

from . import literals
from .compare import same_rows, spark_rows

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

ASINS = st.sampled_from(["A", "B", "C", "D", "NA", ""])
WORDS = st.sampled_from(["Books", "Toys", "", "Caf\\xe9", "it's", 'say "hi"'])


def _quoted(w: str) -> str:
    return '"' + w + '"' if "'" in w and '"' not in w else "'" + w.replace("'", "\\'") + "'"


CATEGORIES = st.one_of(
    st.none(), st.sampled_from(["[]", "[[]]", "[['Books'", "junk", "[[1]]"]),
    st.lists(st.lists(WORDS, max_size=3), max_size=3).map(
        lambda v: "[" + ", ".join("[" + ", ".join(_quoted(w) for w in p) + "]" for p in v) + "]"))
RELATED = st.one_of(
    st.none(), st.sampled_from(["{}", "{'also_viewed': []}", "{'also_viewed': ['A'"]),
    st.dictionaries(st.sampled_from(["also_viewed", "also_bought"]), st.lists(ASINS, max_size=4), max_size=2).map(
        lambda d: "{" + ", ".join(f"'{k}': [" + ", ".join(f"'{x}'" for x in v) + "]" for k, v in d.items()) + "}"))
PRICES = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.5, 19.99, 100.0]))
PRODUCT = st.tuples(ASINS, CATEGORIES, RELATED, PRICES)
REVIEW = st.tuples(st.sampled_from(["U1", "U2", "NA"]), st.one_of(st.none(), ASINS),
                   st.one_of(st.none(), st.just(float("nan")), st.sampled_from([1.0, 3.0, 5.0])),
                   st.one_of(st.none(), st.sampled_from(["[1, 2]", "[0, 0]", "[3,4]", "x"])),
                   st.one_of(st.none(), st.just(float("nan")), st.sampled_from([883612800.0, 1388534400.0])))


def _products(spark, rows):
    names = RAW_PRODUCTS.fieldNames()
    return spark.createDataFrame([tuple({"asin": a, "categories": c, "related": r, "price": p}.get(n) for n in names)
                                  for a, c, r, p in rows], RAW_PRODUCTS)


def _reviews(spark, rows):
    names = RAW_REVIEWS.fieldNames()
    return spark.createDataFrame(
        [tuple({"reviewerID": u, "asin": a, "overall": x, "helpful": h, "unixReviewTime": t}.get(n) for n in names)
         for u, a, x, h, t in rows], RAW_REVIEWS)


def _known(x):
    return x is not None and not (isinstance(x, float) and math.isnan(x))


@SETTINGS
@given(rows=st.lists(PRODUCT, min_size=1, max_size=12))
def test_category_counts_and_dangling_related(spark, rows):
    p = _products(spark, rows)
    counts = Counter(c for c in (literals.top_category(r[1]) for r in rows) if c is not None)
    ok, why = same_rows(spark_rows(audit.category_counts(p)), list(counts.items()))
    assert ok, why
    listed = {r[0] for r in rows}
    none_resolved = some_dangling = 0
    for r in rows:
        rel = literals.related(r[2])
        if rel is None:
            continue
        ids = [x for xs in rel.values() for x in xs]
        resolved = sum(1 for x in ids if x in listed)
        none_resolved += bool(rel) and resolved == 0
        some_dangling += len(ids) > resolved
    got = audit.dangling_related(p).first()
    assert (got.none_resolved, got.some_dangling) == (none_resolved, some_dangling)


@SETTINGS
@given(rows=st.lists(PRODUCT, min_size=1, max_size=12))
def test_also_viewed_features(spark, rows):
    ids = defaultdict(list)
    prices = defaultdict(list)
    for a, _, r, price in rows:
        ids[a] += (literals.related(r) or {}).get("also_viewed") or []
        if _known(price):
            prices[a].append(price)
    expected = []
    for a, _, _, _ in rows:
        pair_prices = [x for i in ids[a] for x in prices.get(i, [])]
        expected.append((a, len(ids[a]) or None, statistics.fmean(pair_prices) if pair_prices else None))
    ok, why = same_rows(spark_rows(features.also_viewed_features(_products(spark, rows))), expected)
    assert ok, why


@SETTINGS
@given(rows=st.lists(REVIEW, min_size=1, max_size=15))
def test_reviewer_profile(spark, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    expected = []
    for u, rs in groups.items():
        ratings = [r[2] for r in rs if _known(r[2])]
        years = [math.floor(r[4] / 31558149.7632) + 1970 for r in rs if _known(r[4])]
        votes = [literals.votes(r[3]) for r in rs]
        expected.append((u, sum(1 for r in rs if r[1] is not None), statistics.fmean(ratings) if ratings else None,
                         min(years) if years else None, sum(v[0] for v in votes if v), sum(v[1] for v in votes if v)))
    ok, why = same_rows(spark_rows(profiles.reviewer_profile(_reviews(spark, rows))), expected)
    assert ok, why
