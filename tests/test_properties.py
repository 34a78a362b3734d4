"""Property-based tests: generated inputs, invariants that must always hold."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewlens.functions import nested
from reviewlens.plans import features, integrity, profiles
from reviewlens.schemas import RAW_PRODUCTS, RAW_REVIEWS

from . import literals

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))

# Text from all of Unicode, quotes, backslashes and control characters included.
TEXT = st.text(alphabet=st.characters(exclude_categories=("Cs",)), max_size=12)


def _literal(value, u_prefix: bool) -> str:
    """Python literal text of a value, optionally with u-prefixed strings as older exports wrote them."""
    if isinstance(value, str):
        return ("u" if u_prefix else "") + repr(value)
    if isinstance(value, list):
        return "[" + ", ".join(_literal(v, u_prefix) for v in value) + "]"
    if isinstance(value, dict):
        return "{" + ", ".join(f"{_literal(k, u_prefix)}: {_literal(v, u_prefix)}" for k, v in value.items()) + "}"
    return repr(value)


@SETTINGS
@given(values=st.lists(st.tuples(st.lists(st.lists(TEXT, max_size=3), max_size=3), st.booleans()), min_size=1, max_size=8))
def test_categories_decode_like_python(spark, values):
    texts = [_literal(v, u) for v, u in values]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(
        nested.decode_categories("s").alias("d")).collect()
    for t, r in zip(texts, rows):
        assert (None if r.d is None else [list(p) for p in r.d]) == literals.categories(t), t


@SETTINGS
@given(values=st.lists(st.tuples(st.dictionaries(TEXT, st.integers(-2**31, 2**31 - 1), max_size=3), st.booleans()),
                       min_size=1, max_size=8))
def test_sales_rank_decodes_like_python(spark, values):
    texts = [_literal(v, u) for v, u in values]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(
        nested.decode_sales_rank("s").alias("d")).collect()
    for t, r in zip(texts, rows):
        assert (None if r.d is None else dict(r.d)) == literals.sales_rank(t), t


@SETTINGS
@given(values=st.lists(st.dictionaries(TEXT, st.lists(TEXT, max_size=4), max_size=3), min_size=1, max_size=8),
       cut=st.integers(0, 40))
def test_related_decodes_like_python_even_when_cut(spark, values, cut):
    texts = [_literal(v, False) for v in values]
    texts += [t[:cut] for t in texts]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select(
        nested.decode_related("s").alias("d")).collect()
    for t, r in zip(texts, rows):
        got = None if r.d is None else {k: list(v) for k, v in dict(r.d).items()}
        assert got == literals.related(t), t


KEYS = st.sampled_from(["A", "B", "C", "X", None])


def _reviews(spark, rows):
    names = RAW_REVIEWS.fieldNames()
    return spark.createDataFrame(
        [tuple({"reviewerID": u, "asin": a, "overall": x}.get(n) for n in names) for u, a, x in rows], RAW_REVIEWS)


def _products(spark, rows):
    names = RAW_PRODUCTS.fieldNames()
    return spark.createDataFrame([tuple({"asin": a, "price": p}.get(n) for n in names) for a, p in rows],
                                 RAW_PRODUCTS)


REVIEW_ROWS = st.lists(st.tuples(st.sampled_from(["U1", "U2", "U3"]), KEYS,
                                 st.one_of(st.none(), st.just(float("nan")), st.sampled_from([1.0, 2.0, 5.0]))),
                       max_size=30)
PRODUCT_ROWS = st.lists(st.tuples(st.sampled_from(["A", "B", "C"]),
                                  st.one_of(st.none(), st.just(float("nan")), st.floats(0, 1000, allow_nan=False))),
                        min_size=1, max_size=10)


@SETTINGS
@given(reviews=REVIEW_ROWS, products=PRODUCT_ROWS)
def test_listed_and_unlisted_reviews_partition_the_keyed_reviews(spark, reviews, products):
    r, p = _reviews(spark, reviews), _products(spark, products)
    listed = integrity.reviews_of_listed_products(r, p).count()
    unlisted = integrity.unlisted_review_products(r, p).agg(F.coalesce(F.sum("reviews"), F.lit(0))).first()[0]
    keyed = sum(1 for _, a, _ in reviews if a is not None)
    assert listed + unlisted == keyed


@SETTINGS
@given(reviews=REVIEW_ROWS, parts=st.integers(1, 5))
def test_profiles_ignore_partitioning(spark, reviews, parts):
    r = _reviews(spark, reviews)
    a = sorted(map(tuple, profiles.reviewer_profile(r).collect()))
    b = sorted(map(tuple, profiles.reviewer_profile(r.repartition(parts)).collect()))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert (u is None and v is None) or (isinstance(u, float) and math.isclose(u, v)) or u == v


@SETTINGS
@given(products=PRODUCT_ROWS)
def test_mean_imputation_preserves_the_mean(spark, products):
    known = [p for _, p in products if p is not None and p == p]
    rep = features.imputed_report(_products(spark, products)).first()
    if known:
        assert math.isclose(rep.mean_meanImputedPrice, sum(known) / len(known), rel_tol=1e-9, abs_tol=1e-9)
        assert rep.numNulls_meanImputedPrice == 0
    else:
        assert rep.numNulls_meanImputedPrice == len(products)
