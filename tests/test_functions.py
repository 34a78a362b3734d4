"""Column functions: literal decoding, votes, missing tokens, rounding, years, tokenising."""

from __future__ import annotations

import os
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reviewlens.functions import cleaning, nested, numeric, text, time

from . import literals

# Hand-made literal texts, including broken ones, made up for the test.
EDGE_CATEGORIES = [
    "[['a', 'b'], ['c']]", "[[u'Books', u'x']]", "[['Caf\\xe9']]", '[["Children\'s Music"]]',
    "[['it\\'s']]", "[['a']] junk", "[['a'", "[[1]]", "[[]]", "[]", "[['']]", "['a']", "{'a': 1}",
    "[[None]]", "[['a'],]", "[['a', 'b',], ]", "[[u'x', U\"y's\"]]", "(['a'],)", "[['a\\\\']]",
    "[['a\\\\x41']]", "[['\\x41\\'']]", " [['a']] ", "junk", "", "[['Clothing, Sh",
]
EDGE_SALES = ["{'Books': 12}", "{'a': 1, 'a': 2}", "{}", "{'a': 1.5}", "{'a': '3'}", "{'a': 99999999999}",
              "{'a': -1}", "{'a': 1} x", "{'a': True}", "{u'T\\xe9': 3, 'B': 4,}", "{1: 2}",
              "{'a': +5}", "{'a': - 5}", "{'+ 1': + 2, '- 3': -4}", "{'a': 007}", "{'a': 0}"]
EDGE_RELATED = ["{'also_viewed': ['a', 'b'], 'x': []}", "{'a': 'b'}", "{'a': ['b', 1]}", "{'a': None}", "{}",
                "{'also_viewed': []}", "{u'also_bought': [u'B0\\x41']}"]


def _check(spark, values, decode, brute, normalise):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(decode("s").alias("d")).collect()]
    for v, g in zip(values, got):
        assert normalise(g) == brute(v), repr(v)


def _lists(v):
    return None if v is None else [list(x) for x in v]


def _map_lists(v):
    return None if v is None else {k: list(x) for k, x in dict(v).items()}


def _map(v):
    return None if v is None else dict(v)


def test_categories_edge_cases(spark):
    _check(spark, EDGE_CATEGORIES, nested.decode_categories, literals.categories, _lists)


def test_sales_rank_edge_cases(spark):
    _check(spark, EDGE_SALES, nested.decode_sales_rank, literals.sales_rank, _map)


def test_related_edge_cases(spark):
    _check(spark, EDGE_RELATED, nested.decode_related, literals.related, _map_lists)


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_decoder_matches_python_literals_on_catalogue(spark, sample, odd, sf001):
    root = {"odd": odd, "sf0.01": sf001}[sample]
    path = os.path.join(root, "products.parquet")
    raw = pd.read_parquet(path, columns=["salesRank", "categories", "related"])
    got = (spark.read.parquet(path)
           .select(nested.decode_sales_rank("salesRank").alias("s"), nested.decode_categories("categories").alias("c"),
                   nested.decode_related("related").alias("r")).toPandas())
    for (s, c, r), (gs, gc, gr) in zip(raw.itertuples(index=False), got.itertuples(index=False)):
        assert _map(gs) == literals.sales_rank(s), s
        assert _lists(gc) == literals.categories(c), c
        assert _map_lists(gr) == literals.related(r), r


def test_votes(spark):
    # Made-up helpful texts, valid and broken.
    values = ["[2, 3]", "[0, 0]", "[12, 5]", "[2,3]", "[ 2, 3]", "[-1, 3]", "[2, 3] ", "x", None, "[99999999999999999999, 1]"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [None if r.v is None else list(r.v) for r in df.select(nested.parse_votes("s").alias("v")).collect()]
    assert got == [literals.votes(v) if v != "[99999999999999999999, 1]" else None for v in values]


def test_missing_tokens_and_nan(spark):
    df = spark.createDataFrame([("NA", float("nan")), (" NA", 1.0), ("A Customer", None), ("", 2.0)],
                               "s string, x double")
    rows = df.select(cleaning.text_or_null("s").alias("s"), cleaning.nan_to_null("x").alias("x")).collect()
    assert [(r.s, r.x) for r in rows] == [(None, None), (" NA", 1.0), ("A Customer", None), (None, 2.0)]


def test_round_half_even_matches_python_round(spark):
    rng = random.Random(7)
    values = [0.125, 1.005, 1.015, 2.675, -0.125, 0.0049, 0.005, 19.595, 0.375, 1e17, -2.5, 0.0, 5e-5]
    values += [rng.uniform(-1000, 1000) for _ in range(500)] + [round(rng.uniform(0, 1000), 3) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    rows = df.select("x", numeric.round_half_even("x", 2).alias("r")).collect()
    for r in rows:
        assert (r.r is None) if r.x is None else r.r == round(r.x, 2), r


def test_epoch_years(spark):
    df = spark.createDataFrame([(1388534400.0,), (float("nan"),), (None,), (883612800.0,)], "t double")
    rows = df.select(time.epoch_year("t").alias("y"), time.calendar_year("t").alias("c")).collect()
    assert [(r.y, r.c) for r in rows] == [(2013, 2014), (None, None), (None, None), (1997, 1998)]


def test_tokenize_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("A  b ",), ("Ünïcode WORD",)], "t string")
    rows = df.select(text.tokenize("t").alias("w")).collect()
    assert rows[0].w == ["a", "", "b", ""]
    assert rows[1].w == ["ünïcode", "word"]


def test_repeated_dict_keys_keep_last_value(spark):
    df = spark.createDataFrame([("{'Books': 30143, 'Books': 742475}",), ("{'a': 1, 'b': 2, 'a': 3}",), ("{}",)],
                               "s string")
    rows = df.select(F.map_entries(nested.decode_sales_rank("s")).alias("e")).collect()
    assert [sorted((x.key, x.value) for x in r.e) for r in rows] == [[("Books", 742475)], [("a", 3), ("b", 2)], []]


def test_out_of_range_times_give_null_not_failure(spark):
    # Made-up absurd epoch values; a single one must not fail the whole job.
    df = spark.createDataFrame([(1e30,), (-1e30,), (1388534400.0,)], "t double")
    rows = df.select(time.calendar_year("t").alias("c")).collect()
    assert [r.c for r in rows] == [None, None, 2014]


def test_all_string_escapes_decode_like_python(spark):
    inner = [r"\U0001f600", r"\U00000027", r"\U0010ffff", r"\U00110000", r"\U123", r"\a\b\f\v", r"\0", r"\101\7z", r"\d", r"\/", r"a\\d", r"\\\d",
             r"\x41", r"\x4", r"\u00e9", r"\u12", r"\'", r'\"', "a\tb", "a\\\nb", "a\nb", r"\ ", r"\8", r"\d\x41\n\\", r"\777"]
    texts = [f"[[u'{x}', 'plain']]" for x in inner]
    rows = spark.createDataFrame([(t,) for t in texts], "s string").select("s", nested.decode_categories("s").alias("d")).collect()
    assert {r.s: r.d for r in rows} == {t: literals.categories(t) for t in texts}
