"""Small hand-made tables for the semantic corner cases of the analyses.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import audit, encoding, features, integrity, models, profiles
from reviewlens.schemas import RAW_PRODUCTS, RAW_REVIEWS
from reviewlens.sources.tables import read_reviews_csv


def products(spark, rows):
    full = [dict({c: None for c in RAW_PRODUCTS.fieldNames()}, **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in RAW_PRODUCTS.fieldNames()) for r in full], RAW_PRODUCTS)


def reviews(spark, rows):
    full = [dict({c: None for c in RAW_REVIEWS.fieldNames()}, **r) for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in RAW_REVIEWS.fieldNames()) for r in full], RAW_REVIEWS)


def test_null_reviewer_forms_no_group(spark):
    df = reviews(spark, [{"reviewerID": None, "asin": "A", "overall": 5.0},
                         {"reviewerID": "U1", "asin": "A", "overall": float("nan"), "helpful": "[1, 2]"}])
    rows = profiles.reviewer_profile(df).collect()
    assert [(r.reviewerID, r.number_products_rated, r.avg_ratings, r.helpful_votes, r.total_votes)
            for r in rows] == [("U1", 1, None, 1, 2)]


def test_csv_binds_columns_by_header_name_and_doubled_quotes(spark):
    folder = tempfile.mkdtemp(prefix="reviewlens-csv-")
    path = os.path.join(folder, "reviews.csv")
    header = ["overall", "asin", "reviewerID", "helpful", "reviewText", "summary", "unixReviewTime",
              "reviewTime", "reviewerName"]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(header) + "\n")
        fh.write('4.0,P1,U1,"[1, 2]","x ""q"", y",s,1388534400,"01 1, 2014",NA\n')
    row = read_reviews_csv(spark, path).first()
    assert (row.reviewerID, row.asin, row.overall, row.helpful, row.reviewText, row.reviewerName) == \
        ("U1", "P1", 4.0, "[1, 2]", 'x "q", y', "NA")


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 3, 4)], "v double")
    from reviewlens.operators.stats import describe
    r = describe(df, ["v"]).first()
    assert (r.p25, r.p50, r.p75) == (1.75, 2.5, 3.25)


def test_correlation_drops_incomplete_pairs_and_constant_columns(spark):
    p = products(spark, [{"asin": "A", "price": 1.0}, {"asin": "B", "price": 2.0}, {"asin": "C"}])
    r = reviews(spark, [{"reviewerID": "U", "asin": a, "overall": x} for a, x in (("A", 1.0), ("B", 2.0), ("C", 3.0))])
    out = audit.price_rating_correlation(r, p).first()
    assert (out.pairs, round(out.correlation, 12)) == (2, 1.0)
    const = reviews(spark, [{"reviewerID": "U", "asin": a, "overall": 3.0} for a in ("A", "B")])
    assert audit.price_rating_correlation(const, p).first().correlation is None


def test_category_rules_for_empty_paths(spark):
    p = products(spark, [{"asin": "A", "categories": "[['']]"}, {"asin": "B", "categories": "[[]]"},
                         {"asin": "C", "categories": "[]"}, {"asin": "D"}])
    assert [tuple(r) for r in audit.category_counts(p).collect()] == [("", 1)]
    cats = {r.asin: r.category for r in features.sales_rank_features(p).collect()}
    assert cats == {"A": None, "B": None, "C": None, "D": None}


def test_imputed_title_counts_and_unreviewed_product(spark):
    p = products(spark, [{"asin": "A", "title": None, "price": 1.0}, {"asin": "B", "title": ""},
                         {"asin": "C", "title": "unknown", "price": 3.0}])
    rep = features.imputed_report(p).first()
    assert rep.numUnknowns_unknownImputedTitle == 2
    assert rep.mean_meanImputedPrice == 2.0 and rep.mean_medianImputedPrice == 2.0
    r = reviews(spark, [{"reviewerID": "U", "asin": "A", "overall": 4.0}])
    feats = {x.asin: (x.meanRating, x.countRating) for x in features.rating_features(p, r).collect()}
    assert feats == {"A": (4.0, 1), "B": (None, None), "C": (None, None)}


def test_two_entry_sales_rank_fans_out_and_best_picks_lowest(spark):
    p = products(spark, [{"asin": "A", "salesRank": "{'A': 5, 'B': 2}"}, {"asin": "E", "salesRank": "{}"}])
    fan = sorted((r.bestSalesCategory, r.bestSalesRank) for r in features.sales_rank_features(p)
                 .where(F.col("asin") == "A").collect())
    assert fan == [("A", 5), ("B", 2)]
    assert [tuple(r) for r in features.best_sales_rank(p).collect()] == [("A", "B", 2)]


def test_also_viewed_count_and_pairwise_mean(spark):
    p = products(spark, [
        {"asin": "P", "related": "{'also_viewed': ['B', 'B', 'C', 'D', 'X']}"},
        {"asin": "B", "price": 10.0}, {"asin": "C", "price": 40.0}, {"asin": "D"},
        {"asin": "Q", "related": "{'also_viewed': []}"}])
    got = {r.asin: (r.countAlsoViewed, r.meanPriceAlsoViewed) for r in features.also_viewed_features(p).collect()}
    assert got["P"] == (5, 20.0)
    assert got["Q"] == (None, None)
    rep = features.also_viewed_report(features.also_viewed_features(p)).first()
    assert rep.stddev_countAlsoViewed is None and rep.variance_countAlsoViewed is None


def test_dangling_review_flag_ignores_repeated_listings(spark):
    p = products(spark, [{"asin": "A"}, {"asin": "A"}])
    r = reviews(spark, [{"reviewerID": "U", "asin": "A"}, {"reviewerID": "U", "asin": "X"},
                        {"reviewerID": "U", "asin": None}])
    assert tuple(audit.dangling_reviews(r, p).first()) == (1, 1)


@pytest.mark.parametrize("related, expected", [
    ("{'also_viewed': ['A', 'X']}", (0, 1)), ("{'also_viewed': ['X']}", (1, 1)),
    ("{'also_viewed': []}", (1, 0)), ("{}", (0, 0)),
])
def test_dangling_related_flags(spark, related, expected):
    p = products(spark, [{"asin": "A"}, {"asin": "R", "related": related}])
    r = audit.dangling_related(p).first()
    assert (r.q6, r.any_dangling) == expected


def test_pca_rejects_more_components_than_categories(spark):
    processed = spark.createDataFrame([(f"P{i}", "t", f"c{i % 6}") for i in range(30)], "asin string, title string, category string")
    with pytest.raises(ValueError):
        encoding.encode_categories(processed, k=15)


def test_pca_projection_matches_numpy_up_to_fixed_signs(spark):
    import numpy as np
    sizes = {"c0": 15, "c1": 10, "c2": 7, "c3": 4, "c4": 3, "c5": 1}
    labels = [c for c, n in sizes.items() for _ in range(n)]
    rows = [(f"P{i:02d}", "t", c) for i, c in enumerate(labels)]
    processed = spark.createDataFrame(rows, "asin string, title string, category string")
    enc = encoding.encode_categories(processed, k=3)
    got = np.array([r.categoryPCA for r in enc.pca().orderBy("asin").collect()])
    onehot = np.array([r.categoryOneHot for r in enc.one_hot().orderBy("asin").collect()])
    centred = onehot - onehot.mean(axis=0)
    _, _, vt = np.linalg.svd(centred, full_matrices=False)
    comps = vt[:3].T
    comps = comps * np.sign(comps[np.abs(comps).argmax(axis=0), range(3)])
    assert np.allclose(got, onehot @ comps, atol=1e-8)


def test_depth_choice_ties_to_smaller_depth():
    assert models.choose_depth({5: 0.9, 7: 0.7, 9: 0.7, 12: 0.8}) == 7
    assert models.choose_depth({5: None, 7: 0.9, 9: 0.8, 12: 0.8}) == 9


def test_category_counts_order_largest_first(spark):
    p = products(spark, [{"asin": "1", "categories": "[['A']]"}] +
                 [{"asin": str(i), "categories": "[['B']]"} for i in range(2, 5)])
    assert [tuple(r) for r in audit.category_counts(p).collect()] == [("B", 3), ("A", 1)]


def test_duplicate_keys_tell_repeats_from_conflicts(spark):
    p = products(spark, [{"asin": "A", "price": float("nan")}, {"asin": "A", "price": float("nan")},
                         {"asin": "B", "title": "x"}, {"asin": "B", "title": "y"}, {"asin": "C"}])
    got = sorted(tuple(r) for r in integrity.duplicate_product_keys(p).collect())
    assert got == [("A", 2, 1), ("B", 2, 2)]


def test_holdout_split_is_keyed(spark):
    df = spark.createDataFrame([(i, [0.0], 1.0) for i in range(2000)], "row_id bigint, features array<double>, overall double")
    a = models.holdout_split(df).where("side = 'valid'").count()
    assert abs(a / 2000 - 0.25) < 3 * (0.1875 / 2000) ** 0.5


def test_correlation_is_null_for_a_constant_fractional_price(spark):
    # One listing priced 19.99 reviewed with varied ratings: the price has zero variance.
    p = products(spark, [{"asin": "A", "price": 19.99, "categories": "[['Books']]"}])
    r = reviews(spark, [{"reviewerID": "U", "asin": "A", "overall": x} for x in (1.0, 2.0, 5.0, 4.0, 3.0) * 7])
    assert audit.price_rating_correlation(r, p).first().correlation is None
    assert audit.category_price_rating_correlation(r, p).first().correlation is None


def test_catalogue_csv_round_trip_keeps_literals(spark, sf0001):
    from reviewlens.sources.tables import raw_products, read_products_csv
    from .compare import same_rows, spark_rows
    raw = raw_products(spark, sf0001)
    folder = os.path.join(tempfile.mkdtemp(prefix="reviewlens-csv-"), "products")
    (raw.write.option("header", True).option("escape", '"').option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))
    back = read_products_csv(spark, folder, multi_line=True)
    expected = raw.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                            for c, t in raw.dtypes])
    ok, why = same_rows(spark_rows(back), spark_rows(expected))
    assert ok, why
    counts = {r.category: r.product_count for r in audit.category_counts(back).collect()}
    assert counts == {r.category: r.product_count for r in audit.category_counts(raw).collect()}


def test_command_line_lists_every_job():
    from reviewlens.__main__ import available_jobs
    names = available_jobs()
    assert {"quality_audit", "reviewer_profile", "review_ingest_stream", "rating_model_tuned"} <= set(names)


def test_command_line_runs_a_job_and_writes_its_result(spark, sf0001):
    from reviewlens.__main__ import main
    out = os.path.join(tempfile.mkdtemp(prefix="reviewlens-cli-"), "overview")
    assert main(["catalog_overview", sf0001, "--show", "0", "--output", out]) == 0
    assert spark.read.parquet(out).first().count_total == spark.read.parquet(
        os.path.join(sf0001, "products.parquet")).count()


def test_key_operators(spark):
    from reviewlens.operators.keys import distinct_keys, key_difference, match_keys
    left = spark.createDataFrame([("A",), ("A",), ("B",), (None,), ("C",)], "k string")
    right = spark.createDataFrame([("B",), ("B",), ("D",), (None,)], "other string")
    assert sorted(r.k for r in key_difference(left, right, "k", "other").collect()) == ["A", "C"]
    assert sorted(r.k for r in distinct_keys(left, "k").collect()) == ["A", "B", "C"]
    kept = sorted(r.k for r in match_keys(left, right, "k", present=True, parent_on="other").collect())
    dropped = sorted(r.k for r in match_keys(left, right, "k", present=False, parent_on="other").collect())
    assert kept == ["B"] and dropped == ["A", "A", "C"]


def test_raw_readers_take_a_column_subset(spark, sf0001):
    from reviewlens.sources.tables import raw_products, raw_reviews
    assert raw_reviews(spark, sf0001, ["asin", "overall"]).columns == ["asin", "overall"]
    assert raw_products(spark, sf0001, ["price"]).schema.simpleString() == "struct<price:double>"
    with pytest.raises(ValueError):
        raw_products(spark, sf0001, ["no_such_column"])


def test_joined_reviews_have_no_nan(spark):
    from reviewlens.plans.integrity import review_product_join
    reviews = spark.createDataFrame([("r", "a", float("nan")), ("r", "a", 4.0)], "reviewerID string, asin string, overall double")
    products = spark.createDataFrame([("a", float("nan"), "[['Books']]")], "asin string, price double, categories string")
    found = sorted((r.overall for r in review_product_join(reviews, products).collect()), key=str)
    assert found == [4.0, None] and review_product_join(reviews, products).where("price is not null").count() == 0
