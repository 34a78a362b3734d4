"""Embeddings against brute-force vector maths, approximate summaries against their rank laws,
composed reports against their parts, and an exact CSV round trip."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens import jobs
from reviewlens.plans import embeddings, encoding, profiles
from reviewlens.sources import sinks
from reviewlens.sources.tables import raw_products, raw_reviews, read_reviews_csv

from .compare import same_rows, spark_rows


@pytest.fixture(scope="module")
def embedding(spark, sf001):
    tokens = embeddings.title_tokens(embeddings.processed_products(raw_products(spark, sf001))).cache()
    return embeddings.fit_title_embedding(tokens, min_count=20, num_partitions=1)


def test_synonyms_are_the_top_cosine_neighbours(embedding):
    vectors = {r.word: np.array(r.vector) for r in embedding.word_vectors().collect()}
    words = embeddings.frequent_words(embedding.tokens, 3, min_count=20)
    got = embedding.synonyms(words, k=5).collect()
    for w in words:
        q = vectors[w]
        sims = {o: float(q @ v / (np.linalg.norm(q) * np.linalg.norm(v))) for o, v in vectors.items() if o != w}
        best = sorted(sims.items(), key=lambda kv: -kv[1])[:5]
        mine = sorted([r for r in got if r.word == w], key=lambda r: r.rank)
        assert [r.synonym for r in mine] == [b[0] for b in best]
        assert all(math.isclose(r.similarity, s, rel_tol=1e-4, abs_tol=1e-4) for r, (_, s) in zip(mine, best))


def test_unknown_query_word_gives_no_rows(embedding):
    assert embedding.synonyms(["no-such-word-here"]).count() == 0


def test_title_vectors_average_the_word_vectors(embedding):
    vectors = {r.word: np.array(r.vector) for r in embedding.word_vectors().collect()}
    rows = embedding.title_table().limit(200).collect()
    for r in rows:
        expected = sum((vectors.get(w, np.zeros(16)) for w in r.titleArray), np.zeros(16)) / len(r.titleArray)
        assert np.allclose(r.titleVector, expected, atol=1e-6)


def test_vocabulary_size_matches_model(spark, embedding):
    assert embedding.word_vectors().count() == embedding.vocabulary_size


def test_one_hot_and_its_mean(spark, sf001):
    processed = embeddings.processed_products(raw_products(spark, sf001))
    enc = encoding.encode_categories(processed, k=None)
    rows = enc.one_hot().collect()
    k = len(enc.labels)
    assert all(len(r.categoryOneHot) == k and r.categoryOneHot[r.categoryIndex] == 1.0
               and sum(r.categoryOneHot) == 1.0 and enc.labels[r.categoryIndex] == r.category for r in rows)
    means = {r.position: (r.category, r.mean) for r in encoding.one_hot_mean(enc).collect()}
    n = len(rows)
    for i, label in enumerate(enc.labels):
        share = sum(1 for r in rows if r.category == label) / n
        assert means[i][0] == label and math.isclose(means[i][1], share, rel_tol=1e-12)
    assert math.isclose(sum(m for _, m in means.values()), 1.0, rel_tol=1e-9)


def _rank_ok(sorted_values, value, p, tol_share=0.01):
    n = len(sorted_values)
    target = p * (n - 1)
    lo, hi = math.floor(target - tol_share * n), math.ceil(target + tol_share * n)
    return any(round(sorted_values[i], 2) == value for i in range(max(lo, 0), min(hi, n - 1) + 1))


def test_approximate_quartiles_lie_within_the_rank_window(spark, sf001):
    profile = profiles.reviewer_profile(raw_reviews(spark, sf001)).toPandas()
    approx = {r.column_name: r for r in jobs.reviewer_summary_approx(spark, sf001).collect()}
    exact = {r.column_name: r for r in jobs.reviewer_summary(spark, sf001).collect()}
    for col in profiles.PROFILE_COLUMNS:
        values = sorted(profile[col].dropna().astype(float))
        for p, field in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(values, getattr(approx[col], field), p), (col, field)
        for field in ("count", "mean", "std", "min", "max"):
            assert approx[col][field] == exact[col][field]


def test_approximate_median_price(spark, sf001):
    from reviewlens.functions.cleaning import is_known
    prices = sorted(raw_products(spark, sf001).where(is_known("price")).toPandas().price.astype(float))
    approx = jobs.price_summary_approx(spark, sf001).first()
    assert _rank_ok(prices, approx.median, 0.5)


def test_distinct_estimates_within_five_percent(spark, sf001):
    est = jobs.distinct_reviewers_approx(spark, sf001).first()
    exact = raw_reviews(spark, sf001).agg(F.count_distinct("reviewerID"), F.count_distinct("asin")).first()
    assert abs(est.reviewers - exact[0]) <= 0.05 * exact[0]
    assert abs(est.products - exact[1]) <= 0.05 * exact[1]


def test_product_features_compose_the_feature_queries(spark, odd):
    pf = jobs.product_features(spark, odd)
    ratings = jobs.rating_features(spark, odd)
    also = jobs.also_viewed_features(spark, odd).dropDuplicates(["asin"])
    imputed = jobs.imputed_features(spark, odd)
    assert pf.count() == raw_products(spark, odd).count()
    joined = (pf.join(ratings.withColumnsRenamed({"meanRating": "r1", "countRating": "r2"}), "asin")
              .join(also.withColumnsRenamed({"countAlsoViewed": "a1", "meanPriceAlsoViewed": "a2"}), "asin"))
    bad = joined.where(~F.col("meanRating").eqNullSafe(F.col("r1")) | ~F.col("countRating").eqNullSafe(F.col("r2"))
                       | ~F.col("countAlsoViewed").eqNullSafe(F.col("a1"))
                       | ~F.col("meanPriceAlsoViewed").eqNullSafe(F.col("a2")))
    assert bad.count() == 0
    cols = ["meanImputedPrice", "medianImputedPrice", "unknownImputedTitle"]
    ok, why = same_rows(spark_rows(pf.select("asin", *cols)), spark_rows(imputed.select("asin", *cols)))
    assert ok, why


def test_quality_audit_collects_the_six_answers(spark, sf001):
    answers = {(r.question, r.item): r.value for r in jobs.quality_audit(spark, sf001).collect()}
    assert len([k for k in answers if k[0] == "q1"]) == 18
    missing = {f"{r.table_name}.{r.column_name}": r[2] for r in jobs.missing_value_report(spark, sf001).collect()}
    assert {k[1]: v for k, v in answers.items() if k[0] == "q1"} == missing
    assert answers.get(("q2", "")) == jobs.price_rating_correlation(spark, sf001).first().correlation_2dp
    price = jobs.price_summary(spark, sf001).first()
    assert {k[1]: v for k, v in answers.items() if k[0] == "q3"} == {
        "mean": price["mean"], "std": price["std"], "50%": price["median"], "min": price["min"], "max": price["max"]}
    assert answers[("q5", "")] == jobs.dangling_reviews(spark, sf001).first().q5
    assert answers[("q6", "")] == jobs.dangling_related(spark, sf001).first().q6
    cats = {r.category: r.product_count for r in jobs.category_counts(spark, sf001).collect()}
    assert {k[1]: v for k, v in answers.items() if k[0] == "q4"} == cats


def test_reports_summarise_their_features(spark, odd):
    feats = jobs.sales_rank_features(spark, odd).toPandas()
    rep = jobs.sales_rank_report(spark, odd).first()
    assert rep.count_total == len(feats)
    assert math.isclose(rep.mean_bestSalesRank, feats.bestSalesRank.dropna().mean(), rel_tol=1e-12)
    assert math.isclose(rep.variance_bestSalesRank, feats.bestSalesRank.dropna().var(ddof=1), rel_tol=1e-9)
    assert rep.numNulls_category == feats.category.isna().sum()
    assert rep.countDistinct_bestSalesCategory == feats.bestSalesCategory.dropna().nunique()
    also = jobs.also_viewed_features(spark, odd).toPandas()
    arep = jobs.also_viewed_report(spark, odd).first()
    assert math.isclose(arep.stddev_meanPriceAlsoViewed ** 2, arep.variance_meanPriceAlsoViewed, rel_tol=1e-9)
    assert math.isclose(arep.variance_countAlsoViewed, also.countAlsoViewed.dropna().astype(float).var(ddof=1),
                        rel_tol=1e-9)
    assert arep.numNulls_countAlsoViewed == also.countAlsoViewed.isna().sum()


def test_csv_export_round_trip(spark, sf0001):
    raw = raw_reviews(spark, sf0001)
    folder = os.path.join(tempfile.mkdtemp(prefix="reviewlens-csv-"), "reviews")
    (raw.write.option("header", True).option("escape", '"').option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))
    back = read_reviews_csv(spark, folder, multi_line=True)
    # Empty strings and NULLs both come back as NULL from CSV; compare with that reading.
    expected = raw.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                            for c, t in raw.dtypes])
    ok, why = same_rows(spark_rows(back), spark_rows(expected))
    assert ok, why


def test_encoding_report_means_match_the_rows(spark, odd):
    processed = embeddings.processed_products(raw_products(spark, odd))
    enc = encoding.encode_categories(processed, k=15)
    report = encoding.encoding_report(enc).first()
    one_hot = np.array([r.categoryOneHot for r in enc.one_hot().collect()])
    pca = np.array([r.categoryPCA for r in enc.pca().collect()])
    assert report.count_total == len(one_hot)
    assert np.allclose(report.meanVector_categoryOneHot, one_hot.mean(axis=0), atol=1e-12)
    assert np.allclose(report.meanVector_categoryPCA, pca.mean(axis=0), atol=1e-9)
    assert len(report.meanVector_categoryPCA) == 15


def test_tuned_model_reports_the_depth_selection(spark, sf001):
    tuned = jobs.rating_model_tuned(spark, sf001).first()
    table = {r.depth: r for r in jobs.depth_selection(spark, sf001).collect()}
    for d in (5, 7, 9, 12):
        assert tuned[f"valid_rmse_depth_{d}"] == pytest.approx(table[d].valid_rmse, rel=1e-12)
    assert tuned.test_rmse > 0


def test_a_rerun_leaves_earlier_results_readable(spark, sf0001, tmp_path):
    for write in (sinks.write_report, sinks.write_table):
        first = write(spark.range(3), str(tmp_path / write.__name__))
        second = write(spark.range(5), str(tmp_path / write.__name__))
        assert (first.count(), second.count()) == (3, 5)
    first = jobs.rating_features_report(spark, sf0001)
    assert jobs.rating_features_report(spark, sf0001).collect() == first.collect()


def test_stored_vocabulary_matches_a_fresh_count(embedding):
    fresh = {r.word: r.occurrences for r in embeddings.title_vocabulary(embedding.tokens, 20).collect()}
    assert embedding.vocabulary_size == len(fresh)
    assert embedding.frequent == embeddings.frequent_words(embedding.tokens, 3, min_count=20)
    assert embedding.rows == embedding.tokens.count()
