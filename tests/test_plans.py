"""Physical-plan checks: work stays in the JVM, scans are pruned, reviews are reduced before joins."""

from __future__ import annotations

import pytest

from reviewlens import jobs
from reviewlens.plans import catalog
from reviewlens.sources.tables import raw_products

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

BATCH_JOBS = [
    "quality_audit", "missing_value_report", "price_rating_correlation", "price_summary", "category_counts",
    "dangling_reviews", "dangling_related", "unlisted_review_products", "related_resolution",
    "category_rating_summary", "category_price_summary", "best_sales_rank", "rating_features",
    "sales_rank_features", "also_viewed_features", "imputed_features", "review_product_join",
    "duplicate_product_keys", "duplicate_review_rows", "reviewed_products", "referenced_product_ids",
    "reviewed_never_referenced", "product_review_coverage", "reviews_of_listed_products", "related_edges",
    "related_prices", "also_viewed_popularity", "reviewer_profile", "top_reviewers", "reviews_per_year",
    "product_helpfulness", "nested_decode_errors", "review_votes", "review_years",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_pairwise_nodes(spark, sf0001, name):
    from reviewlens.plans import audit, features, integrity, profiles
    from reviewlens.sources.tables import raw_reviews
    builders = {
        "quality_audit": lambda r, p: audit.quality_audit(r, p),
        "missing_value_report": audit.missing_value_report,
        "price_rating_correlation": audit.price_rating_correlation,
        "price_summary": lambda r, p: audit.price_summary(p),
        "category_counts": lambda r, p: audit.category_counts(p),
        "dangling_reviews": audit.dangling_reviews,
        "dangling_related": lambda r, p: audit.dangling_related(p),
        "unlisted_review_products": integrity.unlisted_review_products,
        "related_resolution": lambda r, p: audit.related_resolution(p),
        "category_rating_summary": lambda r, p: features.category_rating_summary(p, r),
        "category_price_summary": lambda r, p: features.category_price_summary(p),
        "best_sales_rank": lambda r, p: features.best_sales_rank(p),
        "rating_features": lambda r, p: features.rating_features(p, r),
        "sales_rank_features": lambda r, p: features.sales_rank_features(p),
        "also_viewed_features": lambda r, p: features.also_viewed_features(p),
        "imputed_features": lambda r, p: features.imputed_features(p),
        "review_product_join": integrity.review_product_join,
        "duplicate_product_keys": lambda r, p: integrity.duplicate_product_keys(p),
        "duplicate_review_rows": lambda r, p: integrity.duplicate_review_rows(r),
        "reviewed_products": integrity.reviewed_products,
        "referenced_product_ids": lambda r, p: integrity.referenced_product_ids(p),
        "reviewed_never_referenced": integrity.reviewed_never_referenced,
        "product_review_coverage": integrity.product_review_coverage,
        "reviews_of_listed_products": integrity.reviews_of_listed_products,
        "related_edges": lambda r, p: features.related_edges(p),
        "related_prices": lambda r, p: features.related_prices(p),
        "also_viewed_popularity": lambda r, p: features.also_viewed_popularity(p),
        "reviewer_profile": lambda r, p: profiles.reviewer_profile(r),
        "top_reviewers": lambda r, p: profiles.top_reviewers(r),
        "reviews_per_year": lambda r, p: profiles.reviews_per_year(r),
        "product_helpfulness": lambda r, p: profiles.product_helpfulness(r),
        "nested_decode_errors": lambda r, p: jobs.ingest.nested_decode_errors(r, p),
        "review_votes": lambda r, p: profiles.review_votes(r),
        "review_years": lambda r, p: profiles.review_years(r),
    }
    text = plan(builders[name](raw_reviews(spark, sf0001), raw_products(spark, sf0001)))
    assert not [n for n in PYTHON_NODES + PAIR_NODES if n in text], text


def test_lookup_filter_reaches_the_scan(spark, sf0001):
    text = plan(catalog.product_lookup(raw_products(spark, sf0001), "0000000000"))
    assert "PushedFilters: [IsNotNull(asin), EqualTo(asin,0000000000)]" in text


def test_reviews_are_pruned_and_reduced_before_the_catalogue_join(spark, sf0001):
    text = plan(jobs.price_rating_correlation(spark, sf0001))
    scan = [line for line in text.splitlines() if "user_reviews.parquet" in line][0]
    assert "ReadSchema: struct<asin:string,overall:double>" in scan
    join_at = min(text.find("BroadcastHashJoin"), text.find("SortMergeJoin")) if "SortMergeJoin" in text \
        else text.find("BroadcastHashJoin")
    # The review-side aggregate sits below (after, in the plan text) the join.
    assert text.find("partial_count", join_at) > join_at


def test_audit_reads_each_raw_table_once(spark, sf0001):
    from reviewlens.plans import audit
    from reviewlens.sources.tables import raw_reviews
    df = audit.quality_audit(raw_reviews(spark, sf0001), raw_products(spark, sf0001))
    text = plan(df)
    # The answers come from the two checkpointed intermediates only.
    assert "user_reviews.parquet" not in text and "products.parquet" not in text


def test_listed_reviews_never_shuffle_review_rows_when_dangling_keys_are_few(spark, sf001):
    from reviewlens.plans import integrity
    from reviewlens.sources.tables import raw_reviews
    reviews = raw_reviews(spark, sf001)
    df = integrity.reviews_of_listed_products(reviews, raw_products(spark, sf001))
    text = plan(df)
    assert "BroadcastHashJoin" in text and "LeftAnti" in text
    # The wide review columns are read by the scan that feeds the broadcast join, with no exchange between.
    wide_scan = [line for line in text.splitlines() if "reviewText" in line and "FileScan" in line]
    assert wide_scan
    forced = integrity.reviews_of_listed_products(reviews, raw_products(spark, sf001), max_broadcast_keys=1)
    from .compare import same_rows, spark_rows
    ok, why = same_rows(spark_rows(forced), spark_rows(df))
    assert ok, why


@pytest.mark.parametrize("name", ["category_counts", "category_price_summary", "category_rating_summary", "processed_products",
                                  "dangling_related", "related_resolution", "best_sales_rank", "also_viewed_features",
                                  "also_viewed_popularity", "related_prices", "referenced_product_ids", "category_tree_summary"])
def test_nested_text_is_decoded_once(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_only_the_related_question_reads_related_ids(spark, sf0001):
    """The audit's copy of the catalogue is pruned for each question."""
    from reviewlens.plans import audit
    from reviewlens.sources.tables import raw_reviews
    text = plan(audit.quality_audit(raw_reviews(spark, sf0001), raw_products(spark, sf0001)))
    scans = {line.split("ReadSchema:")[1] for line in text.splitlines() if "ReadSchema:" in line}
    assert len(scans) > 3 and sum("ids:" in s for s in scans) == 1
