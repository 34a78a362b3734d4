"""Referential integrity and duplicate detection between reviews and catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import nan_to_null
from ..functions.nested import all_related_ids, decode_categories, decode_related, evaluated, top_category
from ..operators.keys import BROADCAST_MAX_ROWS, broadcast_if_small, distinct_keys, mark_listed, match_keys
from ..schemas import PRODUCT_COLUMNS, REVIEW_COLUMNS


def _row_hash(cols) -> F.Column:
    return F.xxhash64(*[F.col(c) for c in cols])


def duplicate_product_keys(products: DataFrame) -> DataFrame:
    """Keys listed more than once: listings, and distinct versions (1 = verbatim repeats only).

    Only keys that repeat are compared on all nine columns: a narrow key count
    finds them first, so the wide comparison shuffles a small subset.
    """
    repeated = (products.groupBy("asin").agg(F.count(F.lit(1)).alias("listings"))
                .where(F.col("listings") > 1))
    versions = (products.join(repeated.select("asin"), "asin", "left_semi")
                .groupBy(*PRODUCT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
                .groupBy("asin").agg(F.count(F.lit(1)).alias("versions")))
    return repeated.join(versions, "asin").select("asin", "listings", "versions")


def duplicate_review_rows(reviews: DataFrame) -> DataFrame:
    """Review rows occurring more than once verbatim, with their copy count.

    A first pass groups on (reviewerID, asin, time, hash of all columns), a
    narrow shuffle that finds candidate groups; only rows of candidate groups
    are then grouped exactly on all nine columns, so hash collisions can never
    merge different rows.
    """
    keyed = reviews.withColumn("_h", _row_hash(REVIEW_COLUMNS))
    keys = ["reviewerID", "asin", "unixReviewTime", "_h"]
    candidates = (keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                  .where(F.col("_n") > 1).select(*keys))
    exact = (keyed.join(candidates, [keyed[k].eqNullSafe(candidates[k]) for k in keys], "left_semi")
             .groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
             .where(F.col("copies") > 1))
    return exact.select("reviewerID", "asin", "unixReviewTime", "copies")


def reviewed_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct reviewed keys, each marked by whether the catalogue lists it."""
    return mark_listed(distinct_keys(reviews, "asin"), "asin", products)


def reviews_of_listed_products(reviews: DataFrame, products: DataFrame,
                               max_broadcast_keys: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Review rows whose asin is in the catalogue, each once.

    Review rows are wide (they carry the review text), and nearly every review
    names a listed product. So instead of joining every review with the whole
    catalogue key set, the few reviewed keys that are *not* listed are found
    with key-only shuffles, and review rows are kept unless their key is among
    them. That small set is broadcast after a size check, so the review rows
    are filtered where they are read and never shuffled; beyond the check,
    Spark falls back to a shuffle join.
    """
    reviewed = distinct_keys(reviews, "asin")
    unlisted = broadcast_if_small(reviewed.join(distinct_keys(products, "asin"), "asin", "left_anti"),
                                  max_broadcast_keys)
    return reviews.where(F.col("asin").isNotNull()).join(unlisted, "asin", "left_anti").select(*reviews.columns)


def unlisted_review_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviewed keys missing from the catalogue, with review and distinct reviewer counts.

    Reviews are first counted per (asin, reviewer) and then per asin, with partial
    sums in every task, so the anti join sees one row per asin, hot ones too.
    """
    pairs = (reviews.where(F.col("asin").isNotNull()).groupBy("asin", "reviewerID")
             .agg(F.count(F.lit(1)).alias("n")))
    counts = pairs.groupBy("asin").agg(F.sum("n").cast("bigint").alias("reviews"),
                                       F.count("reviewerID").alias("reviewers"))
    return match_keys(counts, products, "asin", present=False)


def related_id_edges(products: DataFrame) -> DataFrame:
    """(asin, related_asin) for every id in every relation list, repeats kept."""
    return (evaluated(products, ids=all_related_ids(decode_related("related")))
            .select("asin", F.explode("ids").alias("related_asin")))


def referenced_product_ids(products: DataFrame) -> DataFrame:
    """Distinct ids named in any related list: whether listed, and distinct referrers."""
    refs = (related_id_edges(products).groupBy("related_asin")
            .agg(F.count_distinct("asin").alias("referrers")))
    return mark_listed(refs, "related_asin", products).select("related_asin", "listed", "referrers")


def reviewed_never_referenced(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviewed keys that no catalogue row names as related, with their review counts."""
    named = related_id_edges(products).select(F.col("related_asin").alias("asin")).distinct()
    return (reviews.where(F.col("asin").isNotNull()).groupBy("asin")
            .agg(F.count(F.lit(1)).alias("reviews"))
            .join(named, "asin", "left_anti"))


def product_review_coverage(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Keys from either table with their listing and review counts (0 when absent)."""
    listings = (products.where(F.col("asin").isNotNull()).groupBy("asin")
                .agg(F.count(F.lit(1)).alias("listings")))
    reviewed = (reviews.where(F.col("asin").isNotNull()).groupBy("asin")
                .agg(F.count(F.lit(1)).alias("reviews")))
    return (listings.join(reviewed, "asin", "full")
            .select("asin", F.coalesce("listings", F.lit(0)).alias("listings"),
                    F.coalesce("reviews", F.lit(0)).alias("reviews")))


def review_product_join(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Each review paired with every listing of its product: rating, price and top category."""
    listing = products.select("asin", nan_to_null("price").alias("price"),
                              top_category(decode_categories("categories")).alias("category"))
    return (reviews.where(F.col("asin").isNotNull()).select("reviewerID", "asin", nan_to_null("overall").alias("overall"))
            .join(listing, "asin")
            .select("reviewerID", "asin", "overall", "price", "category"))


# Reference SQL (DuckDB dialect) over the raw tables, stating each result.

DUPLICATE_PRODUCT_KEYS_SQL = """
SELECT asin, sum(n)::BIGINT AS listings, count(*)::BIGINT AS versions
FROM (SELECT asin, salesRank, imUrl, categories, title, description, price, related, brand, count(*) AS n
      FROM products GROUP BY ALL)
GROUP BY asin HAVING sum(n) > 1
"""

DUPLICATE_REVIEW_ROWS_SQL = """
SELECT reviewerID, asin, unixReviewTime, count(*)::BIGINT AS copies
FROM user_reviews
GROUP BY reviewerID, asin, reviewerName, helpful, reviewText, overall, summary, unixReviewTime, reviewTime
HAVING count(*) > 1
"""

REVIEWED_PRODUCTS_SQL = """
SELECT DISTINCT r.asin, r.asin IN (SELECT asin FROM products WHERE asin IS NOT NULL) AS listed
FROM user_reviews r WHERE r.asin IS NOT NULL
"""

REVIEWS_OF_LISTED_PRODUCTS_SQL = """
SELECT * FROM user_reviews r
WHERE r.asin IS NOT NULL AND EXISTS (SELECT 1 FROM products p WHERE p.asin = r.asin)
"""

UNLISTED_REVIEW_PRODUCTS_SQL = """
SELECT asin, count(*)::BIGINT AS reviews, count(DISTINCT reviewerID)::BIGINT AS reviewers
FROM user_reviews r
WHERE r.asin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.asin = r.asin)
GROUP BY asin
"""

PRODUCT_REVIEW_COVERAGE_SQL = """
WITH l AS (SELECT asin, count(*) AS listings FROM products WHERE asin IS NOT NULL GROUP BY asin),
     r AS (SELECT asin, count(*) AS reviews FROM user_reviews WHERE asin IS NOT NULL GROUP BY asin)
SELECT coalesce(l.asin, r.asin) AS asin, coalesce(listings, 0)::BIGINT AS listings,
       coalesce(reviews, 0)::BIGINT AS reviews
FROM l FULL OUTER JOIN r ON l.asin = r.asin
"""
