"""Per-product features: ratings, sales ranks, related-product prices, imputation.

Review-side inputs are aggregated per product before they meet the
catalogue, so every join carries at most one row per product key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import is_known, nan_to_null, text_or_null
from ..functions.nested import decode_categories, decode_related, decode_sales_rank, evaluated, relation_ids, top_category
from ..operators.keys import distinct_keys, mark_listed
from ..operators.stats import moment_summary
from .audit import categorised


def _rating():
    return F.when(is_known("overall"), F.col("overall"))


def rating_features(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per distinct catalogue key: mean and count of its known ratings (both NULL when none).

    Reviews are reduced to one row per product before the join, so a hot
    product costs one partial row per task rather than a skewed join key.
    """
    return (distinct_keys(products, "asin").join(review_ratings(reviews), "asin", "left")
            .select("asin", "meanRating", "countRating"))


def review_ratings(reviews: DataFrame) -> DataFrame:
    """Per reviewed asin: mean and count of its known ratings (both NULL when it has none)."""
    return (reviews.where(F.col("asin").isNotNull())
            .groupBy("asin")
            .agg(F.avg(_rating()).alias("meanRating"),
                 F.nullif(F.count(_rating()), F.lit(0)).cast("bigint").alias("countRating")))


def rating_features_report(features: DataFrame) -> DataFrame:
    """count_total, and mean, variance and null count of meanRating and countRating."""
    return moment_summary(features, ["meanRating", "countRating"])


def sales_rank_features(products: DataFrame) -> DataFrame:
    """Per catalogue row and sales-rank entry: category and that entry's category and rank.

    Rows without entries (NULL, undecodable or ``{}``) give one row with NULLs.
    """
    return (products.select("asin", top_category(decode_categories("categories"), True).alias("category"),
                            decode_sales_rank("salesRank").alias("rank"))
            .select("asin", "category", F.explode_outer("rank").alias("bestSalesCategory", "bestSalesRank")))


def sales_rank_report(features: DataFrame) -> DataFrame:
    """Totals, rank mean and variance, and null and distinct counts of the two categories."""
    return features.agg(
        F.count(F.lit(1)).alias("count_total"),
        F.avg("bestSalesRank").alias("mean_bestSalesRank"),
        F.var_samp("bestSalesRank").alias("variance_bestSalesRank"),
        F.count_if(F.col("category").isNull()).alias("numNulls_category"),
        F.count_distinct("category").alias("countDistinct_category"),
        F.count_if(F.col("bestSalesCategory").isNull()).alias("numNulls_bestSalesCategory"),
        F.count_distinct("bestSalesCategory").alias("countDistinct_bestSalesCategory"),
    )


def best_rank_entry(sales_rank: F.Column) -> F.Column:
    """The (rank, category) entry with the lowest rank, ties by category; NULL for an empty map."""
    entries = F.transform(F.map_entries(sales_rank), lambda e: F.struct(
        e["value"].alias("rank"), e["key"].alias("category")))
    return F.array_min(entries)


def best_sales_rank(products: DataFrame) -> DataFrame:
    """Per catalogue row with a non-empty sales-rank dict: its lowest-ranked entry."""
    best = (evaluated(products, rank=decode_sales_rank("salesRank"))
            .where(F.size("rank") > 0)
            .select("asin", best_rank_entry(F.col("rank")).alias("b")))
    return best.select("asin", F.col("b.category").alias("bestSalesCategory"),
                       F.col("b.rank").alias("bestSalesRank"))


def also_viewed_edges(products: DataFrame) -> DataFrame:
    """(asin, related_asin) for each element of each row's also-viewed list, repeats kept."""
    return (evaluated(products, ids=relation_ids(decode_related("related"), "also_viewed"))
            .select("asin", F.explode("ids").alias("related_asin")))


def also_viewed_stats(products: DataFrame) -> DataFrame:
    """Per asin: number of also-viewed ids over all its rows, and the pairwise mean price.

    The mean is over every pair of an id and a listing of that id with a known
    price. Instead of materialising those pairs, ids are counted per (asin, id)
    and listings are reduced to (price sum, priced rows) per id; the mean is
    then the ratio of the weighted sums.
    """
    edges = also_viewed_edges(products).groupBy("asin", "related_asin").agg(F.count(F.lit(1)).alias("k"))
    prices = (products.where(is_known("price")).groupBy("asin")
              .agg(F.sum("price").alias("ps"), F.count(F.lit(1)).alias("pn"))
              .withColumnRenamed("asin", "related_asin"))
    return (edges.join(prices, "related_asin", "left").groupBy("asin")
            .agg(F.sum("k").alias("countAlsoViewed"),
                 F.try_divide(F.sum(F.col("k") * F.col("ps")), F.sum(F.col("k") * F.col("pn")))
                 .alias("meanPriceAlsoViewed")))


def also_viewed_features(products: DataFrame) -> DataFrame:
    """Per catalogue row: its asin's also-viewed id count and their mean known price."""
    return (products.select("asin").join(also_viewed_stats(products), "asin", "left")
            .select("asin", F.col("countAlsoViewed").cast("bigint").alias("countAlsoViewed"),
                    F.col("meanPriceAlsoViewed").cast("double").alias("meanPriceAlsoViewed")))


def also_viewed_report(features: DataFrame) -> DataFrame:
    """count_total and moments of both features, with true variances and standard deviations."""
    return moment_summary(features, ["meanPriceAlsoViewed", "countAlsoViewed"], with_stddev=True)


def related_edges(products: DataFrame) -> DataFrame:
    """One row per catalogue row, relation and list position with the named id."""
    rel = products.select("asin", F.explode(decode_related("related")).alias("relation", "ids"))
    return rel.select("asin", "relation", F.posexplode("ids").alias("position", "related_asin")).select(
        "asin", "relation", F.col("position").cast("int").alias("position"), "related_asin")


def related_prices(products: DataFrame) -> DataFrame:
    """Each also-viewed element with the price of every listing of it (NULL when unlisted)."""
    listing = products.select(F.col("asin").alias("related_asin"), nan_to_null("price").alias("price"))
    return also_viewed_edges(products).join(listing, "related_asin", "left").select(
        "asin", "related_asin", "price")


def also_viewed_popularity(products: DataFrame) -> DataFrame:
    """Per id named in also-viewed lists: mentions, distinct referrers, whether listed."""
    per_id = (also_viewed_edges(products).groupBy("related_asin")
              .agg(F.count(F.lit(1)).alias("mentions"), F.count_distinct("asin").alias("referrers")))
    return mark_listed(per_id, "related_asin", products).select("related_asin", "mentions", "referrers", "listed")


def price_fills(products: DataFrame) -> tuple[F.Column, F.Column]:
    """The mean and exact median of known prices, from one scalar subquery.

    The subquery is a one-row aggregate that Spark evaluates once per query;
    no cross join is needed to attach it to every row.
    """
    fills = (products.where(is_known("price"))
             .agg(F.struct(F.avg("price").alias("mean"), F.median("price").alias("median")))
             .scalar())
    return fills.getField("mean"), fills.getField("median")


def imputed_columns(products: DataFrame) -> dict[str, F.Column]:
    """Column expressions of the imputed price and title features for catalogue rows."""
    mean_fill, median_fill = price_fills(products)
    price = nan_to_null("price")
    title = F.col("title")
    return {
        "meanImputedPrice": F.coalesce(price, mean_fill).cast("double"),
        "medianImputedPrice": F.coalesce(price, median_fill).cast("double"),
        "unknownImputedTitle": F.when(title.isNull() | (title == ""), F.lit("unknown")).otherwise(title),
    }


def imputed_features(products: DataFrame) -> DataFrame:
    """Per catalogue row: price filled with the mean and with the median known price; title with 'unknown'."""
    cols = imputed_columns(products)
    return products.select("asin", *[c.alias(n) for n, c in cols.items()])


def imputed_report(products: DataFrame) -> DataFrame:
    """count_total, moments of both imputed prices and the number of titles set to 'unknown'.

    Titles already equal to 'unknown' are not counted as imputed.
    """
    feats = products.select(*[c.alias(n) for n, c in imputed_columns(products).items()], "title")
    blank_title = F.col("title").isNull() | (F.col("title") == "")
    return feats.agg(
        F.count(F.lit(1)).alias("count_total"),
        F.avg("meanImputedPrice").alias("mean_meanImputedPrice"),
        F.var_samp("meanImputedPrice").alias("variance_meanImputedPrice"),
        F.count_if(F.col("meanImputedPrice").isNull()).alias("numNulls_meanImputedPrice"),
        F.avg("medianImputedPrice").alias("mean_medianImputedPrice"),
        F.var_samp("medianImputedPrice").alias("variance_medianImputedPrice"),
        F.count_if(F.col("medianImputedPrice").isNull()).alias("numNulls_medianImputedPrice"),
        F.count_if(blank_title).alias("numUnknowns_unknownImputedTitle"),
    )


def product_features(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """All per-product features on one row per catalogue row.

    Row-level features (category, best rank, imputation) are column
    expressions; key-level ones (ratings, also-viewed) come from one
    aggregated row per asin, so the two left joins never multiply rows.
    """
    imputed = imputed_columns(products)
    rows = products.select(
        "asin", top_category(decode_categories("categories"), True).alias("category"),
        decode_sales_rank("salesRank").alias("_rank"), *[c.alias(n) for n, c in imputed.items()])
    rows = rows.withColumn("_best", F.when(F.size("_rank") > 0, best_rank_entry(F.col("_rank"))))
    ratings = review_ratings(reviews)
    also = also_viewed_stats(products)
    out = rows.join(ratings, "asin", "left").join(also, "asin", "left")
    return out.select(
        "asin", "meanRating", "countRating", "category",
        F.col("_best.category").alias("bestSalesCategory"), F.col("_best.rank").alias("bestSalesRank"),
        F.col("countAlsoViewed").cast("bigint").alias("countAlsoViewed"),
        F.col("meanPriceAlsoViewed").cast("double").alias("meanPriceAlsoViewed"),
        "meanImputedPrice", "medianImputedPrice", "unknownImputedTitle")


def category_rating_summary(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category: distinct products, their reviews, mean known rating and mean known price.

    The catalogue is reduced once to (asin, category) pairs carrying the sum
    and count of their rows' known prices; reviews are reduced per asin. One
    join and one aggregation then give every column, and a product under two
    categories counts in both.
    """
    price = F.when(is_known("price"), F.col("price"))
    pairs = (categorised(products, empty_as_null=True).where(F.col("category").isNotNull())
             .groupBy("asin", "category")
             .agg(F.sum(price).alias("ps"), F.count(price).alias("pn")))
    per_asin = (reviews.where(F.col("asin").isNotNull()).groupBy("asin")
                .agg(F.count(F.lit(1)).alias("n"), F.count(_rating()).alias("rn"),
                     F.sum(_rating()).alias("rs")))
    return (pairs.join(per_asin, "asin", "left").groupBy("category")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("reviews"),
                 F.try_divide(F.sum("rs"), F.sum("rn")).cast("double").alias("mean_rating"),
                 F.try_divide(F.sum("ps"), F.sum("pn")).cast("double").alias("mean_price")))


def brand_summary(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per brand (missing tokens left out): listings, distinct products, mean known price,
    and the reviews of its products with their mean known rating.

    Brands compare exactly. A product listed under two brands counts in both;
    reviews are reduced per product before they meet the catalogue.
    """
    brand = text_or_null("brand")
    listings = (products.select("asin", brand.alias("brand"), F.when(is_known("price"), F.col("price")).alias("p"))
                .where(F.col("brand").isNotNull()))
    per_pair = listings.groupBy("brand", "asin").agg(F.count(F.lit(1)).alias("rows"), F.sum("p").alias("ps"),
                                                      F.count("p").alias("pn"))
    per_asin = (reviews.where(F.col("asin").isNotNull()).groupBy("asin")
                .agg(F.count(F.lit(1)).alias("n"), F.count(_rating()).alias("rn"), F.sum(_rating()).alias("rs")))
    return (per_pair.join(per_asin, "asin", "left").groupBy("brand")
            .agg(F.sum("rows").cast("bigint").alias("listings"), F.count(F.lit(1)).alias("products"),
                 F.try_divide(F.sum("ps"), F.sum("pn")).cast("double").alias("mean_price"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("reviews"),
                 F.try_divide(F.sum("rs"), F.sum("rn")).cast("double").alias("mean_rating")))


def category_price_summary(products: DataFrame) -> DataFrame:
    """Per top-level category (``''`` included): count, mean, std, min, exact median, max of known prices."""
    p = F.when(is_known("price"), F.col("price"))
    return (categorised(products).where(F.col("category").isNotNull())
            .select("category", p.alias("p"))
            .groupBy("category")
            .agg(F.count("p").alias("count"), F.avg("p").alias("mean"), F.stddev_samp("p").alias("std"),
                 F.min("p").alias("min"), F.median("p").alias("median"), F.max("p").alias("max")))


# Reference SQL (DuckDB dialect) over the raw tables, stating each result.

RATING_FEATURES_SQL = """
WITH ratings AS (
  SELECT asin, avg(overall) AS meanRating, count(*)::BIGINT AS countRating
  FROM user_reviews WHERE asin IS NOT NULL AND NOT isnan(overall) GROUP BY asin)
SELECT p.asin, r.meanRating, r.countRating
FROM (SELECT DISTINCT asin FROM products WHERE asin IS NOT NULL) p LEFT JOIN ratings r ON p.asin = r.asin
"""

RATING_FEATURES_REPORT_SQL = f"""
WITH f AS ({RATING_FEATURES_SQL})
SELECT count(*)::BIGINT AS count_total,
       avg(meanRating) AS mean_meanRating, var_samp(meanRating) AS variance_meanRating,
       count(*) FILTER (WHERE meanRating IS NULL)::BIGINT AS numNulls_meanRating,
       avg(countRating) AS mean_countRating, var_samp(countRating) AS variance_countRating,
       count(*) FILTER (WHERE countRating IS NULL)::BIGINT AS numNulls_countRating
FROM f
"""

IMPUTED_FEATURES_SQL = """
WITH fill AS (SELECT avg(price) AS m, median(price) AS md FROM products WHERE NOT isnan(price))
SELECT asin,
       CASE WHEN price IS NULL OR isnan(price) THEN fill.m ELSE price END AS meanImputedPrice,
       CASE WHEN price IS NULL OR isnan(price) THEN fill.md ELSE price END AS medianImputedPrice,
       CASE WHEN title IS NULL OR title = '' THEN 'unknown' ELSE title END AS unknownImputedTitle
FROM products, fill
"""

IMPUTED_REPORT_SQL = f"""
WITH f AS ({IMPUTED_FEATURES_SQL.replace("SELECT asin,", "SELECT asin, title,", 1)})
SELECT count(*)::BIGINT AS count_total,
       avg(meanImputedPrice) AS mean_meanImputedPrice, var_samp(meanImputedPrice) AS variance_meanImputedPrice,
       count(*) FILTER (WHERE meanImputedPrice IS NULL)::BIGINT AS numNulls_meanImputedPrice,
       avg(medianImputedPrice) AS mean_medianImputedPrice,
       var_samp(medianImputedPrice) AS variance_medianImputedPrice,
       count(*) FILTER (WHERE medianImputedPrice IS NULL)::BIGINT AS numNulls_medianImputedPrice,
       count(*) FILTER (WHERE title IS NULL OR title = '')::BIGINT AS numUnknowns_unknownImputedTitle
FROM f
"""

def _brand_summary_sql() -> str:
    from ..schemas import MISSING_TOKENS
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f"""
WITH listing AS (
  SELECT asin, brand, CASE WHEN NOT isnan(price) THEN price END AS p
  FROM products WHERE brand IS NOT NULL AND brand NOT IN ({tokens})),
pairs AS (SELECT brand, asin, count(*) AS n_rows, sum(p) AS ps, count(p) AS pn FROM listing GROUP BY brand, asin),
per_asin AS (
  SELECT asin, count(*) AS n, count(CASE WHEN NOT isnan(overall) THEN 1 END) AS rn,
         sum(CASE WHEN NOT isnan(overall) THEN overall END) AS rs
  FROM user_reviews WHERE asin IS NOT NULL GROUP BY asin)
SELECT brand, sum(n_rows)::BIGINT AS listings, count(*)::BIGINT AS products,
       sum(ps) / nullif(sum(pn), 0) AS mean_price, coalesce(sum(n), 0)::BIGINT AS reviews,
       sum(rs) / nullif(sum(rn), 0) AS mean_rating
FROM pairs LEFT JOIN per_asin USING (asin)
GROUP BY brand
"""


BRAND_SUMMARY_SQL = _brand_summary_sql()
