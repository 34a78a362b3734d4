"""Data-quality audit of the review and catalogue exports.

Six questions: missing values per column, the price-rating correlation, the
price distribution, products per top-level category, and two referential
checks (reviews of unlisted products, related ids outside the catalogue).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import is_known, is_missing_value
from ..functions.nested import all_related_ids, decode_categories, decode_related, evaluated, top_category
from ..functions.numeric import round_half_even
from ..operators.keys import distinct_keys
from ..operators.stats import null_percentages, pearson_from_moments
from ..schemas import MISSING_TOKENS, RAW_PRODUCTS, RAW_REVIEWS
from ..session import staged


def _missing_predicates(schema) -> dict:
    return {f.name: is_missing_value(f.name, f.dataType.typeName() == "string")
            for f in schema.fields}


def missing_value_report(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Percent missing (NULL, NaN or a missing token) per raw column, rounded to 2 decimals."""
    report = (null_percentages(reviews, _missing_predicates(RAW_REVIEWS), "user_reviews")
              .unionByName(null_percentages(products, _missing_predicates(RAW_PRODUCTS), "products")))
    return report.withColumn("percent_missing", round_half_even("percent_missing", 2))


def _pair_correlation(n: F.Column) -> F.Column:
    """Pearson correlation over rows of (n, sx, sxx, x_min, x_max) per product joined with its price."""
    constant = (F.min("x_min") == F.max("x_max")) | (F.min("price") == F.max("price"))
    return pearson_from_moments(
        n.cast("double"), F.sum("sx"), F.sum(F.col("n") * F.col("price")), F.sum("sxx"),
        F.sum(F.col("n") * F.col("price") * F.col("price")), F.sum(F.col("sx") * F.col("price")), constant)


def price_rating_correlation(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Pearson correlation of rating and price over (review, listing) pairs with equal asin.

    Reviews are first reduced to per-product moments (count, sum and sum of
    squares of known ratings), so the join carries one row per listed product
    instead of one per review; a listing repeated k times contributes its
    reviews k times, as the pairwise definition requires.
    """
    rated = (reviews.where(F.col("asin").isNotNull() & is_known("overall"))
             .groupBy("asin")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("sx"),
                  F.sum(F.col("overall") * F.col("overall")).alias("sxx"),
                  F.min("overall").alias("x_min"), F.max("overall").alias("x_max")))
    priced = products.where(F.col("asin").isNotNull() & is_known("price")).select("asin", "price")
    pairs = rated.join(priced, "asin")
    n = F.sum("n")
    out = pairs.agg(F.coalesce(n, F.lit(0)).cast("bigint").alias("pairs"),
                    _pair_correlation(n).alias("correlation"))
    return out.withColumn("correlation_2dp", round_half_even("correlation", 2))


def category_price_rating_correlation(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per top-level category: (review, listing) pairs and the Pearson correlation of rating and price.

    Pairs are those of :func:`price_rating_correlation`, grouped by the
    listing's top-level category (``''`` included). Reviews are reduced to
    per-product moments first, so the join carries one row per listing.
    """
    rated = (reviews.where(F.col("asin").isNotNull() & is_known("overall"))
             .groupBy("asin")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("sx"),
                  F.sum(F.col("overall") * F.col("overall")).alias("sxx"),
                  F.min("overall").alias("x_min"), F.max("overall").alias("x_max")))
    priced = (categorised(products).where(F.col("asin").isNotNull() & is_known("price")
                                          & F.col("category").isNotNull())
              .select("asin", "price", "category"))
    n = F.sum("n")
    return (rated.join(priced, "asin").groupBy("category")
            .agg(n.cast("bigint").alias("pairs"), _pair_correlation(n).alias("correlation")))


def _known_prices(products: DataFrame) -> DataFrame:
    return products.where(is_known("price")).select("price")


def price_summary(products: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """count, mean, std, min, median, max of known prices; all but count rounded to 2 decimals."""
    p = F.col("price")
    median = F.median(p) if exact else F.percentile_approx(p, 0.5, accuracy).cast("double")
    out = _known_prices(products).agg(
        F.count(p).alias("count"), F.avg(p).alias("mean"), F.stddev_samp(p).alias("std"),
        F.min(p).alias("min"), median.alias("median"), F.max(p).alias("max"))
    return out.withColumns({c: round_half_even(c, 2) for c in ("mean", "std", "min", "median", "max")})


def categorised(products: DataFrame, empty_as_null: bool = False) -> DataFrame:
    """Products with their decoded top-level category as ``category``."""
    return evaluated(products, category=top_category(decode_categories("categories"), empty_as_null))


def category_counts(products: DataFrame) -> DataFrame:
    """Catalogue rows per top-level category (``''`` included), largest first."""
    return (categorised(products).where(F.col("category").isNotNull())
            .groupBy("category").agg(F.count(F.lit(1)).alias("product_count"))
            .orderBy(F.desc("product_count"), F.asc("category")))


def dangling_reviews(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews whose asin is not in the catalogue: the count and a 0/1 flag.

    Reviews are counted per key before the anti join, so the shuffle carries
    one partial count per key and task instead of one row per review.
    """
    per_key = reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    dangling = per_key.join(distinct_keys(products, "asin"), "asin", "left_anti")
    return dangling.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("dangling_count")).select(
        (F.col("dangling_count") > 0).cast("int").alias("q5"), "dangling_count")


def related_resolution(products: DataFrame) -> DataFrame:
    """Per catalogue row with a decodable related dict: relations, ids, resolved and dangling ids.

    Each row gets an identity right after the scan, its ids are exploded
    (``explode_outer`` keeps rows without ids), matched against the distinct
    catalogue keys with a left join and counted back per row in one
    aggregation. A ``{}`` dict gives a row of zeros.
    """
    rows = (evaluated(products.select("asin", "related"), rel=decode_related("related"))
            .where(F.col("rel").isNotNull())
            .select(F.monotonically_increasing_id().alias("_row"), "asin", "rel")
            .select("_row", "asin", F.size("rel").cast("int").alias("relations"),
                    F.explode_outer(all_related_ids("rel")).alias("id")))
    listed = distinct_keys(products, "asin").select(F.col("asin").alias("id"), F.lit(True).alias("_hit"))
    out = (rows.join(listed, "id", "left").groupBy("_row")
           .agg(F.first("asin").alias("asin"), F.first("relations").alias("relations"),
                F.count("id").alias("ids"), F.count("_hit").alias("resolved")))
    return out.select("asin", "relations", "ids", "resolved",
                      (F.col("ids") - F.col("resolved")).alias("dangling"))


def dangling_related(products: DataFrame) -> DataFrame:
    """Related-id integrity: rows whose non-empty dict resolves no id, rows with a dangling id.

    ``q6`` flags the first (an empty dict is skipped, a dict of empty lists
    counts), ``any_dangling`` the second.
    """
    res = related_resolution(products)
    return res.agg(
        F.count_if((F.col("relations") > 0) & (F.col("resolved") == 0)).alias("none_resolved"),
        F.count_if(F.col("dangling") > 0).alias("some_dangling"),
    ).select((F.col("none_resolved") > 0).cast("int").alias("q6"),
             (F.col("some_dangling") > 0).cast("int").alias("any_dangling"),
             "none_resolved", "some_dangling")


def _missing_counts(df: DataFrame, table: str, names, flag_prefix: str, rows_col: str | None) -> DataFrame:
    """(table_name, column_name, percent_missing) from per-column missing counts summed over ``df``."""
    total = F.sum(rows_col) if rows_col else F.count(F.lit(1))
    sums = df.agg(total.alias("_total"), *[F.sum(f"{flag_prefix}{n}").alias(f"s{i}") for i, n in enumerate(names)])
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("column_name"),
                     F.try_divide(F.col(f"s{i}") * F.lit(100.0), F.col("_total")).alias("percent_missing"))
            for i, n in enumerate(names)]
    return sums.select(F.inline(F.array(*rows)))


def quality_audit(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """The six audit answers as (question, item, value) rows, scanning each raw table once.

    Reviews are rolled up once per product key: row count, missing-value
    counts of every column and rating moments. That rollup answers q1
    (summed), q2 (joined to priced listings) and q5 (anti-joined to the
    catalogue keys), so no question joins individual reviews.

    Catalogue rows are projected once - decoded category and related ids,
    known price, missing-value flags and a row identity taken at the scan.

    Both intermediates are written as parquet to the shared checkpoint folder. So each
    raw table is read exactly once, each question reads only the columns it needs (the
    long lists of related ids, only q6), and a lost executor costs a re-read of these files.
    """
    review_missing = _missing_predicates(RAW_REVIEWS)
    rating = F.when(is_known("overall"), F.col("overall"))
    rollup = staged(reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(pred).alias(f"m_{n}") for n, pred in review_missing.items()],
        F.count(rating).alias("n"), F.sum(rating).alias("sx"), F.sum(rating * rating).alias("sxx"),
        F.min(rating).alias("x_min"), F.max(rating).alias("x_max")), "audit-reviews")

    product_missing = _missing_predicates(RAW_PRODUCTS)
    rel = F.col("_rel")
    products = evaluated(products, _rel=decode_related("related"))
    listing = staged(products.select(
        F.monotonically_increasing_id().alias("_row"), "asin",
        F.when(is_known("price"), F.col("price")).alias("price"),
        top_category(decode_categories("categories")).alias("category"),
        F.size(rel).alias("relations"), all_related_ids(rel).alias("ids"),
        *[F.when(pred, 1).otherwise(0).alias(f"m_{n}") for n, pred in product_missing.items()]), "audit-listings")
    listed = listing.where(F.col("asin").isNotNull()).select("asin").distinct()

    q1 = (_missing_counts(rollup, "user_reviews", list(review_missing), "m_", "rows")
          .unionByName(_missing_counts(listing, "products", list(product_missing), "m_", None))
          .select(F.lit("q1").alias("question"), F.concat_ws(".", "table_name", "column_name").alias("item"),
                  F.col("percent_missing").alias("value")))

    pairs = (rollup.where(F.col("asin").isNotNull() & (F.col("n") > 0))
             .join(listing.where(F.col("price").isNotNull()).select("asin", "price"), "asin"))
    corr = pairs.agg(_pair_correlation(F.sum("n")).alias("c"))
    q2 = corr.select(F.lit("q2").alias("question"), F.lit("").alias("item"),
                     F.col("c").alias("value")).where(F.col("value").isNotNull())

    p = F.col("price")
    stats = listing.agg(F.avg(p).alias("mean"), F.stddev_samp(p).alias("std"), F.median(p).alias("median"),
                        F.min(p).alias("min"), F.max(p).alias("max"))
    q3 = stats.select(F.lit("q3").alias("question"), F.inline(F.array(*[
        F.struct(F.lit(label).alias("item"), F.col(c).alias("value"))
        for label, c in (("mean", "mean"), ("std", "std"), ("50%", "median"), ("min", "min"), ("max", "max"))])))

    # Percentages, the correlation and the price statistics are reported to two
    # decimals; rounding once over their union keeps the plan small.
    rounded = q1.unionByName(q2).unionByName(q3).withColumn("value", round_half_even("value", 2))

    q4 = (listing.where(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("c"))
          .select(F.lit("q4").alias("question"), F.col("category").alias("item"), F.col("c").cast("double").alias("value")))

    dangling = rollup.where(F.col("asin").isNotNull()).join(listed, "asin", "left_anti")
    q5 = dangling.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("d")).select(
        F.lit("q5").alias("question"), F.lit("").alias("item"), (F.col("d") > 0).cast("double").alias("value"))

    hits = listed.select(F.col("asin").alias("id"), F.lit(True).alias("_hit"))
    per_row = (listing.where(F.col("relations").isNotNull())
               .select("_row", "relations", F.explode_outer("ids").alias("id"))
               .join(hits, "id", "left").groupBy("_row")
               .agg(F.first("relations").alias("relations"), F.count("_hit").alias("resolved")))
    q6 = per_row.agg(F.count_if((F.col("relations") > 0) & (F.col("resolved") == 0)).alias("none")).select(
        F.lit("q6").alias("question"), F.lit("").alias("item"), (F.col("none") > 0).cast("double").alias("value"))

    return rounded.unionByName(q4).unionByName(q5).unionByName(q6)


def audit_report(answers: DataFrame) -> DataFrame:
    """The audit answers as one JSON-ready row with keys q1 to q6.

    q1 nests table -> column -> percent, q3 maps statistic names to values and
    q4 maps category to count, largest first. The answer table is a few dozen
    rows (one per column and category), so collecting it into one row is bounded.
    """
    def entries(q: str):
        return F.filter(F.col("_all"), lambda e: e["question"] == q)

    q1 = F.transform(entries("q1"), lambda e: F.struct(
        F.substring_index(e["item"], ".", 1).alias("t"), F.substring_index(e["item"], ".", -1).alias("c"),
        e["value"].alias("v")))
    q1_nested = F.map_from_entries(F.transform(
        F.array_distinct(F.transform(q1, lambda e: e["t"])),
        lambda t: F.struct(t.alias("key"), F.map_from_entries(F.transform(
            F.filter(q1, lambda e: e["t"] == t), lambda e: F.struct(e["c"].alias("key"), e["v"].alias("value"))))
            .alias("value"))))
    q4_sorted = F.array_sort(entries("q4"), lambda a, b: F.when(a["value"] > b["value"], -1)
                             .when(a["value"] < b["value"], 1)
                             .when(a["item"] < b["item"], -1).when(a["item"] > b["item"], 1).otherwise(0))

    def as_map(arr, value_type="double"):
        return F.map_from_entries(F.transform(arr, lambda e: F.struct(
            e["item"].alias("key"), e["value"].cast(value_type).alias("value"))))

    def scalar(q, value_type):
        return F.get(F.transform(entries(q), lambda e: e["value"]), 0).cast(value_type)

    return (answers.agg(F.collect_list(F.struct("question", "item", "value")).alias("_all"))
            .select(q1_nested.alias("q1"), scalar("q2", "double").alias("q2"),
                    as_map(entries("q3")).alias("q3"), as_map(q4_sorted, "bigint").alias("q4"),
                    scalar("q5", "int").alias("q5"), scalar("q6", "int").alias("q6")))


# Reference SQL (DuckDB dialect) over the raw tables, stating each result.

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _missing_sql(table: str, schema) -> str:
    parts = []
    for f in schema.fields:
        c = f.name
        cond = (f"{c} IS NULL OR {c} IN ({_TOKENS})" if f.dataType.typeName() == "string"
                else f"{c} IS NULL OR isnan({c})")
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                     f"round_even(count(*) FILTER (WHERE {cond}) * 100.0 / count(*) * 100, 0) / 100 "
                     f"AS percent_missing FROM {table}")
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_REPORT_SQL = (_missing_sql("user_reviews", RAW_REVIEWS) + "\nUNION ALL\n"
                            + _missing_sql("products", RAW_PRODUCTS))

PRICE_RATING_CORRELATION_SQL = """
WITH pairs AS (
  SELECT r.overall AS x, p.price AS y
  FROM user_reviews r JOIN products p ON r.asin = p.asin
  WHERE NOT isnan(r.overall) AND NOT isnan(p.price)),
stats AS (
  SELECT count(*)::BIGINT AS pairs,
         CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
  FROM pairs)
SELECT pairs, correlation, round_even(correlation * 100, 0) / 100 AS correlation_2dp FROM stats
"""

PRICE_SUMMARY_SQL = """
SELECT count(price)::BIGINT AS count,
       round_even(avg(price) * 100, 0) / 100 AS mean,
       round_even(stddev_samp(price) * 100, 0) / 100 AS std,
       round_even(min(price) * 100, 0) / 100 AS min,
       round_even(quantile_cont(price, 0.5) * 100, 0) / 100 AS median,
       round_even(max(price) * 100, 0) / 100 AS max
FROM products WHERE NOT isnan(price)
"""

DANGLING_REVIEWS_SQL = """
SELECT (count(*) > 0)::INTEGER AS q5, count(*)::BIGINT AS dangling_count
FROM user_reviews r
WHERE r.asin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.asin = r.asin)
"""
