"""Warnings about products whose ratings drop or whose reviews stop, judged by calendar month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import is_known
from ..functions.time import utc_day

MONTH_KEYS = ("asin", "month")
MONTH_VALUES = ("reviews", "ratings", "total")
ALERT_VALUES = ("alert", "mean_rating", "earlier_mean")


def monthly_reviews(reviews: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Input rows and aggregates of a product's months: reviews, ratings and the sum of ratings."""
    rated = is_known("overall")
    rows = (reviews.select("asin", F.trunc(utc_day("unixReviewTime"), "month").alias("month"), F.when(rated, F.col("overall")).alias("rating"))
            .where("asin IS NOT NULL AND month IS NOT NULL"))
    return rows, [F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("ratings"),
                  F.coalesce(F.sum("rating"), F.lit(0.0)).alias("total")]


def product_alerts(months: DataFrame, least: int = 5, drop: float = 1.0) -> DataFrame:
    """(asin, month, alert, mean_rating, earlier_mean) from a table of products' months.

    ``drop``: the month's mean rating is at least ``drop`` below the mean of all earlier ones, with
    ``least`` ratings on either side. ``stopped``: no review in the month, but at least ``least`` in the
    month before. Only months before the newest one of all products are judged, as that one may go on.
    """
    newest = months.agg(F.max("month").alias("newest"))
    order = Window.partitionBy("asin").orderBy("month")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    mean = lambda total, ratings: F.col(total) / F.nullif(F.col(ratings), F.lit(0))
    rows = (months.select("*", F.sum("ratings").over(before).alias("ratings_before"), F.sum("total").over(before).alias("total_before"),
                          F.lead("month").over(order).alias("next"), F.add_months("month", 1).alias("following"))
            .withColumn("ratings_so_far", F.coalesce("ratings_before", F.lit(0)) + F.col("ratings"))
            .withColumn("total_so_far", F.coalesce("total_before", F.lit(0.0)) + F.col("total")))
    fell = mean("total", "ratings") <= mean("total_before", "ratings_before") - F.lit(drop)
    drops = rows.where((F.col("ratings") >= least) & (F.col("ratings_before") >= least) & fell).select(
        "asin", "month", F.lit("drop").alias("alert"), mean("total", "ratings").alias("mean_rating"),
        mean("total_before", "ratings_before").alias("earlier_mean"))
    stops = rows.where((F.col("reviews") >= least) & (F.col("next").isNull() | (F.col("next") > F.col("following")))).select(
        "asin", F.col("following").alias("month"), F.lit("stopped").alias("alert"), F.lit(None).cast("double").alias("mean_rating"),
        mean("total_so_far", "ratings_so_far").alias("earlier_mean"))
    return drops.unionByName(stops).join(F.broadcast(newest), F.col("month") < F.col("newest")).drop("newest")


# Reference SQL (DuckDB dialect) over the raw tables.

PRODUCT_ALERTS_SQL = """
WITH dated AS (SELECT asin, date_trunc('month', DATE '1970-01-01' + floor(unixReviewTime / 86400)::INTEGER)::DATE AS month,
                      CASE WHEN NOT isnan(overall) THEN overall END AS rating
               FROM user_reviews WHERE asin IS NOT NULL AND NOT isnan(unixReviewTime)),
     spans AS (SELECT asin, unnest(generate_series(min(month), (SELECT max(month) FROM dated), INTERVAL 1 MONTH))::DATE AS month
               FROM dated GROUP BY asin),
     months AS (SELECT s.asin, s.month, count(d.month) AS reviews, count(d.rating) AS ratings, sum(d.rating) AS total
                FROM spans s LEFT JOIN dated d USING (asin, month) GROUP BY ALL),
     judged AS (SELECT *, lag(reviews) OVER w AS reviews_before, total / nullif(ratings, 0) AS mean,
                       sum(ratings) OVER earlier AS ratings_before,
                       sum(total) OVER earlier / nullif(sum(ratings) OVER earlier, 0) AS mean_before
                FROM months WINDOW w AS (PARTITION BY asin ORDER BY month),
                     earlier AS (PARTITION BY asin ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT asin, month, CASE WHEN reviews = 0 THEN 'stopped' ELSE 'drop' END AS alert, mean AS mean_rating, mean_before AS earlier_mean
FROM judged
WHERE month < (SELECT max(month) FROM dated)
  AND ((reviews = 0 AND reviews_before >= 5) OR (ratings >= 5 AND ratings_before >= 5 AND mean <= mean_before - 1.0))
"""
