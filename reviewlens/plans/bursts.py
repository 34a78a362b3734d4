"""Review bursts: runs of reviews of one product in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import is_known
from ..functions.time import utc_day

GAP_SECONDS = 7 * 86400


def review_events(reviews: DataFrame) -> DataFrame:
    """Dated reviews, summed for each product, time and reviewer: reviews, ratings and their total."""
    rated = is_known("overall")
    return (reviews.where(F.col("asin").isNotNull() & is_known("unixReviewTime")).groupBy("asin", "unixReviewTime", "reviewerID")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(rated).alias("ratings"),
                 F.sum(F.when(rated, F.col("overall"))).alias("total")))


def review_bursts(events: DataFrame, gap: float = GAP_SECONDS, min_reviews: int = 5) -> DataFrame:
    """Per burst: asin, its first and last UTC day, reviews, distinct reviewers and mean rating.

    ``events`` are rows as :func:`review_events` makes them; several parts of one table may simply be put
    together. In a burst, each review follows the one before by at most ``gap`` seconds, and there are at least
    ``min_reviews``. Runs are found among the distinct times of a product, which are few even for hot ones.
    """
    times = events.select("asin", "unixReviewTime").distinct()
    order = Window.partitionBy("asin").orderBy("unixReviewTime")
    begins = F.coalesce(F.col("unixReviewTime") - F.lag("unixReviewTime").over(order) > gap, F.lit(True))
    runs = times.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order)).drop("begins")
    return (events.join(runs, ["asin", "unixReviewTime"]).groupBy("asin", "run")
            .agg(utc_day(F.min("unixReviewTime")).alias("burst_start"), utc_day(F.max("unixReviewTime")).alias("burst_end"),
                 F.sum("reviews").alias("reviews"), F.count_distinct("reviewerID").alias("reviewers"),
                 (F.sum("total") / F.nullif(F.sum("ratings"), F.lit(0))).alias("mean_rating"))
            .where(F.col("reviews") >= min_reviews).drop("run"))


# Reference SQL (DuckDB dialect) over the raw tables.

REVIEW_BURSTS_SQL = """
WITH dated AS (SELECT *, unixReviewTime - lag(unixReviewTime) OVER (PARTITION BY asin ORDER BY unixReviewTime) AS pause
               FROM user_reviews WHERE asin IS NOT NULL AND NOT isnan(unixReviewTime)),
     runs AS (SELECT *, sum(CASE WHEN pause <= 604800 THEN 0 ELSE 1 END)
                        OVER (PARTITION BY asin ORDER BY unixReviewTime ROWS UNBOUNDED PRECEDING) AS run FROM dated)
SELECT asin, DATE '1970-01-01' + floor(min(unixReviewTime) / 86400)::INTEGER AS burst_start,
       DATE '1970-01-01' + floor(max(unixReviewTime) / 86400)::INTEGER AS burst_end,
       count(*)::BIGINT AS reviews, count(DISTINCT reviewerID)::BIGINT AS reviewers,
       avg(CASE WHEN NOT isnan(overall) THEN overall END) AS mean_rating
FROM runs GROUP BY asin, run HAVING count(*) >= 5
"""
