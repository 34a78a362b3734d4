"""Reviewer and product profiles over the review table.

All of these are single ``groupBy`` aggregations over a column-pruned scan.
Spark aggregates each partition before the shuffle, so a reviewer or product
with a large share of all reviews still sends one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import is_known
from ..functions.nested import helpful_votes, parse_votes, total_votes
from ..functions.time import calendar_year, epoch_year, utc_day
from ..operators.stats import describe, round_stats

PROFILE_COLUMNS = ("number_products_rated", "avg_ratings", "reviewing_since",
                   "helpful_votes", "total_votes")


def _rating():
    return F.when(is_known("overall"), F.col("overall"))


def reviewer_profile(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews with a product key, mean rating, first year, summed votes."""
    votes = parse_votes("helpful")
    return (reviews.where(F.col("reviewerID").isNotNull())
            .select("reviewerID", "asin", _rating().alias("rating"),
                    epoch_year("unixReviewTime").alias("year"),
                    helpful_votes(votes).alias("h"), total_votes(votes).alias("t"))
            .groupBy("reviewerID")
            .agg(F.count("asin").alias("number_products_rated"),
                 F.avg("rating").alias("avg_ratings"),
                 F.min("year").cast("bigint").alias("reviewing_since"),
                 F.coalesce(F.sum("h"), F.lit(0)).cast("bigint").alias("helpful_votes"),
                 F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("total_votes")))


def reviewer_summary(profile: DataFrame, exact: bool = True) -> DataFrame:
    """count, mean, std, min, quartiles, max of each profile column, rounded to 2 decimals."""
    summary = describe(profile, PROFILE_COLUMNS, exact=exact)
    return round_stats(summary, ["mean", "std", "min", "p25", "p50", "p75", "max"])


def summary_report(summary: DataFrame) -> DataFrame:
    """The summary as one JSON-ready row: column -> {count, mean, std, min, 25%, 50%, 75%, max}."""
    stats = F.struct("count", "mean", "std", "min",
                     F.col("p25").alias("25%"), F.col("p50").alias("50%"),
                     F.col("p75").alias("75%"), "max")
    return (summary.groupBy().pivot("column_name", list(PROFILE_COLUMNS))
            .agg(F.first(stats)))


def product_review_counts(reviews: DataFrame) -> DataFrame:
    """Per reviewed product: reviews that carry a rating (0 when none does)."""
    return (reviews.where(F.col("asin").isNotNull())
            .groupBy("asin").agg(F.count_if(is_known("overall")).alias("rating_count")))


def product_review_count_summary(counts: DataFrame, exact: bool = True) -> DataFrame:
    """Distribution of rated-review counts over reviewed products, one row, unrounded."""
    return describe(counts, ["rating_count"], exact=exact).drop("column_name")


def top_reviewers(reviews: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` reviewers with most reviews, ties by reviewerID; ranked from 1.

    ``orderBy(...).limit(n)`` plans as a distributed top-k: each task keeps its
    own best ``n`` and only those reach the final merge.
    """
    per_reviewer = (reviews.where(F.col("reviewerID").isNotNull())
                    .groupBy("reviewerID")
                    .agg(F.count(F.lit(1)).alias("reviews"),
                         F.count(_rating()).alias("rated_reviews"),
                         F.avg(_rating()).alias("mean_rating")))
    top = per_reviewer.orderBy(F.desc("reviews"), F.asc("reviewerID")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("reviews"), F.asc("reviewerID")))
    return top.select(rank.cast("int").alias("rank"), "reviewerID", "reviews",
                      "rated_reviews", "mean_rating")


def reviews_per_year(reviews: DataFrame) -> DataFrame:
    """Per fixed-length review year: reviews, distinct reviewers and products, mean rating."""
    return (reviews.select(epoch_year("unixReviewTime").cast("bigint").alias("review_year"),
                           "reviewerID", "asin", _rating().alias("rating"))
            .where(F.col("review_year").isNotNull())
            .groupBy("review_year")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct("reviewerID").alias("reviewers"),
                 F.count_distinct("asin").alias("products"),
                 F.avg("rating").alias("mean_rating")))


def product_helpfulness(reviews: DataFrame) -> DataFrame:
    """Per reviewed product: reviews, summed helpful and total votes, helpful share."""
    votes = parse_votes("helpful")
    agg = (reviews.where(F.col("asin").isNotNull())
           .select("asin", helpful_votes(votes).alias("h"), total_votes(votes).alias("t"))
           .groupBy("asin")
           .agg(F.count(F.lit(1)).alias("reviews"),
                F.coalesce(F.sum("h"), F.lit(0)).cast("bigint").alias("helpful_votes"),
                F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("total_votes")))
    share = F.when(F.col("total_votes") != 0, F.col("helpful_votes") / F.col("total_votes"))
    return agg.withColumn("helpful_share", share.cast("double"))


def distinct_reviewers_approx(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct reviewers and distinct reviewed products."""
    return reviews.agg(F.approx_count_distinct("reviewerID", rsd).alias("reviewers"),
                       F.approx_count_distinct("asin", rsd).alias("products"))


def reviewer_retention(reviews: DataFrame) -> DataFrame:
    """Per first review year and later year: reviewers of that first year who still write, and their share.

    A reviewer has few distinct years, so one grouping by reviewer finds both the
    first year and all active ones.
    """
    active = (reviews.select("reviewerID", epoch_year("unixReviewTime").cast("bigint").alias("year"))
              .where(F.col("reviewerID").isNotNull() & F.col("year").isNotNull())
              .groupBy("reviewerID").agg(F.min("year").alias("first_year"), F.collect_set("year").alias("years")))
    counts = (active.select("first_year", F.explode("years").alias("review_year"))
              .groupBy("first_year", "review_year").agg(F.count(F.lit(1)).alias("reviewers")))
    cohort = F.max("reviewers").over(Window.partitionBy("first_year"))
    return (counts.withColumn("cohort_size", cohort)
            .withColumn("share", F.col("reviewers") / F.col("cohort_size")))


def late_review_share(arrivals: DataFrame) -> DataFrame:
    """Per UTC review day: the reviews that arrived after a review of a newer day had arrived.

    Rows are first counted per day and arrival time. A review is late when it arrived
    after the earliest arrival of any newer day, so the running minimum over days,
    one row each, decides.
    """
    counts = (arrivals.select(utc_day("unixReviewTime").alias("review_day"), "unixArrivalTime")
              .where(F.col("review_day").isNotNull())
              .groupBy("review_day", "unixArrivalTime").agg(F.count(F.lit(1)).alias("n")))
    newer = Window.orderBy(F.desc("review_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (counts.groupBy("review_day").agg(F.min("unixArrivalTime").alias("first_arrival"))
            .select("review_day", F.min("first_arrival").over(newer).alias("newer_arrival")))
    late = F.when(F.col("unixArrivalTime") > F.col("newer_arrival"), F.col("n")).otherwise(0)
    return (counts.join(days, "review_day").groupBy("review_day")
            .agg(F.sum("n").alias("reviews"), F.sum(late).alias("late_reviews"))
            .withColumn("late_share", F.col("late_reviews") / F.col("reviews")))


def review_word_ratings(reviews: DataFrame) -> DataFrame:
    """Per lower-cased word of the review texts: reviews that hold it, rated ones, and their mean rating."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("reviewText"), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)))
    return (reviews.select(F.explode(words).alias("word"), _rating().alias("rating"))
            .groupBy("word")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated_reviews"),
                 F.avg("rating").alias("mean_rating")))


def review_votes(reviews: DataFrame) -> DataFrame:
    """Each review's helpful text split into helpful and total votes."""
    votes = parse_votes("helpful")
    return reviews.select("reviewerID", "asin", helpful_votes(votes).alias("helpful_votes"),
                          total_votes(votes).alias("total_votes"))


def review_years(reviews: DataFrame) -> DataFrame:
    """Each review's time as a fixed-length year and as a UTC calendar year."""
    t = F.when(is_known("unixReviewTime"), F.col("unixReviewTime"))
    return reviews.select("reviewerID", "asin", t.alias("unixReviewTime"),
                          epoch_year(t).try_cast("int").alias("review_year"),
                          calendar_year(t).try_cast("int").alias("calendar_year"))


def rating_distribution(reviews: DataFrame) -> DataFrame:
    """Reviews per star rating, with each rating's share of all rated reviews.

    Unknown ratings (NULL or NaN) are left out. The per-rating counts are one
    map-side-combined aggregation; the share divides by the rated total, a
    scalar subquery evaluated once.
    """
    rated = reviews.where(is_known("overall"))
    counts = rated.groupBy("overall").agg(F.count(F.lit(1)).alias("reviews"))
    total = rated.agg(F.count(F.lit(1))).scalar()
    return counts.select(F.col("overall").alias("rating"), "reviews",
                         (F.col("reviews") / total).alias("share"))


def repeat_reviews(reviews: DataFrame) -> DataFrame:
    """(reviewer, product) pairs reviewed more than once, with copies that are not verbatim repeats.

    ``reviews`` counts the pair's rows; ``distinct_days`` its distinct review
    days. A pair with several days is a reviewer returning to a product rather
    than an exported duplicate.
    """
    return (reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull())
            .groupBy("reviewerID", "asin")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_distinct(F.when(is_known("unixReviewTime"), F.col("unixReviewTime")))
                 .alias("distinct_days"))
            .where(F.col("reviews") > 1))


# Reference SQL (DuckDB dialect) over the raw tables, stating each result.

_KNOWN_RATING = "CASE WHEN NOT isnan(overall) THEN overall END"
_VOTES = r"'^\[([0-9]+), ([0-9]+)\]$'"

REVIEWER_PROFILE_SQL = rf"""
SELECT reviewerID,
       count(asin)::BIGINT AS number_products_rated,
       avg({_KNOWN_RATING}) AS avg_ratings,
       min(CASE WHEN NOT isnan(unixReviewTime)
                THEN floor(unixReviewTime / 31558149.7632) + 1970 END)::BIGINT AS reviewing_since,
       coalesce(sum(CASE WHEN regexp_matches(helpful, {_VOTES})
                         THEN regexp_extract(helpful, {_VOTES}, 1)::BIGINT END), 0)::BIGINT AS helpful_votes,
       coalesce(sum(CASE WHEN regexp_matches(helpful, {_VOTES})
                         THEN regexp_extract(helpful, {_VOTES}, 2)::BIGINT END), 0)::BIGINT AS total_votes
FROM user_reviews
WHERE reviewerID IS NOT NULL
GROUP BY reviewerID
"""


def _describe_sql(source: str, col: str, label: bool, rounded: bool) -> str:
    def r(expr: str) -> str:
        return f"round_even(({expr}) * 100, 0) / 100" if rounded else f"({expr})"
    name = f"'{col}' AS column_name, " if label else ""
    return (f"SELECT {name}count({col})::BIGINT AS count, {r(f'avg({col})')} AS mean, "
            f"{r(f'stddev_samp({col})')} AS std, {r(f'min({col})::DOUBLE')} AS min, "
            f"{r(f'quantile_cont({col}, 0.25)')} AS p25, {r(f'quantile_cont({col}, 0.5)')} AS p50, "
            f"{r(f'quantile_cont({col}, 0.75)')} AS p75, {r(f'max({col})::DOUBLE')} AS max FROM {source}")


REVIEWER_SUMMARY_SQL = (
    f"WITH profile AS ({REVIEWER_PROFILE_SQL})\n"
    + "\nUNION ALL\n".join(_describe_sql("profile", c, True, True) for c in PROFILE_COLUMNS)
)

PRODUCT_REVIEW_COUNTS_SQL = """
SELECT asin, count(CASE WHEN NOT isnan(overall) THEN 1 END)::BIGINT AS rating_count
FROM user_reviews WHERE asin IS NOT NULL GROUP BY asin
"""

PRODUCT_REVIEW_COUNT_SUMMARY_SQL = (
    f"WITH counts AS ({PRODUCT_REVIEW_COUNTS_SQL})\n" + _describe_sql("counts", "rating_count", False, False))

TOP_REVIEWERS_SQL = f"""
SELECT row_number() OVER (ORDER BY reviews DESC, reviewerID)::INTEGER AS rank, *
FROM (SELECT reviewerID, count(*)::BIGINT AS reviews,
             count({_KNOWN_RATING})::BIGINT AS rated_reviews, avg({_KNOWN_RATING}) AS mean_rating
      FROM user_reviews WHERE reviewerID IS NOT NULL GROUP BY reviewerID)
ORDER BY reviews DESC, reviewerID
LIMIT 100
"""

REVIEWS_PER_YEAR_SQL = f"""
SELECT (floor(unixReviewTime / 31558149.7632) + 1970)::BIGINT AS review_year,
       count(*)::BIGINT AS reviews, count(DISTINCT reviewerID)::BIGINT AS reviewers,
       count(DISTINCT asin)::BIGINT AS products, avg({_KNOWN_RATING}) AS mean_rating
FROM user_reviews
WHERE unixReviewTime IS NOT NULL AND NOT isnan(unixReviewTime)
GROUP BY 1
"""

PRODUCT_HELPFULNESS_SQL = rf"""
SELECT asin, count(*)::BIGINT AS reviews,
       coalesce(sum(CASE WHEN regexp_matches(helpful, {_VOTES})
                         THEN regexp_extract(helpful, {_VOTES}, 1)::BIGINT END), 0)::BIGINT AS helpful_votes,
       coalesce(sum(CASE WHEN regexp_matches(helpful, {_VOTES})
                         THEN regexp_extract(helpful, {_VOTES}, 2)::BIGINT END), 0)::BIGINT AS total_votes,
       CASE WHEN total_votes <> 0 THEN helpful_votes / total_votes END AS helpful_share
FROM user_reviews WHERE asin IS NOT NULL GROUP BY asin
"""

REVIEW_VOTES_SQL = rf"""
SELECT reviewerID, asin,
       CASE WHEN regexp_matches(helpful, {_VOTES}) THEN regexp_extract(helpful, {_VOTES}, 1)::BIGINT END
           AS helpful_votes,
       CASE WHEN regexp_matches(helpful, {_VOTES}) THEN regexp_extract(helpful, {_VOTES}, 2)::BIGINT END
           AS total_votes
FROM user_reviews
"""

REVIEW_YEARS_SQL = """
SELECT reviewerID, asin, CASE WHEN NOT isnan(unixReviewTime) THEN unixReviewTime END AS unixReviewTime,
       CASE WHEN NOT isnan(unixReviewTime)
            THEN (floor(unixReviewTime / 31558149.7632) + 1970)::INTEGER END AS review_year,
       CASE WHEN NOT isnan(unixReviewTime)
            THEN year(DATE '1970-01-01' + floor(unixReviewTime / 86400)::INTEGER)::INTEGER END AS calendar_year
FROM user_reviews
"""

RATING_DISTRIBUTION_SQL = """
SELECT overall AS rating, count(*)::BIGINT AS reviews, count(*) / sum(count(*)) OVER () AS share
FROM user_reviews WHERE NOT isnan(overall) GROUP BY overall
"""

REPEAT_REVIEWS_SQL = """
SELECT reviewerID, asin, count(*)::BIGINT AS reviews,
       count(DISTINCT CASE WHEN NOT isnan(unixReviewTime) THEN unixReviewTime END)::BIGINT AS distinct_days
FROM user_reviews WHERE reviewerID IS NOT NULL AND asin IS NOT NULL
GROUP BY reviewerID, asin HAVING count(*) > 1
"""

REVIEWER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT reviewerID, (floor(unixReviewTime / 31558149.7632) + 1970)::BIGINT AS review_year
                FROM user_reviews WHERE NOT isnan(unixReviewTime) AND reviewerID IS NOT NULL),
     firsts AS (SELECT reviewerID, min(review_year) AS first_year FROM active GROUP BY reviewerID),
     sizes AS (SELECT first_year, count(*)::BIGINT AS cohort_size FROM firsts GROUP BY first_year)
SELECT first_year, review_year, count(*)::BIGINT AS reviewers, any_value(cohort_size) AS cohort_size,
       count(*) / any_value(cohort_size) AS share
FROM active JOIN firsts USING (reviewerID) JOIN sizes USING (first_year)
GROUP BY first_year, review_year
"""

LATE_REVIEW_SHARE_SQL = """
WITH arrivals AS (SELECT DATE '1970-01-01' + floor(unixReviewTime / 86400)::INTEGER AS review_day, unixArrivalTime AS arrived
                  FROM review_arrivals WHERE NOT isnan(unixReviewTime)),
     judged AS (SELECT review_day, arrived > min(arrived) OVER (ORDER BY review_day DESC RANGE BETWEEN UNBOUNDED PRECEDING
                       AND INTERVAL 1 DAY PRECEDING) AS late FROM arrivals)
SELECT review_day::DATE AS review_day, count(*)::BIGINT AS reviews, count(*) FILTER (WHERE late)::BIGINT AS late_reviews,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM judged GROUP BY review_day
"""

REVIEW_WORD_RATINGS_SQL = r"""
WITH words AS (SELECT overall, unnest(list_distinct(regexp_extract_all(lower(reviewText), '[\p{L}\p{M}\p{N}]+'))) AS word
               FROM user_reviews)
SELECT word, count(*)::BIGINT AS reviews, count(*) FILTER (WHERE NOT isnan(overall))::BIGINT AS rated_reviews,
       avg(overall) FILTER (WHERE NOT isnan(overall)) AS mean_rating
FROM words GROUP BY word
"""
