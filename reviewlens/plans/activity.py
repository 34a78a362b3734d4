"""How many people and products were active in any range of days, from one stored summary per day.

A day's summary has its number of reviews and two sketches, which estimate the distinct
reviewers and products. Sketches of several days merge into the sketch of all of them, so
somebody active on many days counts once and no review is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_day

#: A sketch has 2**14 cells. The standard error is then 0.8%, so 5% is more than six times that.
SKETCH_BITS = 14
#: Spans of up to 2**23 days; every date fits into one.
LEVELS = 23


def daily_activity(reviews: DataFrame) -> DataFrame:
    """One summary per UTC day with reviews: day, reviews, and the sketches ``reviewers`` and ``products``."""
    return (reviews.select(utc_day("unixReviewTime").alias("day"), "reviewerID", "asin").where("day IS NOT NULL").groupBy("day")
            .agg(F.count(F.lit(1)).alias("reviews"), F.hll_sketch_agg("reviewerID", SKETCH_BITS).alias("reviewers"),
                 F.hll_sketch_agg("asin", SKETCH_BITS).alias("products")))


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.sum("reviews").alias("reviews"), F.hll_union_agg("reviewers").alias("reviewers"),
                                        F.hll_union_agg("products").alias("products"))


def merged_activity(summaries: DataFrame, newer: DataFrame) -> DataFrame:
    """Stored summaries together with those of newly arrived reviews, whatever their days."""
    return _merged(summaries.unionByName(newer), "day")


def last_days(summaries: DataFrame, days: int = 30) -> DataFrame:
    """(first_day, last_day): for every day with a review, the ``days`` days that end on it."""
    return summaries.select(F.date_sub("day", days - 1).alias("first_day"), F.col("day").alias("last_day"))


def _spans(first: Column, last: Column) -> Column:
    """The few spans of 1, 2, 4 and so on days that make up a range, as structs of level and number."""
    def at(level: Column) -> Column:
        days = F.pow(F.lit(2.0), level)
        start, end = F.ceil(first / days), F.floor((last + 1) / days)
        odd = lambda x: (start < end) & (F.pmod(x, F.lit(2)) == 1)
        span = lambda number: F.struct(level.alias("level"), number.cast("long").alias("span"))
        return F.array(F.when(odd(start), span(start)), F.when(odd(end), span(end - 1)))
    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), at)))


def activity_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per distinct range (first_day, last_day), both ends included: reviews, and about how many reviewers and products.

    Days are merged into spans whose length is a power of two, once for all ranges. A range of n
    days then merges about twice log2(n) sketches instead of n. Ranges without reviews have zeros.
    """
    day = F.unix_date
    wanted = (ranges.select("first_day", "last_day").distinct()
              .select("first_day", "last_day", F.explode_outer(_spans(day("first_day"), day("last_day"))).alias("s"))
              .select("first_day", "last_day", "s.level", "s.span"))
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    spans = (summaries.select("*", level).withColumn("span", F.floor(day("day") / F.pow(F.lit(2.0), F.col("level"))))
             .join(wanted.select("level", "span").distinct(), ["level", "span"], "left_semi"))
    found = wanted.join(_merged(spans, "level", "span"), ["level", "span"], "left")
    people = lambda sketch: F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias(sketch)
    return _merged(found, "first_day", "last_day").select(
        "first_day", "last_day", F.coalesce("reviews", F.lit(0)).alias("reviews"), people("reviewers"), people("products"))
