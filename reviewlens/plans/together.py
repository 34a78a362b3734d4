"""Products that the same people review, and the dense core of the reviewer-product graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialise


def reviewed_pairs(reviews: DataFrame) -> DataFrame:
    """Distinct (reviewerID, asin) of rows that name both."""
    return reviews.where("reviewerID IS NOT NULL AND asin IS NOT NULL").select("reviewerID", "asin").distinct()


def products_reviewed_together(reviews: DataFrame, min_reviewers: int = 5) -> DataFrame:
    """Pairs of products with at least ``min_reviewers`` common reviewers: asin_a, asin_b, reviewers and lift.

    ``lift`` is how many times more common reviewers there are than if people chose products at random.

    Somebody who reviewed tens of thousands of products would give hundreds of millions of pairs. So each
    product sets aside the ``min_reviewers - 1`` of its reviewers who reviewed most. Two products with enough
    common reviewers still share one of the others, so these alone propose pairs. The reviewers set aside are
    then looked up for the proposed pairs only, which makes the counts exact.
    """
    if min_reviewers < 1:
        raise ValueError("min_reviewers must be positive")
    pairs = materialise(reviewed_pairs(reviews))
    everyone = pairs.select("reviewerID").distinct().count()
    popular = materialise(pairs.groupBy("asin").agg(F.count(F.lit(1)).alias("all")).where(F.col("all") >= min_reviewers))
    pairs = pairs.join(popular.select("asin"), "asin", "left_semi")
    activity = pairs.groupBy("reviewerID").agg(F.count(F.lit(1)).alias("products"))
    pairs = materialise(pairs.join(activity, "reviewerID"))

    busiest = Window.partitionBy("asin").orderBy(F.desc("products"), "reviewerID")
    aside = materialise(pairs.withColumn("place", F.row_number().over(busiest)).where(F.col("place") < min_reviewers)
                        .select("reviewerID", "asin"))
    others = materialise(pairs.select("reviewerID", "asin").join(aside, ["reviewerID", "asin"], "left_anti"))
    second = others.select("reviewerID", F.col("asin").alias("asin_b"))
    shared = (others.withColumnRenamed("asin", "asin_a").join(second, "reviewerID").where("asin_a < asin_b")
              .groupBy("asin_a", "asin_b").agg(F.count(F.lit(1)).alias("shared")))

    set_aside = aside.groupBy("asin").agg(F.collect_list("reviewerID").alias("busy"))
    side = lambda s: popular.join(set_aside, "asin", "left").select(
        F.col("asin").alias(f"asin_{s}"), F.col("all").alias(f"all_{s}"),
        F.coalesce("busy", F.array().cast("array<string>")).alias(f"busy_{s}"))
    proposed = materialise(
        shared.join(side("a"), "asin_a").join(side("b"), "asin_b")
        .withColumn("both", F.size(F.array_intersect("busy_a", "busy_b")))
        .withColumn("only_a", F.array_except("busy_a", "busy_b")).withColumn("only_b", F.array_except("busy_b", "busy_a"))
        .where(F.col("shared") + F.col("both") + F.size("only_a") + F.size("only_b") >= min_reviewers).drop("busy_a", "busy_b"))
    # Somebody set aside by one product may be among the others of the second.
    asked = lambda busy, asin: F.transform(busy, lambda r: F.struct(r.alias("reviewerID"), F.col(asin).alias("asin")))
    found = (proposed.select("asin_a", "asin_b", F.explode(F.concat(asked("only_a", "asin_b"), asked("only_b", "asin_a"))).alias("q"))
             .select("asin_a", "asin_b", "q.*").join(others, ["reviewerID", "asin"], "left_semi")
             .groupBy("asin_a", "asin_b").agg(F.count(F.lit(1)).alias("found")))
    reviewers = F.col("shared") + F.col("both") + F.coalesce("found", F.lit(0))
    return (proposed.join(found, ["asin_a", "asin_b"], "left").withColumn("reviewers", reviewers.cast("long"))
            .where(F.col("reviewers") >= min_reviewers)
            .select("asin_a", "asin_b", "reviewers",
                    (F.col("reviewers") * F.lit(float(everyone)) / (F.col("all_a").cast("double") * F.col("all_b"))).alias("lift")))


def core_reviews(reviews: DataFrame, k: int = 5) -> DataFrame:
    """The largest set of reviews in which every reviewer has ``k`` products and every product ``k`` reviewers.

    Reviewers and products with fewer partners are removed until none is left. Only distinct keys take part in
    that; the full rows are read once, at the end. Rows without an asin or a reviewer are never in the core.
    """
    pairs = materialise(reviewed_pairs(reviews))
    before, left = -1, pairs.count()
    while left != before:
        for key in ("reviewerID", "asin"):
            enough = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("partners")).where(F.col("partners") >= k).select(key)
            pairs = pairs.join(enough, key, "left_semi")
        pairs = materialise(pairs)
        before, left = left, pairs.count()
    # All reviews between a remaining reviewer and a remaining product belong to the core.
    for key in ("asin", "reviewerID"):
        reviews = reviews.join(pairs.select(key).distinct(), key, "left_semi")
    return reviews


# Reference SQL (DuckDB dialect) over the raw tables.

PRODUCTS_REVIEWED_TOGETHER_SQL = """
WITH pairs AS (SELECT DISTINCT reviewerID, asin FROM user_reviews WHERE asin IS NOT NULL),
     sizes AS (SELECT asin, count(*) AS n FROM pairs GROUP BY asin)
SELECT x.asin AS asin_a, y.asin AS asin_b, count(*)::BIGINT AS reviewers,
       count(*) * (SELECT count(DISTINCT reviewerID) FROM pairs)::DOUBLE / (any_value(a.n)::DOUBLE * any_value(b.n)) AS lift
FROM pairs x JOIN pairs y ON x.reviewerID = y.reviewerID AND x.asin < y.asin
     JOIN sizes a ON a.asin = x.asin JOIN sizes b ON b.asin = y.asin
GROUP BY x.asin, y.asin HAVING count(*) >= 5
"""
