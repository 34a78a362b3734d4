"""Rating histories as training features, and a rating model built from raw reviews.

A review's features say only what was known before its time, so nothing of the rating to
predict leaks into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import is_known
from ..functions.nested import decode_categories, decode_sales_rank, top_category
from ..session import materialise
from .models import fit_tree, predict, rmse_value

#: 2014-01-01 00:00 UTC.
CUTOFF = 1_388_534_400.0
KEYS = ("reviewerID", "asin", "unixReviewTime", "overall")
HISTORY = ("product_ratings", "product_mean", "reviewer_ratings", "reviewer_mean")


def _earlier(ratings: DataFrame, key: str, name: str) -> DataFrame:
    """Per key and time: the number and mean of the key's ratings before that time.

    Ratings of one key and time are summed first. So a window runs over a key's distinct
    times, not over all its ratings, and ratings of the same time never see each other.
    """
    before = Window.partitionBy(key).orderBy("unixReviewTime").rowsBetween(Window.unboundedPreceding, -1)
    times = ratings.where(F.col(key).isNotNull()).groupBy(key, "unixReviewTime").agg(
        F.count(F.lit(1)).alias("n"), F.sum("overall").alias("s"))
    return times.select(key, "unixReviewTime", F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{name}_ratings"),
                        (F.sum("s").over(before) / F.sum("n").over(before)).alias(f"{name}_mean"))


def rating_history_features(reviews: DataFrame) -> DataFrame:
    """Per dated rating with an asin: what earlier ratings say of its product and of its reviewer.

    Counts are 0 and means NULL where there is no earlier rating. Repeated rows count each time.
    """
    ratings = reviews.where(is_known("overall") & is_known("unixReviewTime")).select(*KEYS)
    return (ratings.where("asin IS NOT NULL").join(_earlier(ratings, "asin", "product"), ["asin", "unixReviewTime"])
            .join(_earlier(ratings, "reviewerID", "reviewer"), ["reviewerID", "unixReviewTime"], "left")
            .select(*KEYS, "product_ratings", "product_mean", F.coalesce("reviewer_ratings", F.lit(0)).alias("reviewer_ratings"), "reviewer_mean"))


def catalogue_features(products: DataFrame) -> DataFrame:
    """(asin, price, sales_rank, category): the lowest known value over a product's listings."""
    rank = F.array_min(F.map_values(decode_sales_rank("salesRank")))
    return (products.where("asin IS NOT NULL")
            .select("asin", F.when(is_known("price"), F.col("price")).alias("price"), rank.alias("sales_rank"),
                    top_category(decode_categories("categories"), empty_as_null=True).alias("category"))
            .groupBy("asin").agg(*[F.min(c).alias(c) for c in ("price", "sales_rank", "category")]))


def _vectors(examples: DataFrame, categories: DataFrame, mean: float, trust: float) -> DataFrame:
    """Add ``features``. Means are drawn towards the overall mean where few ratings support them; -1 marks missing values."""
    drawn = lambda value, count: (F.coalesce(F.col(value) * F.col(count), F.lit(0.0)) + mean * trust) / (F.coalesce(F.col(count), F.lit(0)) + trust)
    size = lambda c: F.coalesce(F.log1p(F.col(c)), F.lit(-1.0))
    return examples.join(categories, "category", "left").withColumn("features", F.array(
        drawn("product_mean", "product_ratings"), size("product_ratings"), drawn("reviewer_mean", "reviewer_ratings"),
        size("reviewer_ratings"), size("price"), size("sales_rank"), drawn("category_mean", "category_ratings")))


def rating_model_from_reviews(reviews: DataFrame, products: DataFrame, cutoff: float = CUTOFF, depth: int = 6,
                              trust: float = 5.0) -> tuple[DataFrame, float | None]:
    """Train on ratings before ``cutoff`` and predict the others; returns (predictions, root mean squared error).

    A regression tree learns from the rating histories, price, sales rank and the mean training rating of the
    category. Predictions have one row per later rating, with reviewerID, asin, unixReviewTime, overall and
    prediction. Without training ratings, every prediction is 3, the middle of the scale.
    """
    examples = materialise(rating_history_features(reviews).join(catalogue_features(products), "asin", "left"))
    train, test = examples.where(F.col("unixReviewTime") < cutoff), examples.where(F.col("unixReviewTime") >= cutoff)
    mean = train.agg(F.avg("overall")).first()[0]
    if mean is None:
        scored = test.select(*KEYS, F.lit(3.0).alias("prediction"))
        return scored, rmse_value(scored)
    categories = train.where("category IS NOT NULL").groupBy("category").agg(
        F.avg("overall").alias("category_mean"), F.count(F.lit(1)).alias("category_ratings"))
    tree = fit_tree(_vectors(train, categories, mean, trust).withColumn("row_id", F.lit(0)), depth, min_leaf_rows=20)
    numbered = materialise(_vectors(test, categories, mean, trust).withColumn("row_id", F.monotonically_increasing_id()))
    scored = numbered.join(predict(tree, numbered).select("row_id", "prediction"), "row_id").select(*KEYS, "prediction")
    return scored, rmse_value(scored)


# Reference SQL (DuckDB dialect) over the raw tables.

RATING_HISTORY_FEATURES_SQL = """
WITH ratings AS (SELECT reviewerID, asin, unixReviewTime, overall FROM user_reviews
                 WHERE NOT isnan(overall) AND NOT isnan(unixReviewTime)),
     summed AS (SELECT *, count(*) OVER p - count(*) OVER (PARTITION BY asin, unixReviewTime) AS product_ratings,
                       sum(overall) OVER p - sum(overall) OVER (PARTITION BY asin, unixReviewTime) AS product_total,
                       count(*) OVER r - count(*) OVER (PARTITION BY reviewerID, unixReviewTime) AS reviewer_ratings,
                       sum(overall) OVER r - sum(overall) OVER (PARTITION BY reviewerID, unixReviewTime) AS reviewer_total
                FROM ratings
                WINDOW p AS (PARTITION BY asin ORDER BY unixReviewTime), r AS (PARTITION BY reviewerID ORDER BY unixReviewTime))
SELECT reviewerID, asin, unixReviewTime, overall, product_ratings::BIGINT AS product_ratings,
       product_total / nullif(product_ratings, 0) AS product_mean, reviewer_ratings::BIGINT AS reviewer_ratings,
       reviewer_total / nullif(reviewer_ratings, 0) AS reviewer_mean
FROM summed WHERE asin IS NOT NULL
"""
