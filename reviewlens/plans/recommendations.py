"""Product recommendations by matrix factorisation.

A rating is explained by the overall mean, an offset of the product, an offset of the
reviewer, and how well the reviewer's taste fits the product. Tastes come from alternating
least squares on what the offsets leave unexplained. Scoring every reviewer against every
product would grow with their product, so each reviewer gets the nearest of a few typical
tastes. Products are ranked once per typical taste. A reviewer's best products are then the
first of that ranking which they have not reviewed: as many rows as they want products,
plus one for each product they know.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import is_known
from ..operators.numbering import numbered
from ..session import checkpoint_root, materialise

SEED = 17
#: So many top ranks of every taste are sent to all tasks; only reviewers of more products look deeper.
SHALLOW = 1000


def reviewer_ratings(reviews: DataFrame) -> DataFrame:
    """(reviewerID, asin, rating): the mean of a reviewer's known ratings of a product."""
    return (reviews.where(F.col("reviewerID").isNotNull() & F.col("asin").isNotNull() & is_known("overall"))
            .groupBy("reviewerID", "asin").agg(F.avg("overall").alias("rating")))


@dataclass
class TasteModel:
    """``reviewers`` has each reviewer's offset and taste, ``products`` each product's score for every taste."""

    mean: float
    reviewers: DataFrame
    products: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` to (reviewerID, asin) rows; unknown reviewers and products count as average."""
        fit = F.coalesce(F.get("scores", F.coalesce("taste", F.lit(0))), F.lit(0.0))
        return (pairs.join(self.products, "asin", "left").join(self.reviewers, "reviewerID", "left")
                .withColumn("prediction", F.lit(self.mean) + F.coalesce("offset", F.lit(0.0)) + fit)
                .select(*pairs.columns, "prediction"))

    def _ranked(self) -> DataFrame:
        """(taste, rank, asin, fit): all products from the best to the worst for each taste."""
        order = numbered(self.products.select("asin", F.posexplode("scores").alias("taste", "fit"))
                         .sort("taste", F.desc("fit"), "asin"))
        first = order.groupBy(F.col("taste").alias("_taste")).agg(F.min("number").alias("_first"))
        return materialise(order.join(F.broadcast(first), F.col("taste") == F.col("_taste"))
                           .select("taste", (F.col("number") - F.col("_first") + 1).alias("place"), "asin", "fit"))

    def recommend(self, reviewed: DataFrame, k: int = 10) -> DataFrame:
        """(reviewerID, rank, asin, score): the ``k`` best products that a reviewer has not in ``reviewed`` (reviewerID, asin)."""
        reviewed = reviewed.select("reviewerID", "asin").distinct()
        known = reviewed.groupBy("reviewerID").agg(F.count(F.lit(1)).alias("known"))
        # Of the first k + n products of a taste, at most n are known to a reviewer of n products.
        places = F.sequence(F.lit(1).cast("long"), F.coalesce("known", F.lit(0)) + k)
        wanted = self.reviewers.join(known, "reviewerID", "left").select("reviewerID", "offset", "taste", F.explode(places).alias("place"))
        ranked, keys = self._ranked(), ["taste", "place"]
        found = (wanted.where(F.col("place") <= SHALLOW).join(F.broadcast(ranked.where(F.col("place") <= SHALLOW)), keys)
                 .unionByName(wanted.where(F.col("place") > SHALLOW).join(ranked.where(F.col("place") > SHALLOW), keys)))
        best = Window.partitionBy("reviewerID").orderBy("place")
        return (found.join(reviewed, ["reviewerID", "asin"], "left_anti").withColumn("rank", F.row_number().over(best))
                .where(F.col("rank") <= k)
                .select("reviewerID", "rank", "asin", (F.lit(self.mean) + F.col("offset") + F.col("fit")).alias("score")))


def _offset(rest, damping: float):
    """The mean of ``rest``, drawn towards 0 where there are few values."""
    return F.sum(rest) / (F.count(rest) + F.lit(damping))


def fit_tastes(ratings: DataFrame, factors: int = 8, tastes: int = 16, damping: float = 5.0, penalty: float = 0.2,
               seed: int = SEED) -> TasteModel | None:
    """Learn from (reviewerID, asin, rating), one row for each pair; None if there are no ratings.

    ``damping`` is the number of average ratings that every offset starts with, and ``penalty`` how strongly
    factors are held small. Keys are numbered for the solver, which takes up to 2**31 reviewers or products.
    """
    ratings = materialise(ratings.select("reviewerID", "asin", "rating"))
    mean = ratings.agg(F.avg("rating")).first()[0]
    if mean is None:
        return None
    products = numbered(ratings.groupBy("asin").agg(_offset(F.col("rating") - mean, damping).alias("p_offset")), "item")
    rest = ratings.join(products, "asin").withColumn("rest", F.col("rating") - mean - F.col("p_offset"))
    reviewers = numbered(rest.groupBy("reviewerID").agg(_offset(F.col("rest"), damping).alias("offset")), "user")
    rest = rest.join(reviewers, "reviewerID").select(
        F.col("user").cast("int").alias("user"), F.col("item").cast("int").alias("item"),
        (F.col("rest") - F.col("offset")).cast("float").alias("rest"))
    checkpoint_root(ratings.sparkSession)
    model = ALS(rank=factors, maxIter=8, regParam=penalty, userCol="user", itemCol="item", ratingCol="rest", seed=seed).fit(rest)
    points = materialise(model.userFactors.select("id", array_to_vector(F.col("features").cast("array<double>")).alias("features")))
    clusters = KMeans(k=tastes, seed=seed, initMode="random", maxIter=10, predictionCol="taste").fit(points)
    typical = F.array(*[F.array(*[F.lit(float(x)) for x in center]) for center in clusters.clusterCenters()])
    fit = lambda taste: F.aggregate(F.zip_with(taste, "features", lambda a, b: a * b), F.col("p_offset"), lambda total, x: total + x)
    scores = (products.join(model.itemFactors, F.col("item") == F.col("id"))
              .withColumn("features", F.col("features").cast("array<double>")).select("asin", F.transform(typical, fit).alias("scores")))
    taste = clusters.transform(points).select(F.col("id").cast("long").alias("user"), "taste")
    return TasteModel(mean, materialise(reviewers.join(taste, "user").select("reviewerID", "offset", "taste")), materialise(scores))


def product_recommendations(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Per reviewer with a known rating: the ``k`` products they have not reviewed and would probably rate highest.

    Fewer rows if fewer such products exist. ``score`` is the predicted rating.
    """
    model = fit_tastes(reviewer_ratings(reviews))
    if model is None:
        return reviews.sparkSession.createDataFrame([], "reviewerID string, rank int, asin string, score double")
    return model.recommend(reviews.where(F.col("asin").isNotNull()), k)
