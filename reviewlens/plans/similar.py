"""Products whose titles mean nearly the same, by the cosine of their title vectors."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import tokenize
from ..operators.neighbours import nearest_vectors
from ..session import materialise
from .embeddings import VECTOR_SIZE, TitleEmbedding

RESULT = "asin string, titleVector array<double>, similar_asins array<string>, similarities array<double>"


def product_vectors(embedding: TitleEmbedding, processed: DataFrame) -> DataFrame:
    """(asin, titleVector): the mean title vector of each product's titled rows; products with only zeros are left out."""
    titled = processed.where("title <> 'unknown'").select("asin", tokenize("title").alias("titleArray"))
    mean = F.array(*[F.avg(F.get("titleVector", F.lit(i))) for i in range(VECTOR_SIZE)])
    return (replace(embedding, tokens=titled).title_vectors().groupBy("asin").agg(mean.alias("titleVector"))
            .where(F.exists("titleVector", lambda x: x != 0)))


def similar_products(vectors: DataFrame, k: int = 10) -> DataFrame:
    """Per row of ``vectors`` (asin, titleVector): the ``k`` most similar others and their cosines, most similar first.

    Many products share a title, so only different vectors are compared. Of the products with one vector,
    the first ``k + 1`` stand for all, which is enough for every list.
    """
    vectors = materialise(vectors)
    first = F.row_number().over(Window.partitionBy("titleVector").orderBy("asin"))
    members = (vectors.withColumn("place", first).where(F.col("place") <= k + 1)
               .groupBy("titleVector").agg(F.array_sort(F.collect_list("asin")).alias("asins")))
    length = F.sqrt(F.aggregate("titleVector", F.lit(0.0), lambda total, x: total + x * x))
    groups = materialise(members.withColumn("id", F.monotonically_increasing_id()).withColumn("length", length)
                         .withColumn("unit", F.transform("titleVector", lambda x: x / F.col("length"))))
    near = nearest_vectors(groups.select("id", F.col("unit").alias("vector")), k)
    with_distance = lambda distance: F.transform("asins", lambda a: F.struct(distance.alias("distance"), a.alias("asin")))
    others = (near.select("id", F.explode("found").alias("f")).select(F.col("id").alias("of"), "f.distance", "f.id")
              .join(groups.select("id", "asins"), "id").groupBy("of")
              .agg(F.flatten(F.collect_list(with_distance(F.col("distance")))).alias("others")))
    own = with_distance(F.lit(0.0))
    options = groups.join(others, F.col("id") == F.col("of"), "left").select(
        F.col("titleVector").alias("_vector"), F.array_sort(F.concat(own, F.coalesce("others", F.array().cast("array<struct<distance:double,asin:string>>")))).alias("options"))
    chosen = F.slice(F.filter("options", lambda o: o["asin"] != F.col("asin")), 1, k)
    return (vectors.join(options, F.col("titleVector") == F.col("_vector")).withColumn("chosen", chosen)
            .select("asin", "titleVector", F.col("chosen.asin").alias("similar_asins"),
                    F.transform("chosen", lambda c: 1 - c["distance"]).alias("similarities")))
