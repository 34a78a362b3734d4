"""Category encoding: index, one-hot vectors and a principal-component projection.

Fitting is done by MLlib estimators (StringIndexer counts labels with a
distributed aggregation; PCA builds its covariance with a tree aggregate). The
fitted state - one label per category and a K x k component matrix - is small
and bounded by the number of categories, not by the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import OneHotEncoder, PCA, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_category_index(processed: DataFrame):
    """A StringIndexer model: 0 for the most frequent category, ties by code-point order."""
    return StringIndexer(inputCol="category", outputCol="categoryIndex",
                         stringOrderType="frequencyDesc").fit(processed)


def category_index(processed: DataFrame, model=None) -> DataFrame:
    """Per distinct category: its processed rows and its index."""
    model = model or fit_category_index(processed)
    return (model.transform(processed).groupBy("category", "categoryIndex")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("category", "rows", F.col("categoryIndex").cast("int").alias("categoryIndex")))


@dataclass
class CategoryEncoding:
    """Fitted index, one-hot and PCA stages and the encoded rows."""

    encoded: DataFrame
    labels: list[str]
    components: int | None

    def one_hot(self) -> DataFrame:
        return self.encoded.select("asin", "category", F.col("categoryIndex").cast("int").alias("categoryIndex"),
                                   vector_to_array("categoryOneHot").alias("categoryOneHot"))

    def pca(self) -> DataFrame:
        return self.encoded.select("asin", "category", F.col("categoryPCA").alias("categoryPCA"))


def encode_categories(processed: DataFrame, k: int | None = 15) -> CategoryEncoding:
    """Index, one-hot encode (no slot dropped) and, when ``k`` is set, project on ``k`` components.

    The projection does not centre the data, as MLlib's PCA transform does
    not. Component signs are fixed so that each component's largest-magnitude
    loading is positive, which makes the output repeatable.
    """
    # The fits scan the processed rows twice (labels, covariance); keep the
    # three narrow columns around instead of decoding the catalogue again.
    source = processed.select("asin", "category").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        index_model = fit_category_index(source)
        labels = list(index_model.labels)
        if k is not None and not 1 <= k <= len(labels):
            raise ValueError(f"PCA needs 1 <= k <= number of categories; k={k}, categories={len(labels)}")
        one_hot_model = OneHotEncoder(inputCols=["categoryIndex"], outputCols=["categoryOneHot"],
                                      dropLast=False).fit(index_model.transform(source))
        pca_model = (PCA(k=k, inputCol="categoryOneHot", outputCol="_pca")
                     .fit(one_hot_model.transform(index_model.transform(source))) if k is not None else None)
    finally:
        source.unpersist()
    one_hot = one_hot_model.transform(index_model.transform(processed))
    if pca_model is None:
        return CategoryEncoding(one_hot, labels, None)
    pc = pca_model.pc.toArray()
    pivot = np.abs(pc).argmax(axis=0)
    signs = [1.0 if pc[pivot[j], j] >= 0 else -1.0 for j in range(pc.shape[1])]
    sign_arr = F.array(*[F.lit(s) for s in signs])
    projected = pca_model.transform(one_hot).withColumn(
        "categoryPCA", F.zip_with(vector_to_array("_pca"), sign_arr, lambda x, s: x * s)).drop("_pca")
    return CategoryEncoding(projected, labels, k)


def one_hot_mean(encoding: CategoryEncoding) -> DataFrame:
    """Per one-hot position: its category and the mean of that element over all rows."""
    spark = encoding.encoded.sparkSession
    if not encoding.labels:
        return spark.createDataFrame([], "position int, category string, mean double")
    means = (encoding.encoded.agg(Summarizer.mean(F.col("categoryOneHot")).alias("m"))
             .select(F.posexplode(vector_to_array("m")).alias("position", "mean")))
    labels = spark.createDataFrame(list(enumerate(encoding.labels)), "position int, category string")
    return (means.join(labels, "position")
            .select(F.col("position").cast("int").alias("position"), "category", "mean"))


def encoding_report(encoding: CategoryEncoding) -> DataFrame:
    """count_total and the element-wise means of the one-hot and projected vectors."""
    df = encoding.encoded
    aggs = [F.count(F.lit(1)).alias("count_total"),
            vector_to_array(Summarizer.mean(F.col("categoryOneHot"))).alias("meanVector_categoryOneHot")]
    if encoding.components:
        k = encoding.components
        aggs.append(F.array(*[F.avg(F.col("categoryPCA")[i]) for i in range(k)])
                    .alias("meanVector_categoryPCA"))
    return df.agg(*aggs)
