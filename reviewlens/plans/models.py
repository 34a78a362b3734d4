"""Rating models: a regression tree on the example features, with depth tuning.

Examples carry their features as ``ARRAY<DOUBLE>``; ``array_to_vector``
converts them in the JVM. Splits are keyed on ``row_id`` so they do not depend
on partitioning, and the inputs of repeated fits are cached once.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.stats import array_means

DEPTHS = (5, 7, 9, 12)
SPLIT_SEED = 42
VALID_SHARE = 0.25


def _vectors(df: DataFrame) -> DataFrame:
    return df.select("row_id", array_to_vector("features").alias("features"), "overall")


def unit_hash(key: Column, seed: int) -> Column:
    """A pseudo-random number in [0, 1) from a key and a seed, stable across partitionings."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), key)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def holdout_split(examples: DataFrame, seed: int = SPLIT_SEED, valid_share: float = VALID_SHARE) -> DataFrame:
    """Each example's side, 'train' or 'valid', from a hash of its row_id and the seed."""
    side = F.when(unit_hash(F.col("row_id"), seed) < valid_share, "valid").otherwise("train")
    return examples.withColumn("side", side)


def fit_tree(train: DataFrame, max_depth: int = 5, seed: int = SPLIT_SEED,
             min_leaf_rows: int = 1) -> DecisionTreeRegressionModel:
    """A regression tree of ``overall`` on ``features`` (given as arrays)."""
    # Caching node ids lets deep trees skip re-walking every example at each
    # level; MLlib checkpoints that cache into the session's checkpoint folder.
    tree = DecisionTreeRegressor(featuresCol="features", labelCol="overall", maxDepth=max_depth, seed=seed,
                                 minInstancesPerNode=min_leaf_rows, cacheNodeIds=True)
    return tree.fit(_vectors(train))


def predict(model: DecisionTreeRegressionModel, examples: DataFrame) -> DataFrame:
    """(row_id, overall, prediction) for every example."""
    return model.transform(_vectors(examples)).select("row_id", "overall", "prediction")


def rmse(scored: DataFrame, label: str = "overall", prediction: str = "prediction") -> Column:
    """Root mean squared error as an aggregate column."""
    return F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2)))


def rmse_value(scored: DataFrame) -> float | None:
    """The RMSE of a scored table as a number (one aggregate row reaches the driver)."""
    return scored.agg(rmse(scored).alias("e")).first()["e"]


def tree_predictions(train: DataFrame, test: DataFrame, max_depth: int = 5) -> DataFrame:
    """Fit a depth-``max_depth`` tree on all of ``train`` and score ``test``."""
    return predict(fit_tree(train, max_depth), test)


def rating_model(train: DataFrame, test: DataFrame, max_depth: int = 5) -> DataFrame:
    """One row: the test RMSE of a depth-``max_depth`` tree."""
    scored = tree_predictions(train, test, max_depth)
    return scored.agg(rmse(scored).alias("test_rmse"))


def choose_depth(errors: dict[int, float | None]) -> int:
    """The depth with the lowest validation error, ties to the smaller depth; missing errors lose."""
    return min(errors, key=lambda d: (float("inf") if errors[d] is None else errors[d], d))


def select_depth(train: DataFrame, depths=DEPTHS, seed: int = SPLIT_SEED):
    """Fit one tree per depth on the 'train' side and score the 'valid' side.

    Returns the per-depth table (depth, valid_rmse, chosen) and the fitted
    models; the lowest validation RMSE wins, ties to the smaller depth.
    """
    split = holdout_split(train, seed)
    fit_side = split.where(F.col("side") == "train").drop("side").cache()
    valid_side = split.where(F.col("side") == "valid").drop("side").cache()
    try:
        models, errors = {}, {}
        for d in depths:
            models[d] = fit_tree(fit_side, d, seed)
            errors[d] = rmse_value(predict(models[d], valid_side))
    finally:
        fit_side.unpersist()
        valid_side.unpersist()
    best = choose_depth(errors)
    spark = train.sparkSession
    table = spark.createDataFrame([(d, errors[d], d == best) for d in depths],
                                  "depth int, valid_rmse double, chosen boolean")
    return table, models, best


def rating_model_tuned(train: DataFrame, test: DataFrame, depths=DEPTHS, seed: int = SPLIT_SEED) -> DataFrame:
    """Validation RMSE per depth and the test RMSE of the chosen depth's tree (not refitted)."""
    table, models, best = select_depth(train, depths, seed)
    scored = predict(models[best], test)
    errs = {r.depth: r.valid_rmse for r in table.collect()}
    return scored.agg(rmse(scored).alias("test_rmse")).select(
        "test_rmse", *[F.lit(errs[d]).cast("double").alias(f"valid_rmse_depth_{d}") for d in depths])


def baseline_rmse(train: DataFrame, test: DataFrame) -> DataFrame:
    """Error of always predicting the mean training rating."""
    mean = train.agg(F.avg("overall")).scalar()
    scored = test.select("overall", mean.alias("m"))
    return scored.agg(F.any_value("m").alias("train_mean"), F.count(F.lit(1)).alias("test_rows"),
                      F.sqrt(F.avg(F.pow(F.col("overall") - F.col("m"), 2))).alias("test_rmse"))


def rating_feature_means(train: DataFrame) -> DataFrame:
    """Element-wise mean of the feature arrays, one row per position."""
    return array_means(train, "features")


# Reference SQL (DuckDB dialect) over the example tables, stating each result.

BASELINE_RMSE_SQL = """
WITH m AS (SELECT avg(overall) AS train_mean FROM rating_train)
SELECT any_value(m.train_mean) AS train_mean, count(*)::BIGINT AS test_rows,
       sqrt(avg((t.overall - m.train_mean) ^ 2)) AS test_rmse
FROM rating_test t, m
"""

RATING_FEATURE_MEANS_SQL = """
SELECT (i - 1)::INTEGER AS position, avg(features[i]) AS mean
FROM (SELECT features, generate_subscripts(features, 1) AS i FROM rating_train)
GROUP BY i
"""
