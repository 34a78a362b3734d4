"""Summary-statistics operators.

Every summary is one aggregation pass (Spark combines partial aggregates on
the map side, so hot keys and large tables cost one narrow shuffle), followed
by a reshape of a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.cleaning import is_known
from ..functions.numeric import round_half_even
from .quantiles import MAX_VALUES_PER_TASK, few_values, selected_quantiles

DESCRIBE_STATS = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")


def _known(c: str, df: DataFrame) -> Column:
    """The column as double, NULL when NULL or NaN."""
    col = F.col(c).cast("double")
    return F.when(is_known(col), col)


def describe(df: DataFrame, cols: Sequence[str], exact: bool = True,
             accuracy: int = 10000, stats: Sequence[str] = DESCRIBE_STATS,
             label: str = "column_name", max_values_per_task: int = MAX_VALUES_PER_TASK) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column, one row per column.

    NULL and NaN are skipped. Exact quartiles interpolate linearly at position
    ``p * (n - 1)``. They come from one ``percentile`` pass over the columns
    whose distinct values are few, and from order-statistic selection (see
    :mod:`reviewlens.operators.quantiles`) for the others, so no task ever
    merges an unbounded set of values. With ``exact=False`` they come from
    Spark's ``percentile_approx`` sketch in the same single pass as the rest.
    """
    if not exact:
        return _describe_one_pass(df, cols, accuracy, stats, label)
    # Several passes read the input; keep it rather than recompute it (for a
    # per-reviewer profile, that would mean re-reading all reviews each time).
    # The result is built from collected figures, so the input can go after.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _describe_exact(df, cols, stats, label, max_values_per_task)
    finally:
        df.unpersist()


def _describe_exact(df: DataFrame, cols: Sequence[str], stats: Sequence[str], label: str,
                    max_values_per_task: int) -> DataFrame:
    spark = df.sparkSession
    moments = []
    for i, c in enumerate(cols):
        v = _known(c, df)
        moments += [F.count(v).alias(f"c{i}_count"), F.avg(v).alias(f"c{i}_mean"),
                    F.stddev_samp(v).alias(f"c{i}_std"), F.min(v).alias(f"c{i}_min"),
                    F.max(v).alias(f"c{i}_max"), F.approx_count_distinct(v).alias(f"c{i}_distinct")]
    first = df.agg(*moments).first()
    probs = (0.25, 0.5, 0.75)
    few = [i for i in range(len(cols)) if few_values(first[f"c{i}_distinct"], max_values_per_task)]
    quartiles: dict[int, list] = {}
    if few:
        row = df.agg(*[F.percentile(_known(cols[i], df), F.array(*[F.lit(p) for p in probs])).alias(f"q{i}")
                       for i in few]).first()
        quartiles = {i: (list(row[f"q{i}"]) if row[f"q{i}"] is not None else [None] * 3) for i in few}
    for i, c in enumerate(cols):
        if i not in quartiles:
            quartiles[i] = selected_quantiles(df, c, probs, first[f"c{i}_count"], max_values_per_task)
    rows = []
    for i, c in enumerate(cols):
        q = quartiles[i]
        values = {"count": first[f"c{i}_count"], "mean": first[f"c{i}_mean"], "std": first[f"c{i}_std"],
                  "min": first[f"c{i}_min"], "p25": q[0], "p50": q[1], "p75": q[2], "max": first[f"c{i}_max"]}
        rows.append((c, *[values[s] if s == "count" else (None if values[s] is None else float(values[s]))
                          for s in stats]))
    schema = T.StructType([T.StructField(label, T.StringType())] + [
        T.StructField(s, T.LongType() if s == "count" else T.DoubleType()) for s in stats])
    return spark.createDataFrame(rows, schema)


def _describe_one_pass(df: DataFrame, cols: Sequence[str], accuracy: int, stats: Sequence[str],
                       label: str) -> DataFrame:
    aggs = []
    for i, c in enumerate(cols):
        v = _known(c, df)
        aggs += [
            F.count(v).alias(f"c{i}_count"), F.avg(v).alias(f"c{i}_mean"),
            F.stddev_samp(v).alias(f"c{i}_std"), F.min(v).alias(f"c{i}_min"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"c{i}_pct"), F.max(v).alias(f"c{i}_max"),
        ]
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        pct = F.col(f"c{i}_pct")
        values = {
            "count": F.col(f"c{i}_count"), "mean": F.col(f"c{i}_mean"),
            "std": F.col(f"c{i}_std"), "min": F.col(f"c{i}_min"),
            "p25": pct[0].cast("double"), "p50": pct[1].cast("double"),
            "p75": pct[2].cast("double"), "max": F.col(f"c{i}_max"),
        }
        rows.append(F.struct(F.lit(c).alias(label), *[values[s].alias(s) for s in stats]))
    return wide.select(F.inline(F.array(*rows)))


def round_stats(df: DataFrame, cols: Sequence[str], digits: int = 2) -> DataFrame:
    """Round the given double columns half to even on their exact binary value."""
    return df.withColumns({c: round_half_even(F.col(c), digits) for c in cols})


def moment_summary(df: DataFrame, cols: Sequence[str], with_stddev: bool = False) -> DataFrame:
    """count_total, and mean, sample variance and null count of each column, one row.

    The report shape of the feature tasks: ``mean_X``, ``variance_X``
    (divisor n - 1), optionally ``stddev_X``, and ``numNulls_X``.
    """
    aggs = [F.count(F.lit(1)).alias("count_total")]
    for c in cols:
        aggs.append(F.avg(c).alias(f"mean_{c}"))
        aggs.append(F.var_samp(c).alias(f"variance_{c}"))
        if with_stddev:
            aggs.append(F.stddev_samp(c).alias(f"stddev_{c}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"numNulls_{c}"))
    return df.agg(*aggs)


def null_percentages(df: DataFrame, missing: dict[str, Column], table_name: str) -> DataFrame:
    """Percent of rows where each ``missing[name]`` predicate holds, one row per column."""
    total = F.count(F.lit(1))
    aggs = [total.alias("_total")] + [F.count_if(pred).alias(f"m{i}") for i, pred in enumerate(missing.values())]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"),
                     F.try_divide(F.col(f"m{i}") * F.lit(100.0), F.col("_total")).alias("percent_missing"))
            for i, name in enumerate(missing)]
    return wide.select(F.inline(F.array(*rows)))


def pearson_from_moments(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column,
                         sxy: Column, constant: Column | None = None) -> Column:
    """Pearson correlation from summed moments; NULL below two points or with zero variance.

    ``constant`` should be true when either variable is exactly constant
    (min equals max): the summed squares of a constant fractional value need
    not cancel exactly, so zero variance is decided on the values themselves.
    """
    cxy = sxy - sx * sy / n
    vxx = sxx - sx * sx / n
    vyy = syy - sy * sy / n
    ok = (n >= 2) & (vxx > 0) & (vyy > 0)
    if constant is not None:
        ok = ok & ~constant
    return F.when(ok, cxy / F.sqrt(vxx * vyy))


def array_means(df: DataFrame, col: str, position: str = "position", mean: str = "mean") -> DataFrame:
    """Element-wise mean of an array column, one row per position.

    ``posexplode`` turns each array into (position, value) rows that Spark
    aggregates with map-side combining, so no vector is ever gathered whole.
    """
    return (df.select(F.posexplode(col).alias(position, "_v"))
            .groupBy(position).agg(F.avg("_v").alias(mean))
            .select(F.col(position).cast("int").alias(position), mean))
