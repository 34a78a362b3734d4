"""Exact quantiles that scale with the number of distinct values.

Spark's exact ``percentile`` aggregate keeps one entry per distinct value and
merges them all in one task. That is right for counts, years, votes or
two-decimal prices, whose distinct values are few whatever the row count, but
not for a continuous column with hundreds of millions of distinct values.

:func:`exact_quantiles` keeps the one-pass aggregate when a column has few
distinct values (estimated with HyperLogLog). Otherwise it selects the order
statistics it needs:

1. reduce the column to (value, rows) pairs, so repeats cost nothing;
2. cut the distinct values into ranges at approximate quantile bounds and
   count rows per range (one small row per range reaches the driver);
3. locate the ranges holding the wanted ranks and sort only those, each in
   its own task, with a running row count.

The result equals linear interpolation between order statistics at position
``p * (n - 1)``, as the one-pass aggregate gives.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import is_known

# Above this many distinct values one task would hold too much for a one-pass merge.
MAX_VALUES_PER_TASK = 2_000_000


def _interpolate(position: float, lower: float, upper: float) -> float:
    low = math.floor(position)
    if lower == upper or position == low:
        return float(lower)
    return (math.ceil(position) - position) * lower + (position - low) * upper


def _targets(n: int, probs: Sequence[float]) -> list[tuple[float, int, int]]:
    out = []
    for p in probs:
        pos = p * (n - 1)
        out.append((pos, math.floor(pos), math.ceil(pos)))
    return out


def select_order_statistics(values: DataFrame, col: str, ranks: Sequence[int],
                            max_values_per_task: int = MAX_VALUES_PER_TASK) -> dict[int, float]:
    """The values at the given 0-based ranks (in ascending order) of a column without NULLs."""
    freq = (values.groupBy(col).agg(F.count(F.lit(1)).alias("_rows"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        distinct = freq.count()
        buckets = max(1, math.ceil(distinct / max_values_per_task) * 4)
        if buckets > 1:
            probs = [i / buckets for i in range(1, buckets)]
            bounds = sorted(set(freq.stat.approxQuantile(col, probs, 1.0 / (4 * buckets))))
            splitter = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol=col, outputCol="_bucket")
            bucketed = splitter.transform(freq.withColumn(col, F.col(col).cast("double")))
        else:
            bucketed = freq.withColumn("_bucket", F.lit(0.0))
        sizes = sorted((r["_bucket"], r["rows"]) for r in
                       bucketed.groupBy("_bucket").agg(F.sum("_rows").alias("rows")).collect())
        start, where = 0, {}
        for bucket, rows in sizes:
            for rank in ranks:
                if start <= rank < start + rows:
                    where[rank] = (bucket, rank - start)
            start += rows
        wanted = sorted({b for b, _ in where.values()})
        ordered = (bucketed.where(F.col("_bucket").isin(wanted))
                   .withColumn("_upto", F.sum("_rows").over(
                       Window.partitionBy("_bucket").orderBy(col)
                       .rowsBetween(Window.unboundedPreceding, Window.currentRow))))
        picks = None
        for rank, (bucket, local) in where.items():
            hit = (ordered.where((F.col("_bucket") == bucket) & (F.col("_upto") - F.col("_rows") <= local)
                                 & (F.col("_upto") > local))
                   .select(F.lit(rank).alias("rank"), F.col(col).cast("double").alias("value")))
            picks = hit if picks is None else picks.unionByName(hit)
        found = {r["rank"]: r["value"] for r in picks.collect()} if picks is not None else {}
    finally:
        freq.unpersist()
    return found


def few_values(distinct_estimate: int, max_values_per_task: int = MAX_VALUES_PER_TASK) -> bool:
    """Whether a column's distinct values fit a one-pass exact percentile merge."""
    return distinct_estimate <= max_values_per_task // 2


def selected_quantiles(df: DataFrame, col: str, probs: Sequence[float], n: int,
                       max_values_per_task: int = MAX_VALUES_PER_TASK) -> list[float | None]:
    """Exact quantiles of a column with ``n`` known values, by selecting order statistics."""
    if n == 0:
        return [None for _ in probs]
    known = df.select(F.col(col).cast("double").alias(col)).where(is_known(col))
    targets = _targets(n, probs)
    ranks = sorted({r for _, lo, hi in targets for r in (lo, hi)})
    values = select_order_statistics(known, col, ranks, max_values_per_task)
    return [_interpolate(pos, values[lo], values[hi]) for pos, lo, hi in targets]


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                    max_values_per_task: int = MAX_VALUES_PER_TASK) -> list[float | None]:
    """Exact quantiles of a column (NULL and NaN skipped), linear between order statistics."""
    known = df.select(F.col(col).cast("double").alias(col)).where(is_known(col))
    stats = known.agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct(col).alias("d")).first()
    n, d = stats["n"], stats["d"]
    if n == 0:
        return [None for _ in probs]
    if few_values(d, max_values_per_task):
        row = known.agg(F.percentile(col, F.array(*[F.lit(float(p)) for p in probs])).alias("q")).first()
        return [float(x) for x in row["q"]]
    return selected_quantiles(known, col, probs, n, max_values_per_task)
