"""Mixing document sources to target weights by weighted sampling without replacement.

Each source gets a word budget. Whole passes over a source (epochs) come first;
what is left of the budget goes to documents in the order of exponential keys
``-ln(u) / quality`` (Efraimidis and Spirakis), so better documents tend to
come earlier. ``u`` is a hash of the id, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared import WORD_PATTERN

#: Keys are cut into this many ranges for each factor of e, which are sorted apart from each other.
KEY_RANGES = 1024
#: Quality weights beyond these bounds count as the bound.
LEAST_WEIGHT, MOST_WEIGHT = 1e-9, 1e9


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def punctuation_weight(text: Column) -> Column:
    """A quality weight in (0, 1]: falls with the number of ASCII symbols for each word."""
    text = F.coalesce(text, F.lit(""))
    symbols = F.regexp_count(text, F.lit(r"[!-/:-@\[-`{-~]"))
    return 1.0 / (1.0 + symbols / F.greatest(F.lit(1), word_count(text)))


def key_range(key: Column) -> Column:
    """The number of the range that an exponential key lies in, rising with the key.

    The logarithm of ``-ln(u)`` has a density of at most 1/e, and a weight only shifts it. So whatever the
    weights are, a range is expected to hold at most one of ``e * KEY_RANGES`` documents of a source.
    """
    return F.floor(F.log(key) * KEY_RANGES)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """Word budgets: (source, source_size) to the same with ``target``.

    Sources in code-point order, NULL last, take the weights in turn and share
    ``share`` times all words. No budget exceeds ``max_epochs`` times its
    source; the excess goes to the others by weight. So each target is
    ``min(cap, level * weight)``, and the level follows from running sums over the
    sources in the order in which they reach their cap. One row per source.
    """
    if not 0 < share <= max_epochs:
        raise ValueError("share must be positive and at most max_epochs")
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    choices = F.array(*map(F.lit, weights))
    ranked = (sizes.withColumn("_weight", F.element_at(choices, ((F.row_number().over(turn) - 1) % len(weights) + 1)))
              .withColumn("_cap", F.col("source_size") * max_epochs))
    by_cap = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # The level if all sources before this one are at their cap; it holds from the first source that stays below its own.
    level = ranked.withColumn("_level", left / weight_left)
    level = level.withColumn("_level", F.min(F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.struct(
        F.col("_cap") / F.col("_weight"), F.col("_level")))).over(everything)["_level"])
    target = F.least(F.col("_cap"), F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap")))
    return level.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, weight: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", seed: int = 0, **budget) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target`` and ``taken`` (words the mix takes, repeats counted).

    ``weight`` is the quality weight (default: :func:`punctuation_weight`);
    NULL, NaN or non-positive weights count as very small. Documents are taken whole;
    the one at the edge of the budget is in if at least half of it fits. Empty and NULL
    texts have size 0 and take nothing. Repeated rows count each time. A large
    source is sorted in ranges of keys, never in one task. Input columns named
    like a result column are replaced.
    """
    weight = punctuation_weight(F.col(f"`{text_col}`")) if weight is None else weight
    weight = F.nanvl(F.coalesce(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    weight = F.least(F.greatest(weight, F.lit(LEAST_WEIGHT)), F.lit(MOST_WEIGHT))
    new = ["size", "source_size", "target", "taken"]
    unit = (F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{id_col}`")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = (docs.drop(*(set(new) - {id_col, text_col, source_col})).withColumn("_key", -F.log(unit) / weight)
            .withColumn("size", word_count(F.col(f"`{text_col}`")))
            .withColumn("_range", key_range(F.col("_key"))))
    source = F.col(f"`{source_col}`")
    ranges = rows.groupBy(source.alias("source"), "_range").agg(F.sum("size").alias("_range_size"))
    earlier = (Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("_range_size").alias("source_size")), **budget)
    ranges = (ranges.withColumn("_before", F.coalesce(F.sum("_range_size").over(earlier), F.lit(0)))
              .join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
              .select(F.col("source").alias("_source"), F.col("_range").alias("_r"), "_before", "source_size", "target"))
    joined = rows.join(ranges, source.eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_r")))
    within = (Window.partitionBy("_source", "_r").orderBy("_key", F.col(f"`{id_col}`"), "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    epochs = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    rest = F.col("target") - epochs * F.col("source_size")
    middle = F.col("_before") + F.sum("size").over(within) - F.col("size") / 2
    return (joined.withColumn("taken", (F.col("size") * (epochs + (middle <= rest).cast("long"))).cast("long"))
            .drop("_key", "_range", "_source", "_r", "_before"))
