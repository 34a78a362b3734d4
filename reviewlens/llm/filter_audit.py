"""How document filters interact: what each removes in every order in which they could run.

Each filter leaves one table with the ids of the rows that fail it. What a filter removes
depends only on which filters ran before it, not on their order. So every failure is listed
once for each set of other filters, and two joins answer all sets at once: a left-anti join
with the ids that the set has removed leaves the filter's own removals, and a left-semi join
its redundant failures. Every order of the filters is then a walk through these counts.

Joins on rows or texts ask for sort-merge joins: ids take little room in files, so Spark would take
long lists of them for small tables and gather them, once for each set of filters, in the driver's memory.
"""

from __future__ import annotations

from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import WORD_PATTERN, stored

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> Column:
    """Names of the filters that a text fails: A short, B repetitive, C upper-case, D symbols."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WORD_PATTERN.replace("[^", "[")), "")
    fails = F.struct(F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct"))
    few = lambda w: F.array(
        F.when(w["words"] < 100, F.lit("A")), F.when(100 * w["distinct"] < 80 * w["words"], F.lit("B")),
        F.when(100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text), F.lit("C")),
        F.when(text.rlike("[#$%&*|]"), F.lit("D")))
    return F.array_compact(F.flatten(F.transform(F.array(fails), few)))


def later_copies(rows: DataFrame) -> DataFrame:
    """Rows of (doc_id, digest, ...) whose digest a row with a smaller ``doc_id`` has too."""
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return rows.join(first.select("digest", "first").hint("merge"), "digest").where("doc_id > first")


def interactions(rows: DataFrame, failures: dict[str, DataFrame]) -> DataFrame:
    """Counts for each ``part``, order of the filters and step, zeros included.

    ``rows`` has ``row`` (unique) and ``part``; each table of ``failures`` has the ``row``, ``part``, ``good`` and
    ``toxic`` of the rows that fail the filter it is named for. Returns part, filter_order, step (from 1) and, as
    long numbers, ``kept`` after the step, ``removed`` by it, ``redundant`` (failing, but removed earlier),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed and marked so), and
    ``shapley``: the filter's removals, summed over all orders.
    """
    names = sorted(failures)
    if len(names) > 8 or any(len(n) != 1 for n in names):
        raise ValueError("at most eight filters with names of one letter can be tried in every order")
    subsets = ["".join(c) for size in range(len(names) + 1) for c in combinations(names, size)]
    every = lambda which: F.explode(F.array(*[F.lit(s) for s in which])).alias("before")
    failed = removed = None
    for name in names:
        ids = failures[name]
        own = ids.select("row", "part", "good", "toxic", F.lit(name).alias("filter"), every([s for s in subsets if name not in s]))
        gone = ids.select("row", every([s for s in subsets if name in s]))
        failed, removed = (own, gone) if failed is None else (failed.union(own), removed.union(gone))
    removed = removed.hint("merge")
    new = failed.join(removed, ["row", "before"], "left_anti").groupBy("part", "filter", "before").agg(
        F.count("*").alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost"))
    old = failed.join(removed, ["row", "before"], "left_semi").groupBy("part", "filter", "before").agg(F.count("*").alias("redundant"))

    spark, n = rows.sparkSession, len(names)
    orders = ["".join(p) for p in permutations(names)]
    weights = {s: factorial(len(s)) * factorial(n - 1 - len(s)) for s in subsets if len(s) < n}
    steps = spark.createDataFrame(
        [(order, i + 1, order[i], "".join(sorted(order[:i]))) for order in orders for i in range(n)],
        "filter_order string, step int, filter string, before string")
    cases = F.explode(F.array(*[F.struct(F.lit(f).alias("filter"), F.lit(s).alias("before"), F.lit(len(s)).alias("size"),
                                         F.lit(w).alias("weight")) for s, w in weights.items() for f in names if f not in s]))
    parts = rows.groupBy("part").agg(F.count("*").alias("rows")).select("part", "rows", cases.alias("c")).select("part", "rows", "c.*")
    known = parts.join(new, ["part", "filter", "before"], "left").join(old, ["part", "filter", "before"], "left").fillna(0)
    known = stored(known, "filter-steps")  # a few counts for each part
    totals = known.groupBy("part", "filter").agg(
        F.sum(F.when(F.col("size") == n - 1, F.col("removed"))).alias("unique_fails"), F.sum(F.col("weight") * F.col("removed")).alias("shapley"))
    walked = F.broadcast(steps).join(known.join(totals, ["part", "filter"]), ["filter", "before"])
    lost = walked.groupBy("part", "filter_order").agg(F.collect_list(F.struct("step", "removed")).alias("walk"))
    kept = F.col("rows") - F.aggregate("walk", F.lit(0).cast("long"), lambda total, w: total + F.when(w["step"] <= F.col("step"), w["removed"]).otherwise(0))
    return walked.join(lost, ["part", "filter_order"]).withColumn("kept", kept).select(
        "part", "filter_order", "step", *[F.col(c).cast("long").alias(c) for c in COUNTS])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The result of :func:`interactions` for five filters over all rows of ``docs`` (doc_id, text, lang).

    A: under 100 words. B: under 80% different words. C: over 10% upper-case letters A-Z. D: one of ``# $ % & * |``.
    E: a row with a smaller id has the same text. Parts are languages. NULL text and NULL language are empty;
    repeated rows count each time and don't make each other copies; rows without an id are never copies.
    ``labels`` (doc_id, quality, toxic) may lack rows or repeat them; one with a 1 is enough. No rows give no result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(F.col("text")).alias("fails"),
                              F.sha2(text, 256).alias("digest")), "filter-rows")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")).hint("merge")
    failures = {name: rows.where(F.array_contains("fails", name)) for name in "ABCD"} | {"E": later_copies(rows)}
    known = lambda flag: F.coalesce(flag, F.lit(False)).alias(flag)
    tables = {name: stored(failing.join(marks, "doc_id", "left").select("row", "part", known("good"), known("toxic")), f"fails-{name}")
              for name, failing in failures.items()}
    return interactions(rows.select("row", "part"), tables)
