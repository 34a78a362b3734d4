import math
import re

import pytest
from pyspark.sql import functions as F

from reviewlens.llm.mixing import KEY_RANGES, key_range, mix_sources, source_targets

WEIGHTS = (5.0, 2.0, 1.0)


def brute_force_targets(sizes, share=1.5, most=2.0):
    """Share out by weight again and again, until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(order)}
    capped, left = {}, share * sum(sizes.values())
    while True:
        free = [s for s in order if s not in capped]
        total = sum(weight[s] for s in free)
        given = {s: left * weight[s] / total for s in free}
        over = [s for s in free if given[s] > most * sizes[s]]
        if not over:
            return capped | given
        for s in over:
            capped[s] = most * sizes[s]
            left -= capped[s]


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 10, "b": 500, "c": 90, None: 300}, {"only": 7},
    {"a": 1, "b": 1, "c": 1, "d": 10_000}, {"a": 0, "b": 50}])
def test_targets_match_repeated_sharing(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(df).collect()}
    assert found == pytest.approx(brute_force_targets(sizes))


def documents(spark):
    rows = [(i, "w " * (i % 37 + 1) + "end", f"s{min(i % 10, 3)}") for i in range(2000)]
    rows += [(5000, None, "s0"), (5001, "", None), (5002, "  two\x0bthree", None), (7, "w end", "s3"), (7, "w end", "s3")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_budgets_are_met_by_whole_documents(spark):
    rows, df = documents(spark)
    found = mix_sources(df).collect()
    assert sorted(r.size for r in found) == sorted(len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for _, t, _ in rows)
    by_source = {}
    for r in found:
        assert r.taken in (0, r.size, 2 * r.size)
        x = by_source.setdefault(r.source, [r.target, r.source_size, 0, 0])
        x[2] += r.taken
        x[3] += r.size
    for target, size, taken, total in by_source.values():
        assert size == total and abs(taken - target) <= 40
    again = mix_sources(df.repartition(7)).collect()
    assert sorted((r.doc_id, r.size, r.taken) for r in found) == sorted((r.doc_id, r.size, r.taken) for r in again)


def test_better_documents_come_first(spark):
    rows = [(i, "good words here" if i % 2 else "#### $$$$ %%%%", "a") for i in range(2000)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.3).collect()
    taken = [sum(r.taken for r in found if r.doc_id % 2 == k) for k in (0, 1)]
    assert taken[1] > 3 * taken[0]


def brute_force_draw(rows, weights, share):
    """Documents of one source in the order of their keys, until the one whose middle is beyond the budget."""
    budget, taken, before = share * sum(size for _, size, _ in rows), {}, 0
    for i, size, unit in sorted(rows, key=lambda r: -math.log(r[2]) / weights[r[0]]):
        taken[i] = size if before + size / 2 <= budget else 0
        before += size
    return taken


def test_draw_matches_sorting_all_keys(spark):
    df = spark.range(500).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 9 + 1).cast("int")).alias("text"), F.lit("a").alias("source"))
    unit = (F.pmod(F.xxhash64(F.lit(0), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = [tuple(r) for r in df.select("doc_id", (F.col("doc_id") % 9 + 1), unit).collect()]
    weights = {i: (0.01, 1.0, 30.0)[i % 3] for i in range(500)}
    weight = F.element_at(F.array(F.lit(0.01), F.lit(1.0), F.lit(30.0)), (F.col("doc_id") % 3 + 1).cast("int"))
    found = {r.doc_id: r.taken for r in mix_sources(df, weight, share=0.4).collect()}
    assert found == brute_force_draw(rows, weights, 0.4)


@pytest.mark.parametrize("weight", [0.0, None, float("nan"), float("inf"), -3.0, 0.2])
def test_equal_weights_of_any_size_spread_over_ranges(spark, weight):
    df = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("two words").alias("text"), F.lit("a").alias("source"))
    found = mix_sources(df, F.lit(weight), share=0.5).collect()
    assert len(found) == 3000 and abs(sum(r.taken for r in found) - 3000) <= 2


def test_no_key_range_holds_many_documents(spark):
    unit = (F.pmod(F.xxhash64("id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    for weight in (1e-9, 1.0, 1e9):
        ranges = spark.range(200_000).groupBy(key_range(-F.log(unit) / weight).alias("r")).count()
        assert ranges.agg(F.max("count")).first()[0] < 3 * 200_000 / KEY_RANGES


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
