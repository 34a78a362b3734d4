"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import stored


def _to_smallest(pairs: DataFrame, keep: str) -> tuple[DataFrame, DataFrame]:
    """Links from the neighbours ``b`` of every ``a``, and from ``a`` itself, to the smallest id around it."""
    smallest = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    linked = pairs.join(smallest, "a").where(keep)
    return linked.select(F.col("b").alias("a"), F.col("low").alias("b")), smallest.select("a", F.col("low").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """(a, b) links to (id, component): the smallest id that each linked id can reach.

    Each round ties larger neighbours to the smallest id around a node, and then
    smaller ones, until nothing changes; every component is then a star around its smallest
    id. The number of rounds grows with the logarithm of the longest chain.
    NULL ids and links from an id to itself are ignored.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
    before = state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large, _ = _to_smallest(both, "b > a")
        small, own = _to_smallest(large.where("a <> b").distinct(), "b <> low")
        edges = stored(small.union(own).where("a <> b").distinct(), "links")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
