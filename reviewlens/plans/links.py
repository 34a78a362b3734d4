"""How prominently the related-product links of the catalogue lead to each product."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.nested import decode_related
from ..operators.numbering import numbered
from ..session import materialise


def product_links(products: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, targets): for each product that names other listed ones, their distinct numbers.

    ``nodes`` has the number, ``node``, of every listed ``asin``.
    """
    named = products.select("asin", F.array_distinct(F.flatten(F.map_values(decode_related("related")))).alias("ids"))
    named = named.join(nodes, "asin").select("node", F.explode("ids").alias("asin"))
    return (named.join(nodes.withColumnRenamed("node", "target"), "asin").where("node <> target")
            .groupBy("node").agg(F.collect_set("target").alias("targets")))


def product_link_rank(products: DataFrame, damping: float = 0.85, tolerance: float = 5e-5) -> DataFrame:
    """Per listed product: links leading to it and its share of a random reader's visits.

    The reader follows a random link with probability ``damping`` and otherwise, or
    where a product has no links, goes on at a random product. Ranks are refined until
    no one moves by more than ``tolerance`` times the smallest possible rank; each is
    then within that relative distance of the exact solution. Only the number of
    products and two sums per pass reach the driver.

    Links are dealt out once and stay where they are; a pass moves only ranks and their sums, keyed by numbers.
    """
    spark = products.sparkSession
    nodes = materialise(numbered(products.select("asin").where("asin IS NOT NULL").distinct(), "node"))
    total = nodes.count()
    if not total:
        return nodes.select("asin", F.lit(0).cast("long").alias("links_in"), F.lit(None).cast("double").alias("link_rank"))
    # As many partitions as Spark's joins have, so that none deals the links out anew.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = (materialise(product_links(products, nodes)).repartition(partitions, "node").sortWithinPartitions("node")
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        links_in = links.select(F.explode("targets").alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links_in"))
        ranks = materialise(nodes.select("node").join(links.select("node", F.size("targets").alias("links_out")), "node", "left")
                            .na.fill(0).withColumn("link_rank", F.lit(1.0 / total)))
        unlinked = ranks.where("links_out = 0").count() / total
        moved = 1.0
        while moved > tolerance * (1 - damping) / total:
            given = ranks.where("links_out > 0").select("node", (F.col("link_rank") / F.col("links_out")).alias("given"))
            received = (links.join(given, "node").select(F.explode("targets").alias("node"), "given")
                        .groupBy("node").agg(F.sum("given").alias("received")))
            rank = (1 - damping + damping * unlinked) / total + damping * F.coalesce("received", F.lit(0.0))
            ranks = materialise(ranks.withColumnRenamed("link_rank", "before").join(received, "node", "left")
                                .select("node", "links_out", rank.alias("link_rank"), F.abs(rank - F.col("before")).alias("moved")))
            moved, unlinked = ranks.agg(F.max("moved"), F.coalesce(F.sum(F.when(F.col("links_out") == 0, F.col("link_rank"))),
                                                                   F.lit(0.0))).first()
            ranks = ranks.drop("moved")
        return materialise(nodes.join(ranks, "node").join(links_in, "node", "left").na.fill(0, ["links_in"])
                           .select("asin", "links_in", "link_rank"))
    finally:
        links.unpersist()
