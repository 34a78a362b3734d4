"""From raw documents to a token archive, in five stages.

Every stage gets what the one before it kept, written as Parquet. All but the last
return documents with their original columns, whatever these are called. NULL texts count as
empty. Rows that repeat a document are judged alike, except that mixing counts each of them.
Rows without an id are never near copies. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.decontaminate import benchmark_matches
from reviewlens.llm.jaccard_join import similar_groups
from reviewlens.llm.jobs import ACCEPTED_QUALITY, archived_tokens
from reviewlens.llm.mixing import mix_sources
from reviewlens.llm.quality import quality_score
from reviewlens.llm.shared import stored
from reviewlens.sources.tables import load_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return docs.where(quality_score(docs, load_table(spark, root, "labels", ["doc_id", "quality"])) >= ACCEPTED_QUALITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of its five-word shingles."""
    groups = similar_groups(docs, words=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select([f"`{c}`" for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that contain a benchmark item, known by a digest of their text, so that rows without an id count too."""
    texts = docs.select(F.md5("text").alias("doc_id"), "text")
    leaks = benchmark_matches(texts, load_table(spark, root, "benchmark")).select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, F.md5(docs["text"]) == leaks["leak"], "left_anti")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights."""
    used = ["doc_id", "text", "source"]
    # Other columns wait in a struct, as their names could be those of the mix's own columns.
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    mixed = mix_sources(docs.select(*used, F.struct(F.lit(0).alias("_"), *others).alias("_others"))).where("taken > 0")
    times = F.explode(F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int")))
    return mixed.select(*used, "_others", times).select([F.col(c) if c in used else F.col("_others")[c].alias(c) for c in docs.columns])


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token archive and return where each document lies in it."""
    return archived_tokens(spark, docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, from the ``documents`` table under ``root``."""
    docs = load_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
