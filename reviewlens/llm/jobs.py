"""The corpus operators applied to the tables of a folder: one ``(spark, root)`` function each."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.tables import load_table
from . import (collocations, decontaminate, exact_dedup, filter_audit, jaccard_join, mixing, packing, quality, suffix_dedup,
               token_archive, url_filter, warc_store)
from .shared import lower_ascii

#: Documents with at least this quality score are accepted.
ACCEPTED_QUALITY = 0.3


def work_path(spark: SparkSession, label: str) -> str:
    """A new folder in shared storage for files that a job writes and reads back."""
    return f"{checkpoint_root(spark)}/corpus-work/{label}-{uuid.uuid4().hex}"


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the copy that stays, the size of its group of equal texts and the text's digest."""
    docs = load_table(spark, root, "documents", ["doc_id", "text"])
    marked = exact_dedup.mark_copies(docs.withColumn("text_sha256", F.sha2(lower_ascii(F.col("text")), 256)))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words a mix with weighted sources takes."""
    docs = load_table(spark, root, "documents", ["doc_id", "text", "source"])
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to a content-addressed archive and list the records read back from it."""
    path = work_path(spark, "archive")
    warc_store.write_archive(load_table(spark, root, "pages"), path)
    return warc_store.archive_index(spark, path)


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Per page: host, path, the rule that fits and the verdict on its address."""
    pages = load_table(spark, root, "pages", ["page_id", "url"])
    return url_filter.judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "score")


def archived_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write a token archive of ``docs`` and list where each document lies in it."""
    path = work_path(spark, "tokens")
    token_archive.write_tokens(docs, path)
    return token_archive.read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its place in the token archive of all documents, its length and a checksum of its ids."""
    return archived_tokens(spark, load_table(spark, root, "documents", ["doc_id", "text"]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its quality score, whether it is in the fifth that is never learned from, and the prediction."""
    docs = load_table(spark, root, "documents", ["doc_id", "text"])
    score = quality.quality_score(docs, load_table(spark, root, "labels", ["doc_id", "quality"]))
    scored = docs.select("doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED_QUALITY).cast("int"))


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per document and benchmark item that it contains, with the number of edits."""
    docs = load_table(spark, root, "documents", ["doc_id", "text"])
    return decontaminate.benchmark_matches(docs, load_table(spark, root, "benchmark"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of three-word shingles and its group at a similarity of 0.9."""
    return jaccard_join.similar_groups(load_table(spark, root, "documents", ["doc_id", "text"]), words=3, percent=90)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: what repeated stretches of 50 bytes take from it, and a digest of what is left."""
    found = suffix_dedup.remove_repeats(load_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def word_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Per language: the 2000 phrases that stand out most against the counts of their parts."""
    return collocations.top_collocations(load_table(spark, root, "documents", ["lang", "text"]))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens and list where each piece of a document lies."""
    path = work_path(spark, "sequences")
    packing.pack_documents(load_table(spark, root, "documents", ["doc_id", "text"])).write.option("compression", "zstd").parquet(path)
    sequences = spark.read.schema(packing.SEQUENCE_SCHEMA).parquet(path)
    checked = F.transform("pieces", lambda p: F.struct(
        *[p[c].alias(c) for c in ("doc_id", "start", "length", "doc_tokens", "offset")],
        F.crc32(F.substring("ids", (p["offset"] * 4 + 1).cast("int"), (p["length"] * 4).cast("int"))).alias("ids_crc32")))
    return sequences.select("sequence_id", F.explode(checked).alias("p")).select(
        "p.doc_id", "p.start", "p.length", "p.ids_crc32", "p.doc_tokens", "sequence_id", "p.offset")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Per language, order of five filters and step: what the filter removes, repeats and costs."""
    return filter_audit.audit_filters(load_table(spark, root, "documents", ["doc_id", "text", "lang"]), load_table(spark, root, "labels"))
