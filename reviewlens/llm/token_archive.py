"""Token ids of a corpus as one long array with document boundaries.

Documents are sorted by id over all partitions and their ids are concatenated.
The archive is a Parquet table of segments. Each segment holds about a million
ids as packed integers and the ends of its documents in Elias-Fano form, so an
offset costs a few bits and can be looked up without a table of offsets.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .byte_words import blocks
from .elias_fano import EliasFano
from .pretokens import encoder_of

SEGMENT_IDS = 1 << 20
SEGMENT_SCHEMA = ("partition int, first long, n_ids long, doc_ids array<long>, width int, ids binary, "
                  "low_bits int, low binary, high binary, samples binary")
DOCUMENT_SCHEMA = "doc_id long, start long, ids binary"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _segments(tokenizer_json: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition, first = encoder_of(tokenizer_json), TaskContext.get().partitionId(), 0
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        doc_ids, ids, ends, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            bounds = EliasFano.encode(np.concatenate(ends))
            packed = np.concatenate(ids).astype(f"<u{width}").tobytes()
            values = (partition, first, size, [x for part in doc_ids for x in part], width, packed,
                      bounds.low_bits, bounds.low, bounds.high, bounds.samples)
            types = (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.binary(),
                     pa.int32(), pa.binary(), pa.binary(), pa.binary())
            names = [x.split()[0] for x in SEGMENT_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        for batch in batches:
            own_ids = batch.column("doc_id").to_pylist()
            for row, data, offsets in blocks(batch.column("text")):
                found, found_ends = encoder.encode(data, offsets, end_id)
                doc_ids.append(own_ids[row:row + len(found_ends)])
                ids.append(found)
                ends.append(found_ends + size)
                size += len(found)
                if size >= SEGMENT_IDS:
                    yield segment()
                    first += size
                    doc_ids, ids, ends, size = [], [], [], 0
        if size:
            yield segment()
    return write


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 0) -> None:
    """Tokenize ``doc_id`` and ``text`` of every row and write the archive to ``path``.

    Texts are encoded whole, without special tokens, and closed by ``end_id``;
    NULL is empty text. Documents are in ascending order of id, rows without
    an id first; rows with equal ids are in any order. Other columns are ignored.
    """
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        write = _segments(file.read(), end_id)
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(write, SEGMENT_SCHEMA).write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for x in batch.to_pylist():
            bounds = EliasFano(len(x["doc_ids"]), x["low_bits"], x["low"], x["high"], x["samples"])
            offsets = np.append(0, bounds.decode())
            ids = np.frombuffer(x["ids"], f"<u{x['width']}").astype("<u4")
            column = pa.Array.from_buffers(pa.binary(), len(x["doc_ids"]),
                                           [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(x["doc_ids"], pa.int64()), pa.array(offsets[:-1] + x["start"]), column], ["doc_id", "start", "ids"])


def _looked_up(wanted: set[int]):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                bounds = EliasFano(len(x["doc_ids"]), x["low_bits"], x["low"], x["high"], x["samples"])
                places = [i for i, doc_id in enumerate(x["doc_ids"]) if doc_id in wanted]
                ends = [(bounds.select(i - 1) if i else 0, bounds.select(i)) for i in places]
                ids = [np.frombuffer(x["ids"], f"<u{x['width']}", b - a, a * x["width"]).astype("<u4").tobytes() for a, b in ends]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["doc_ids"][i] for i in places], pa.int64()), pa.array([x["start"] + a for a, _ in ends], pa.int64()),
                     pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])
    return read


def find_tokens(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The rows of :func:`read_tokens` for a few documents; only their own boundaries and ids are decoded."""
    wanted = F.arrays_overlap("doc_ids", F.lit(doc_ids).cast("array<bigint>"))
    return _placed_segments(spark, path).where(wanted).mapInArrow(_looked_up(set(doc_ids)), DOCUMENT_SCHEMA)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of an archive: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers with the end mark.
    """
    return _placed_segments(spark, path).mapInArrow(_documents, DOCUMENT_SCHEMA)


def _placed_segments(spark: SparkSession, path: str) -> DataFrame:
    """Every segment with ``start``, the number of ids before its partition and before itself in there.

    The only table that is sent around has one row for each partition written.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    partitions = segments.groupBy("partition").agg(F.sum("n_ids").alias("total")).select(
        "partition", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    placed = segments.join(F.broadcast(partitions), "partition").withColumn("start", F.col("before") + F.col("first"))
    return placed.drop("before", "first", "n_ids", "partition")
