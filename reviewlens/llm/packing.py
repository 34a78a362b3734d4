"""Packing tokenized documents into training sequences of one length, most of them uncut.

Every sequence is full, so nothing is spent on padding. Whole windows of long documents are
sequences of their own. What remains of each document has one of a few length classes. All
fillings of a window with up to four classes are known, and non-negative least squares finds
how often to repeat each so that they use up the documents of every class. The counts are
rounded. The documents that no filling takes close the small gaps, as the members of a class
are not equally long, and then fill sequences one after the other.

Tasks pack some million tokens at a time, apart from each other, so no rows move between
executors. What is left at the end of a task makes shorter sequences, each a power of two long.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_words import blocks
from .pretokens import encoder_of
from .token_archive import default_tokenizer

#: A window has so many length classes, and a filling so many documents.
CLASSES, DEPTH = 128, 4
#: Tokens that are packed together.
GROUP_TOKENS = 1 << 23
PIECE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("offset", pa.int64())])
SEQUENCE_SCHEMA = ("sequence_id long, ids binary, "
                   "pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>")


@lru_cache(maxsize=4)
def fillings(classes: int = CLASSES, depth: int = DEPTH) -> np.ndarray:
    """One column for each way to add up at most ``depth`` classes to ``classes``: how often it uses each class."""
    def parts(total: int, least: int, most: int) -> Iterator[tuple[int, ...]]:
        if total >= least:
            yield (total,)
        if most > 1:
            for first in range(least, total // 2 + 1):
                for rest in parts(total - first, first, most - 1):
                    yield (first, *rest)

    ways = list(parts(classes, 1, depth))
    uses = np.zeros((classes + 1, len(ways)))
    for number, way in enumerate(ways):
        np.add.at(uses[:, number], list(way), 1)
    return uses


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 400) -> np.ndarray:
    """``x >= 0`` with the least ``|a x - b|``, by active sets (Lawson and Hanson); at most as many are positive as ``a`` has rows."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(rounds):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(gain))
        if gain[best] <= 1e-6 * max(1.0, float(b.max())):
            break
        used[best] = True
        while True:
            columns = np.flatnonzero(used)
            solved = np.linalg.lstsq(a[:, columns], b, rcond=None)[0]
            low = solved <= 1e-12
            if not low.any():
                x[columns] = solved
                break
            # Go towards the solution until a count reaches zero, and leave that filling out.
            now = x[columns]
            step = np.min(now[low] / np.maximum(now[low] - solved[low], 1e-300))
            now = now + step * (solved - now)
            now[low & (now <= 1e-9)] = 0
            now[np.argmin(np.where(low, now, np.inf))] = 0
            x[columns] = now
            used[columns[now == 0]] = False
    return x


def _filling_counts(histogram: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """(classes, repeats): rounded counts, the largest first, that need no more documents than there are."""
    uses = fillings(len(histogram) - 1)
    possible = np.flatnonzero(((uses == 0) | (histogram[:, None] >= uses)).all(axis=0))
    counts = non_negative_least_squares(uses[:, possible], histogram.astype(float)) if len(possible) else np.zeros(0)
    left, chosen = histogram.copy(), []
    for number in np.argsort(-counts, kind="stable"):
        if counts[number] <= 0:
            break
        need = uses[:, possible[number]].astype(np.int64)
        repeats = min(int(np.ceil(counts[number] - 0.5)), int((left[need > 0] // need[need > 0]).min()))
        if repeats:
            left -= repeats * need
            chosen.append((np.repeat(np.arange(len(need)), need), repeats))
    return chosen


def pack(tokens: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(document, start, length, sequence, offset) of all pieces, in order of sequences, for documents of ``tokens`` tokens.

    Only the last few sequences are shorter than ``window``; their lengths are powers of two.
    """
    whole, rest = tokens // window, tokens % window
    document = np.repeat(np.arange(len(tokens)), whole)
    number = np.arange(len(document)) - np.repeat(np.cumsum(whole) - whole, whole)
    found = [(document, number * window, np.full(len(document), window), np.arange(len(document)), np.zeros(len(document), np.int64))]
    sequences = len(document)

    width = -(-window // CLASSES)
    classes = -(-rest // width)
    classes[classes > window // width] = 0  # too long for any filling, like those of no length
    by_class = np.argsort(classes, kind="stable")
    histogram = np.bincount(classes, minlength=window // width + 1)
    at = np.cumsum(histogram) - histogram
    histogram[0] = 0
    members = []
    for kinds, repeats in _filling_counts(histogram):
        taken = np.zeros((repeats, DEPTH), np.int64) - 1
        for place, kind in enumerate(kinds):
            taken[:, place] = by_class[at[kind]:at[kind] + repeats]
            at[kind] += repeats
        members.append(taken)
    members = np.concatenate(members) if members else np.zeros((0, DEPTH), np.int64)
    sizes = np.where(members >= 0, rest[members], 0) if len(members) else np.zeros((0, DEPTH), np.int64)
    gaps = window - sizes.sum(axis=1)
    # Fillings whose gaps the other documents cannot close are taken apart again.
    loose = rest.sum() - np.cumsum(sizes.sum(axis=1))
    kept = int(np.count_nonzero(np.cumsum(gaps) <= loose))
    members, sizes, gaps = members[:kept], sizes[:kept], gaps[:kept]
    filled = members >= 0
    inside = np.cumsum(sizes, axis=1) - sizes
    placed = members[filled]
    found.append((placed, whole[placed] * window, sizes[filled], sequences + np.nonzero(filled)[0], inside[filled]))

    free = np.ones(len(tokens), bool)
    free[placed] = False
    free = np.flatnonzero(free & (rest > 0))
    free = free[np.argsort(-rest[free], kind="stable")]  # gaps cut few long documents rather than many short ones
    ends = np.cumsum(rest[free])
    total, closed = int(rest[free].sum()), np.cumsum(gaps)
    first = int(closed[-1]) if kept else 0
    full = first + np.arange(1, (total - first) // window + 1) * window
    tail = total - (int(full[-1]) if len(full) else first)
    short = np.array([1 << bit for bit in range(tail.bit_length() - 1, -1, -1) if tail >> bit & 1], np.int64)
    bounds = np.concatenate([closed, full, total - tail + np.cumsum(short)]).astype(np.int64)
    cuts = np.unique(np.concatenate([[0], ends, bounds]))
    starts, lengths = cuts[:-1], np.diff(cuts)
    owner, target = np.searchsorted(ends, starts, "right"), np.searchsorted(bounds, starts, "right")
    offset = starts - np.append(0, bounds)[target]
    offset[target < kept] += (window - gaps)[target[target < kept]]
    source = free[owner]
    found.append((source, whole[source] * window + starts - (ends - rest[free])[owner], lengths, sequences + target, offset))
    columns = [np.concatenate(x).astype(np.int64) for x in zip(*found)]
    order = np.lexsort((columns[4], columns[3]))
    return tuple(x[order] for x in columns)


def pack_documents(docs: DataFrame, window: int = 2048, end_id: int = 1, tokenizer_file: str | None = None) -> DataFrame:
    """(sequence_id, ids, pieces): training sequences of ``window`` tokens from all rows of ``docs`` (doc_id, text).

    A document is its text in tokens, without special ones added, and ``end_id``; NULL is empty text.
    Every token is in exactly one piece. ``ids`` are little-endian unsigned 32-bit integers; ``pieces``
    tells for each stretch its document, its start there, its length, the document's tokens and its offset in
    the sequence. The last sequences of a task may be shorter; their lengths are powers of two. Repeated
    rows, ids or missing ids are packed as they come; other columns are ignored. No rows give no sequences.
    """
    if window < CLASSES:
        raise ValueError(f"window must be at least {CLASSES}")
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        tokenizer_json = file.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first_id = encoder_of(tokenizer_json), TaskContext.get().partitionId() << 33
        doc_ids, ids, ends, size = [], [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first_id
            tokens = np.diff(np.concatenate([[0], *ends]))
            source, start, length, sequence, offset = pack(tokens, window)
            bounds = np.cumsum(length)
            begins = (np.cumsum(tokens) - tokens)[source] + start
            order = np.arange(int(bounds[-1])) + np.repeat(begins - bounds + length, length)
            arranged = np.concatenate(ids)[order].astype("<u4")
            firsts = np.searchsorted(sequence, np.arange(int(sequence[-1]) + 2))
            stops = np.append(0, bounds)[firsts] * 4
            values = pa.concat_arrays(doc_ids).take(pa.array(source)), start, length, tokens[source], offset
            pieces = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], fields=list(PIECE))
            for a in range(0, len(firsts) - 1, 1000):
                some = slice(a, min(a + 1000, len(firsts) - 1) + 1)
                places, marks = firsts[some], stops[some]
                yield pa.RecordBatch.from_arrays([
                    pa.array(first_id + np.arange(a, a + len(places) - 1)),
                    pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer((marks - marks[0]).astype(np.int32)),
                                                                          pa.py_buffer(arranged[marks[0] // 4:marks[-1] // 4])]),
                    pa.ListArray.from_arrays(pa.array((places - places[0]).astype(np.int32)), pieces[places[0]:places[-1]]),
                ], ["sequence_id", "ids", "pieces"])
            first_id += len(firsts) - 1

        for batch in batches:
            own_ids = batch.column("doc_id")
            for row, data, offsets in blocks(batch.column("text")):
                found, found_ends = encoder.encode(data, offsets, end_id)
                doc_ids.append(own_ids[row:row + len(found_ends)])
                ids.append(found)
                ends.append(found_ends + size)
                size += len(found)
                if size >= GROUP_TOKENS:
                    yield from packed()
                    doc_ids, ids, ends, size = [], [], [], 0
        if size:
            yield from packed()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(write, SEQUENCE_SCHEMA)
