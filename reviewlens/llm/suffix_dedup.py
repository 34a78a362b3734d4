"""Removing passages that an earlier document already has.

A passage repeats when some stretch of ``length`` bytes also starts in a document with a
smaller id. Comparing all suffixes of a corpus directly would move every byte many
times, so each stretch is filed under an anchor: the 24 bytes in it with the smallest
hash, which are the same wherever the stretch occurs. Anchors first travel with a hash of the bytes around
them. Where all surroundings agree, the earliest document has them all; only where they differ
are the bytes fetched, once per surrounding, and sorted, each anchor apart from the others.
Anchors take turns by their hash, so that only a part of them lies on disk at any time.

Sorting is deep-shallow: a multikey sort on the first bytes, then blind tries for the
groups that still have a long common prefix. An anchor with very many surroundings would
be too much for one task, so its stretches are grouped by their bytes in many tasks instead.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_words import blocks, mixed, span_hashes
from .shared import Workspace

#: Shorter anchors are fewer, but more of them are phrases that unrelated texts share, the more so the more text there is.
GRAM = 24
SHALLOW = 24
#: Shared anchors are looked up in a bitmap, which has a bit for this many bytes of text and a least and a greatest
#: size in bits. The greatest takes 128 MB; if it fills up, more rows than necessary go on, and results stay the same.
BYTES_PER_BIT, LEAST_BITS, MOST_BITS = 64, 1 << 26, 1 << 30
#: Longer texts are searched for anchors in pieces of this many bytes. It must stay below the range of ``_PLACE``.
PIECE = 1 << 22
#: Anchors with more different surroundings than this are not sorted in one task.
CROWDED = 20_000
#: Anchors are compared in this many turns, each of which reads the texts again and removes its intermediates.
TURNS = 2
#: Texts are searched in blocks of this many bytes, whose hashes fit a processor's cache.
BLOCK = 1 << 17
_SLICE = 1 << 20
#: Part of an anchor's hash that is enough to find the shared ones.
_SHORT = np.uint64((1 << 40) - 1)
_PLACE = np.uint64((1 << 28) - 1)


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """(text, first start, last start, anchor place, anchor hash) for runs of stretches with one anchor.

    A run that crosses the edge of a piece counts as two.
    """
    found = []
    for start in range(0, max(1, len(data) - length + 1), PIECE):
        piece = data[start:start + PIECE + length - 1]
        text, *places, anchor = _runs_of_piece(piece, np.clip(offsets - start, 0, len(piece)), length)
        found.append((text, *(p + start for p in places), anchor))
    return found[0] if len(found) == 1 else tuple(map(np.concatenate, zip(*found)))


def _runs_of_piece(data: np.ndarray, offsets: np.ndarray, length: int):
    count = len(data) - length + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    places = np.arange(len(data) - GRAM + 1)
    hashes = span_hashes(data, places, places + GRAM)
    least, width, span = (hashes & ~_PLACE) | places.astype(np.uint64), length - GRAM + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[:span - width], least[width - span:])
    anchor = (least & _PLACE).astype(np.int64)
    inside = np.arange(count) + length <= np.repeat(offsets[1:], np.diff(offsets))[:count]
    change = np.append(True, (anchor[1:] != anchor[:-1]) | ~inside[:-1])
    first = np.flatnonzero(inside & change)
    last = np.flatnonzero(inside & np.append(change[1:] | ~inside[1:], True))
    return np.searchsorted(offsets, first, "right") - 1, first, last, anchor[first], hashes[anchor[first]]


def blind_trie_classes(texts: list[bytes]) -> list[int]:
    """For texts of one length: the index of the first equal text of each.

    Inner nodes hold only the place at which their texts differ. A text walks down by
    those places alone, is compared once with the leaf it reaches, and then branches off
    where the two differ.
    """
    root, found = 0, []  # a leaf is an index; an inner node is [place, children]
    for i, text in enumerate(texts):
        node = root
        while isinstance(node, list):
            node = node[1].get(text[node[0]]) if text[node[0]] in node[1] else next(iter(node[1].values()))
        other = texts[node]
        if other == text:
            found.append(node)
            continue
        place = next(k for k in range(len(text)) if text[k] != other[k])
        parent, node = None, root
        while isinstance(node, list) and node[0] < place:
            parent, node = node, node[1][text[node[0]]]
        if isinstance(node, list) and node[0] == place:
            node[1][text[place]] = i
        else:
            branch = [place, {other[place]: node, text[place]: i}]
            if parent is None:
                root = branch
            else:
                parent[1][text[parent[0]]] = branch
        found.append(i)
    return found


def tied(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose keys another row has too, in sorted order, and where each group of equals starts among them."""
    order = np.lexsort(keys[::-1])
    change = np.ones(len(order) + 1, bool)
    change[1:-1] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    several = ~(change[:-1] & change[1:])
    return order[several], np.flatnonzero(change[:-1][several])


def earliest_owners(group: np.ndarray, stretches: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each row of ``stretches`` (bytes), the smallest owner of an equal row of the same group.

    Sorts by eight bytes at a time and goes on with those that are still tied. Past the
    shallow depth, only ties whose stretches are not all equal need a blind trie.
    """
    result = owners.copy()
    rows, starts = tied(group)
    for depth in range(0, SHALLOW, 8):
        keys = np.ascontiguousarray(stretches[rows, depth:depth + 8]).view(">u8").ravel().astype(np.uint64)
        order, next_starts = tied(np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows)))), keys)
        rows, starts = rows[order], next_starts
    if not len(rows):
        return result
    sizes = np.diff(np.append(starts, len(rows)))
    deep = stretches[rows, SHALLOW:]
    alike = np.logical_and.reduceat((deep == np.repeat(deep[starts], sizes, axis=0)).all(axis=1), starts)
    least = np.repeat(np.minimum.reduceat(owners[rows], starts), sizes)
    settled = np.repeat(alike, sizes)
    result[rows[settled]] = least[settled]
    mixed_ties = ~alike & (sizes > 2)  # two that differ are settled too
    for a, size in zip(starts[mixed_ties].tolist(), sizes[mixed_ties].tolist()):
        some, raw, width = rows[a:a + size], deep[a:a + size].tobytes(), deep.shape[1]
        first = blind_trie_classes([raw[i:i + width] for i in range(0, len(raw), width)])
        least = {}
        for leaf, owner in zip(first, owners[some].tolist()):
            least[leaf] = min(owner, least.get(leaf, owner))
        result[some] = [least[leaf] for leaf in first]
    return result


def bitmap_size(text_bytes: int) -> int:
    """The number of bits, a power of two, for the anchors of so much text."""
    return min(MOST_BITS, max(LEAST_BITS, 1 << (text_bytes // BYTES_PER_BIT).bit_length()))


def _bitmap(keys: DataFrame, size: int, work: Workspace, label: str) -> np.ndarray:
    """A bitmap of ``size`` bits in which the bits of all ``key`` values are set."""
    def fill(table: pa.Table) -> pa.Table:
        bits = np.zeros(_SLICE, np.uint8)
        bits[table["bit"].to_numpy() % _SLICE] = 1
        return pa.table({"slice": table["slice"][:1].combine_chunks(), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    bits = keys.select(F.pmod("key", F.lit(size)).alias("bit")).distinct().withColumn("slice", F.floor(F.col("bit") / _SLICE))
    result = np.zeros(size // 8, np.uint8)
    for r in work.stored(bits.groupBy("slice").applyInArrow(fill, "slice long, bits binary"), label).collect():
        result[r.slice * _SLICE // 8:(r.slice + 1) * _SLICE // 8] = np.frombuffer(r.bits, np.uint8)
    return result


def _is_set(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys.view(np.int64) % (8 * len(bitmap))
    return (bitmap[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(bool)


def _surroundings(data: np.ndarray, offsets: np.ndarray, length: int, bitmap: np.ndarray, turn: int):
    """The runs of :func:`anchored_runs` at this turn's anchors in ``bitmap``, with a hash of all their bytes and the anchor's place."""
    text, first, last, place, anchor = anchored_runs(data, offsets, length)
    keep = np.flatnonzero(_is_set(bitmap, anchor) & (anchor % np.uint64(TURNS) == turn))
    text, first, last, place, anchor = (x[keep] for x in (text, first, last, place, anchor))
    return text, first, last, place, anchor, mixed(span_hashes(data, first, last + length) + (place - first).astype(np.uint64))


def _per_text(text: np.ndarray, count: int, rows: pa.StructArray) -> pa.Array:
    """Lists of the rows of each text, for rows in order of their texts."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(count + 1)), pa.int32()), rows)


def _joined(lists: list[pa.Array], kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays(lists) if lists else pa.array([], pa.list_(kind))


def crowded_owners(parts: DataFrame, length: int, work: Workspace) -> DataFrame:
    """(anchor, same, owners): the smallest owner of every stretch of ``parts``, whose rows may all have one anchor."""
    starts = F.sequence(F.lit(1), (F.octet_length("part") - length + 1).cast("int"))
    stretches = parts.select("anchor", "same", "owner", F.posexplode(F.transform(starts, lambda i: F.substring("part", i, length))).alias("number", "stretch"))
    # Stored, so that the join can split a stretch that very many surroundings have.
    least = work.stored(stretches.groupBy("anchor", "stretch").agg(F.min("owner").alias("least")), "crowded-stretches")
    found = stretches.drop("owner").join(least, ["anchor", "stretch"]).groupBy("anchor", "same").agg(F.collect_set(F.struct("number", "least")).alias("found"))
    return found.select("anchor", "same", F.array_sort("found")["least"].alias("owners"))


def _repeated_spans(known: DataFrame, length: int, shared: Broadcast, size: int, turn: int) -> DataFrame:
    """(doc_id, start, end): the bytes of ``known`` texts that repeat, as found at the anchors of one turn.

    ``shared`` is the bitmap of shared anchors; another of ``size`` bits marks the surroundings whose bytes are needed.
    """
    spark = known.sparkSession
    work = Workspace(spark)
    run = pa.struct([("anchor", pa.int64()), ("same", pa.int64()), ("start", pa.int32()), ("stretches", pa.int32())])

    @F.arrow_udf("array<struct<anchor: bigint, same: bigint, start: int, stretches: int>>")
    def shared_runs(texts: pa.Array) -> pa.Array:
        found = []
        for _, data, offsets in blocks(texts, BLOCK):
            text, first, last, _, anchor, same = _surroundings(data, offsets, length, shared.value, turn)
            columns = anchor.view(np.int64), same.view(np.int64), (first - offsets[text]).astype(np.int32), (last - first + 1).astype(np.int32)
            found.append(_per_text(text, len(offsets) - 1, pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(run))))
        return _joined(found, run)

    runs = work.stored(known.select("doc_id", F.explode(shared_runs("text")).alias("r")).select("doc_id", "r.*"), "shared-runs")
    # Equal surroundings count once from here on, so a passage in very many documents is one row.
    distinct = work.stored(runs.groupBy("anchor", "same").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")), "surroundings")
    several = distinct.groupBy("anchor").agg(F.count("*").alias("rows")).where("rows > 1").select(
        "anchor", F.lit(True).alias("differs"), (F.col("rows") > CROWDED).alias("crowded"))
    distinct = work.stored(distinct.join(several, "anchor", "left").where("differs or last > owner").drop("last"), "repeated-surroundings")
    work.remove("surroundings")
    wanted = spark.sparkContext.broadcast(_bitmap(distinct.where("differs").select(F.col("same").bitwiseXOR(F.xxhash64("owner")).alias("key")), size, work, "wanted-parts"))
    part = pa.struct([("anchor", pa.int64()), ("same", pa.int64()), ("place", pa.int32()), ("part", pa.binary())])

    @F.arrow_udf("array<struct<anchor: bigint, same: bigint, place: int, part: binary>>")
    def wanted_parts(texts: pa.Array, ids: pa.Array) -> pa.Array:
        """The bytes of surroundings in the earliest document that has them, and of a few others by chance."""
        ids, found = ids.to_numpy(), []
        for row, data, offsets in blocks(texts, BLOCK):
            text, first, last, place, anchor, same = _surroundings(data, offsets, length, shared.value, turn)
            keep = np.flatnonzero(_is_set(wanted.value, same.view(np.int64) ^ ids[row + text]))
            raw = data.tobytes()
            parts = [raw[a:b + length] for a, b in zip(first[keep].tolist(), last[keep].tolist())]
            columns = anchor[keep].view(np.int64), same[keep].view(np.int64), (place - first)[keep].astype(np.int32)
            found.append(_per_text(text[keep], len(offsets) - 1, pa.StructArray.from_arrays(
                [*(pa.array(c) for c in columns), pa.array(parts, pa.binary())], fields=list(part))))
        return _joined(found, part)

    parts = known.select(F.col("doc_id").alias("owner"), F.explode(wanted_parts("text", F.xxhash64("doc_id"))).alias("p")).select("owner", "p.*")

    def sort_parts(batches):
        """Sorts whole anchors, some thousand parts at a time; they arrive in order of their anchors."""
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            anchors = waiting["anchor"].to_numpy()
            ready = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            if ready:
                yield from sort_anchors(waiting[:ready])
                waiting = waiting[ready:]
        if waiting is not None and len(waiting):
            yield from sort_anchors(waiting)

    def sort_anchors(table):
        anchors, places = table["anchor"].to_numpy(), table["place"].to_numpy()
        part_bytes = pc.binary_length(table["part"]).to_numpy().astype(np.int64)
        sizes = part_bytes - length + 1
        bounds = np.cumsum(sizes)
        number = np.arange(bounds[-1]) - np.repeat(bounds - sizes, sizes)
        data = np.frombuffer(b"".join(table["part"].to_pylist()), np.uint8)
        stretches = np.lib.stride_tricks.sliding_window_view(data, length)[np.repeat(np.cumsum(part_bytes) - part_bytes, sizes) + number]
        offset = np.repeat(places, sizes) - number
        group = np.repeat(anchors, sizes) * 64 + offset
        owners = earliest_owners(group, stretches, np.repeat(table["owner"].to_numpy(), sizes))
        found = np.split(owners, bounds[:-1])
        for i in range(0, len(table), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(anchors[i:i + 10_000]), table["same"][i:i + 10_000].combine_chunks(),
                                              pa.array(found[i:i + 10_000], pa.list_(pa.int64()))], ["anchor", "same", "owners"])

    crowded = work.stored(distinct.where("crowded").select("anchor", "crowded").distinct(), "crowded-anchors")
    spread = None
    if not crowded.isEmpty():
        parts = work.stored(parts.join(crowded, "anchor", "left"), "parts")
        spread = crowded_owners(parts.where("crowded"), length, work)
        parts = parts.where("crowded is null").drop("crowded")
    sorted_parts = (parts.repartition("anchor").sortWithinPartitions("anchor")
                    .mapInArrow(sort_parts, "anchor long, same long, owners array<long>").dropDuplicates(["anchor", "same"]))
    if spread is not None:
        sorted_parts = sorted_parts.union(spread)
    # Parts that came by chance belong to anchors with one surrounding, whose owner is known already.
    owners = work.stored(distinct.join(sorted_parts, ["anchor", "same"], "left")
                    .select("anchor", "same", "owner", F.when(F.col("differs"), F.col("owners")).alias("owners")), "owners")
    work.remove("repeated-surroundings", "parts", "crowded-stretches", "crowded-anchors")
    # The stretches of a run all overlap, so those that repeat cover one span, from the first of them to the last.
    later = F.transform("owners", lambda o: o < F.col("doc_id"))
    one_owner = F.col("owners").isNull()
    first = F.when(one_owner, F.lit(1)).otherwise(F.array_position(later, True))
    last = F.when(one_owner, F.col("stretches")).otherwise(F.size("owners") + 1 - F.array_position(F.reverse(later), True))
    # The least owner of a surrounding's stretches may be smaller than the earliest document with all of it.
    repeats = F.when(one_owner, F.col("owner") < F.col("doc_id")).otherwise(F.array_contains(later, True))
    spans = work.stored(runs.join(owners, ["anchor", "same"]).where(repeats).select(
        "doc_id", (F.col("start") + first - 1).cast("int").alias("start"), (F.col("start") + last - 1 + length).cast("int").alias("end")),
        "repeated-spans")
    work.remove("shared-runs", "owners")
    wanted.destroy()
    return spans


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text).

    Removes each UTF-8 byte covered by a stretch of ``length`` bytes that also starts in a
    document with a smaller id, judged on the input. ``kept`` is what remains, as bytes,
    since a cut may fall inside a character. NULL text is empty. Rows with equal ids don't
    affect each other, and rows without an id neither lose nor take anything.
    """
    if length < SHALLOW + 8:
        raise ValueError(f"length must be at least {SHALLOW + 8}")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    @F.arrow_udf("array<bigint>")
    def anchor_set(texts: pa.Array) -> pa.Array:
        found = []
        for _, data, offsets in blocks(texts, BLOCK):
            text, _, _, _, hashes = anchored_runs(data, offsets, length)
            bounds = np.searchsorted(text, np.arange(len(offsets)))
            found += [np.unique(hashes[a:b] & _SHORT).view(np.int64) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        return pa.array(found, pa.list_(pa.int64()))

    known, spark = docs.where("doc_id is not null"), docs.sparkSession
    work = Workspace(spark)
    anchors = known.select(F.explode(anchor_set("text")).alias("key")).groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    size = bitmap_size(known.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    shared = spark.sparkContext.broadcast(_bitmap(anchors, size, work, "shared-anchors"))
    spans = reduce(DataFrame.union, [_repeated_spans(known, length, shared, size, turn) for turn in range(TURNS)])
    repeated = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    @F.arrow_udf("struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, spans):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            depth = np.zeros(len(data) + 1, np.int64)
            if found.is_valid:
                starts, ends = (x.to_numpy() for x in found.values.flatten())
                inside = ends <= len(data)
                np.add.at(depth, starts[inside], 1)
                np.add.at(depth, ends[inside], -1)
            gone = np.cumsum(depth)[:-1] > 0
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append({"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": spans, "kept": data[~gone].tobytes()})
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return docs.join(repeated, "doc_id", "left").select("doc_id", cut("text", "spans").alias("c")).select("doc_id", "c.*")
