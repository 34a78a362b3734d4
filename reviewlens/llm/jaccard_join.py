"""Groups of documents whose word shingles overlap, with adaptive multi-match prefixes.

The shingles of every document are put in one global order, rare ones first. Two
similar documents then share shingles near the beginning. A document of ``n``
shingles that needs an overlap of ``o`` shares at least ``k`` of the first
``n - o + k`` with every similar one. Each document picks the ``k`` for which the
estimated number of candidates costs least; a pair is compared in full only if it
shares as many prefix shingles as the smaller ``k`` of the two.

A sketch of each set, the parity of its shingles in 512 cells or more, differs in at most
as many bits as two sets have different shingles. It rules out most pairs just below the
threshold before whole sets are moved, and never a similar one.

Documents with equal shingle sets count as one. Every rare shingle first links
its documents to one of them, and only pairs that are still in different groups
are searched afterwards, so a large group of near copies never gives all its pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_words import LOWER_ASCII, blocks, mixed, span_hashes, word_spans
from .components import connected_components
from .shared import stored
from .sketches import summed_counts

#: Shingle frequencies are counted in this many hashed cells. They order the shingles; any order gives the same result.
CELLS = 1 << 20
MOST_MATCHES = 4
#: Ids of texts to compare in full are looked up in this many buckets.
BUCKETS = 1 << 20
#: Words of 64 bits in the shortest parity sketch of a set.
SKETCH_WORDS = 8
#: What comparing two whole sets costs, in units of one candidate row.
COMPARISON_COST = 8.0

_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)


def shingle_sets(texts: pa.Array, words: int):
    """The sorted distinct shingle hashes of each text, in order.

    Shorter texts have their whole word sequence as one shingle; texts without words have none.
    """
    for _, data, offsets in blocks(texts):
        data = LOWER_ASCII[data]
        starts, ends, first = word_spans(data, offsets)
        hashes = span_hashes(data, starts, ends)
        count = max(0, len(hashes) - words + 1)
        shingles = mixed(sum((hashes[i:i + count] * _FACTORS[i] for i in range(words)), np.zeros(count, np.uint64)))
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                yield np.unique(shingles[a:b - words + 1])
            elif b > a:
                yield mixed((hashes[a:b] * _FACTORS[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of a power of two cells, one for every two shingles or more, whether an odd number of shingles falls into it."""
    size = max(64 * SKETCH_WORDS, 1 << (len(shingles) // 2).bit_length())
    cells = ((shingles >> np.uint64(32)) % np.uint64(size)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=size) & 1 == 1).view(np.int64)


def folded(sketch: np.ndarray, words: int) -> np.ndarray:
    """The sketch that the same shingles have in fewer cells."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, words), axis=0)


def _least_overlap(size: int, percent: int) -> int:
    return -(-size * percent // 100)


def choose_prefix(excess: np.ndarray, size: int, percent: int) -> tuple[int, int]:
    """(matches, length) of the cheapest prefix; ``excess`` estimates how many other documents have each shingle."""
    overlap = _least_overlap(size, percent)
    sums = np.cumsum(excess)
    options = []
    for matches in range(1, min(MOST_MATCHES, overlap) + 1):
        length = size - overlap + matches
        rows = float(sums[length - 1])
        options.append((rows + COMPARISON_COST * rows / matches, matches, length))
    return min(options)[1:]


def _prefixes(texts: pa.Array, words: int, percent: int, cells: np.ndarray) -> pa.Array:
    usual, found = float(cells.mean()), []
    for shingles in shingle_sets(texts, words):
        if not len(shingles):
            found.append({"matches": 0, "tokens": []})
            continue
        often = cells[(shingles % np.uint64(CELLS)).astype(np.int64)]
        order = np.argsort(often, kind="stable")
        excess = np.maximum(often[order] - 1 - usual - 3 * usual ** 0.5, 0)
        matches, length = choose_prefix(excess, len(shingles), percent)
        found.append({"matches": matches, "tokens": shingles[order[:length]].view(np.int64)})
    return pa.array(found, pa.struct([("matches", pa.int32()), ("tokens", pa.list_(pa.int64()))]))


def _most_differences(percent: int) -> str:
    """SQL for the number of shingles that only one of two similar sets ``l`` and ``r`` can have."""
    return f"(l.n + r.n - 2 * ceil({percent} * (l.n + r.n) / {100 + percent}D - 1e-9))"


def _sketches_allow(percent: int) -> str:
    """SQL that is true for all similar sets ``l`` and ``r``, and for few others of up to some hundred shingles."""
    differing = " + ".join(f"bit_count(l.sketch[{i}] ^ r.sketch[{i}])" for i in range(SKETCH_WORDS))
    return f"{differing} <= {_most_differences(percent)}"


def _same_token_pairs(left: DataFrame, right: DataFrame, percent: int, extra: str) -> DataFrame:
    """Rows (a, b, needed) for shared prefix shingles that a similar pair can have at these places."""
    possible = (f"100 * least(l.n, r.n) >= {percent} * greatest(l.n, r.n) "
                f"AND l.pos + r.pos - 2 * (least(l.matches, r.matches) - 1) <= {_most_differences(percent)}")
    return (left.alias("l").join(right.alias("r"), F.expr(f"l.token = r.token AND l.id <> r.id AND {possible} AND {extra}"))
            .select(F.least("l.id", "r.id").alias("a"), F.greatest("l.id", "r.id").alias("b"),
                    F.least("l.matches", "r.matches").alias("needed")))


def _verified(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    @F.arrow_udf("boolean")
    def possible(most: pa.Array, left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for limit, x, y in zip(most.to_pylist(), left, right):
            x, y = np.frombuffer(x.as_buffer(), np.int64), np.frombuffer(y.as_buffer(), np.int64)
            least = min(len(x), len(y))
            found.append(int(np.bitwise_count((folded(x, least) ^ folded(y, least)).view(np.uint64)).sum()) <= limit)
        return pa.array(found, pa.bool_())

    @F.arrow_udf("binary")
    def whole_set(text: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for s in shingle_sets(text, words)], pa.binary())

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(found, pa.bool_())

    sketched = pairs.join(sketches.alias("l"), F.expr("a = l.id")).join(sketches.alias("r"), F.expr("b = r.id"))
    pairs = stored(sketched.where(possible(F.expr(f"int({_most_differences(percent)})"), "l.whole_sketch", "r.whole_sketch"))
                   .select("a", "b"), "candidates")
    needed = pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))).distinct()
    # Texts stay where they are read: a table of id buckets, of bounded size, picks them before any join.
    bucket = F.pmod(F.xxhash64("id"), F.lit(BUCKETS))
    wanted = F.broadcast(needed.select(bucket.alias("bucket")).distinct())
    sets = stored(docs.withColumn("bucket", bucket).join(wanted, "bucket", "left_semi").select("id", whole_set("text").alias("words")), "sets")
    sets = sets.join(needed, "id", "left_semi").dropDuplicates(["id"])
    return (pairs.join(sets.toDF("a", "words_a"), "a").join(sets.toDF("b", "words_b"), "b")
            .where(similar("words_a", "words_b")).select("a", "b"))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents are linked when their shingle sets have a Jaccard similarity of
    at least ``percent`` / 100; a component's id is the smallest doc_id that links reach. A-Z
    are lower-cased, and words are separated by ASCII white space. NULL
    and empty texts have no shingles and no links. Rows that repeat a
    document get the same result; equal ids must have equal texts. Rows without
    an id keep a NULL component. Shingles are compared by 64-bit hashes.
    """
    if not 1 <= words <= len(_FACTORS):
        raise ValueError(f"words must be 1 to {len(_FACTORS)}")
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")

    def cell_counts(batches):
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), words):
                total[(shingles % np.uint64(CELLS)).astype(np.int64)] += 1
        return total

    cells = docs.sparkSession.sparkContext.broadcast(summed_counts(docs.select("text"), CELLS, cell_counts).astype(np.int32))

    @F.arrow_udf("struct<n: bigint, same: binary, sketch: array<bigint>, whole_sketch: binary, matches: int, tokens: array<bigint>>")
    def signature(text: pa.Array) -> pa.Array:
        sizes, digests, sketches = zip(*((len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), parity_sketch(s))
                                         for s in shingle_sets(text, words)))
        prefix = _prefixes(text, words, percent, cells.value)
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                                           pa.array([folded(x, SKETCH_WORDS) for x in sketches], pa.list_(pa.int64())),
                                           pa.array([x.tobytes() for x in sketches], pa.binary()), *prefix.flatten()],
                                          ["n", "same", "sketch", "whole_sketch", "matches", "tokens"])

    signed = stored(docs.select("id", signature("text").alias("s")).select("id", "s.*"), "signatures")
    first = signed.where("n > 0").groupBy("same").agg(F.min("id").alias("first"))
    owners = stored(signed.join(first.select(F.col("first").alias("id"), "same"), ["id", "same"], "left_semi").dropDuplicates(["id"]), "owners")
    sketches = owners.select("id", "n", "whole_sketch")
    tokens = owners.select("id", F.col("n").cast("int").alias("n"), "matches", F.posexplode("tokens").alias("pos", "token"))
    # Most shingles occur in one document; only the others go on.
    repeated = tokens.groupBy("token").agg(F.count("*").alias("rows")).where("rows > 1").select("token")
    tokens = stored(tokens.join(repeated, "token", "left_semi"), "prefixes")

    # Every shingle links its documents to the one in which it comes earliest.
    hubs = tokens.groupBy("token").agg(F.min(F.struct("pos", "id", "n", "matches")).alias("hub")).select("token", "hub.*")
    near = _same_token_pairs(tokens, hubs, percent, "true").select("a", "b").distinct()
    links = stored(_verified(near, sketches, docs, words, percent), "near-links")
    groups = connected_components(links)

    # What may still link two groups: the rows outside a shingle's largest group, against all others.
    rows = tokens.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    largest = (rows.groupBy("token", "component").agg(F.count("*").alias("rows")).groupBy("token")
               .agg(F.max(F.struct("rows", "component"))["component"].alias("largest"), F.count("*").alias("groups"))
               .where("groups > 1").drop("groups"))
    rows = stored(rows.join(largest, "token").join(owners.select("id", "sketch"), "id"), "open-prefixes")
    between = _same_token_pairs(rows.where("component <> largest"), rows, percent,
                                "l.component <> r.component AND (r.component = r.largest OR l.id < r.id) AND " + _sketches_allow(percent))
    pairs = between.groupBy("a", "b").agg(F.count("*").alias("shared"), F.min("needed").alias("needed")).where("shared >= needed")
    more = _verified(pairs.select("a", "b").join(links, ["a", "b"], "left_anti"), sketches, docs, words, percent)
    groups = connected_components(links.union(more))

    owner_groups = first.join(groups, F.col("first") == F.col("id"), "left").select("same", F.coalesce("component", "first").alias("component"))
    return (signed.join(owner_groups, "same", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id")))
