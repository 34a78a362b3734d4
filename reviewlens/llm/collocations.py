"""Word sequences that occur together far more often than their parts, per language.

Phrases grow one word at a time, the most promising first. The score of a phrase compares
its count with those of its two parts at the cut that is worst for it. No continuation of a
phrase is more frequent than the phrase, and its first word stays the same, so both counts
bound the scores of all continuations. A first cutoff is taken from the scores of word
pairs. Only phrases whose bound reaches it are continued; if too few phrases turn out to
stay above it, it is lowered and the search widens.

Each step reads the texts once. Tasks count the phrases of a block with NumPy and send each
phrase once per block. Phrases that are to be continued are looked up in a Bloom filter; one
let through by chance is counted exactly as well, so the filter never changes the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .byte_words import LOWER_ASCII, blocks, mixed, span_hashes
from .shared import stored

LONGEST = 4
SCALE = 2_000_000
BLOCK = 1 << 20
#: Bits of the filter for each phrase in it, and in all. With more phrases than fit, more rows than necessary are counted.
BITS_PER_PHRASE, MOST_BITS = 16, 1 << 28
_SLICE = 1 << 15  # bits in one value of Spark's bitmap aggregate
COUNT_SCHEMA = "lang string, words int, phrase string, found long"

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(10, 14)]] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[32, 9]] = False


def words_of(data: np.ndarray, offsets: np.ndarray):
    """Lower-cased words with one blank after each: (bytes, starts, ends, piece, text), the last four for each word."""
    number = np.arange(len(offsets) - 1)
    closed = np.full(len(data) + len(number), 10, np.uint8)  # a line feed closes every text
    closed[np.arange(len(data)) + np.repeat(number, np.diff(offsets))] = LOWER_ASCII[data]
    inside = _IN_WORD[closed]
    before = np.append(False, inside[:-1])
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(~inside & before)
    piece = np.cumsum(_ENDS_PIECE[closed])[starts]
    text = np.searchsorted(offsets[:-1] + number, starts, "right") - 1
    kept = inside | before
    joined = np.where(inside, closed, 32)[kept].astype(np.uint8)
    sizes = ends - starts
    at = np.cumsum(sizes + 1) - sizes - 1
    return joined, at, at + sizes, piece, text


def _language_hash(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _language_hashes(column: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """For each row the hash of its language and the language's place in a list, and that list."""
    coded = column.dictionary_encode()
    hashes = np.array([_language_hash(x) for x in coded.dictionary.to_pylist()], np.uint64)
    places = coded.indices.to_numpy()
    return hashes[places], coded.dictionary, places


class PhraseFilter:
    """A Bloom filter of phrases that are to be continued to the right or to the left."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def places(keys: np.ndarray, left: np.ndarray | bool, size: int) -> np.ndarray:
        keys = np.where(left, mixed(keys + np.uint64(1)), keys)
        return np.stack([keys, keys >> np.uint64(32)]) & np.uint64(size - 1)

    def has(self, keys: np.ndarray, left: bool = False) -> np.ndarray:
        at = self.places(keys, left, len(self.bits) * 8)
        return ((self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)

    @classmethod
    def of(cls, phrases: DataFrame) -> PhraseFilter:
        """From (lang, phrase, left); built in tasks, of a size that follows the number of phrases up to a bound."""
        size = min(MOST_BITS, max(_SLICE, 1 << (BITS_PER_PHRASE * phrases.count()).bit_length()))

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                languages, _, _ = _language_hashes(batch.column("lang"))
                left = batch.column("left").to_numpy(zero_copy_only=False)
                for row, data, offsets in blocks(batch.column("phrase")):
                    rows = slice(row, row + len(offsets) - 1)
                    keys = mixed(span_hashes(data, offsets[:-1], offsets[1:]) ^ languages[rows])
                    found = cls.places(keys, left[rows], size).ravel().astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(found + 1)], ["place"])

        slices = phrases.mapInArrow(places, "place long").groupBy(F.bitmap_bucket_number("place").alias("slice")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
        bits = np.zeros(size // 8, np.uint8)
        for r in slices.collect():
            bits[(r.slice - 1) * _SLICE // 8:r.slice * _SLICE // 8] = np.frombuffer(r.bits, np.uint8)
        return cls(bits)


def count_phrases(docs: DataFrame, sizes: tuple[int, ...], min_count: int, chosen: PhraseFilter | None = None) -> DataFrame:
    """Phrases of ``sizes`` words in ``docs`` (lang, text) that occur at least ``min_count`` times.

    Single words are all counted; a row with no words and an empty phrase has their number. Pairs
    count if ``chosen`` has both words; longer phrases if it has all but their last word, or, marked
    as continued to the left, all but their first. A counted phrase is counted wherever it occurs.
    """
    chosen = chosen and docs.sparkSession.sparkContext.broadcast(chosen)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, names, places = _language_hashes(batch.column("lang"))
            for row, data, offsets in blocks(batch.column("text"), BLOCK):
                joined, starts, ends, piece, text = words_of(data, offsets)
                text = text + row

                def keys(size: int) -> np.ndarray:
                    many = max(0, len(starts) - size + 1)
                    return mixed(span_hashes(joined, starts[:many], ends[size - 1:]) ^ languages[text[:many]])

                for size in sizes:
                    many = len(starts) - size + 1
                    if many < 1:
                        continue
                    wanted = piece[:many] == piece[size - 1:]
                    if size == 2:
                        known = chosen.value.has(keys(1))
                        wanted &= known[:-1] & known[1:]
                    elif size > 2:
                        parts = keys(size - 1)
                        wanted &= chosen.value.has(parts)[:-1] | chosen.value.has(parts, left=True)[1:]
                    at = np.flatnonzero(wanted)
                    _, first, found = np.unique(keys(size)[at], return_index=True, return_counts=True)
                    yield rows_of(names, places[text[at[first]]], size, joined, starts[at[first]], ends[at[first] + size - 1], found)
                if sizes == (1,):
                    found = np.bincount(places[text], minlength=len(names))
                    none = np.zeros(len(names), np.int64)
                    yield rows_of(names, np.arange(len(names)), 0, joined, none, none, found)

    def rows_of(names, places, size, joined, starts, ends, found) -> pa.RecordBatch:
        lengths = ends - starts
        bounds = np.append(0, np.cumsum(lengths))
        letters = joined[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)]
        phrases = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(letters)])
        return pa.RecordBatch.from_arrays([names.take(pa.array(places)), pa.array(np.full(len(starts), size, np.int32)),
                                           phrases, pa.array(found.astype(np.int64))], ["lang", "words", "phrase", "found"])

    return (docs.mapInArrow(count, COUNT_SCHEMA).groupBy("lang", "words", "phrase").agg(F.sum("found").alias("found"))
            .where((F.col("found") >= min_count) | (F.col("words") == 0)))


def _ratio(count: Column, parts: Column) -> Column:
    """``floor(SCALE * count / parts)``, exact beyond 64 bits."""
    return F.call_function("div", count.cast("decimal(20,0)") * F.lit(SCALE), parts.cast("decimal(20,0)"))


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``bound``, which no continuation exceeds, and ``cut``: score, place and part counts of the worst cut.

    A part that was not counted belongs to a phrase whose bound is below the cutoff; ``cut`` is NULL then.
    """
    words, place = F.split("phrase", " "), F.col("place")
    first, rest = F.slice(words, F.lit(1), place), F.slice(words, place + 1, F.col("words") - place)
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("place")).select(
        "*", F.array_join(first, " ").alias("first"), F.array_join(rest, " ").alias("rest"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("found").alias(count))
    joined = cuts.join(part("first", "l"), ["lang", "first"], "left").join(part("rest", "r"), ["lang", "rest"], "left")
    cut = F.struct(_ratio(F.col("found"), F.col("l") + F.col("r")).alias("score"), "place", "l", "r")
    return joined.groupBy("lang", "words", "phrase", "found").agg(
        F.max(F.when(place == 1, _ratio(F.col("found"), F.col("l") + F.col("found")))).alias("bound"),
        F.when(F.count_if(F.col("l").isNull() | F.col("r").isNull()) == 0, F.min(cut)).alias("cut"))


def _cutoffs(scored: DataFrame, rank: int) -> DataFrame:
    """(lang, cutoff): the score that at least ``rank`` phrases reach, or 0. Sorts distinct scores, not phrases."""
    above = Window.partitionBy("lang").orderBy(F.col("score").desc())
    reached = scored.groupBy("lang", F.col("cut.score").alias("score")).agg(F.count("*").alias("rows")).withColumn(
        "reached", F.sum("rows").over(above))
    return reached.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("reached") >= rank, F.col("score"))), F.lit(0)).alias("cutoff"))


def _marked(phrases: DataFrame, left: bool) -> DataFrame:
    return phrases.select("lang", "phrase", F.lit(left).alias("left"))


def top_collocations(docs: DataFrame, limit: int = 2000, min_count: int = 30, covered_percent: int = 80) -> DataFrame:
    """The ``limit`` best phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Takes ``lang`` (NULL: ``und``) and ``text`` (NULL: empty) of every row; repeated rows count each
    time, other columns are ignored. A-Z are lower-cased. Phrases have 2 to 4 words, occur ``a`` times,
    at least ``min_count``, and don't cross ``. , ; : ! ?`` or line ends. ``l`` and ``r`` are the counts
    of both parts at the cut with the lowest ``score = floor(2000000 * a / (l + r))``, the first of
    equal ones; ``n`` is the number of words in the language. A phrase is left out if a longer one
    around it has at least ``covered_percent`` of its count. Ties are ordered by ``a``, then by bytes.
    No rows, or none with frequent phrases, give an empty result.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(count_phrases(docs, (1,), min_count), "words")
    counts = words.where("words = 1")
    pairs = stored(count_phrases(docs, (2,), min_count, PhraseFilter.of(_marked(counts, False))), "pairs")
    counts = counts.union(pairs)
    scored_pairs = stored(_scored(pairs, counts), "scored-pairs")
    rank = 2 * limit
    while True:
        cutoffs = stored(_cutoffs(scored_pairs, rank), "cutoffs")
        # A phrase worth listing is continued on both sides, as a longer phrase on either side may cover it.
        reach = lambda scored, what: scored.join(cutoffs, "lang").where(F.col(what) >= F.col("cutoff"))
        both = lambda scored: _marked(reach(scored, "bound"), False).union(_marked(reach(scored, "cut.score"), True))
        triples = stored(count_phrases(docs, (3,), min_count, PhraseFilter.of(stored(both(scored_pairs), "open-pairs"))), "triples")
        scored_triples = stored(_scored(triples, counts.union(triples)), "scored-triples")
        # The score of four words needs the count of the last three, which continue the middle two.
        middle = reach(scored_triples, "bound").select("lang", F.expr("substr(phrase, instr(phrase, ' ') + 1)").alias("phrase")).distinct()
        open_triples = stored(both(scored_triples).union(_marked(middle, False)), "open-triples")
        longer = stored(count_phrases(docs, (3, LONGEST), min_count, PhraseFilter.of(open_triples)).union(triples).distinct(), "longer")
        scored = scored_pairs.union(_scored(longer, counts.union(longer)))
        cover = longer.select("lang", F.col("found").alias("around"), F.explode(F.array(
            F.expr("substr(phrase, instr(phrase, ' ') + 1)"), F.expr("substring_index(phrase, ' ', words - 1)"))).alias("phrase"))
        cover = cover.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
        free = F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("found"))
        found = stored(reach(scored, "cut.score").join(cover, ["lang", "phrase"], "left").where(free), "collocations")
        enough = found.groupBy("lang").count().where(F.col("count") >= limit)
        if cutoffs.where("cutoff > 0").join(enough, "lang", "left_anti").isEmpty():
            break
        rank *= 4
    best = Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("found").desc(), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    sizes = words.where("words = 0").select("lang", F.col("found").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("found").alias("a"),
                                             "cut.l", "cut.r", "n", "cut.score")
