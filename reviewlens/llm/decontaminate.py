"""Finding benchmark items in documents, edits included.

An item that occurs with at most ``e`` edits contains at least one of its
``e + 1`` pieces unchanged. So an automaton of all pieces finds the places
worth checking, and Myers' bit-parallel algorithm measures the edit distance there.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import stored

MATCHES = "array<struct<item_id: bigint, edits: int>>"


def normalised(text: str | None) -> str:
    """Lower case, with single blanks between words."""
    return " ".join((text or "").lower().split())


def best_distance(pattern: str, text: str) -> int:
    """The least edit distance between the pattern and any part of the text (Myers, 1999)."""
    size = len(pattern)
    full, top, masks = (1 << size) - 1, 1 << (size - 1), {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    up, down, score = full, 0, size
    best = score
    for c in text:
        match = masks.get(c, 0)
        zero = (((match & up) + up) ^ up) | match | down
        rises = down | (full & ~(zero | up))
        falls = up & zero
        if rises & top:
            score += 1
        elif falls & top:
            score -= 1
            best = min(best, score)
        rises = rises << 1 & full
        falls = falls << 1 & full
        up = falls | (full & ~(zero | rises))
        down = rises & zero
    return best


def split_pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget + 1`` pieces of nearly equal length, with their offsets."""
    bounds = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(bounds, bounds[1:])]


class ItemMatcher:
    """All items that a text contains within their error budgets."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        import ahocorasick

        self.items = [(item_id, text, int(len(text) * error_rate)) for item_id, text in items if text]
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self.items):
            for offset, piece in split_pieces(text, budget):
                places.setdefault(piece, []).append((number, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[dict]:
        found: dict[int, int] = {}
        tried = set()
        for end, (size, where) in self.automaton.iter(text) if len(self.automaton) else ():
            for number, offset in where:
                item_id, item, budget = self.items[number]
                start = end + 1 - size - offset
                if found.get(item_id) == 0 or (number, start) in tried:
                    continue
                tried.add((number, start))
                if text.startswith(item, max(start, 0)):
                    found[item_id] = 0
                elif budget:
                    edits = best_distance(item, text[max(0, start - budget):start + len(item) + budget])
                    if edits <= budget:
                        found[item_id] = min(edits, found.get(item_id, edits))
        return [{"item_id": k, "edits": v} for k, v in sorted(found.items())]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, block_chars: int = 4_000_000) -> DataFrame:
    """(doc_id, item_id, edits): the benchmark items that each text contains, with the least number of edits found.

    ``docs`` has ``doc_id`` (of any type) and ``text``, ``benchmark`` has ``item_id`` and ``text``. Case and white space don't
    count. An item of ``n`` characters may have ``n * error_rate`` edits. Empty and NULL
    items match nothing; empty and NULL texts contain nothing; items with equal ids
    count as one. Repeated documents are listed each time. Every block of items, of about ``block_chars`` characters, has a job of its own that
    reads the documents and writes what it finds. So neither a task's memory nor the driver's grows with the benchmark.
    """
    items = benchmark.where("item_id is not null AND text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = (items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // block_chars + 1
    found = []
    for number in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number).collect()
        matches = _matcher([(r.item_id, normalised(r.text)) for r in block], error_rate)
        found.append(stored(docs.select("doc_id", F.explode(matches("text")).alias("m")).select("doc_id", "m.item_id", "m.edits"), "leaks"))
    return reduce(DataFrame.union, found)


def _matcher(items: list[tuple[int, str]], error_rate: float):
    built = []  # once for each task

    @F.arrow_udf(MATCHES)
    def matches(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(ItemMatcher(items, error_rate))
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())]))
        return pa.array([built[0].find(normalised(t.as_py())) for t in texts], kind)
    return matches
