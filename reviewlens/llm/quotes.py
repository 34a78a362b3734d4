"""Rebuilding conversations from messages that quote each other.

Quoted lines start with one ``>`` per level. A quoted passage, with one level taken
off, is the message it comes from, so the hash of its normalised text finds that
message by a join. Where only part of a message is quoted, its paragraphs, lines and sentences
are looked up the same way. Of several messages that say the same, the nearest earlier one counts.
Replies then form trees, and each message keeps only its own words.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .shared import Workspace

#: A part of fewer characters that several earlier messages have says too little to link a reply.
SHORT_PART = 12
#: Messages are searched in so many ranges of ids, so that a sentence which very many messages have is spread over tasks.
ID_RANGES = 512

_LEVEL = re.compile(r"((?:>[ \t]?)*)(.*)", re.DOTALL)
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|(?<=[。!?])")


def quote_level(line: str) -> tuple[int, str]:
    """How often a line is quoted, and what it says."""
    marks, rest = _LEVEL.fullmatch(line).groups()
    return marks.count(">"), rest


def passage_key(text: str, level: int | str = "whole") -> tuple[int, int] | None:
    """A hash that case and white space don't change, and the length it stands for; None without words."""
    words = " ".join(text.lower().split())
    digest = hashlib.blake2b(f"{level} {words}".encode(), digest_size=8).digest()
    return (int.from_bytes(digest, "big", signed=True), len(words)) if words else None


def part_keys(lines: list[tuple[int, str]]) -> set[tuple[int, int]]:
    """The :func:`passage_key` of each paragraph, line and sentence with its level.

    A paragraph ends at a blank line or where the level changes.
    """
    found, paragraph, before = set(), [], 0
    for level, line in [*lines, (0, "")]:
        if paragraph and (level != before or not line.strip()):
            whole = "\n".join(paragraph)
            found.update(passage_key(part, before) for part in {whole, *paragraph, *_SENTENCE_END.split(whole)})
            paragraph = []
        if line.strip():
            paragraph.append(line)
        before = level
    return found - {None}


def parse_message(text: str | None) -> dict:
    """The message's own words, the keys it can be found by, and the keys of what it quotes.

    A message is found by all its text, by its own words alone, and by its parts. So is a quoted
    passage, with one level taken off: ``kind`` 0 covers its deeper levels too, 1 leaves them out, so replies
    that cut deeper quotes away are still linked, and 2 is a part.
    """
    lines = [quote_level(x) for x in (text or "").splitlines()]
    own = "\n".join(x for level, x in lines if not level)
    known = {passage_key("\n".join(x for _, x in lines)), passage_key(own), *part_keys(lines)} - {None}
    quoted, passage = set(), []
    for level, line in [*lines, (0, "")]:
        if level:
            passage.append((level, line))
        elif passage:
            quoted.add((0, passage_key("\n".join(x for _, x in passage))))
            quoted.add((1, passage_key("\n".join(x for n, x in passage if n == 1))))
            passage = []
    if quoted:
        quoted.update((2, key) for key in part_keys([(level - 1, x) if level else (0, "") for level, x in lines]))
    return {"said": own.strip(), "known": [key for key, _ in known],
            "quoted": [{"kind": kind, "key": key[0], "length": key[1]} for kind, key in quoted if key]}


def _parsed(texts: pa.Array) -> pa.Array:
    quoted = pa.struct([("kind", pa.int32()), ("key", pa.int64()), ("length", pa.int32())])
    return pa.array([parse_message(t.as_py()) for t in texts],
                    pa.struct([("said", pa.string()), ("known", pa.list_(pa.int64())), ("quoted", pa.list_(quoted))]))


PARSED = "struct<said: string, known: array<bigint>, quoted: array<struct<kind: int, key: bigint, length: int>>>"


def first_messages(links: DataFrame) -> DataFrame:
    """(message_id, top): where the chain of replies from each message ends.

    Every round doubles how far a message sees, so long chains take few rounds.
    Messages that have reached the end of their chain stay out of later rounds.
    """
    work, turn = Workspace(links.sparkSession), 0
    going = every = links.withColumnRenamed("reply_to", "top")
    ended = going.where("false")
    while True:
        further = every.select(F.col("message_id").alias("top"), F.col("top").alias("next"))
        seen = work.stored(going.join(further, "top", "left").select(
            "message_id", F.coalesce("next", "top").alias("top"), F.col("next").isNotNull().alias("moved")), f"tops-{turn}")
        ended = ended.union(seen.where("not moved").drop("moved"))
        going, turn = seen.where("moved").drop("moved"), turn + 1
        if going.isEmpty():
            return ended
        every = ended.union(going)


def id_range(messages: DataFrame) -> Column:
    """The number of the range that ``message_id`` lies in; the ranges hold about equally many messages."""
    steps = [i / ID_RANGES for i in range(1, ID_RANGES)]
    bounds = messages.agg(F.percentile_approx("message_id", steps, 10 * ID_RANGES)).first()[0] or []
    return F.size(F.filter(F.lit(sorted(set(bounds))).cast("array<bigint>"), lambda b: b < F.col("message_id")))


def nearest_earlier(known: DataFrame, quoted: DataFrame) -> DataFrame:
    """``quoted`` with ``first`` and ``last``, the first and the nearest earlier message that has the key.

    Both tables have ``key``, ``message_id`` and its ``range``. Ranges are searched apart from each other; what
    lies in earlier ranges comes from one row for each key and range.
    """
    rows = quoted.withColumn("has", F.lit(None).cast("long")).unionByName(
        known.withColumn("has", F.col("message_id")), allowMissingColumns=True)
    before = Window.partitionBy("key", "range").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    near = rows.select("*", F.min("has").over(before).alias("near_first"), F.max("has").over(before).alias("near_last"))
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    far = (rows.groupBy("key", "range").agg(F.min("has").alias("low"), F.max("has").alias("high"))
           .select("key", "range", F.min("low").over(earlier).alias("far_first"), F.max("high").over(earlier).alias("far_last")))
    return (near.where("has is null").join(far, ["key", "range"])
            .select(*quoted.columns, F.coalesce("far_first", "near_first").alias("first"), F.coalesce("near_last", "far_last").alias("last"))
            .where("last is not null"))


def link_quotes(messages: DataFrame, within: str) -> DataFrame:
    """(conversation_id, message_id, reply_to, text) for messages with ``message_id``, ``text`` and the column ``within``.

    A message replies to the nearest earlier message in the same ``within``
    (a mailbox or channel) whose text it quotes. Whole quotes count before those with deeper
    levels cut away, and both before quotes of a part. Of these, parts that only one
    earlier message has count first, then longer ones; a part of under :data:`SHORT_PART` characters that several have links nothing.
    Ids grow with time, so ordering a conversation by message_id
    puts every reply after its original. ``conversation_id`` is its first message. ``text`` has no
    quotes. Messages that quote nothing known start conversations of their own. NULL
    text is empty. Repeated rows are returned each time; rows without an id link nothing.
    """
    work = Workspace(messages.sparkSession)
    rows = work.stored(messages.select("message_id", F.col(f"`{within}`").alias("place"), F.arrow_udf(_parsed, PARSED)("text").alias("m"))
                       .select("message_id", "place", "m.*"), "messages")
    placed = rows.where("message_id is not null").withColumn("range", id_range(rows))
    key = F.xxhash64("place", "key").alias("key")
    quoted = (placed.select("message_id", "range", "place", F.explode("quoted").alias("q")).select("message_id", "range", "place", "q.*")
              .select("message_id", "range", key, "kind", "length"))
    known = placed.select("message_id", "range", "place", F.explode("known").alias("key")).select("message_id", "range", key)
    # Most sentences are never quoted; only the others go on.
    known = work.stored(known.join(quoted.select("key").distinct(), "key", "left_semi"), "quoted-keys")
    common = F.col("first") < F.col("last")
    best = F.min(F.struct("kind", common.alias("common"), -F.col("length"), -F.col("last"), "last"))["last"]
    links = work.stored(nearest_earlier(known, quoted).where((F.col("kind") < 2) | ~common | (F.col("length") >= SHORT_PART))
                        .groupBy("message_id").agg(best.alias("reply_to")), "replies")
    work.remove("quoted-keys")
    threads = first_messages(links)
    return (rows.join(links, "message_id", "left").join(threads, "message_id", "left")
            .select(F.coalesce("top", "message_id").alias("conversation_id"), "message_id", "reply_to", F.col("said").alias("text")))
