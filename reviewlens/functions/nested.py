"""Decoding of nested values stored as Python literal text.

Catalogue exports hold dicts and lists as Python literals, for example
``{'Toys & Games': 5120}`` or ``[[u'Books', 'Caf\\xe9']]``. Decoding them with
``eval`` would run per row in Python; instead each column is decoded in the
JVM in three steps:

1. **Validate** the text against an anchored regular expression of the exact
   literal grammar expected (a dict of string to int, a list of lists of
   strings, a dict of string to list of strings). Anything else - truncated
   text, numbers where strings belong, ``None``, tuples, trailing junk - is
   undecodable and becomes NULL.
2. **Normalise** to JSON-compatible text: drop ``u`` prefixes and trailing
   commas (matching whole string literals, so text inside strings is never
   touched) and rewrite ``\\xNN`` escapes as ``\\u00NN``. Texts with escapes that JSON
   lacks (``\\U0001f600``, octal, ``\\v``, ``\\d``) are rewritten escape by escape.
   Only ``\\N{name}`` stays undecodable.
3. **Parse** with ``from_json``, which accepts single-quoted strings.

All patterns use possessive quantifiers and unrolled string loops so the
regex engine does not recurse per character on long lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import CATEGORIES_TYPE, RELATED_TYPE, SALES_RANK_TYPE
from .numeric import let

# A Python string literal in single or double quotes (no newline inside),
# with backslash escapes, optionally prefixed by u.
_SQ = r"'[^'\\\n]*+(?:\\[\s\S][^'\\\n]*+)*+'"
_DQ = r'"[^"\\\n]*+(?:\\[\s\S][^"\\\n]*+)*+"'
_STR = rf"[uU]?(?:{_SQ}|{_DQ})"
_WS = r"\s*+"
_INT = r"[+-]?\s*+(?:0++|[1-9][0-9]*+)"


def _seq(item: str, open_: str, close: str) -> str:
    """A bracketed, comma-separated sequence of ``item`` with an optional trailing comma."""
    return (rf"{open_}{_WS}(?:{item}{_WS}(?:,{_WS}{item}{_WS})*+(?:,{_WS})?)?{close}")


_STR_LIST = _seq(_STR, r"\[", r"\]")
CATEGORIES_PATTERN = rf"^{_WS}{_seq(_STR_LIST, r'\[', r'\]')}{_WS}\z"
SALES_RANK_PATTERN = rf"^{_WS}{_seq(rf'{_STR}{_WS}:{_WS}{_INT}', r'\{', r'\}')}{_WS}\z"
RELATED_PATTERN = rf"^{_WS}{_seq(rf'{_STR}{_WS}:{_WS}{_STR_LIST}', r'\{', r'\}')}{_WS}\z"

# Whole string literals (group 1, kept without a u prefix), a trailing comma
# before a closing bracket (group 2 keeps the bracket, drops the comma), a minus
# sign followed by blanks (group 3 keeps the sign) or a plus sign (dropped).
# String literals are consumed whole, so signs inside strings are never seen.
_PREFIX_AND_TRAILING_COMMA = rf"[uU]?({_SQ}|{_DQ})|,(\s*+[\]}}])|(-)\s++(?=[0-9])|\+\s*+(?=[0-9])"
# \xNN not preceded by an odd run of backslashes.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"
# Escapes that JSON lacks or reads differently; some matches are harmless backslash pairs.
_OTHER_ESCAPE = r"""\\[^\\'"nrtbfux]"""
# Escapes, or runs of text without one.
_PIECE = r"(\\U[0-9a-fA-F]{8}|\\x[0-9a-fA-F]{2}|\\[0-7]{1,3}|\\[\s\S]|[^\\]++)"

# Helpful votes: exactly "[h, t]" with non-negative integers.
VOTES_PATTERN = r"^\[([0-9]+), ([0-9]+)\]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _json_piece(piece: Column) -> Column:
    """One escape, or a run of text without escapes, as JSON has it."""
    unicode = lambda digits: F.concat(F.lit("\\u"), F.lpad(digits, 4, "0"))
    return (F.when(~piece.startswith("\\") | piece.rlike(r"""^\\[\\'"nrtbfuN]"""), piece)
            .when(piece.rlike(r"^\\U0000"), unicode(F.substring(piece, 7, 4)))
            .when(piece.rlike(r"^\\U00(?:0|10)"), F.decode(F.unhex(F.substring(piece, 3, 8)), "UTF-32"))
            .when(piece.rlike(r"^\\x.."), unicode(F.substring(piece, 3, 2)))
            .when(piece.rlike(r"^\\[0-7]"), unicode(F.conv(F.substring(piece, 2, 3), 8, 16)))
            .when(piece == "\\a", F.lit("\\u0007")).when(piece == "\\v", F.lit("\\u000b")).when(piece == "\\\n", F.lit(""))
            .when(piece.rlike(r"^\\[xU]"), piece)  # Incomplete, so the text is no literal and JSON refuses it too.
            .otherwise(F.concat(F.lit("\\"), piece)))


def literal_to_json(c: Column | str) -> Column:
    """Python literal text rewritten as JSON text that ``from_json`` accepts."""
    c = _col(c)
    stripped = F.regexp_replace(c, _PREFIX_AND_TRAILING_COMMA, "$1$2$3")
    pieces = F.regexp_extract_all(stripped, F.lit(_PIECE))
    return (F.when(c.rlike(_OTHER_ESCAPE), F.array_join(F.transform(pieces, _json_piece), ""))
            .otherwise(F.regexp_replace(stripped, _HEX_ESCAPE, r"$1\\u00$2")))


def evaluated(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, each computed once per row.

    Spark copies the expression of an ordinary column into every filter on it, and would decode a text
    again for each. It doesn't move filters below a generator, so the columns come out of one.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def _decode(c: Column | str, pattern: str, data_type) -> Column:
    c = _col(c)
    parsed = F.from_json(literal_to_json(c), data_type, {"allowUnquotedControlChars": "true"})
    return F.when(c.rlike(pattern), parsed)


def last_value_per_key(m: Column) -> Column:
    """A map keeping only the last entry of each repeated key, as a Python dict literal does.

    ``from_json`` keeps every entry of ``{'a': 1, 'a': 2}``; explode and
    ``map_entries`` would then see both. The map is bound once (``let``) so
    the decode is not repeated per entry; maps here hold a handful of
    entries, so the pairwise check is cheap.
    """
    def dedupe(entries: Column) -> Column:
        n = F.size(entries)
        kept = F.filter(entries, lambda e, i: (i == n - 1) | ~F.exists(
            F.slice(entries, i + 2, F.greatest(n - i - 1, F.lit(1))),
            lambda later: later["key"] == e["key"]))
        return F.map_from_entries(kept)
    return let(m, lambda mv: F.when(mv.isNotNull(), let(F.map_entries(mv), dedupe)))


def decode_sales_rank(c: Column | str) -> Column:
    """``{'Books': 12}`` text to ``MAP<STRING, INT>``; NULL when undecodable."""
    return last_value_per_key(_decode(c, SALES_RANK_PATTERN, SALES_RANK_TYPE))


def decode_categories(c: Column | str) -> Column:
    """``[['Books', 'Sub']]`` text to ``ARRAY<ARRAY<STRING>>``; NULL when undecodable."""
    return _decode(c, CATEGORIES_PATTERN, CATEGORIES_TYPE)


def decode_related(c: Column | str) -> Column:
    """``{'also_viewed': ['B0..']}`` text to ``MAP<STRING, ARRAY<STRING>>``; NULL when undecodable."""
    return last_value_per_key(_decode(c, RELATED_PATTERN, RELATED_TYPE))


def is_undecodable(raw: Column | str, decoded: Column) -> Column:
    """Present in the raw text but NULL after decoding."""
    return _col(raw).isNotNull() & decoded.isNull()


def parse_votes(c: Column | str) -> Column:
    """``'[h, t]'`` text to ``ARRAY<BIGINT>`` ``[h, t]``; NULL for anything else."""
    c = _col(c)
    h = F.regexp_extract(c, VOTES_PATTERN, 1).try_cast("bigint")
    t = F.regexp_extract(c, VOTES_PATTERN, 2).try_cast("bigint")
    return F.when(c.rlike(VOTES_PATTERN) & h.isNotNull() & t.isNotNull(), F.array(h, t))


def helpful_votes(votes: Column | str) -> Column:
    """Helpful count from a decoded votes array (NULL when undecodable)."""
    return F.get(_col(votes), 0)


def total_votes(votes: Column | str) -> Column:
    """Total count from a decoded votes array (NULL when undecodable)."""
    return F.get(_col(votes), 1)


def top_category(categories: Column | str, empty_as_null: bool = False) -> Column:
    """First string of the first category path of a decoded categories column.

    NULL for a NULL, ``[]`` or ``[[]]`` value. With ``empty_as_null`` an empty
    string is NULL as well; otherwise ``''`` is a category of its own.
    """
    first = F.get(F.get(_col(categories), 0), 0)
    return F.nullif(first, F.lit("")) if empty_as_null else first


def relation_ids(related: Column | str, relation: str) -> Column:
    """The id list under one relation of a decoded related map (NULL when absent)."""
    return F.try_element_at(_col(related), F.lit(relation))


def all_related_ids(related: Column | str) -> Column:
    """All ids over every relation list of a decoded related map, repeats kept."""
    return F.flatten(F.map_values(_col(related)))
