"""Missing-value handling as column expressions.

Raw exports mark missing text with tokens such as ``NA`` or ``null`` and
missing numbers with NaN. These helpers turn both into SQL NULL so that the
aggregates downstream skip them, the way a pandas-based reader would.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import MISSING_TOKENS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_text(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True when the text is NULL or exactly one of the missing tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*tokens)


def text_or_null(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The text unchanged, or NULL when it is a missing token (exact, case-sensitive)."""
    c = _col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def nan_to_null(c: Column | str) -> Column:
    """A double with NaN replaced by NULL."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_known(c: Column | str) -> Column:
    """True when a double is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def is_missing_value(c: Column | str, is_text: bool,
                     tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Missing test for a raw column: tokens for text, NULL or NaN for numbers."""
    return is_missing_text(c, tokens) if is_text else ~is_known(c)
