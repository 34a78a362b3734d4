"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokenize(c: Column | str) -> Column:
    """Lower-case and split at every single space, keeping empty tokens.

    ``'A  b '`` gives ``['a', '', 'b', '']``; punctuation stays in the words.
    ``split`` with limit -1 keeps trailing empty strings.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.split(F.lower(c), " ", -1)
