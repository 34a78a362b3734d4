"""Brute-force Python decoding of the catalogue's literal text, for checking the JVM decoder."""

from __future__ import annotations

import ast

MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
           "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def _eval(text):
    if text is None:
        return None
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None


def categories(text):
    v = _eval(text)
    if isinstance(v, list) and all(isinstance(p, list) and all(isinstance(s, str) for s in p) for p in v):
        return v
    return None


def sales_rank(text):
    v = _eval(text)
    if isinstance(v, dict) and all(isinstance(k, str) and type(x) is int and -2**31 <= x < 2**31
                                   for k, x in v.items()):
        return v
    return None


def related(text):
    v = _eval(text)
    if isinstance(v, dict) and all(isinstance(k, str) and isinstance(x, list) and all(isinstance(s, str) for s in x)
                                   for k, x in v.items()):
        return v
    return None


def top_category(text, empty_as_null=False):
    v = categories(text)
    if not v or not v[0]:
        return None
    first = v[0][0]
    return None if (empty_as_null and first == "") else first


def votes(text):
    import re
    if text is None:
        return None
    m = re.fullmatch(r"\[([0-9]+), ([0-9]+)\]", text)
    return [int(m.group(1)), int(m.group(2))] if m else None


def known(x):
    return x is not None and x == x
