"""Helpers that compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("user_reviews", "products", "rating_train", "rating_test", "review_arrivals")


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:+025.9f}")
                 for v in row)


def same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_: float = 1e-9,
              ordered: bool = False) -> tuple[bool, str]:
    """Compare two row lists as multisets (or in order), doubles within a tolerance."""
    if len(actual) != len(expected):
        return False, f"row counts differ: {len(actual)} vs {len(expected)}"
    a = actual if ordered else sorted(actual, key=_key)
    e = expected if ordered else sorted(expected, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_):
            return False, f"row {i}: widths differ"
        for va, ve in zip(ra, re_):
            if va is None or ve is None:
                if va is not ve and not (va is None and ve is None):
                    return False, f"row {i}: {ra} vs {re_}"
            elif isinstance(va, float) or isinstance(ve, float):
                if not math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_):
                    return False, f"row {i}: {ra} vs {re_}"
            elif va != ve:
                return False, f"row {i}: {ra} vs {re_}"
    return True, ""


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(root: str, sql: str, columns: list[str]) -> list[tuple]:
    pdf = duckdb_result(root, sql)
    pdf.columns = [c for c in pdf.columns]
    return [tuple(_norm(v) for v in row) for row in pdf[columns].itertuples(index=False, name=None)]
