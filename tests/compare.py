"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["bronze_points", "legacy_points", "series_responses", "price_responses", "candle_history"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.isoformat(sep=" ")
    if isinstance(v, datetime.datetime):
        v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
        return pd.Timestamp(v).isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return pd.Timestamp(v).isoformat(sep=" ")
    if isinstance(v, np.generic):
        return v.item()
    return v


def _is_float(v):
    return isinstance(v, float)


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif _is_float(v):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return out


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in rec))
    return rows


def same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-6) -> str | None:
    """None when both hold the same rows (floats within tolerance), else a short explanation."""
    if list(actual.columns) != list(expected.columns):
        return f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    a = sorted(rows_of(actual), key=_sort_key)
    e = sorted(rows_of(expected), key=_sort_key)
    if len(a) != len(e):
        return f"row counts differ: {len(a)} vs {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, (x, y) in enumerate(zip(ra, re_)):
            if x is None and y is None:
                continue
            if _is_float(x) or _is_float(y):
                if x is None or y is None:
                    return f"row {i} col {actual.columns[c]}: {x!r} vs {y!r}"
                if math.isinf(x) or math.isinf(y):
                    if x != y:
                        return f"row {i} col {actual.columns[c]}: {x!r} vs {y!r}"
                    continue
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                    return f"row {i} col {actual.columns[c]}: {x!r} vs {y!r}; {ra} vs {re_}"
            elif x != y:
                return f"row {i} col {actual.columns[c]}: {x!r} vs {y!r}; {ra} vs {re_}"
    return None
