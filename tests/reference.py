"""Comparison of Spark query results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ("sales_wide", "calendar_days", "sell_prices", "weather_raw")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (``TEST_DATA_DIR`` must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return math.floor(v * 1e6 + 0.5) / 1e6
    if isinstance(v, (dt.datetime,)):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return _norm(float(v))
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in values)


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 3)) if isinstance(v, float)
                 else (1, str(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=2.5e-6)
    return a == b


def same_rows(got: Counter, want: Counter) -> bool:
    """Multiset equality with a small tolerance on floating-point values."""
    if got == want:
        return True
    a = sorted(got.elements(), key=_key)
    b = sorted(want.elements(), key=_key)
    return len(a) == len(b) and all(
        len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)) for x, y in zip(a, b))
