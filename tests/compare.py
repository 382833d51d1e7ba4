"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

PROJECT_TABLES = [
    "account_docs", "trade_buckets", "doc_exports", "store_exports", "inbox_listings",
    "movie_docs", "comment_docs", "listing_docs",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    """Plain, comparable Python values (UTC-naive datetimes, tuples for nested values)."""
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _coarse(v):
    """Sort key that ignores float noise: floats keep 6 significant digits."""
    if isinstance(v, float):
        return (1, float(f"{v:.6g}"))
    if isinstance(v, tuple):
        return (2, tuple(_coarse(x) for x in v))
    return (0 if v is None else 3, str(type(v)), str(v))


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=lambda row: tuple(_coarse(v) for v in row))


def rows_of_duck(con, sql: str):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()),
                  key=lambda row: tuple(_coarse(v) for v in row))


def same_rows(got, want, rel: float = 1e-9, abs_: float = 1e-6) -> bool:
    return len(got) == len(want) and all(_close(g, w, rel, abs_) for g, w in zip(got, want))


def assert_same(df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-6) -> None:
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert _close(g, w, rel, abs_), f"row {i}: spark {g} != duckdb {w}"
