"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("bronze_markets", "silver_markets", "market_payloads", "landing_files")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(folder: str, sql: str):
    con = duck(folder)
    try:
        return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def _rounded(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(float(f"{v:.9g}"))
        elif isinstance(v, tuple):
            out.append(_rounded(v))
        else:
            out.append(v)
    return tuple(out)


def assert_same_rows(got, want, columns=None, limit=3):
    """Multiset equality with float tolerance; reports a few differences."""
    g = sorted(got, key=_sort_key)
    w = sorted(want, key=_sort_key)
    if len(g) == len(w) and all(
        len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(g, w)
    ):
        return
    from collections import Counter

    cg, cw = Counter(map(_rounded, got)), Counter(map(_rounded, want))
    only_got, only_want = list((cg - cw).elements()), list((cw - cg).elements())
    raise AssertionError(
        f"rows {len(got)} vs {len(want)}; only in job ({len(only_got)}): {only_got[:limit]}; "
        f"only in SQL ({len(only_want)}): {only_want[:limit]}; columns={columns}"
    )


def assert_matches_sql(df, folder: str, sql: str):
    assert_same_rows(rows_of_spark(df), rows_of_sql(folder, sql), columns=df.columns)
