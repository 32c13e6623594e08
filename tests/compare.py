"""Comparing a Spark result with DuckDB SQL over the same Parquet tables, as bags of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("card_objects", "landed_files", "price_log", "api_responses", "search_requests")


def duck(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime.combine(v, datetime.time())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _k(x):
    if isinstance(x, float):
        return f"{round(x, 6) + 0.0:.6f}"
    if isinstance(x, tuple):
        return tuple(_k(y) for y in x)
    return str(x)


def _key(r):
    return tuple((x is None, _k(x)) for x in r)


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
        return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b) for a, b in zip(x, y))
    return x == y


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_bag(spark_df, expected, label: str = ""):
    cols = list(spark_df.columns)
    exp_cols, exp_rows = expected
    assert list(exp_cols) == cols, f"{label}: columns {list(exp_cols)} != {cols}"
    a = normalized(tuple(r) for r in spark_df.collect())
    b = normalized(exp_rows)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} expected"
    diffs = [(x, y) for x, y in zip(a, b) if not _same(x, y)]
    assert not diffs, f"{label}: {len(diffs)} differing rows, first {diffs[:3]}"
