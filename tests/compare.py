"""Helpers that compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import Row

TABLES = ["readers", "books", "ratings", "telemetry", "raw_lines", "students", "club_ratings"]


def duck_connection(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(value):
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def _key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{round(v, 6):.6f}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, repr(v))

    return tuple(k(v) for v in row)


def close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> list[tuple]:
    return [normalize(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [normalize(r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql: str, ordered: bool = False, rel: float = 1e-9):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not close(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
