"""Comparison of a Spark result with rows computed another way (DuckDB or brute force)."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("activity_readings", "reading_csv_lines", "reading_arrivals")


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float) and v == 0.0:
        return 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, _norm(v)) for v in row)


def assert_same_rows(got: list[tuple], want: list[tuple], ordered: bool = False, label: str = "") -> None:
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"{label}: row width differs at {i}"
        for j, (a, b) in enumerate(zip(g, w)):
            assert _close(a, b), f"{label}: row {i} column {j}: {a!r} != {b!r}\n got {g}\nwant {w}"
