"""Comparing Spark results with expected rows, ignoring row order."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        return ("~nan",) if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def spark_bag(df) -> Counter:
    return bag(df.collect())


def dict_bag(rows: list[dict], columns: list[str]) -> Counter:
    return bag([tuple(r[c] for c in columns) for r in rows])


def duckdb_bag(base: str, sql: str) -> Counter:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base, "*.parquet"))):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return bag(con.execute(sql).fetchall())


def assert_same(actual: Counter, expected: Counter, limit: int = 5):
    extra = list((actual - expected).elements())[:limit]
    missing = list((expected - actual).elements())[:limit]
    assert not extra and not missing, f"unexpected {extra}\nmissing {missing}"
