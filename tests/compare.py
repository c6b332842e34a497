"""Helpers that compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

from driftload.sources.landing import TABLE_NAMES

PARTNER_TABLES = ("partner_feeds", "partner_files", "partner_locks")


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def duckdb_rows(sql: str, data_dir: str, tables=TABLE_NAMES) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*tables, *PARTNER_TABLES):
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def diff(expected: list[tuple], actual: list[tuple], show: int = 5) -> str:
    """Empty when both are equal as multisets, else a short description of the difference."""
    e, a = Counter(expected), Counter(actual)
    if e == a:
        return ""
    missing = list((e - a).elements())[:show]
    extra = list((a - e).elements())[:show]
    return f"expected {len(expected)} rows, got {len(actual)}; missing {missing}; unexpected {extra}"
