"""Small landing zones built from rows written in the tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from driftload.sources.landing import Landing

EPOCH = dt.datetime(2026, 11, 2, 0, 0, 0)
BUCKET = "land"
LOCKS = "land-locks"

FEEDS_SCHEMA = (
    "feed_name string, input_glob string, mutex_directory string, poll_interval_seconds int, "
    "output_table string, dead_letter_table string, dedup_interval_seconds int, delimiter string"
)
COLUMNS_SCHEMA = "table_name string, ordinal int, column_name string, column_type string, column_mode string"
OBJECTS_SCHEMA = (
    "file_id bigint, bucket string, object_path string, generation bigint, size_bytes bigint, "
    "content_type string, created_at timestamp, modified_at timestamp, discovered_at timestamp"
)
LINES_SCHEMA = "file_id bigint, line_no bigint, raw binary, line_end string"
LOCKS_SCHEMA = (
    "lock_name string, bucket string, generation bigint, created_at timestamp, size_bytes bigint, temporary_hold boolean"
)

DEFAULT_COLUMNS = [
    ("t.deltas", 1, "source", "STRING", "NULLABLE"),
    ("t.deltas", 2, "a", "STRING", None),
    ("t.deltas", 3, "b", "STRING", None),
]


def at(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def feed(name="f", folder="in", delimiter=",", gap=10, table="t.deltas", dead="t.deltas_failed"):
    return (name, f"gs://{BUCKET}/{folder}/**", f"gs://{LOCKS}", 30, table, dead, gap, delimiter)


def make_landing(
    spark: SparkSession,
    objects: list[dict],
    feeds: list[tuple] | None = None,
    columns: list[tuple] | None = None,
    locks: list[str] = (),
) -> Landing:
    """Objects are dicts with ``path`` and ``lines`` (bytes, or (bytes, end)); optional
    ``id``, ``generation``, ``discovered`` (seconds after a fixed start, None for never)
    and ``content_type``."""
    obj_rows, line_rows = [], []
    for i, o in enumerate(objects):
        fid = o.get("id", 1000 + i)
        seen = o.get("discovered", 0)
        obj_rows.append(
            (fid, o.get("bucket", BUCKET), o["path"], o.get("generation", 1), 10, o.get("content_type", "text/csv"),
             at(o.get("created", seen if seen is not None else 0) - 1), None, None if seen is None else at(seen))
        )
        for n, line in enumerate(o.get("lines", []), start=1):
            raw, end = (line, "LF") if isinstance(line, bytes) else line
            line_rows.append((fid, n, bytearray(raw), end))
    return Landing(
        feeds=spark.createDataFrame(feeds or [feed()], FEEDS_SCHEMA),
        columns=spark.createDataFrame(columns or DEFAULT_COLUMNS, COLUMNS_SCHEMA),
        objects=spark.createDataFrame(obj_rows, OBJECTS_SCHEMA),
        lines=spark.createDataFrame(line_rows, LINES_SCHEMA),
        locks=spark.createDataFrame(
            [(name, LOCKS, 1, EPOCH, 0, False) for name in locks], LOCKS_SCHEMA
        ),
    )
