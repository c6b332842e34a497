"""From raw lines to keyed records.

Each file is read by its own first line. The header is split once per file
(one row per file), then joined to that file's data lines, so header drift
between files never shifts a value into the wrong column. All steps are
built-in column expressions over a single line-level frame:

``scan_lines`` -> ``bind_records`` -> ``with_payload`` -> ``with_fingerprint``
-> ``with_stamped_row``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.functions import text
from driftload.session import broadcast_if_small, materialize
from driftload.sources.landing import Landing, feed_objects

SHORT_ROW = "short_row"
INVALID_UTF8 = "invalid_utf8"
INVALID_JSON = "invalid_json"


def bound() -> Column:
    """Lines that became records.

    Filter on this rather than on ``record``, ``payload`` or ``dedup_key``: a
    predicate on those carries the whole binding expression into the filter,
    so it would be evaluated twice per line.
    """
    return F.col("failure_reason").isNull()


def file_headers(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per object with its header split on the feed's delimiter.

    ``header`` is null when line 1 is missing or not valid UTF-8. ``names``
    holds each distinct name once, in first-occurrence order, and
    ``last_pos`` the 0-based position of its last occurrence: a repeated
    name keeps its first place and takes its last value.
    """
    first = lines.where(F.col("line_no") == 1).select("file_id", F.col("raw").alias("header_raw"))
    files = objects.join(first, "file_id", "left")
    header = F.when(text.is_utf8(F.col("header_raw")), text.split_fields(text.decoded(F.col("header_raw")), F.col("delimiter")))
    files = files.withColumn("header", header).withColumn("names", F.array_distinct("header"))
    last_pos = F.transform(
        "names",
        lambda n: F.array_max(F.transform("header", lambda h, i: F.when(h == n, i).otherwise(-1))),
    )
    return files.withColumn("last_pos", last_pos)


def headed_files(landing: Landing, objects: DataFrame | None = None) -> DataFrame:
    """``file_headers`` of the given objects (default: every feed object), written once.

    One row per file. Materializing it makes its size known exactly: within
    ``driftload.broadcastFilesBytes`` the line scan broadcasts it;
    beyond that the join is a sort-merge join whose skewed file partitions
    (one huge snapshot) AQE splits.
    """
    objects = feed_objects(landing) if objects is None else objects
    return materialize(file_headers(objects, landing.lines), "file-headers")


def scan_lines(landing: Landing, objects: DataFrame | None = None, files: DataFrame | None = None) -> DataFrame:
    """Every data line (line_no > 1) of the given feed objects, split on the feed's delimiter.

    ``objects`` defaults to every object matched by a feed glob; ``files``
    may pass their ``headed_files`` instead. Lines whose bytes or whose
    file's header are not valid UTF-8 get ``failure_reason =
    'invalid_utf8'`` and null ``header``/``fields``.
    """
    files = headed_files(landing, objects) if files is None else files
    data = landing.lines.where(F.col("line_no") > 1).select("file_id", "line_no", "raw")
    joined = data.join(broadcast_if_small(files), "file_id")
    valid = F.col("header").isNotNull() & text.is_utf8(F.col("raw"))
    return joined.select(
        "*",
        F.when(valid, text.split_fields(text.decoded(F.col("raw")), F.col("delimiter"))).alias("fields"),
        F.when(~valid, F.lit(INVALID_UTF8)).alias("scan_failure"),
    )


def header_scan_result(lines: DataFrame) -> DataFrame:
    return lines.select(
        "file_id",
        "line_no",
        "feed_name",
        F.when(F.col("scan_failure").isNull(), F.col("header")).alias("header"),
        "fields",
        F.col("scan_failure").alias("failure_reason"),
    )


def bind_records(lines: DataFrame) -> DataFrame:
    """Pair each line's fields with its own header's names.

    Adds ``record: array<struct<name,value>>`` and ``failure_reason``.
    Fields past the last name are dropped; a line with fewer fields than the
    header has names is a ``short_row`` with a null record.
    """
    reason = F.coalesce(
        F.col("scan_failure"),
        F.when(F.size("fields") < F.size("header"), F.lit(SHORT_ROW)),
    )
    record = F.zip_with(
        "names",
        "last_pos",
        lambda n, p: text.pair(n, F.get(F.col("fields"), p)),
    )
    return lines.withColumn("failure_reason", reason).withColumn(
        "record", F.when(reason.isNull(), record)
    )


def with_payload(bound: DataFrame, record: str = "record") -> DataFrame:
    """Adds ``payload``: the record as compact JSON in header order."""
    return bound.withColumn("payload", text.pairs_json(F.col(record)))


def fingerprint(payload: Column) -> Column:
    """32 lower-case hex digits of the MD5 of the payload's UTF-8 bytes."""
    return F.md5(payload.cast("binary"))


def without_names(record: Column, exclude: Iterable[str]) -> Column:
    names = list(exclude)
    if not names:
        return record
    return F.filter(record, lambda p: ~p["name"].isin(names))


def with_fingerprint(bound: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Adds ``dedup_key``; names in ``exclude`` (exact match) are ignored."""
    names = list(exclude)
    payload = text.pairs_json(without_names(F.col("record"), names)) if names else F.col("payload")
    return bound.withColumn("dedup_key", F.when(F.col("failure_reason").isNull(), fingerprint(payload)))


def stamped_record(record: Column, source: Column) -> Column:
    """Set the pair named exactly 'source' to the file name, or append one."""
    replaced = F.transform(
        record,
        lambda p: F.when(p["name"] == "source", text.pair(p["name"], source)).otherwise(p),
    )
    appended = F.concat(record, F.array(text.pair(F.lit("source"), source)))
    return F.when(F.exists(record, lambda p: p["name"] == "source"), replaced).otherwise(appended)


def with_stamped_row(keyed: DataFrame) -> DataFrame:
    """Adds ``stamped`` (the pairs) and ``row`` (their JSON) with source set to the file name."""
    stamped = keyed.withColumn("stamped", stamped_record(F.col("record"), F.col("source")))
    return stamped.withColumn("row", text.pairs_json(F.col("stamped")))


def payload_pairs(payloads: DataFrame) -> DataFrame:
    """Parse JSON payloads into one row per (position, name, value).

    Text that is not a JSON object gives a single row with position 0, null
    name and value and ``failure_reason = 'invalid_json'``.
    """
    parsed = F.from_json(F.col("payload"), "map<string,string>")
    invalid = F.array(
        F.struct(
            F.lit(0).alias("position"),
            F.lit(None).cast("string").alias("name"),
            F.lit(None).cast("string").alias("value"),
            F.lit(INVALID_JSON).alias("failure_reason"),
        )
    )
    pairs = F.transform(
        F.map_entries(parsed),
        lambda e, i: F.struct(
            (i + 1).cast("int").alias("position"),
            e["key"].alias("name"),
            e["value"].alias("value"),
            F.lit(None).cast("string").alias("failure_reason"),
        ),
    )
    exploded = payloads.select("*", F.explode(F.when(parsed.isNull(), invalid).otherwise(pairs)).alias("p"))
    return exploded.select(*[c for c in payloads.columns], "p.*")


def malformed_line_row(raw: Column, source: Column) -> Column:
    """Dead-letter text of a line that could not be bound: ``{"line":L,"source":S}``."""
    return F.to_json(F.create_map(F.lit("line"), text.decoded_lossy(raw), F.lit("source"), source))


def keyed_lines(
    landing: Landing, objects: DataFrame | None = None, exclude: Iterable[str] = (), files: DataFrame | None = None
) -> DataFrame:
    """Scan, bind, render and fingerprint: every data line with its record state."""
    bound = bind_records(scan_lines(landing, objects, files))
    return with_fingerprint(with_payload(bound), exclude)
