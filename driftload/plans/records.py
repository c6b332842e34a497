"""Record-level jobs: how each landed line is scanned, bound, rendered and keyed.

Each function takes a Spark session and the folder holding the landing
tables (see ``driftload.sources.landing``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftload.operators import records, sessions
from driftload.sources.landing import Landing

# Attributes ignored by the example exclusion fingerprint: free text and
# fields a sender may restate without changing the record.
DEFAULT_EXCLUDED = ("notes", "source", "status")


def _keyed(spark: SparkSession, data_dir: str, exclude=()) -> DataFrame:
    return records.keyed_lines(Landing.read(spark, data_dir), exclude=exclude)


def header_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line split on its feed's delimiter, next to its own file's header."""
    return records.header_scan_result(records.scan_lines(Landing.read(spark, data_dir)))


def bind_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decodable data line paired with its file's header names."""
    bound = records.bind_records(records.scan_lines(Landing.read(spark, data_dir)))
    return bound.where(F.col("scan_failure").isNull()).select("file_id", "line_no", "record", "failure_reason")


def malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines that cannot become records, with the reason and the stored bytes."""
    bound = records.bind_records(records.scan_lines(Landing.read(spark, data_dir)))
    return bound.where(F.col("failure_reason").isNotNull()).select(
        "file_id", "line_no", "object_path", "failure_reason", "raw"
    )


def to_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bound records as compact JSON text in header order."""
    return _keyed(spark, data_dir).where(records.bound()).select("file_id", "line_no", "payload")


def provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line tagged with its file name, malformed lines included."""
    return records.scan_lines(Landing.read(spark, data_dir)).select("file_id", "line_no", "source")


def fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The MD5 content key of every record."""
    return _keyed(spark, data_dir).where(records.bound()).select("file_id", "line_no", "dedup_key")


def fingerprint_excluding_columns(
    spark: SparkSession, data_dir: str, exclude=DEFAULT_EXCLUDED
) -> DataFrame:
    """Content keys that ignore the named attributes."""
    keyed = _keyed(spark, data_dir, exclude=exclude)
    return keyed.where(records.bound()).select("file_id", "line_no", "dedup_key")


def from_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads parsed back into (position, name, value) rows."""
    payloads = to_payload(spark, data_dir)
    return records.payload_pairs(payloads).select(
        "file_id", "line_no", "position", "name", "value", "failure_reason"
    )


def stamp_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records as JSON with 'source' set to the file name."""
    keyed = _keyed(spark, data_dir).where(records.bound())
    return records.with_stamped_row(keyed).select("file_id", "line_no", "row")


def source_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose own 'source' column is replaced by the file name."""
    keyed = _keyed(spark, data_dir).where(records.bound()).where(F.exists("record", lambda p: p["name"] == "source"))
    original = F.get(F.filter("record", lambda p: p["name"] == "source"), 0)["value"]
    return keyed.select("file_id", "line_no", original.alias("original"), F.col("source").alias("stamped"))


def unordered_fingerprint_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose keys differ only by column order or name case.

    The loose key hashes the pairs with lower-cased names, sorted by name; of
    two pairs that then share a name, the later value wins.
    """
    keyed = _keyed(spark, data_dir).where(records.bound())
    lowered = F.transform("record", lambda p: F.struct(F.lower(p["name"]).alias("name"), p["value"].alias("value")))
    names = F.array_distinct(F.transform(lowered, lambda p: p["name"]))
    last_value = F.transform(
        names,
        lambda n: F.struct(
            n.alias("name"),
            F.element_at(F.filter(lowered, lambda p: p["name"] == n), -1)["value"].alias("value"),
        ),
    )
    loose = records.fingerprint(F.to_json(F.map_from_entries(F.array_sort(last_value))))
    keyed = keyed.withColumn("loose_key", loose)
    grouped = keyed.groupBy("feed_name", "loose_key").agg(
        F.count_distinct("dedup_key").alias("dedup_keys"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.where(F.col("dedup_keys") >= 2)


def repeated_records_top(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most re-sent records per feed (ties by key), with copies and distinct files.

    The rank filter over a window lets Spark keep only the top rows of each
    feed in every task before the shuffle (window group limit).
    """
    keyed = _keyed(spark, data_dir).where(records.bound())
    per_key = keyed.groupBy("feed_name", "dedup_key").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("file_id").alias("files")
    )
    order = Window.partitionBy("feed_name").orderBy(F.col("copies").desc(), F.col("dedup_key"))
    ranked = per_key.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("feed_name", F.col("rank").cast("int").alias("rank"), "dedup_key", "copies", "files")


def record_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when each distinct record first arrived, and how often it recurred."""
    copies = sessions.copies(_keyed(spark, data_dir))
    first = F.min(F.struct("t", "object_path", "generation", "line_no", "file_id"))
    grouped = copies.groupBy("feed_name", "dedup_key").agg(
        first.alias("first"), F.count(F.lit(1)).alias("copies"), F.count_distinct("file_id").alias("files")
    )
    return grouped.select(
        "feed_name",
        "dedup_key",
        F.col("first.file_id").alias("first_file_id"),
        F.col("first.line_no").alias("first_line_no"),
        F.col("first.t").alias("first_seen"),
        "copies",
        "files",
    )
