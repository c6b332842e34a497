"""Reports on the landing zone: objects, dialects, headers, drift and arrival times.

Each function takes a Spark session and the folder holding the landing
tables and returns a DataFrame. They aggregate the object listing or the
line table with partial (map-side) aggregation; the feed and descriptor
tables are a fixed handful of rows and are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftload.functions import text
from driftload.functions.time import seconds_between, utc_hour, whole_seconds_between
from driftload.operators import records, validate
from driftload.sources.landing import Landing, feed_objects, lines_per_object

UTF8_BOM = bytes.fromhex("EFBBBF")
# Flags raised by ``late_files``: discovery later than ten minutes after the
# object was written, and a file time more than a day before it.
LATE_DISCOVERY_SECONDS = 600
OLD_EXPORT_SECONDS = 86_400
BACKFILL_FOLDER = "backfill"


def file_dialect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object with lines: line endings, byte-order mark, final newline, blank, invalid and longest lines."""
    landing = Landing.read(spark, data_dir)
    lines = landing.lines.join(landing.objects.select("file_id"), "file_id", "left_semi")
    return lines.groupBy("file_id").agg(
        F.array_sort(F.collect_set("line_end")).alias("line_ends"),
        F.max(F.when(F.col("line_no") == 1, F.substring("raw", 1, 3) == F.lit(UTF8_BOM))).alias("has_bom"),
        F.max_by(F.col("line_end").isNotNull(), F.col("line_no")).alias("final_newline"),
        F.count(F.when(F.octet_length("raw") == 0, 1)).alias("blank_lines"),
        F.count(F.when(~text.is_utf8(F.col("raw")), 1)).alias("invalid_utf8_lines"),
        F.max(F.octet_length("raw")).cast("bigint").alias("max_line_bytes"),
    ).select(
        "file_id", "line_ends", F.coalesce("has_bom", F.lit(False)).alias("has_bom"), "final_newline",
        "blank_lines", "invalid_utf8_lines", "max_line_bytes",
    )


def field_count_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per object: header width and how many valid data lines have fewer, equal or more fields."""
    lines = records.scan_lines(Landing.read(spark, data_dir)).where(F.col("scan_failure").isNull())
    width = F.size("header")
    return lines.groupBy("file_id").agg(
        F.first(width).cast("int").alias("header_width"),
        F.count(F.when(F.size("fields") < width, 1)).alias("short_lines"),
        F.count(F.when(F.size("fields") == width, 1)).alias("exact_lines"),
        F.count(F.when(F.size("fields") > width, 1)).alias("long_lines"),
    )


def late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed objects discovered late, carrying old file times, or in backfill folders."""
    objects = feed_objects(Landing.read(spark, data_dir))
    delay = whole_seconds_between(F.col("created_at"), F.col("discovered_at"))
    exact_delay = F.unix_micros("discovered_at") - F.unix_micros("created_at")
    folders = F.slice(F.split("object_path", "/"), 1, F.greatest(F.size(F.split("object_path", "/")) - 1, F.lit(0)))
    flagged = objects.select(
        "file_id",
        F.coalesce(exact_delay > LATE_DISCOVERY_SECONDS * 1_000_000, F.lit(False)).alias("delayed"),
        F.coalesce(
            (F.unix_micros("created_at") - F.unix_micros("modified_at")) > OLD_EXPORT_SECONDS * 1_000_000, F.lit(False)
        ).alias("old_export"),
        F.array_contains(folders, BACKFILL_FOLDER).alias("backfill"),
        delay.alias("delay_seconds"),
    )
    return flagged.where(F.col("delayed") | F.col("old_export") | F.col("backfill"))


def header_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct header lines per feed with the files using each, their data lines and creation span."""
    landing = Landing.read(spark, data_dir)
    objects = feed_objects(landing)
    counts = lines_per_object(landing.lines)
    heads = landing.lines.where((F.col("line_no") == 1) & text.is_utf8(F.col("raw"))).select(
        "file_id", text.decoded(F.col("raw")).alias("header")
    )
    files = objects.join(heads, "file_id").join(counts, "file_id")
    return files.groupBy("feed_name", "header").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.col("lines") - 1).alias("data_lines"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header name a feed sent against its target columns, plus target columns never sent."""
    landing = Landing.read(spark, data_dir)
    objects = feed_objects(landing)
    files = records.file_headers(objects, landing.lines).where(F.col("header").isNotNull())
    names = files.select("feed_name", "output_table", "file_id", F.explode(F.array_distinct("header")).alias("header_name"))
    sent = names.groupBy("feed_name", "output_table", "header_name").agg(F.count_distinct("file_id").alias("files"))
    columns = F.broadcast(validate.described_columns(landing.columns).select("table_name", "column_name"))
    exact = columns.select(F.col("table_name").alias("t1"), F.col("column_name").alias("exact_col"))
    loose = columns.select(
        F.col("table_name").alias("t2"), F.lower("column_name").alias("lname"), F.col("column_name").alias("loose_col")
    )
    loose = loose.groupBy("t2", "lname").agg(F.min("loose_col").alias("loose_col"))
    matched = sent.join(
        exact, (sent["output_table"] == exact["t1"]) & (sent["header_name"] == exact["exact_col"]), "left"
    ).join(loose, (F.col("output_table") == loose["t2"]) & (F.lower("header_name") == loose["lname"]), "left")
    status = (
        F.when(F.col("exact_col").isNotNull(), F.lit("match"))
        .when(F.col("loose_col").isNotNull(), F.lit("case_only"))
        .otherwise(F.lit("unknown"))
    )
    reported = matched.select(
        "feed_name", "header_name", F.coalesce("exact_col", "loose_col").alias("target_column"), status.alias("status"), "files"
    )
    feed_columns = F.broadcast(landing.feeds.select("feed_name", "output_table")).join(
        columns, F.col("output_table") == columns["table_name"]
    )
    sent_lower = sent.select("feed_name", F.lower("header_name").alias("lname")).distinct()
    never = feed_columns.join(
        sent_lower, (feed_columns["feed_name"] == sent_lower["feed_name"]) & (F.lower(feed_columns["column_name"]) == sent_lower["lname"]), "left_anti"
    ).select(
        "feed_name",
        F.col("column_name").alias("header_name"),
        F.col("column_name").alias("target_column"),
        F.lit("never_sent").alias("status"),
        F.lit(0).cast("bigint").alias("files"),
    )
    return reported.unionByName(never)


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: objects, undiscovered objects and the spread of discovery delay in seconds."""
    objects = feed_objects(Landing.read(spark, data_dir))
    delay = seconds_between(F.col("created_at"), F.col("discovered_at"))
    return objects.groupBy("feed_name").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count(F.when(F.col("discovered_at").isNull(), 1)).alias("undiscovered"),
        F.min(delay).alias("min_delay"),
        F.avg(delay).alias("avg_delay"),
        F.max(delay).alias("max_delay"),
        F.count(F.when(delay > 3600, 1)).alias("over_hour"),
    )


def empty_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed objects that can yield no rows: folder markers, empty files, header-only files."""
    landing = Landing.read(spark, data_dir)
    objects = feed_objects(landing)
    counts = lines_per_object(landing.lines)
    joined = objects.join(counts, "file_id", "left").fillna(0, ["lines"])
    kind = (
        F.when(text.is_folder(F.col("object_path")), F.lit("folder"))
        .when(F.col("lines") == 0, F.lit("empty"))
        .otherwise(F.lit("header_only"))
    )
    return joined.where(F.col("lines") <= 1).select("file_id", "object_path", kind.alias("kind"))


def poll_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing poll: objects found, feeds among them, their lines and bytes."""
    landing = Landing.read(spark, data_dir)
    objects = feed_objects(landing).where(F.col("discovered_at").isNotNull())
    counts = lines_per_object(landing.lines)
    joined = objects.join(counts, "file_id", "left").fillna(0, ["lines"])
    return joined.groupBy(F.col("discovered_at").alias("poll")).agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_distinct("feed_name").alias("feeds"),
        F.sum("lines").alias("lines"),
        F.sum("size_bytes").alias("bytes"),
    )


def largest_files(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The objects with the most lines (ties by file id): the skew file-level parallelism absorbs."""
    landing = Landing.read(spark, data_dir)
    counts = lines_per_object(landing.lines).join(landing.objects.select("file_id", "object_path"), "file_id")
    order = Window.orderBy(F.col("lines").desc(), F.col("file_id"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "file_id", "object_path", "lines")


def arrivals_per_hour(objects: DataFrame, lines: DataFrame) -> DataFrame:
    """Objects, lines and bytes per feed and UTC hour of discovery."""
    counts = lines_per_object(lines)
    joined = objects.where(F.col("discovered_at").isNotNull()).join(counts, "file_id", "left").fillna(0, ["lines"])
    return joined.groupBy("feed_name", utc_hour(F.col("discovered_at")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("objects"), F.sum("lines").alias("lines"), F.sum("size_bytes").alias("bytes")
    )
