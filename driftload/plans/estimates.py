"""Cheap estimates for watching the landing zone at scale.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``); both merge
partial sketches across tasks, so memory per group stays bounded however many
rows a feed has. Heavy hitters are counted exactly with a partially
aggregated group-by, which is itself a bounded-memory, spillable pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.functions.time import seconds_between, utc_day
from driftload.operators import records, sessions
from driftload.sources.landing import Landing, feed_objects

# Relative standard deviation of the distinct-count sketches: 1% keeps an
# estimate within 5% with a wide margin.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: a relative rank error of 1/10000.
QUANTILE_ACCURACY = 10_000
# A record is a heavy hitter from this share of its feed's copies upward.
HEAVY_SHARE = 0.0005


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct records per feed and day of discovery."""
    copies = sessions.copies(records.keyed_lines(Landing.read(spark, data_dir)))
    return copies.groupBy("feed_name", utc_day(F.col("t")).alias("day")).agg(
        F.approx_count_distinct("dedup_key", DISTINCT_RSD).cast("double").alias("distinct_estimate")
    )


def lag_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of discovery delay per feed."""
    objects = feed_objects(Landing.read(spark, data_dir)).where(F.col("discovered_at").isNotNull())
    delay = seconds_between(F.col("created_at"), F.col("discovered_at"))
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return objects.groupBy("feed_name").agg(q.alias("q")).select(
        "feed_name", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def heavy_hitter_records_approx(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Records holding at least ``share`` of their feed's copies, with their copy counts."""
    keyed = records.keyed_lines(Landing.read(spark, data_dir)).where(records.bound())
    per_key = keyed.groupBy("feed_name", "dedup_key").agg(F.count(F.lit(1)).alias("est_copies"))
    totals = per_key.groupBy("feed_name").agg(F.sum("est_copies").alias("n"))
    joined = per_key.join(F.broadcast(totals), "feed_name")
    return joined.where(F.col("est_copies") >= F.col("n") * share).select("feed_name", "dedup_key", "est_copies")


def column_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per feed and header name over bound records."""
    keyed = records.keyed_lines(Landing.read(spark, data_dir)).where(records.bound())
    pairs = keyed.select("feed_name", F.explode("record").alias("p"))
    return pairs.groupBy("feed_name", F.col("p.name").alias("header_name")).agg(
        F.approx_count_distinct("p.value", DISTINCT_RSD).cast("double").alias("distinct_estimate")
    )


def line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 99th percentile of data-line length in bytes per feed."""
    landing = Landing.read(spark, data_dir)
    lines = landing.lines.where(F.col("line_no") > 1).select("file_id", "raw").join(
        feed_objects(landing).select("file_id", "feed_name"), "file_id"
    )
    q = F.percentile_approx(F.octet_length("raw").cast("double"), [0.5, 0.99], QUANTILE_ACCURACY)
    return lines.groupBy("feed_name").agg(q.alias("q")).select(
        "feed_name", F.col("q")[0].alias("p50_bytes"), F.col("q")[1].alias("p99_bytes")
    )
