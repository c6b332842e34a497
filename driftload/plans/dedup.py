"""Session jobs over repeated records: windows, members, survivors and their statistics.

Copies are the keyed data lines of discovered objects; their time is the
discovery poll and their gap the feed's dedup interval (see
``driftload.operators.sessions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.functions.time import utc_day, whole_seconds_between
from driftload.operators import records, sessions
from driftload.sources.landing import Landing

# Candidate dedup intervals compared by the gap sweep: ten seconds, one hour,
# one day.
SWEEP_GAPS = (10, 3600, 86400)


def copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.copies(records.keyed_lines(Landing.read(spark, data_dir)))


def session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session of each record: start, end and number of copies."""
    return sessions.session_windows(copies(spark, data_dir))


def session_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session listing every copy in copy order."""
    return sessions.session_groups(copies(spark, data_dir))


def session_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first copy of every session: batch duplicate suppression."""
    kept = sessions.survivors(copies(spark, data_dir), ("file_id",))
    return kept.select("file_id", "line_no", "feed_name", "dedup_key", F.col("t").alias("discovered_at"))


def dedup_gap_sweep(spark: SparkSession, data_dir: str, gaps=SWEEP_GAPS) -> DataFrame:
    """Copies kept per feed under each candidate gap."""
    return sessions.gap_sweep(copies(spark, data_dir), gaps)


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: repeating keys, sessions, multi-copy sessions, largest and longest session."""
    times = sessions.with_sessions(sessions.per_time(copies(spark, data_dir)))
    per_session = times.groupBy("feed_name", "dedup_key", "session_start").agg(
        F.sum("n").alias("copies"), F.max("t").alias("last_t")
    )
    span = whole_seconds_between(F.col("session_start"), F.col("last_t"))
    return per_session.groupBy("feed_name").agg(
        F.count_distinct("dedup_key").alias("keys"),
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("multi_copy_sessions"),
        F.max("copies").alias("max_copies"),
        F.max(span).alias("max_span_seconds"),
    )


def duplicate_rate_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day of arrival: copies, distinct keys, survivors and suppressed repeats."""
    times = sessions.with_sessions(sessions.per_time(copies(spark, data_dir)))
    per_day = times.groupBy("feed_name", utc_day(F.col("t")).alias("day")).agg(
        F.sum("n").alias("copies"),
        F.count_distinct("dedup_key").alias("distinct_keys"),
        F.count(F.when(F.col("opens"), 1)).alias("survivors"),
    )
    return per_day.withColumn("suppressed", F.col("copies") - F.col("survivors"))
