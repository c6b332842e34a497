"""Session windows over repeated records, and session deduplication.

A *copy* is a bound data line with a ``dedup_key`` whose object has been
discovered; its time ``t`` is the object's ``discovered_at`` and its gap ``g``
the feed's dedup interval. Per feed and key, copies ordered by ``t`` form
sessions: a copy opens a new session when it is the first or the previous
copy is at least ``g`` earlier, otherwise it extends the current one.
Copies exactly ``g`` apart are separate sessions.

Every copy of one poll shares its ``t``, so copies are first reduced to one
row per ``(feed, key, t)`` with partial aggregation; the session window then
runs over distinct times only. A key re-sent millions of times within a few
polls therefore costs a few rows in the window, not millions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Copy order inside one time: lowest (object_path, generation, line_no) first.
COPY_ORDER = ("object_path", "generation", "line_no")
KEY = ("feed_name", "dedup_key")


def copies(keyed: DataFrame) -> DataFrame:
    """Bound lines (with a key) whose object has a discovery time."""
    return keyed.where(F.col("failure_reason").isNull() & F.col("discovered_at").isNotNull()).withColumn(
        "t", F.col("discovered_at")
    )


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def copy_struct(columns: Sequence[str]) -> Column:
    """Order-first struct of a copy: sorting it sorts copies in copy order."""
    extra = [c for c in columns if c not in COPY_ORDER]
    return F.struct(*[F.col(c) for c in COPY_ORDER], *[F.col(c) for c in extra])


def per_time(copies_df: DataFrame, carry: Sequence[str] = ("file_id",)) -> DataFrame:
    """One row per (feed, key, t): copy count, distinct objects and the first copy.

    ``first`` is the lowest copy by (object_path, generation, line_no) and
    carries the ``carry`` columns along.
    """
    return copies_df.groupBy(*KEY, "t").agg(
        F.first("gap_seconds").alias("gap_seconds"),
        F.count(F.lit(1)).alias("n"),
        F.min(copy_struct(carry)).alias("first"),
    )


def with_sessions(times: DataFrame) -> DataFrame:
    """Mark each (feed, key, t) row that opens a session and give it its session start.

    Adds ``prev_t``, ``opens`` and ``session_start``.
    """
    order = Window.partitionBy(*KEY).orderBy("t")
    prev_t = F.lag("t").over(order)
    flagged = times.withColumn("prev_t", prev_t).withColumn(
        "opens",
        F.col("prev_t").isNull()
        | ((_micros(F.col("t")) - _micros(F.col("prev_t"))) >= F.col("gap_seconds") * 1_000_000),
    )
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("session_start", F.max(F.when(F.col("opens"), F.col("t"))).over(running))


def session_windows(copies_df: DataFrame) -> DataFrame:
    """One row per session: start, end (last copy's time plus the gap) and copies."""
    sessions = with_sessions(per_time(copies_df))
    return sessions.groupBy(*KEY, "session_start").agg(
        F.timestamp_micros(_micros(F.max("t")) + F.first("gap_seconds") * 1_000_000).alias("session_end"),
        F.sum("n").alias("copies"),
    )


def session_groups(copies_df: DataFrame) -> DataFrame:
    """One row per session listing every copy as (file_id, line_no) in copy order.

    The member list is the report itself, so a session's array is as long as
    its copies; the shuffle carries only the two ids per copy.
    """
    sessions = with_sessions(copies_df.groupBy(*KEY, "t").agg(F.first("gap_seconds").alias("gap_seconds")))
    tagged = copies_df.join(sessions.select(*KEY, "t", "session_start"), [*KEY, "t"])
    member = F.struct(
        "t", *COPY_ORDER, F.struct("file_id", "line_no").alias("member")
    )
    grouped = tagged.groupBy(*KEY, "session_start").agg(F.sort_array(F.collect_list(member)).alias("ordered"))
    return grouped.select(*KEY, "session_start", F.col("ordered.member").alias("members"))


def survivors(
    copies_df: DataFrame, carry: Sequence[str] = ("file_id",), earlier: DataFrame | None = None
) -> DataFrame:
    """The first copy of every session, with the ``carry`` columns.

    ``earlier`` (``feed_name, dedup_key, t``) lists copies seen by earlier
    commits: they extend sessions but are never emitted again, so a copy
    less than one gap after an earlier commit's copy is suppressed.

    Returns ``feed_name, dedup_key, t`` plus ``object_path, generation,
    line_no`` and ``carry``, one row per session opened by ``copies_df``.
    """
    times = per_time(copies_df, carry).withColumn("earlier", F.lit(False))
    if earlier is not None:
        seen = earlier.select(*KEY, "t").groupBy(*KEY, "t").agg(F.lit(True).alias("earlier"))
        times = times.unionByName(seen, allowMissingColumns=True)
    sessions = with_sessions(times)
    return sessions.where(F.col("opens") & ~F.col("earlier")).select(*KEY, "t", "first.*")


def latest_seen(copies_df: DataFrame) -> DataFrame:
    """Per feed and key, the time of its latest copy: the state a later commit needs."""
    return copies_df.groupBy(*KEY).agg(F.max("t").alias("t"))


def gap_sweep(copies_df: DataFrame, gaps: Sequence[int]) -> DataFrame:
    """Copies and survivors per feed for each gap in ``gaps`` (seconds).

    One window over distinct times gives each time's distance to the
    previous one; a time opens a session under gap G when that distance is at
    least G, so every gap is counted in the same pass.
    """
    times = copies_df.groupBy(*KEY, "t").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(*KEY).orderBy("t")
    with_prev = times.withColumn("since_prev", _micros(F.col("t")) - _micros(F.lag("t").over(order)))
    per_feed = with_prev.groupBy("feed_name").agg(
        F.sum("n").alias("copies"),
        *[
            F.count(F.when(F.col("since_prev").isNull() | (F.col("since_prev") >= g * 1_000_000), 1)).alias(f"s{g}")
            for g in gaps
        ],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(g).cast("bigint").alias("gap_seconds"), F.col(f"s{g}").alias("survivors")) for g in gaps])
    )
    out = per_feed.select("feed_name", "copies", stacked.alias("s")).select("feed_name", "s.gap_seconds", "copies", "s.survivors")
    return out.withColumn("suppressed", F.col("copies") - F.col("survivors"))
