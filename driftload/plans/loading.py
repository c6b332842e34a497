"""Loading jobs: admission, validation, table writes and the full ingest.

Jobs that write tables take an optional ``Warehouse``; by default each run
gets its own database prefix in the session catalog, so repeated runs of a
job never see each other's tables.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftload.functions import text
from driftload.functions.time import utc_day
from driftload.operators import admission as adm
from driftload.operators import history, merge, records, sessions, validate
from driftload.plans import ingest
from driftload.session import materialize
from driftload.sinks.tables import COMMIT, Warehouse, write_dead_letters
from driftload.sources.landing import Landing, feed_objects

SURVIVOR_CARRY = ("file_id", "source", "record", "output_table", "dead_letter_table")


# -- admission ---------------------------------------------------------------


def file_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which discovered objects are read: admitted, locked, or stem already taken."""
    decisions = adm.admission(Landing.read(spark, data_dir))
    return decisions.select("file_id", "object_path", "stem", "decision")


def file_admission_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission by full object identity against an empty ledger."""
    return adm.admission_by_path(Landing.read(spark, data_dir)).select("file_id", "object_path", "decision")


def file_admission_across_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which partner drops each feed reads, where feeds share lock locations and file names."""
    feeds, objects, locks = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("partner_feeds", "partner_files", "partner_locks"))
    return adm.admission_across_feeds(feeds, objects, locks)


def stem_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stems held by two or more objects, and which of them was loaded."""
    decisions = adm.admission(Landing.read(spark, data_dir))
    grouped = decisions.groupBy("stem").agg(
        F.count(F.lit(1)).alias("objects"),
        F.array_sort(F.collect_set("object_path")).alias("paths"),
        F.max(F.when(F.col("decision") == adm.ADMITTED, F.col("file_id"))).alias("loaded_file_id"),
    )
    return grouped.where(F.col("objects") >= 2)


def rewritten_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths written more than once, with the generation that was loaded."""
    landing = Landing.read(spark, data_dir)
    versions = landing.objects.groupBy("object_path").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("generation").alias("first_generation"),
        F.max("generation").alias("last_generation"),
    ).where(F.col("versions") >= 2)
    loaded = adm.admission(landing).where(F.col("decision") == adm.ADMITTED).groupBy("object_path").agg(
        F.max("generation").alias("loaded_generation")
    )
    return versions.join(loaded, "object_path", "left")


def backlog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed objects whose stem no run has locked yet."""
    landing = Landing.read(spark, data_dir)
    objects = feed_objects(landing).where(~text.is_folder(F.col("object_path")))
    objects = objects.withColumn("lock_name", F.concat(text.stem(F.col("object_path")), F.lit(".lock")))
    held = adm.lock_names(landing.locks)
    pending = objects.join(
        held,
        (objects["mutex_directory"] == held["lock_dir"]) & (objects["lock_name"] == held["lock_name"]),
        "left_anti",
    )
    status = F.when(F.col("discovered_at").isNull(), F.lit("undiscovered")).otherwise(F.lit("pending"))
    return pending.select("file_id", "object_path", "created_at", status.alias("status"))


def orphan_locks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locks whose stem matches no landed object."""
    landing = Landing.read(spark, data_dir)
    stems = adm.stems_of_landed(landing)
    locks = landing.locks.withColumn("stem", F.regexp_replace("lock_name", r"\.lock$", ""))
    return locks.join(stems, "stem", "left_anti").select("lock_name", "created_at", "temporary_hold")


# -- validation and table layout -------------------------------------------


def descriptor_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems in the target descriptors."""
    return validate.descriptor_problems(Landing.read(spark, data_dir).columns)


def create_target_tables(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Create every target and dead-letter table; returns their columns."""
    wh = wh or Warehouse.isolated(spark)
    return ingest.create_tables(wh, Landing.read(spark, data_dir))


def survivor_rows(landing: Landing, formatter=None) -> DataFrame:
    """Stamped session survivors over every discovered object of every feed."""
    keyed = records.keyed_lines(landing)
    kept = sessions.survivors(sessions.copies(keyed), SURVIVOR_CARRY)
    return (formatter or ingest.stamp_source)(kept)


def checked_survivors(landing: Landing, formatter=None) -> DataFrame:
    return validate.reject_split(survivor_rows(landing, formatter), landing.columns)


def reject_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each survivor with the first reason its target refuses it (null when accepted)."""
    checked = checked_survivors(Landing.read(spark, data_dir))
    return checked.select("file_id", "line_no", F.col("output_table").alias("table_name"), "failure_reason")


def typed_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that fails its non-STRING target column, with its row count."""
    landing = Landing.read(spark, data_dir)
    return validate.cast_failures(survivor_rows(landing), landing.columns)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the feeds fill each target column: presence, empties, distinct values, longest value."""
    landing = Landing.read(spark, data_dir)
    rows = survivor_rows(landing)
    pairs = rows.select("feed_name", "output_table", F.explode("stamped").alias("p")).select(
        "feed_name", "output_table", F.lower("p.name").alias("lname"), F.col("p.value").alias("value")
    )
    columns = F.broadcast(
        landing.feeds.select("feed_name", "output_table").join(
            landing.columns.select(F.col("table_name").alias("output_table"), "column_name"), "output_table"
        )
    ).withColumn("lname", F.lower("column_name"))
    stats = pairs.groupBy("feed_name", "lname").agg(
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(F.col("value") == "", 1)).alias("empty"),
        F.count_distinct("value").alias("distinct_values"),
        F.max(F.char_length("value")).cast("int").alias("max_chars"),
    )
    out = columns.join(stats, ["feed_name", "lname"], "left").fillna(0, ["present", "empty", "distinct_values"])
    return out.select("feed_name", "column_name", "present", "empty", "distinct_values", "max_chars")


def append_target(
    spark: SparkSession, data_dir: str, table: str = "crm.contact_deltas", wh: Warehouse | None = None
) -> DataFrame:
    """Append accepted survivors to one target table and return the table's rows."""
    wh = wh or Warehouse.isolated(spark)
    landing = Landing.read(spark, data_dir)
    ingest.create_tables(wh, landing)
    checked = checked_survivors(landing)
    accepted = checked.where(F.col("failure_reason").isNull() & (F.col("output_table") == table))
    schema = ingest._target_schema(wh, landing.columns, table)
    wh.require(table)
    wh.write_commit(table, accepted.select(*validate.target_row(F.col("stamped"), schema)), f"append-{uuid.uuid4().hex}")
    return wh.table(table).drop(COMMIT)


def dead_letters(landing: Landing) -> DataFrame:
    """Refused survivors and malformed lines in dead-letter form."""
    checked = checked_survivors(landing)
    refused = checked.where(F.col("failure_reason").isNotNull()).select(
        "file_id", "line_no", F.col("dead_letter_table").alias("table_name"),
        F.col("row").alias("table_row"), "failure_reason",
    )
    bound = records.bind_records(records.scan_lines(landing))
    malformed = bound.where(F.col("failure_reason").isNotNull()).select(
        "file_id", "line_no", F.col("dead_letter_table").alias("table_name"),
        records.malformed_line_row(F.col("raw"), F.col("source")).alias("table_row"), "failure_reason",
    )
    return refused.unionByName(malformed)


def dead_letter_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refused row and malformed line as (table_row, failure_reason)."""
    return dead_letters(Landing.read(spark, data_dir))


def dead_letter_sink(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Write dead letters to each feed's dead-letter table (created when missing); return their content."""
    wh = wh or Warehouse.isolated(spark)
    landing = Landing.read(spark, data_dir)
    # found once for all tables
    rows = materialize(dead_letters(landing).select("table_name", "table_row", "failure_reason"), "dead-letters")
    names = [r.dead_letter_table for r in landing.feeds.select("dead_letter_table").distinct().collect()]
    commit_id = f"letters-{uuid.uuid4().hex}"
    out = None
    for name in names:
        write_dead_letters(wh, name, rows.where(F.col("table_name") == name), commit_id)
        content = wh.table(name).select(F.lit(name).alias("table_name"), "table_row", "failure_reason")
        out = content if out is None else out.unionByName(content)
    return out


def dead_letter_sample(spark: SparkSession, data_dir: str, per_group: int = 20) -> DataFrame:
    """Up to ``per_group`` dead letters per table and reason kind, for operators to read."""
    rows = dead_letters(Landing.read(spark, data_dir)).withColumn("kind", text.reason_kind(F.col("failure_reason")))
    order = Window.partitionBy("table_name", "kind").orderBy("file_id", "line_no")
    sample = rows.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_group)
    return sample.select("table_name", "failure_reason", "table_row")


def custom_formatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rules with a caller-supplied formatter that drops attributes the target lacks.

    The formatter keeps only pairs whose name (ignoring case) is a column of
    the feed's target, then stamps the source as usual, so files that carry
    extra columns load instead of being refused. Returns each survivor's
    formatted row and the target's verdict on it.
    """
    landing = Landing.read(spark, data_dir)
    checked = checked_survivors(landing, formatter=keep_target_columns(landing))
    return checked.select(
        "file_id", "line_no", F.col("output_table").alias("table_name"), "row", "failure_reason"
    )


def keep_target_columns(landing: Landing):
    """A row formatter that drops pairs whose name matches no target column, then stamps the source."""
    schemas = F.broadcast(validate.target_schemas(landing.columns))

    def formatter(survivors: DataFrame) -> DataFrame:
        joined = survivors.join(schemas, survivors["output_table"] == schemas["table_name"], "left")
        known = F.filter(
            "record", lambda p: F.exists(F.coalesce("cols", F.array()), lambda c: c["lname"] == F.lower(p["name"]))
        )
        trimmed = joined.withColumn("record", known).drop("table_name", "cols")
        return ingest.stamp_source(trimmed)

    return formatter


# -- full ingest -------------------------------------------------------------


def _prepared(spark: SparkSession, data_dir: str, wh: Warehouse | None) -> tuple[Warehouse, Landing]:
    wh = wh or Warehouse.isolated(spark)
    landing = Landing.read(spark, data_dir)
    ingest.create_tables(wh, landing)
    return wh, landing


def ingest_batch(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Load every feed once and return one row per row written (file, line, table, reason)."""
    wh, landing = _prepared(spark, data_dir, wh)
    return ingest.ingest_batch(spark, wh, landing).written


ARRIVAL = ("discovered_at", "object_path", "generation", "line_no")


def accepted_deltas(landing: Landing, commit: ingest.Commit, schema: list[tuple[str, str]], table: str) -> DataFrame:
    """The rows that a commit wrote to ``table``, typed, with the columns of ``ARRIVAL`` that order them."""
    rows = commit.routed.where((F.col("route") == ingest.ACCEPTED) & (F.col("table_name") == table))
    rows = rows.select("file_id", "line_no", "discovered_at", *validate.target_row(F.col("stamped"), schema))
    return rows.join(landing.objects.select("file_id", "object_path", "generation"), "file_id")


def merge_contact_deltas(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """One current row per contact from all deltas that the ingest loads."""
    wh, landing = _prepared(spark, data_dir, wh)
    table, key = "crm.contact_deltas", "contact_id"
    schema = ingest._target_schema(wh, landing.columns, table)
    deltas = accepted_deltas(landing, ingest.ingest_batch(spark, wh, landing), schema, table)
    states = merge.delta_states(deltas, key, ARRIVAL, [name for name, _ in schema if name != key])
    return merge.current_rows(states, key)


def contact_history(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Every past state of each contact, with the period in which it held; file names are no part of a state."""
    wh, landing = _prepared(spark, data_dir, wh)
    table, key = "crm.contact_deltas", "contact_id"
    schema = ingest._target_schema(wh, landing.columns, table)
    deltas = accepted_deltas(landing, ingest.ingest_batch(spark, wh, landing), schema, table)
    columns = [name for name, _ in schema if name not in (key, "source")]
    return history.periods(history.changes(deltas, key, "discovered_at", ARRIVAL, columns), key)


def record_locks(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """The locks an ingest run writes after both outputs, one per admitted stem."""
    wh, landing = _prepared(spark, data_dir, wh)
    ingest.ingest_batch(spark, wh, landing)
    return wh.table(ingest.LEDGER).select("lock_name", "file_id")


def ingest_repeat_run(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Run the ingest twice over the same landing; returns what the second run wrote (nothing)."""
    wh, landing = _prepared(spark, data_dir, wh)
    ingest.ingest_batch(spark, wh, landing)
    return ingest.ingest_batch(spark, wh, landing).written


def strict_ingest(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Ingest in fail mode; returns the admitted files whose malformed lines abort the run."""
    wh, landing = _prepared(spark, data_dir, wh)
    try:
        commit = ingest.ingest_batch(spark, wh, landing, on_malformed="fail")
    except ingest.MalformedFilesError as failure:
        return failure.files
    return ingest.malformed_files(commit)


def replay_set(landing: Landing):
    """The replay chosen for the example: payments objects created on 2026-11-20 (UTC)."""

    def pick(objects: DataFrame) -> DataFrame:
        return objects.where(
            (F.col("feed_name") == "payments") & (utc_day(F.col("created_at")) == F.lit("2026-11-20").cast("date"))
        )

    return pick


def replay_files(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Reload chosen files by forgetting their locks; returns the rows the replay writes."""
    wh, landing = _prepared(spark, data_dir, wh)
    chosen = replay_set(landing)
    replayed = ingest.replay(spark, wh, landing, chosen)
    return replayed.written


def retry_safe_write(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Write the ingest as one commit per poll, every commit twice; returns table row counts."""
    wh, landing = _prepared(spark, data_dir, wh)
    for _ in range(2):
        ingest.ingest_per_poll_commits(spark, wh, landing)
    names = landing.feeds.select(F.explode(F.array("output_table", "dead_letter_table")).alias("t")).distinct()
    out = None
    for r in names.collect():
        counted = wh.table(r.t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(r.t).alias("table_name"), "rows")
        out = counted if out is None else out.unionByName(counted)
    return out


def check_feed_options(spark: SparkSession, feed) -> None:
    """Fail early on unusable options: delimiter not a regular expression, non-positive poll or gap."""
    try:  # by the rules of the engine that splits the lines
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(feed.delimiter)
    except Py4JJavaError as bad:
        raise ValueError(f"feed {feed.feed_name}: delimiter {feed.delimiter!r} is not a valid regular expression") from bad
    if not feed.delimiter:
        raise ValueError(f"feed {feed.feed_name}: empty delimiter")
    if (feed.poll_interval_seconds or 0) <= 0:
        raise ValueError(f"feed {feed.feed_name}: poll interval must be positive")
    if (feed.dedup_interval_seconds or 0) <= 0:
        raise ValueError(f"feed {feed.feed_name}: dedup interval must be positive")


def checked_feed(spark: SparkSession, wh: Warehouse, landing: Landing, feed_name: str) -> tuple[Landing, DataFrame]:
    """The landing zone as one feed sees it, and the other feeds' objects, which compete with its own for stems.

    Fails unless the feed's options are usable and its target table exists.
    """
    one = landing.only_feed(feed_name)
    rows = one.feeds.collect()
    if len(rows) != 1:
        raise ValueError(f"no single feed named {feed_name}")
    check_feed_options(spark, rows[0])
    wh.require(rows[0].output_table)
    return one, adm.candidate_objects(landing).where(F.col("feed_name") != feed_name)


def ingest_feed(spark: SparkSession, wh: Warehouse, landing: Landing, feed_name: str, **options) -> ingest.Commit:
    """Launch the ingest for one feed from its options row, drained as a batch; ``start_feed_stream`` runs it as a stream."""
    one, rivals = checked_feed(spark, wh, landing, feed_name)
    return ingest.ingest_batch(spark, wh, one, rivals=rivals, **options)


def ingest_feed_entry(spark: SparkSession, data_dir: str, feed_name: str = "payments", wh: Warehouse | None = None) -> DataFrame:
    """The ingest of one feed (payments in the example), launched from its options."""
    wh, landing = _prepared(spark, data_dir, wh)
    return ingest_feed(spark, wh, landing, feed_name).written


def _batch_commit(spark: SparkSession, data_dir: str, wh: Warehouse | None) -> ingest.Commit:
    wh, landing = _prepared(spark, data_dir, wh)
    return ingest.ingest_batch(spark, wh, landing)


def tap_counts(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Per feed: lines read, malformed, suppressed, accepted and refused in one ingest."""
    files = _batch_commit(spark, data_dir, wh).files
    return files.groupBy("feed_name").agg(
        F.sum("data_lines").alias("lines_read"),
        F.sum("malformed").alias("malformed"),
        F.sum("suppressed").alias("suppressed"),
        F.sum("accepted").alias("accepted"),
        F.sum("rejected").alias("rejected"),
    )


def file_reconciliation(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Every line of every loaded file accounted for: malformed, suppressed, accepted or refused."""
    files = _batch_commit(spark, data_dir, wh).files
    return files.select("file_id", "object_path", "data_lines", "malformed", "suppressed", "accepted", "rejected")


def daily_load_summary(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Per feed and day: files admitted and rows accepted, refused and suppressed."""
    files = _batch_commit(spark, data_dir, wh).files
    return files.groupBy("feed_name", utc_day(F.col("discovered_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("accepted").alias("accepted"),
        (F.sum("rejected") + F.sum("malformed")).alias("rejected"),
        F.sum("suppressed").alias("suppressed"),
    )


def dead_letter_summary(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Dead letters per table, reason kind and day of arrival."""
    routed = _batch_commit(spark, data_dir, wh).routed
    dead = routed.where(F.col("route").isin(ingest.REFUSED, ingest.MALFORMED))
    return dead.groupBy(
        "table_name", text.reason_kind(F.col("failure_reason")).alias("reason"), utc_day(F.col("discovered_at")).alias("day")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("file_id").alias("files"))


def record_lineage(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """For each accepted row, every file of its feed that carried the same record."""
    wh, landing = _prepared(spark, data_dir, wh)
    routed = ingest.ingest_batch(spark, wh, landing).routed
    accepted = routed.where(F.col("route") == ingest.ACCEPTED).select("file_id", "line_no", "feed_name", "dedup_key")
    keyed = records.keyed_lines(landing).where(records.bound())
    carriers = keyed.select("feed_name", "dedup_key", "file_id").distinct().groupBy("feed_name", "dedup_key").agg(
        F.array_sort(F.collect_list("file_id")).alias("carried_by")
    )
    return accepted.join(carriers, ["feed_name", "dedup_key"], "left").select("file_id", "line_no", "dedup_key", "carried_by")
