"""The deduplicating file ingest, as one commit over a set of landed objects.

A commit:

1. admits objects once per stem against the lock ledger;
2. binds every data line of the admitted objects to its own file's header;
3. keeps the first copy of every session of repeated records;
4. stamps each survivor with its file name and validates it against the
   feed's target table;
5. appends accepted rows to the target, refused rows and malformed lines to
   the dead-letter table, then records the admitted stems in the ledger.

Lines are read once: the keyed lines are persisted and every per-line outcome
(plus per-file counts and, for stepwise runs, the latest time of every key)
is checkpointed as one frame, from which all writes and reports are cut.
Each table write replaces the commit's own partition, so repeating a commit
leaves the tables as a single attempt would. Locks are written last: a run
that fails before them is redone in full by the next run.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from driftload.functions import text
from driftload.operators import admission as adm
from driftload.operators import records, sessions, validate
from driftload.session import materialize
from driftload.sinks.tables import COMMIT, Warehouse
from driftload.sources.landing import Landing

log = logging.getLogger("driftload")

ACCEPTED = "accepted"
REFUSED = "refused"
MALFORMED = "malformed"
SEEN = "seen"
FILE = "file"
WRITTEN = (ACCEPTED, REFUSED, MALFORMED)

LEDGER = "ingest_state.file_locks"
RECENT_KEYS = "ingest_state.recent_keys"
OUTCOME_LOG = "ingest_state.outcomes"
LEDGER_COLUMNS = [
    ("lock_dir", "STRING"),
    ("lock_name", "STRING"),
    ("file_id", "BIGINT"),
    ("object_path", "STRING"),
    ("discovered_at", "TIMESTAMP"),
]
RECENT_COLUMNS = [("feed_name", "STRING"), ("dedup_key", "STRING"), ("seen_at", "TIMESTAMP")]
OUTCOME_LOG_COLUMNS = [
    ("route", "STRING"),
    ("file_id", "BIGINT"),
    ("line_no", "BIGINT"),
    ("feed_name", "STRING"),
    ("discovered_at", "TIMESTAMP"),
    ("table_name", "STRING"),
    ("failure_reason", "STRING"),
    ("object_path", "STRING"),
    ("data_lines", "BIGINT"),
    ("malformed_lines", "BIGINT"),
    ("copies", "BIGINT"),
]

CARRY = ("file_id", "source", "record", "output_table", "dead_letter_table")
# What ``route`` reads of every keyed line, besides the text of malformed ones.
ROUTED = (*CARRY, *sessions.COPY_ORDER, *sessions.KEY, "discovered_at", "gap_seconds", "failure_reason")
DAY_MICROS = 86_400_000_000

Formatter = Callable[[DataFrame], DataFrame]


class MalformedFilesError(RuntimeError):
    """Raised in fail mode when admitted files hold lines that cannot be bound."""

    def __init__(self, message: str, files: DataFrame):
        super().__init__(message)
        self.files = files


def stamp_source(survivors: DataFrame) -> DataFrame:
    """The default row formatter: the record with 'source' set to the file name."""
    return records.with_stamped_row(survivors)


def row_outcomes(
    keyed: DataFrame,
    columns: DataFrame,
    earlier_keys: DataFrame | None = None,
    formatter: Formatter | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row for each row that ``keyed`` lines give to a table: survivors, accepted or refused, and malformed lines.

    ``keep`` names columns of the survivors, out of ``CARRY``, to return with them.
    """
    formatter = formatter or stamp_source
    malformed = keyed.where(F.col("failure_reason").isNotNull()).select(
        "file_id",
        "line_no",
        "feed_name",
        "discovered_at",
        F.lit(MALFORMED).alias("route"),
        F.col("dead_letter_table").alias("table_name"),
        "failure_reason",
        records.malformed_line_row(F.col("raw"), F.col("source")).alias("table_row"),
    )
    survivors = sessions.survivors(sessions.copies(keyed), CARRY, earlier_keys)
    checked = validate.reject_split(formatter(survivors), columns)
    ok = F.col("failure_reason").isNull()
    kept = checked.select(
        "file_id",
        "line_no",
        "feed_name",
        F.col("t").alias("discovered_at"),
        F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(REFUSED)).alias("route"),
        F.when(ok, F.col("output_table")).otherwise(F.col("dead_letter_table")).alias("table_name"),
        "failure_reason",
        F.when(~ok, F.col("row")).alias("table_row"),
        F.when(ok, F.col("stamped")).alias("stamped"),
        "dedup_key",
        *keep,
    )
    return kept.unionByName(malformed, allowMissingColumns=True)


def route(
    admitted: DataFrame,
    keyed: DataFrame,
    columns: DataFrame,
    earlier_keys: DataFrame | None = None,
    formatter: Formatter | None = None,
    keep_state: bool = False,
) -> DataFrame:
    """Per-line outcomes of a commit, one frame for every write and report.

    ``route`` is ``accepted`` or ``refused`` for session survivors,
    ``malformed`` for lines that could not be bound, ``file`` for one row
    per admitted object (its line counts and its new lock), and (with
    ``keep_state``) ``seen`` for the latest time of every key, which the next
    stepwise commit reads.
    """
    counts = keyed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count("failure_reason").alias("malformed_lines"),
        F.count(F.when(F.col("dedup_key").isNotNull(), 1)).alias("copies"),
    )
    files = (
        adm.new_locks(admitted)
        .join(counts, "file_id", "left")
        .fillna(0, ["data_lines", "malformed_lines", "copies"])
        .withColumn("route", F.lit(FILE))
    )
    out = row_outcomes(keyed, columns, earlier_keys, formatter).unionByName(files, allowMissingColumns=True)
    if keep_state:
        seen = sessions.latest_seen(sessions.copies(keyed)).select(
            "feed_name", "dedup_key", F.col("t").alias("discovered_at"), F.lit(SEEN).alias("route")
        )
        out = out.unionByName(seen, allowMissingColumns=True)
    return out


def routed_columns(keyed: DataFrame) -> DataFrame:
    """Keyed lines cut down to what ``route`` reads: a commit holds every line so, and reads it several times."""
    raw = F.when(F.col("failure_reason").isNotNull(), F.col("raw")).alias("raw")
    return keyed.select(*ROUTED, raw)


def written_rows(routed: DataFrame) -> DataFrame:
    """``file_id, line_no, table_name, failure_reason`` of every row a commit writes."""
    return routed.where(F.col("route").isin(*WRITTEN)).select("file_id", "line_no", "table_name", "failure_reason")


def file_outcomes(routed: DataFrame) -> DataFrame:
    """Per object of the commit: data lines, malformed, suppressed, accepted and rejected.

    ``data_lines = malformed + suppressed + accepted + rejected``.
    """
    files = routed.where(F.col("route") == FILE).select(
        "file_id", "feed_name", "object_path", "discovered_at", "data_lines",
        F.col("malformed_lines").alias("malformed"), "copies",
    )
    kept = routed.where(F.col("route").isin(ACCEPTED, REFUSED)).groupBy("file_id").agg(
        F.count(F.when(F.col("route") == ACCEPTED, 1)).alias("accepted"),
        F.count(F.when(F.col("route") == REFUSED, 1)).alias("rejected"),
    )
    joined = files.join(kept, "file_id", "left").fillna(0, ["accepted", "rejected"])
    return joined.select(
        "file_id",
        "feed_name",
        "object_path",
        "discovered_at",
        "data_lines",
        "malformed",
        (F.col("copies") - F.col("accepted") - F.col("rejected")).alias("suppressed"),
        "accepted",
        "rejected",
    )


@dataclass
class Commit:
    """What one commit decided and wrote."""

    commit_id: str
    decisions: DataFrame
    routed: DataFrame
    counts: dict = field(default_factory=dict)

    @property
    def written(self) -> DataFrame:
        return written_rows(self.routed)

    @property
    def files(self) -> DataFrame:
        """Every admitted object with its line outcomes (zeros for objects without lines)."""
        return file_outcomes(self.routed)

    @property
    def locks(self) -> DataFrame:
        """The lock of every admitted stem, written after the outputs."""
        return self.routed.where(F.col("route") == FILE).select(*[c for c, _ in LEDGER_COLUMNS])


def create_state_tables(wh: Warehouse) -> None:
    wh.create(LEDGER, LEDGER_COLUMNS, "stems admitted by the loader")
    wh.create(RECENT_KEYS, RECENT_COLUMNS, "latest time of recently seen record keys")
    wh.create(OUTCOME_LOG, OUTCOME_LOG_COLUMNS, "every row written and every admitted file with its line counts")


def _other_commits(commit_id: str):
    """Rows of commits other than ``commit_id`` and its per-poll parts."""
    return (F.col(COMMIT) != commit_id) & ~F.col(COMMIT).startswith(commit_id + ".")


def ledger_locks(wh: Warehouse, commit_id: str) -> DataFrame | None:
    """Locks written by earlier commits of this warehouse (never the current one)."""
    if not wh.exists(LEDGER):
        return None
    return wh.table(LEDGER).where(_other_commits(commit_id)).select("lock_dir", "lock_name")


def recent_keys(wh: Warehouse, commit_id: str, since=None) -> DataFrame | None:
    """Key times recorded by earlier commits, optionally only those after ``since``."""
    if not wh.exists(RECENT_KEYS):
        return None
    keys = wh.table(RECENT_KEYS).where(_other_commits(commit_id))
    if since is not None:
        keys = keys.where(F.col("seen_at") > F.lit(since))
    return keys.select("feed_name", "dedup_key", F.col("seen_at").alias("t"))


@dataclass
class TableSetup:
    """Tables a commit writes, prepared once per run or stream.

    Checks that every target exists (the loader never creates a target),
    creates missing dead-letter and state tables, and resolves each target's
    column order and types from the catalog and the descriptors. All of it
    comes from the handful of feed and descriptor rows.
    """

    feeds: list[tuple[str, str, str]]
    schemas: dict[str, list[tuple[str, str]]]

    @classmethod
    def prepare(cls, wh: Warehouse, landing: Landing) -> "TableSetup":
        rows = landing.feeds.select("feed_name", "output_table", "dead_letter_table").collect()
        feeds = [(r.feed_name, r.output_table, r.dead_letter_table) for r in rows]
        for _, target, _ in feeds:
            wh.require(target)
        create_state_tables(wh)
        for _, _, dead in feeds:
            wh.create(dead, list(validate.DEAD_LETTER_COLUMNS), "dead letters")
        described = validate.described_columns(landing.columns).select("table_name", "column_name", "sql_type").collect()
        types: dict[str, dict[str, str]] = {}
        for r in described:
            types.setdefault(r.table_name, {})[r.column_name.lower()] = r.sql_type
        schemas = {
            target: [(c, types.get(target, {}).get(c.lower()) or "STRING") for c in wh.data_columns(target)]
            for _, target, _ in feeds
        }
        return cls(feeds, schemas)

    @property
    def tables(self) -> list[str]:
        return sorted({t for _, target, dead in self.feeds for t in (target, dead)})


def _target_schema(wh: Warehouse, columns: DataFrame, table: str) -> list[tuple[str, str]]:
    """Column names in table order with their descriptor types."""
    desc = validate.described_columns(columns).where(F.col("table_name") == table).collect()
    by_name = {r.column_name.lower(): r.sql_type for r in desc}
    return [(c, by_name.get(c.lower(), "STRING")) for c in wh.data_columns(table)]


def run_commit(
    spark: SparkSession,
    wh: Warehouse,
    landing: Landing,
    commit_id: str | None = None,
    *,
    objects: Callable[[DataFrame], DataFrame] | None = None,
    use_ledger: bool = True,
    use_lock_objects: bool = True,
    earlier_since=None,
    keep_state: bool = False,
    on_malformed: str = "dead_letter",
    formatter: Formatter | None = None,
    per_poll: bool = False,
    per_day: bool = False,
    log_rows: bool = False,
    on_write: Callable[[str], None] | None = None,
    setup: TableSetup | None = None,
    first_attempt: bool = False,
    rivals: DataFrame | None = None,
) -> Commit:
    """Run one commit of the ingest and write its outputs.

    ``objects`` narrows the candidate objects (e.g. one poll, or a replay
    set). ``use_ledger`` adds locks of earlier commits to ``lock_objects``;
    ``use_lock_objects=False`` ignores the listing. ``keep_state`` makes
    sessions continue those of earlier commits (stepwise runs) and records
    this commit's key times. ``on_malformed='fail'`` raises
    ``MalformedFilesError`` before anything is written when an admitted file
    has a malformed line. ``per_poll`` writes the rows of each discovery
    poll as their own commit ``<commit_id>.p<poll>``, so a later retry of the
    same run replaces each poll's partition; ``per_day`` does so for each UTC
    day of polls, which keeps the partitions few. ``log_rows`` also records every
    written row and every admitted file's line counts in the outcome log.
    ``on_write`` is called with each table name after its write. ``setup``
    reuses table checks made once for a whole stream. ``first_attempt`` says
    that no earlier attempt of ``commit_id`` can have left rows, which saves
    looking for them in every table. ``rivals`` are objects of feeds that this
    run doesn't load: they are neither read nor locked, but a stem that one of
    them has taken stays taken.
    """
    if on_malformed not in ("dead_letter", "fail"):
        raise ValueError("on_malformed must be 'dead_letter' or 'fail'")
    first_attempt = first_attempt or commit_id is None
    commit_id = commit_id or f"batch-{uuid.uuid4().hex}"
    setup = setup or TableSetup.prepare(wh, landing)

    candidates = adm.candidate_objects(landing)
    if objects is not None:
        candidates = objects(candidates)
    held = adm.lock_names(landing.locks) if use_lock_objects else None
    earlier_locks = ledger_locks(wh, commit_id) if use_ledger else None
    if earlier_locks is not None:
        held = earlier_locks if held is None else held.unionByName(earlier_locks)
    if rivals is None:
        decisions = adm.decide(candidates, held)
    else:
        both = candidates.withColumn("rival", F.lit(False)).unionByName(rivals.withColumn("rival", F.lit(True)), allowMissingColumns=True)
        decisions = adm.decide(both, held).where(~F.col("rival")).drop("rival")
    admitted = decisions.where(F.col("decision") == adm.ADMITTED)
    if landing.lines is None:
        # Stored files are opened once, and only those admitted.
        admitted = materialize(admitted, "admitted")
        landing = replace(landing, lines=materialize(landing.read_lines(admitted), "lines"))
    # Admitted objects with their split headers, one row per file, written
    # once: the line scan and the lock rows both read it.
    admitted = records.headed_files(landing, admitted)

    keyed = routed_columns(records.keyed_lines(landing, files=admitted)).persist(StorageLevel.MEMORY_AND_DISK)
    earlier = recent_keys(wh, commit_id, earlier_since) if keep_state else None
    observed = Observation(f"ingest-{commit_id}")
    written = F.col("route").isin(*WRITTEN)
    per_table = [F.count(F.when(written & (F.col("table_name") == t), 1)).alias(f"rows:{t}") for t in setup.tables]
    routed = route(admitted, keyed, landing.columns, earlier, formatter, keep_state).observe(
        observed,
        F.coalesce(F.sum(F.when(F.col("route") == FILE, F.col("data_lines"))), F.lit(0)).alias("read"),
        F.count(F.when(F.col("route") == MALFORMED, 1)).alias("malformed"),
        F.count(F.when(F.col("route") == ACCEPTED, 1)).alias("accepted"),
        F.count(F.when(F.col("route") == REFUSED, 1)).alias("refused"),
        F.coalesce(F.sum(F.when(F.col("route") == FILE, F.col("copies"))), F.lit(0)).alias("copies"),
        *per_table,
    )
    try:
        routed = materialize(routed, "routed")
    finally:
        keyed.unpersist()
    counts = dict(observed.get)
    counts["suppressed"] = counts["copies"] - counts["accepted"] - counts["refused"]
    log.info("commit %s: read %s, malformed %s, suppressed %s, accepted %s, refused %s", commit_id,
             counts["read"], counts["malformed"], counts["suppressed"], counts["accepted"], counts["refused"])
    commit = Commit(commit_id, decisions, routed, counts)

    if on_malformed == "fail" and counts["malformed"]:
        bad = malformed_files(commit)
        names = [r.object_path for r in bad.select("object_path").orderBy("object_path").toLocalIterator()]
        raise MalformedFilesError(f"{counts['malformed']} malformed lines in admitted files: {', '.join(names)}", bad)

    parted = per_poll or per_day
    start = F.unix_micros("discovered_at")
    start = F.floor(start / DAY_MICROS) * DAY_MICROS if per_day else start
    part_commit = [F.concat(F.lit(commit_id + ".p"), start.cast("string")).alias(COMMIT)] if parted else []

    def write(table: str, rows: DataFrame) -> None:
        wh.write_commit(table, rows.select("*", *part_commit), commit_id)
        if on_write is not None:
            on_write(table)

    # Several feeds may share a table: it is written once, with the rows of all of them.
    for table in setup.tables:
        rows = table_rows(routed, table, setup)
        # a retry may route no row to a table, or to a part of it, that the first attempt wrote to
        if not first_attempt and (parted or not counts[f"rows:{table}"]):
            parts = rows.select(*part_commit).distinct().collect() if parted else []
            wh.clear_commit(table, commit_id, {r[COMMIT] for r in parts})
        if not counts[f"rows:{table}"]:
            continue
        write(table, rows)
    if counts["malformed"] or counts["refused"]:
        log_dead_letters(routed)
    if keep_state:
        seen = routed.where(F.col("route") == SEEN).select("feed_name", "dedup_key", F.col("discovered_at").alias("seen_at"))
        write(RECENT_KEYS, seen.withColumn("discovered_at", F.col("seen_at")))
    if log_rows:
        write(OUTCOME_LOG, routed.where(F.col("route") != SEEN))
    write(LEDGER, commit.locks)
    return commit


def table_rows(routed: DataFrame, table: str, setup: TableSetup) -> DataFrame:
    """What ``routed`` gives to one table, in its columns and types."""
    rows = routed.where(F.col("table_name") == table)
    if table in setup.schemas:
        accepted = rows.where(F.col("route") == ACCEPTED)
        return accepted.select(*validate.target_row(F.col("stamped"), setup.schemas[table]), "discovered_at")
    letters = rows.where(F.col("route").isin(REFUSED, MALFORMED) & F.col("table_row").isNotNull())
    return letters.select("table_row", "failure_reason", "discovered_at")


def log_dead_letters(routed: DataFrame) -> None:
    """Log every dead letter of this commit, on the executor that holds it."""
    rows = routed.where(F.col("route").isin(REFUSED, MALFORMED)).select("table_name", "failure_reason", "table_row")

    def tell(part) -> None:
        own = logging.getLogger("driftload.dead_letters")
        for r in part:
            own.warning("dead letter %s: %s %s", r.table_name, r.failure_reason, r.table_row)

    rows.foreachPartition(tell)


def malformed_files(commit: Commit) -> DataFrame:
    """Admitted objects with malformed lines: count, first bad line and its reason."""
    bad = commit.routed.where(F.col("route") == MALFORMED)
    per_file = bad.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("bad_lines"),
        F.min(F.struct("line_no", "failure_reason")).alias("first"),
    )
    paths = commit.routed.where(F.col("route") == FILE).select("file_id", "object_path")
    return per_file.join(paths, "file_id").select(
        "file_id", "object_path", "bad_lines", F.col("first.line_no").alias("first_bad_line"),
        F.col("first.failure_reason").alias("failure_reason"),
    )


def create_tables(wh: Warehouse, landing: Landing) -> DataFrame:
    """Create every target and dead-letter table from the descriptors; existing tables stay.

    Returns the created layout, one row per column. Unknown type names fail
    before any table is created.
    """
    layout = validate.table_layouts(landing.columns, landing.feeds)
    rows = layout.orderBy("table_name", "ordinal").collect()
    unknown = sorted({r.table_name for r in rows if r.data_type is None})
    if unknown:
        raise ValueError(f"unknown column types in descriptors of {', '.join(unknown)}")
    tables: dict[str, list[tuple[str, str]]] = {}
    for r in rows:
        tables.setdefault(r.table_name, []).append((r.column_name, r.data_type))
    for name, cols in tables.items():
        wh.create(name, cols, "created from column descriptors")
    return layout


def forget_locks(wh: Warehouse, lock_names: DataFrame) -> None:
    """Remove ledger entries for the given ``(lock_dir, lock_name)`` so those stems load again.

    The ledger rows are rewritten partition by partition; the remaining rows
    are checkpointed first because the write replaces the table it reads.
    """
    if not wh.exists(LEDGER):
        return
    ledger = wh.table(LEDGER)
    hit = ledger.join(lock_names.select("lock_dir", "lock_name").distinct(), ["lock_dir", "lock_name"], "left_semi")
    touched = hit.select(COMMIT).distinct()
    keep = ledger.join(touched, COMMIT, "left_semi").join(
        lock_names.select("lock_dir", "lock_name").distinct(), ["lock_dir", "lock_name"], "left_anti"
    )
    kept = materialize(keep)
    commits = [r[0] for r in touched.collect()]
    if commits:
        wh.write_commit(LEDGER, kept, commits[0])
        for c in commits:
            if kept.where(F.col(COMMIT) == c).isEmpty():
                wh.spark.sql(f"ALTER TABLE {wh.ident(LEDGER)} DROP IF EXISTS PARTITION ({COMMIT} = '{c}')")


def replay(
    spark: SparkSession,
    wh: Warehouse,
    landing: Landing,
    chosen: Callable[[DataFrame], DataFrame],
    commit_id: str | None = None,
) -> Commit:
    """Reload the chosen objects: forget their stems' locks and ingest them alone.

    Admission and sessions see only the chosen objects; earlier output stays
    in the tables, and new locks are written for the replayed stems.
    """
    picked = chosen(adm.candidate_objects(landing))
    names = picked.select(
        F.col("mutex_directory").alias("lock_dir"), F.concat(text.stem(F.col("object_path")), F.lit(".lock")).alias("lock_name")
    )
    forget_locks(wh, names)
    return run_commit(
        spark, wh, landing, commit_id or f"replay-{uuid.uuid4().hex}", objects=chosen,
        use_ledger=False, use_lock_objects=False,
    )


def ingest_per_poll_commits(spark: SparkSession, wh: Warehouse, landing: Landing, run_id: str = "per-poll") -> Commit:
    """The batch ingest written as one commit per discovery poll.

    Calling it again with the same ``run_id`` (a retry) replaces every
    poll's partitions instead of adding rows.
    """
    return run_commit(spark, wh, landing, run_id, per_poll=True)


def ingest_batch(
    spark: SparkSession,
    wh: Warehouse,
    landing: Landing,
    commit_id: str | None = None,
    **options,
) -> Commit:
    """Load every feed's discovered objects once, as one commit."""
    return run_commit(spark, wh, landing, commit_id, **options)
