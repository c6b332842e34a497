"""The batch ingest: laws over one run, repeat runs, retries, fail mode and missing tables."""

import os

import pytest
from pyspark.sql import functions as F

from driftload.operators import records
from driftload.plans import ingest, loading
from driftload.sinks.tables import MissingTableError, Warehouse
from driftload.sources.landing import Landing
from landing_rows import feed, make_landing


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_every_line_is_accounted_for(spark, sf):
    files = loading.file_reconciliation(spark, sf).collect()
    assert files
    for f in files:
        assert f.data_lines == f.malformed + f.suppressed + f.accepted + f.rejected
    taps = loading.tap_counts(spark, sf).collect()
    assert sum(t.lines_read for t in taps) == sum(f.data_lines for f in files)


def test_second_run_writes_nothing(spark, sf):
    assert loading.ingest_repeat_run(spark, sf).count() == 0


def test_written_rows_reach_their_tables(spark, sf):
    wh = Warehouse.isolated(spark)
    landing = Landing.read(spark, sf)
    ingest.create_tables(wh, landing)
    commit = ingest.ingest_batch(spark, wh, landing)
    per_table = {r.table_name: r.n for r in commit.written.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    for name, n in per_table.items():
        assert wh.table(name).count() == n
    locks = wh.table(ingest.LEDGER).count()
    assert locks == commit.files.count()


def test_retried_commits_do_not_duplicate(spark, sf):
    counts = {r.table_name: r.rows for r in loading.retry_safe_write(spark, sf).collect()}
    single = {r.table_name: r.n for r in loading.ingest_batch(spark, sf).groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {k: v for k, v in counts.items() if v} == single


def test_fail_mode_raises_and_writes_nothing(spark, sf):
    wh = Warehouse.isolated(spark)
    landing = Landing.read(spark, sf)
    ingest.create_tables(wh, landing)
    with pytest.raises(ingest.MalformedFilesError) as failure:
        ingest.ingest_batch(spark, wh, landing, on_malformed="fail")
    assert failure.value.files.count() > 0
    for r in landing.feeds.collect():
        assert wh.table(r.output_table).count() == 0


def test_missing_target_fails_before_loading(spark):
    # Made-up feed whose target table was never created.
    landing = make_landing(spark, [{"path": "in/a.csv", "lines": [b"a", b"1"]}])
    with pytest.raises(MissingTableError):
        ingest.ingest_batch(spark, Warehouse.isolated(spark), landing)


def test_replay_reloads_chosen_files(spark):
    # Made-up payments feed: one file created on the replay day, one the day before.
    day = 18 * 86400
    landing = make_landing(
        spark,
        [
            {"path": "pay/p1.csv", "lines": [b"a;b", b"1;2", b"3;4"], "discovered": day + 60, "created": day + 30},
            {"path": "pay/p0.csv", "lines": [b"a;b", b"5;6"], "discovered": day - 600, "created": day - 700},
        ],
        feeds=[feed(name="payments", folder="pay", delimiter=";")],
    )
    wh = Warehouse.isolated(spark)
    ingest.create_tables(wh, landing)
    first = ingest.ingest_batch(spark, wh, landing)
    assert first.written.count() == 3
    assert ingest.ingest_batch(spark, wh, landing).written.count() == 0
    replayed = ingest.replay(spark, wh, landing, loading.replay_set(landing))
    assert sorted((r.file_id, r.line_no) for r in replayed.written.collect()) == [(1000, 2), (1000, 3)]
    assert [r.lock_name for r in replayed.locks.collect()] == ["p1.lock"]
    # Earlier output stays, so the replayed rows are in the target twice.
    assert wh.table("t.deltas").count() == 5
    assert {r.lock_name for r in wh.table(ingest.LEDGER).collect()} == {"p0.lock", "p1.lock"}


def test_create_tables_rejects_unknown_types(spark):
    landing = make_landing(spark, [], columns=[("t.deltas", 1, "source", "STRING", None), ("t.deltas", 2, "x", "JSON", None)])
    with pytest.raises(ValueError):
        ingest.create_tables(Warehouse.isolated(spark), landing)


def test_custom_formatter_drops_unknown_names(spark):
    # Made-up files: one carries a column the target lacks.
    landing = make_landing(spark, [{"path": "in/a.csv", "lines": [b"a,zz", b"1,2"]}], feeds=[feed()])
    wh = Warehouse.isolated(spark)
    ingest.create_tables(wh, landing)
    default = ingest.ingest_batch(spark, wh, landing).written.first()
    assert default.failure_reason == "unknown_column:zz"
    wh2 = Warehouse.isolated(spark)
    ingest.create_tables(wh2, landing)
    formatted = ingest.ingest_batch(spark, wh2, landing, formatter=loading.keep_target_columns(landing)).written.first()
    assert formatted.failure_reason is None
    assert [tuple(r) for r in wh2.table("t.deltas").drop("commit_id").collect()] == [("a.csv", "1", None)]


def test_cleared_commit_leaves_other_commits(spark):
    """A retry first drops what its earlier attempt wrote, also by poll, and nothing else."""
    wh = Warehouse.isolated(spark)
    wh.create("t.rows", [("x", "INT")])
    for commit in ("a", "a.p17", "ab", "b"):
        wh.write_commit("t.rows", spark.createDataFrame([(1,)], "x int"), commit)
    wh.clear_commit("t.rows", "a")
    assert {r.commit_id for r in wh.table("t.rows").collect()} == {"ab", "b"}


def test_two_appends_keep_both_sets_of_rows(spark, sf):
    wh = Warehouse.isolated(spark)
    first = loading.append_target(spark, sf, wh=wh).count()
    assert loading.append_target(spark, sf, wh=wh).count() == 2 * first > 0


def test_polls_written_together_make_a_file_each_and_stale_ones_go(spark):
    """Rows of ten polls spread over eight tasks; a retry has no rows for the last poll."""
    wh = Warehouse.isolated(spark)
    wh.create("t.polls", [("a", "STRING")])
    polls = F.concat(F.lit("run.p"), (F.col("id") % 10).cast("string")).alias("commit_id")
    rows = spark.range(0, 800, 1, 8).select(F.col("id").cast("string").alias("a"), polls)
    wh.write_commit("t.polls", rows, "run")
    assert len(wh.table("t.polls").inputFiles()) == 10
    wh.clear_commit("t.polls", "run", {f"run.p{i}" for i in range(9)})
    assert wh.table("t.polls").count() == 720
    wh.write_commit("t.polls", rows.where("commit_id != 'run.p9'"), "run")
    assert wh.table("t.polls").count() == 720


def test_dead_letters_are_found_once_for_all_tables(spark, monkeypatch):
    """Two feeds with a made-up broken line each."""
    feeds = [feed(), feed("g", "other", dead="t.others_failed")]
    landing = make_landing(spark, [{"path": f"{folder}/{i}.csv", "lines": [b"a,b", b"1,2", b"\xff,3"]} for i, folder in enumerate(("in", "other"))], feeds)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    found = loading.dead_letters
    monkeypatch.setattr(loading, "dead_letters", lambda x: (rows := found(x)).mapInPandas(counted, rows.schema))
    monkeypatch.setattr(loading.Landing, "read", lambda *_: landing)
    tables = [r.table_name for r in loading.dead_letter_sink(spark, "").collect()]
    assert sorted(tables) == ["t.deltas_failed", "t.others_failed"] and read.value == 2


def test_held_lines_carry_only_what_is_written(spark):
    landing = make_landing(spark, [{"path": "in/a.csv", "lines": [b"a,b", b"1,2", b"short"]}])
    held = ingest.routed_columns(records.keyed_lines(landing))
    assert not {"header", "names", "fields", "payload"} & set(held.columns)
    assert [r.raw for r in held.orderBy("line_no").collect()] == [None, b"short"]
