"""Dead letters loaded after renames, and deltas folded into current rows (all values made up)."""

import random

import pytest

from driftload.operators import merge
from driftload.plans import ingest
from driftload.plans.redrive import redrive
from driftload.sinks.tables import Warehouse
from landing_rows import feed, make_landing

LINES = {
    "in/1.csv": [b"a,bb", b"1,2", b"3,4"],
    "in/2.csv": [b"a,bb,c", b"5,6,7"],
    "in/3.csv": [b"a,b", b"8", b"9,9"],
    "in/4.csv": [b"b,bb", b"1,1"],
}


@pytest.fixture()
def loaded(spark):
    """Two commits, the second with a letter equal to one of the first but for its file."""
    landing = make_landing(spark, [{"path": p, "lines": x} for p, x in LINES.items()])
    wh = Warehouse.isolated(spark)
    ingest.create_tables(wh, landing)
    ingest.ingest_batch(spark, wh, landing, "first")
    ingest.ingest_batch(spark, wh, make_landing(spark, [{"path": "in/5.csv", "lines": LINES["in/1.csv"]}]), "second")
    return wh, landing


def content(wh):
    target = sorted((r.source, r.a, r.b) for r in wh.table("t.deltas").collect())
    return target, sorted((r.failure_reason, r.table_row) for r in wh.table("t.deltas_failed").collect())


def test_renamed_letters_load_once(spark, loaded):
    wh, landing = loaded
    _, letters = content(wh)
    assert len(letters) == 7
    moved = redrive(spark, wh, landing.feeds, landing.columns, {"bb": "b"}).collect()
    after = content(wh)
    assert after[0] == [("1.csv", "1", "2"), ("1.csv", "3", "4"), ("3.csv", "9", "9"), ("5.csv", "1", "2"), ("5.csv", "3", "4")]
    # unchanged: an unknown column besides the renamed one, a short line, and a row that would have 'b' twice
    assert [reason for reason, _ in after[1]] == ["short_row", "unknown_column:bb", "unknown_column:bb"]
    assert set(after[1]) < set(letters)
    assert len(moved) == 7 and sum(r.failure_reason is None for r in moved) == 4
    assert '{"a":"1","b":"2","source":"1.csv"}' in {r.table_row for r in moved if r.table_name == "t.deltas"}
    redrive(spark, wh, landing.feeds, landing.columns, {"bb": "b"})
    assert content(wh) == after
    # other names later: what the first renames loaded stays
    redrive(spark, wh, landing.feeds, landing.columns, {"bb": "b", "c": "source"})
    assert set(after[0]) <= set(content(wh)[0])


def test_redrive_stopped_between_its_writes(spark, loaded, monkeypatch):
    wh, landing = loaded

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(Warehouse, "replace_commits", stop)
        redrive(spark, wh, landing.feeds, landing.columns, {"bb": "b"})
    redrive(spark, wh, landing.feeds, landing.columns, {"bb": "b"})
    target, letters = content(wh)
    assert (len(target), len(letters)) == (5, 3)


def test_commits_of_each_poll_leave_other_commits_alone(spark, loaded):
    wh, _ = loaded
    polls = make_landing(spark, [{"path": f"in/p{i}.csv", "discovered": 60 * i, "lines": [b"a,b", b"%d,0" % i]} for i in (1, 2)])
    before = content(wh)[0]
    for _ in range(2):
        ingest.run_commit(spark, wh, polls, "third", per_poll=True)
        assert content(wh)[0] == sorted([*before, ("p1.csv", "1", "0"), ("p2.csv", "2", "0")])


def test_letters_of_several_tables_are_refused(spark):
    feeds = make_landing(spark, [{"path": "x"}], feeds=[feed("f"), feed("g", table="t.other")]).feeds
    with pytest.raises(ValueError, match="several tables"):
        redrive(spark, Warehouse.isolated(spark), feeds, None, {})


def test_deltas_fold_the_same_way_in_any_grouping(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(8), t, rng.choice([None, "", "x", "y"]), rng.choice([None, t])) for t in range(200)]
    expected = {}
    for key, _, name, score in rows:
        old = expected.get(key, (None, None, 0))
        expected[key] = (old[0] if name is None else name, old[1] if score is None else score, old[2] + 1)
    deltas = spark.createDataFrame(rows, "id int, t int, name string, score int")
    at_once = merge.delta_states(deltas, "id", ["t"], ["name", "score"])
    folded = None
    for poll in (deltas.where("t % 3 = 1"), deltas.where("t % 3 = 0"), deltas.where("t % 3 = 2")):
        state = merge.delta_states(poll, "id", ["t"], ["name", "score"])
        folded = state if folded is None else merge.merged_states(folded.unionByName(state), "id")
    for states in (at_once, folded):
        assert {r.id: (r.name, r.score, r.deltas) for r in merge.current_rows(states, "id").collect()} == expected
