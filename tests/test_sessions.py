"""Session windows and session deduplication on made-up copy times."""

import pytest

from driftload.operators import sessions
from landing_rows import at

SCHEMA = "feed_name string, dedup_key string, t timestamp, gap_seconds bigint, object_path string, generation bigint, line_no bigint, file_id bigint"


def copies(spark, times, key="k", gap=10, paths=None):
    rows = [
        ("f", key if isinstance(key, str) else key[i], at(t), gap, (paths or {}).get(i, f"p{i:02d}"), 1, 2, i)
        for i, t in enumerate(times)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def kept_times(spark, times, **kw):
    kept = sessions.survivors(copies(spark, times, **kw)).collect()
    return sorted((r.t - at(0)).total_seconds() for r in kept)


@pytest.mark.parametrize(
    "times,expected",
    [
        ([0, 9.999999], [0]),
        ([0, 10], [0, 10]),
        ([0, 8, 16, 24, 32, 40], [0]),
        ([0, 8, 30], [0, 30]),
        ([0, 16, 8], [0]),
        ([0, 30], [0, 30]),
        ([5], [5]),
    ],
)
def test_survivors(spark, times, expected):
    assert kept_times(spark, times) == expected


def test_same_instant_keeps_lower_path(spark):
    kept = sessions.survivors(copies(spark, [0, 0], paths={0: "z/b.csv", 1: "a/a.csv"}), ("file_id",)).collect()
    assert [(r.object_path, r.file_id) for r in kept] == [("a/a.csv", 1)]


def test_two_keys_are_independent(spark):
    assert kept_times(spark, [0, 1], key=["k1", "k2"]) == [0, 1]


def test_session_windows_extend_with_repeats(spark):
    rows = sessions.session_windows(copies(spark, [0, 8, 16, 24, 32, 40, 100])).orderBy("session_start").collect()
    assert [((r.session_start - at(0)).total_seconds(), (r.session_end - at(0)).total_seconds(), r.copies) for r in rows] == [
        (0, 50, 6),
        (100, 110, 1),
    ]


def test_session_groups_list_every_copy_in_order(spark):
    df = copies(spark, [8, 0, 30])
    groups = sessions.session_groups(df).orderBy("session_start").collect()
    assert [[m.file_id for m in g.members] for g in groups] == [[1, 0], [2]]


def test_earlier_commits_extend_sessions(spark):
    earlier = spark.createDataFrame([("f", "k", at(0))], "feed_name string, dedup_key string, t timestamp")
    assert sessions.survivors(copies(spark, [5]), earlier=earlier).count() == 0
    assert sessions.survivors(copies(spark, [10]), earlier=earlier).count() == 1


def test_gap_sweep_never_grows_with_the_gap(spark):
    df = copies(spark, [0, 5, 20, 4000, 4005, 90000, 200000])
    sweep = {r.gap_seconds: r.survivors for r in sessions.gap_sweep(df, (10, 3600, 86400)).collect()}
    assert sweep == {10: 5, 3600: 4, 86400: 2}


def test_batch_and_brute_force_agree_on_random_times(spark):
    import random

    rng = random.Random(7)
    times = [rng.choice([0, 30, 60, 90, 400, 430, 1000]) for _ in range(60)]
    keys = [rng.choice("abc") for _ in range(60)]
    df = copies(spark, times, key=keys, gap=60)
    got = {r.file_id for r in sessions.survivors(df, ("file_id",)).collect()}
    order = sorted(range(60), key=lambda i: (keys[i], times[i], f"p{i:02d}"))
    expected, last = set(), {}
    for i in order:
        if keys[i] not in last or times[i] - last[keys[i]] >= 60:
            expected.add(i)
        last[keys[i]] = times[i]
    assert got == expected
