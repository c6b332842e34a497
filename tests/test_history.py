"""Periods of past states (all values made up)."""

import random

from driftload.operators import history
from driftload.plans import loading


def expected_periods(rows):
    """By key, in plain Python: the state after each instant, cut where it differs from the one before."""
    out, state = [], {}
    for key, t in sorted({(r[0], r[1]) for r in rows}):
        old = state.get(key)
        new = old or (None, None)
        for r in sorted((r for r in rows if r[:2] == (key, t)), key=lambda r: r[2]):
            new = tuple(b if b is not None else a for a, b in zip(new, r[3:]))
        state[key] = new
        if new != old:
            if old is not None:
                out[-1][2] = t
            out.append([key, t, None, *new])
    return {tuple(r) for r in out}


def test_periods_at_once_and_step_by_step(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(6), rng.randrange(12), n, rng.choice([None, "", "x", "X"]), rng.choice([None, 1, 2])) for n in range(150)]
    rows += [(9, 3, 200, None, None), (9, 4, 201, None, None), (9, 5, 202, "x", None), (9, 6, 203, "y", None), (9, 7, 204, "x", None)]
    deltas = spark.createDataFrame(rows, "id int, t int, n int, name string, score int")
    changed = history.changes(deltas, "id", "t", ["n"], ["name", "score"])
    at_once = history.periods(changed, "id")
    stepwise = history.periods(changed.where("valid_from < 4"), "id")
    for low, high in ((4, 5), (5, 9), (9, 12)):
        stepwise = history.extended(stepwise, changed.where(f"valid_from >= {low} AND valid_from < {high}"), "id")
    expected = expected_periods(rows)
    for found in (at_once.collect(), stepwise.collect()):
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_current_periods_are_the_merged_contacts(spark, data_root):
    folder = f"{data_root}/sf0.01"  # in smaller data no contact changes
    periods = loading.contact_history(spark, folder)
    current = periods.where("valid_to IS NULL").drop("valid_from", "valid_to")
    merged = loading.merge_contact_deltas(spark, folder).select(*current.columns)
    assert sorted(map(repr, current.collect())) == sorted(map(repr, merged.collect()))
    assert periods.count() > current.count() > 0
