"""Past states of rows that are built from deltas, each with the period in which it held.

Deltas of one instant are first folded into one change per key by partial
aggregation, so the windows below run over a key's instants, not its deltas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftload.operators import merge

FROM, TO = "valid_from", "valid_to"


def changes(deltas: DataFrame, key: str, at: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """(key, valid_from, columns): the values that the deltas of each instant ``at`` set; null where they set none."""
    states = merge.delta_states(deltas, [key, at], order, columns)
    return states.select(key, F.col(at).alias(FROM), *(F.col(c)["value"].alias(c) for c in columns))


def periods(changed: DataFrame, key: str) -> DataFrame:
    """(key, valid_from, valid_to, columns): one row for each unbroken period of one state.

    A null in a change leaves the value as it was. A change to the same state starts
    no period, a return to an earlier one does. The current period has no end.
    """
    columns = [c for c in changed.columns if c not in (key, FROM)]
    by_time = Window.partitionBy(key).orderBy(FROM)
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = changed.select(key, FROM, F.struct(*(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in columns)).alias("state"))
    before = filled.withColumn("before", F.lag("state").over(by_time))
    starts = before.where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before")))
    return starts.select(key, FROM, F.lead(FROM).over(by_time).alias(TO), "state.*")


def extended(history: DataFrame, changed: DataFrame, key: str) -> DataFrame:
    """``history`` continued by later changes; gives what ``periods`` gives for all changes at once."""
    current = history.where(F.col(TO).isNull()).drop(TO)
    return history.where(F.col(TO).isNotNull()).unionByName(periods(current.unionByName(changed), key))
