"""Deltas folded into one current row per key.

A delta carries some columns of a row; the others keep the value they had. The
state of a key is, for each column, its last value with the place it came from.
States merge in any order and grouping, so deltas can be folded all at once, poll by
poll or in parallel, always by partial aggregation: a key with a million deltas
is one row before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delta_states(deltas: DataFrame, key: str | list[str], order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """(key, deltas, columns): the state of each key after ``deltas``; a later delta is larger by ``order``.

    A column's state is ``struct<at, value>`` of its last non-null value, or null. Empty strings are values.
    """
    last = [F.max(F.when(F.col(c).isNotNull(), F.struct(F.struct(*order).alias("at"), F.col(c).alias("value")))).alias(c) for c in columns]
    return deltas.groupBy(key).agg(F.count(F.lit(1)).alias("deltas"), *last)


def merged_states(states: DataFrame, key: str) -> DataFrame:
    """One state per key from any number of them (``unionByName`` of earlier and new ones)."""
    columns = [c for c in states.columns if c not in (key, "deltas")]
    return states.groupBy(key).agg(F.sum("deltas").alias("deltas"), *(F.max(c).alias(c) for c in columns))


def current_rows(states: DataFrame, key: str) -> DataFrame:
    """(key, columns, deltas): each key's row as its deltas left it."""
    columns = [c for c in states.columns if c not in (key, "deltas")]
    return states.select(key, *(F.col(c)["value"].alias(c) for c in columns), "deltas")
