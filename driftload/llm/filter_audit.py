"""What each filter removes, depending on which filters ran before it.

Documents are sorted by id. For every part of the corpus and every range of ids,
each filter keeps a sorted list of the ids that fail it. Unions and differences
of those lists, formed range by range, give the number of documents that any
order of the filters removes at any step; the numbers are summed over the ranges.
No order is ever run over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_rules() -> dict[str, Column]:
    """Failure conditions over ``text``: too few words, too few distinct ones, too many capitals, symbols."""
    words = F.array_remove(F.split("text", SPACE), "")
    capitals = F.length("text") - F.length(F.translate("text", CAPITALS, ""))
    return {
        "A": F.size(words) < 200,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        "C": capitals * 100 > F.length("text") * 3,
        "D": F.col("text").rlike(r"[#$%&*|]"),
    }


def failing_documents(docs: DataFrame, labels: DataFrame, rules: Mapping[str, Column], repeats: str) -> DataFrame:
    """(doc_id, part, fails, good, toxic), one row a document: ``fails`` says for each filter, ``repeats`` last, whether it fails.

    All documents that share a text fail ``repeats``, except the one with the smallest id.
    """
    text = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    judged = text.filter("doc_id IS NOT NULL").select("doc_id", "part", F.array(*rules.values()).alias("fails"), F.sha2("text", 256).alias("digest"))
    judged = materialize(judged, "judged")
    # Texts meet labels and first holders by id, so a text found in very many documents is never gathered.
    firsts = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.lit(True).alias("first"))
    marks = labels.select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    rows = judged.drop("digest").unionByName(firsts, allowMissingColumns=True).unionByName(marks, allowMissingColumns=True)
    any_of = [F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in ("first", "good", "toxic")]
    failed = F.array(*(F.bool_or(F.col("fails")[i]) for i in range(len(rules)))).alias("fails")
    merged = rows.groupBy("doc_id").agg(F.min("part").alias("part"), failed, *any_of).filter("part IS NOT NULL")
    return merged.select("doc_id", "part", F.concat("fails", F.array(~F.col("first"))).alias("fails"), "good", "toxic")


def _lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows to lists of ids; each batch is one range of ids."""
    for batch in batches:
        for part, rows in batch.groupby("part", sort=False):
            ids = rows["doc_id"].to_numpy()
            fails = np.stack(rows["fails"].to_numpy())
            yield pd.DataFrame({
                "part": [part], "first_id": ids[0], "last_id": ids[-1], "docs": len(ids), "failing": [[ids[f] for f in fails.T]],
                "good": [ids[rows["good"].to_numpy()]], "toxic": [ids[rows["toxic"].to_numpy()]],
            })


def posting_lists(failing: DataFrame) -> DataFrame:
    """The ids that fail each filter, as sorted lists for every part and range of ids."""
    placed = materialize(failing, "failing").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = "part string, first_id long, last_id long, docs long, failing array<array<long>>, good array<long>, toxic array<long>"
    return materialize(placed.mapInPandas(_lists, schema), "postings")


def held_by(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` are among the sorted ``others``: each gallops to its place, nothing between is read."""
    at = np.searchsorted(others, ids)
    found = at < len(others)
    found[found] = others[at[found]] == ids[found]
    return found


def union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Two sorted lists merged; the shorter one gallops through the longer, whose runs are copied whole."""
    short, long = (a, b) if len(a) < len(b) else (b, a)
    new = short[~held_by(short, long)]
    return np.insert(long, np.searchsorted(long, new), new)


def _range_counts(docs: int, failing: list[np.ndarray], good: np.ndarray, toxic: np.ndarray) -> Iterator[tuple]:
    """(filter, earlier filters as bits, counts in the order of ``COUNTS``) for every filter and set of earlier ones."""
    n = len(failing)
    gone = [np.empty(0, np.int64)]
    for filters in range(1, 1 << n):
        last = filters.bit_length() - 1
        gone.append(union(gone[filters ^ 1 << last], failing[last]))
    for i, ids in enumerate(failing):
        lost = {s: ids[~held_by(ids, gone[s])] for s in range(1 << n) if not s >> i & 1}
        alone = len(lost[(1 << n) - 1 ^ 1 << i])
        # every order in which exactly these filters come first
        all_orders = sum(factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) * len(x) for s, x in lost.items())
        for s, x in lost.items():
            kept = docs - len(gone[s | 1 << i])
            yield i, s, kept, len(x), len(ids) - len(x), alone, int(held_by(x, good).sum()), int(held_by(x, toxic).sum()), all_orders


def _count_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for r in batch.itertuples():
            counts = pd.DataFrame(_range_counts(r.docs, list(r.failing), r.good, r.toxic), columns=["filter", "earlier", *COUNTS])
            yield counts.assign(part=r.part)


def filter_interactions(docs: DataFrame, labels: DataFrame, rules: Mapping[str, Column] | None = None, repeats: str = "E") -> DataFrame:
    """(part, filter_order, step, counts) for every language, every order of the filters and every step of it.

    ``rules`` names conditions over ``text`` under which a document fails (default:
    ``text_rules``); the filter ``repeats`` removes every text that a smaller id
    holds too. Names are single characters. After each step: ``kept`` documents
    left; ``removed`` by this filter here; ``redundant``, failing it but removed
    earlier; ``unique_fails``, failing no other; ``good_lost`` and ``toxic_lost``,
    removed here and so labelled; ``shapley``, what the filter removes summed over all orders.

    Null texts are empty, a null language is the part ``''``. Rows without an id are
    left out. Rows that share an id are one document: it fails what any of them
    fails, and is a repeat if none of its texts is new. An empty table gives no rows.
    """
    rules = text_rules() if rules is None else rules
    lists = posting_lists(failing_documents(docs, labels, rules, repeats))
    schema = "part string, filter int, earlier int, " + ", ".join(f"{c} long" for c in COUNTS)
    sums = lists.drop("first_id", "last_id").mapInPandas(_count_ranges, schema)
    sums = sums.groupBy("part", "filter", "earlier").agg(*(F.sum(c).alias(c) for c in COUNTS))
    names = [*rules, repeats]
    steps = [
        ("".join(names[i] for i in order), step + 1, order[step], sum(1 << i for i in order[:step]))
        for order in permutations(range(len(names)))
        for step in range(len(names))
    ]
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, filter int, earlier int")
    return sums.join(F.broadcast(orders), ["filter", "earlier"]).select("part", "filter_order", "step", *COUNTS)
