"""Quality rules that learn what is usual for a language and source.

Fixed limits on word counts and repetition remove the plainly broken texts. The
others are described by a vector of transformed shares (capitals, symbols,
punctuation, repeated lines and words, word length) and judged against their own
language and source: a minimum-covariance-determinant estimate gives the centre
and spread of the most regular part of each group, so junk can't widen the
limits it is measured by, and texts far outside in Mahalanobis distance go.

The estimates are found by concentration steps over all documents, as grouped
sums: a group of any size costs one row a task and step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftload.llm.words import Block, blocks, mixed
from driftload.session import materialize

FEATURES = ["word_length", "symbols", "punctuation", "capitals", "repeated_lines", "repeated_words"]
#: Least spread of each feature; many groups have none at all in some of them. With these, each feature alone
#: can make an outlier, but one line said twice in a short text doesn't.
LEAST_SPREAD = [0.05, 0.05, 0.05, 0.05, 0.15, 0.11]
D = len(FEATURES)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_punctuation", "n_capitals"]


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


SYMBOL, PUNCTUATION, CAPITAL = _bytes("#*$%&|<>"), _bytes(".,;:!?\"'()[]{}-_/\\=+~^@`"), _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of keys that equal an earlier one, and of all keys found twice or more."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    return order[1:][same], np.concatenate((order[1:][same], order[:-1][same]))


def text_counts(block: Block) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text of a block."""
    data, edges = block.data, block.word_edges
    n_words = np.diff(edges)
    row = np.repeat(np.arange(block.rows), n_words)
    begin, end = block.lines
    line_row = np.searchsorted(block.edges, begin, "right") - 1
    has_word = np.searchsorted(block.starts, end) > np.searchsorted(block.starts, begin)
    spread = mixed(np.arange(1, block.rows + 1, dtype=np.uint64))
    later, _ = _repeats((block.hashes(begin, end) + spread[line_row])[has_word])
    covered = np.zeros(len(row), bool)
    if len(row) >= 3:
        w, odd = block.word_hashes, np.uint64(0x9FB21C651E98DF25)
        windows = mixed((w[:-2] * odd + w[1:-1]) * odd + w[2:]) + spread[row[:-2]]
        whole = np.flatnonzero(row[:-2] == row[2:])
        _, twice = _repeats(windows[whole])
        for i in range(3):
            covered[whole[twice] + i] = True
    return {
        "n_words": n_words,
        "word_chars": block.per_row(((data & 0xC0) != 0x80) & (data > 32) | (data < 32) & ((data < 9) | (data > 13))),
        "n_symbols": block.per_row(SYMBOL[data]),
        "n_dup_lines": np.bincount(line_row[has_word][later], minlength=block.rows),
        "n_repeat_words": np.bincount(row[covered], minlength=block.rows),
        "n_lines": np.bincount(line_row[has_word], minlength=block.rows),
        "n_punctuation": block.per_row(PUNCTUATION[data]),
        "n_capitals": block.per_row(CAPITAL[data]),
    }


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            own = [batch.column(c).slice(block.first, block.rows) for c in ("doc_id", "lang", "source")]
            counts = text_counts(block)
            yield pa.RecordBatch.from_arrays([*own, *(pa.array(counts[c].astype(np.int64)) for c in COUNTS)], names=["doc_id", "lang", "source", *COUNTS])


def _share(part: str, whole: str) -> Column:
    return F.sqrt(F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)))


def feature_vector() -> Column:
    """The transformed statistics in the order of ``FEATURES``; square roots even out the spread of shares."""
    return F.array(
        F.coalesce(F.log(F.try_divide(F.col("word_chars"), F.col("n_words"))), F.lit(0.0)),
        _share("n_symbols", "word_chars"),
        _share("n_punctuation", "word_chars"),
        _share("n_capitals", "word_chars"),
        _share("n_dup_lines", "n_lines"),
        _share("n_repeat_words", "n_words"),
    )


PAIRS = [(i, j) for i in range(D) for j in range(i, D)]
ESTIMATE = "group string, centre array<double>, precision array<double>"
#: The covariance of the closest half of normal rows is this much too small in six dimensions.
CONSISTENCY = 1.785


def _estimates(batches: Iterator) -> Iterator:
    """Rows of grouped sums (n, s0.., p0_0..) to centres and inverse covariances."""
    import pandas as pd

    floor = np.diag(np.square(LEAST_SPREAD))
    for rows in batches:
        out = []
        for _, r in rows.iterrows():
            centre = np.array([r[f"s{i}"] for i in range(D)]) / r["n"]
            spread = np.empty((D, D))
            for i, j in PAIRS:
                spread[i, j] = spread[j, i] = r[f"p{i}_{j}"] / r["n"] - centre[i] * centre[j]
            out.append((r["group"], centre, np.linalg.inv(CONSISTENCY * spread + floor).ravel()))
        yield pd.DataFrame(out, columns=["group", "centre", "precision"])


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` from ``centre``."""
    gap = [F.col("x")[i] - F.col("centre")[i] for i in range(D)]
    return reduce(add, ((1 if i == j else 2) * F.col("precision")[i * D + j] * gap[i] * gap[j] for i, j in PAIRS))


def covariance_estimates(rows: DataFrame, steps: int = 4) -> DataFrame:
    """(group, centre, precision) of the half of each group whose covariance is smallest, for rows (group, x).

    Starts from medians and quartile ranges. Each concentration step keeps the closest half of
    a group and estimates anew from it, which never enlarges the determinant. No smaller part than
    half of a group can move the estimate at will.
    """
    quartiles = rows.groupBy("group").agg(*(F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(D)))
    spread = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + LEAST_SPREAD[i] ** 2 for i in range(D)]
    precision = F.array(*(1 / spread[i] if i == j else F.lit(0.0) for i in range(D) for j in range(D)))
    found = materialize(quartiles.select("group", F.array(*(F.col(f"q{i}")[1] for i in range(D))).alias("centre"), precision.alias("precision")), "estimates")
    for _ in range(steps):
        placed = rows.join(found, "group").select("group", "x", _distance().alias("distance"))
        edge = placed.groupBy("group").agg(F.percentile_approx("distance", 0.5, 1000).alias("edge"))
        x = F.col("x")
        sums = [F.sum(x[i]).alias(f"s{i}") for i in range(D)] + [F.sum(x[i] * x[j]).alias(f"p{i}_{j}") for i, j in PAIRS]
        near = placed.join(edge, "group").filter("distance <= edge").groupBy("group").agg(F.count("*").alias("n"), *sums)
        found = materialize(near.mapInPandas(_estimates, ESTIMATE), "estimates")
    return found


def chi_square_quantile(p: float, dimensions: int) -> float:
    """By the cube-root approximation of Wilson and Hilferty."""
    k = 2 / (9 * dimensions)
    return dimensions * (1 - k + NormalDist().inv_cdf(p) * k**0.5) ** 3


def judged_documents(docs: DataFrame, least_group: int = 200, outlier_share: float = 1e-6) -> DataFrame:
    """(doc_id, counts, base_failed, distance, kept) for every row of ``docs`` (doc_id, text, lang, source, ...).

    ``base_failed`` marks texts of fewer than 50 words, or with more than half of their
    words in three-word runs that occur twice or more. ``kept`` texts pass that and lie within the distance
    that ``outlier_share`` of regular texts exceed. Groups of fewer than ``least_group``
    texts are judged by all texts of their language, small languages by all texts; null
    languages and sources are groups of their own. A null text counts as empty and fails.
    """
    columns = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    rows = docs.select("doc_id", "text", "lang", "source").mapInArrow(_count, columns)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = rows.withColumns({"x": feature_vector(), "base_failed": failed, "pair": F.to_json(F.struct("lang", "source"))})
    rows = materialize(rows, "counts")

    pairs = rows.filter("NOT base_failed").groupBy("pair", "lang").agg(F.count("*").alias("n"))
    in_language = F.sum("n").over(Window.partitionBy("lang"))
    group = F.when(F.col("n") >= least_group, F.col("pair")).when(in_language >= least_group, F.to_json(F.struct("lang"))).otherwise("all")
    groups = materialize(pairs.select("pair", group.alias("group")), "groups")
    # small groups learn from everything in their language, or from everything
    levels = F.array_distinct(F.array("group", F.to_json(F.struct("lang")), F.lit("all")))
    used = groups.select("group").distinct()
    learned = rows.filter("NOT base_failed").join(groups, "pair").select(F.explode(levels).alias("group"), "x")
    learned = materialize(learned.join(used, "group", "left_semi"), "learned")
    found = covariance_estimates(learned)
    judged = rows.join(groups, "pair", "left").join(found, "group", "left").withColumn("distance", _distance())
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= chi_square_quantile(1 - outlier_share, D), F.lit(True))
    return judged.select("doc_id", *COUNTS, "base_failed", "distance", kept.alias("kept"))
