"""Toxicity of documents whose authors hide their words.

Hidden words pass through a noisy channel: letters become digits and signs,
are spelled out with gaps, or repeated. For each suspicious string the possible
readings form a lattice of characters, and the Viterbi algorithm picks the path
that is likeliest under a character language model of the corpus. The restored
text is then scored by words and word beginnings that labelled documents mark as toxic.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from driftload.llm.labelled import in_fold, sample
from driftload.llm.words import Block, blocks

#: Letters that a sign can stand for.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
GAPS = frozenset(".-_*~' ")
#: Signs that may be punctuation at the edge of a word as well as letters of it.
EDGES = "!@$|+"
#: Log-probabilities of the channel: a letter replaced, a gap put in, a letter repeated, a repetition meant as such, a sign meant as such.
REPLACED, GAP, REPEATED, MEANT, KEPT = -1.0, -0.1, -0.5, -1.0, -9.0
LETTERS = 27  # 0: no letter

LETTER = np.zeros(256, np.int64)
LETTER[97:123] = LETTER[65:91] = np.arange(1, 27)
SIGN = np.zeros(256, bool)
SIGN[[ord(c) for c in READINGS]] = True
INNER = np.zeros(256, bool)
INNER[[ord(c) for c in GAPS if c != " "]] = True
SOLID = (LETTER > 0) | (np.arange(256) >= 128)
SOLID[48:58] = True
OPENS = SOLID.copy()
OPENS[[ord("@"), ord("$")]] = True
WITH_SIGNS = SOLID | SIGN
#: What calls for a reading: a sign, a gap or a threefold letter.
HIDDEN = re.compile(r"[0-9!@$|+.\-_*~' ]|([a-z])\1\1", re.IGNORECASE)


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total = np.zeros(LETTERS**3, np.int64)
        for block in blocks(batch.column("text")):
            c = LETTER[block.data]
            total += np.bincount((c[:-2] * LETTERS + c[1:-1]) * LETTERS + c[2:], minlength=LETTERS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], names=["trigram", "n"])


def language_model(docs: DataFrame) -> np.ndarray:
    """log P(letter | two letters before) by counts over all of ``docs``; at most 27 ** 3 counts leave the executors."""
    counts = np.zeros(LETTERS**3)
    for r in docs.select("text").mapInArrow(_trigrams, "trigram int, n long").groupBy("trigram").agg(F.sum("n").alias("n")).collect():
        counts[r.trigram] = r.n
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    # back off to the letter before, then to the letter alone
    one = (counts.sum((0, 1)) + 1) / (counts.sum() + LETTERS)
    two = (counts.sum(0) + 20 * one) / (counts.sum((0, 2))[:, None] + 20)
    return np.log((counts + 20 * two) / (counts.sum(2)[:, :, None] + 20))


def restore(string: str, model: np.ndarray) -> str:
    """The likeliest reading of a string; characters without a reading stay as they are.

    A space is a gap inside a word or the end of one. A sign counts as repeated from the third on: two may stand for a double letter.
    """
    states = {(0, 0): (0.0, "")}  # the last two letters: best score and the text so far
    before = earlier = ""
    for char in string.lower():
        options = [(char, MEANT if char == before and "a" <= char <= "z" else 0.0 if char not in READINGS else KEPT)]
        options += [(c, REPLACED) for c in READINGS.get(char, "")]
        if char in GAPS:
            options = [("", GAP), (" ", GAP)] if char == " " else [("", GAP)]
        elif char == before and (char not in READINGS or char == earlier):
            options.append(("", REPEATED))
        new: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in states.items():
            for c, cost in options:
                letter = ord(c) - 96 if "a" <= c <= "z" else 0
                key = (b, letter) if c else (a, b)
                value = score + cost + (model[a, b, letter] if c else 0.0)
                if key not in new or value > new[key][0]:
                    new[key] = (value, text + c)
        states, before, earlier = new, char, before
    return max((score + model[a, b, 0], text) for (a, b), (score, text) in states.items())[1]


def _edge_readings(string: str) -> set[str]:
    """A string with the signs at its edges as letters and, at either end or both, as punctuation."""
    edge = EDGES + " \n"
    return {string, string.lstrip(edge), string.rstrip(edge), string.strip(edge)} - {""}


def _suspicious(block: Block, begin: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, str]]:
    """(text, string) for words with signs or gaps among letters or threefold letters, and for letters and signs spelled out."""
    data = block.data
    letter = LETTER[data]

    def inside(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(flags)))
        return total[wide_end] - total[wide_begin]

    wide_begin, wide_end = _cores(block, WITH_SIGNS, WITH_SIGNS)
    letters = inside(letter > 0)
    threefold = np.zeros(len(data), bool)
    threefold[2:] = (letter[2:] > 0) & (letter[2:] == letter[1:-1]) & (letter[2:] == letter[:-2])
    odd = (letters > 0) & ((inside(SIGN[data]) > 0) | (inside(INNER[data]) >= 2) | (inside(threefold) > 0))
    row = np.searchsorted(block.word_edges, np.arange(len(begin)), "right") - 1
    for i in np.flatnonzero(odd):
        for string in _edge_readings(data[wide_begin[i] : wide_end[i]].tobytes().decode("utf-8", "replace")):
            yield row[i], string
    # one letter, with or without punctuation around it, or one sign
    core = (end - begin == 1) & (letter[np.minimum(begin, len(data) - 1)] > 0)
    at = np.where(core, begin, wide_begin)
    single = np.concatenate(([False], core | (wide_end - wide_begin == 1) & SIGN[data[np.minimum(wide_begin, len(data) - 1)]], [False]))
    far = np.concatenate((block.starts[1:] - block.ends[:-1] > 1, [False]))
    turns = np.flatnonzero(single[1:] != single[:-1])
    for a, b in zip(turns[0::2], turns[1::2]):
        edges = [a, *(block.word_edges[row[a] + 1 : row[b - 1] + 1] if b > a else []), b]
        for x, y in zip(edges, edges[1:]):
            if y - x >= 3 and (letter[at[x:y]] > 0).any():
                # wider gaps than one character part words
                string = "".join(chr(c) + ("\n" if wide else " ") for c, wide in zip(data[at[x:y]].tolist(), far[x:y].tolist()))
                # as words, as one word between wider gaps, and as one word altogether
                for whole in {string.strip(), string.strip().replace(" ", ""), "".join(string.split())}:
                    for reading in _edge_readings(whole):
                        yield row[x], reading


def _marks(block: Block, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of each word and of its first four and five bytes, if it goes on: three rows."""
    whole = block.hashes(begin, end)
    size = end - begin
    parts = [np.where(size > n, block.hashes(begin, np.minimum(begin + n, end)) + np.uint64(n), whole) for n in (4, 5)]
    return np.stack((whole, *parts))


def _cores(block: Block, opens: np.ndarray = OPENS, closes: np.ndarray = SOLID) -> tuple[np.ndarray, np.ndarray]:
    """Words from the first byte that ``opens`` to the last that ``closes`` (empty if they have none)."""
    n = len(block.data)
    at = np.arange(n)
    last = np.maximum.accumulate(np.where(closes[block.data], at, -1))
    first = np.minimum.accumulate(np.where(opens[block.data], at, n)[::-1])[::-1]
    begin = np.minimum(first[block.starts], block.ends)
    return begin, np.maximum(begin, last[block.ends - 1] + 1)


def document_marks(block: Block, read) -> tuple[np.ndarray, np.ndarray]:
    """(text, mark) of all words of a block, and of the restored words; ``read`` restores a string."""
    begin, end = _cores(block)
    row = np.repeat(np.arange(block.rows), np.diff(block.word_edges))
    marks = _marks(block, begin, end)
    hidden = list(_suspicious(block, begin, end))
    restored = [(i, read(s)) for i, s in hidden]
    restored = [(i, s) for i, s in restored if s]
    if restored:
        for more in blocks(pa.array([s for _, s in restored]), folded=True, size=1 << 40):
            own = np.repeat([i for i, _ in restored], np.diff(more.word_edges))
            starts, ends = _cores(more)
            return np.concatenate((np.tile(row, 3), np.tile(own, 3))), np.concatenate((marks.ravel(), _marks(more, starts, ends).ravel()))
    return np.tile(row, 3), marks.ravel()


def _reader(model: np.ndarray):
    return functools.lru_cache(1 << 16)(lambda string: restore(string, model) if HIDDEN.search(string) else string)


def _collector(model: np.ndarray):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _reader(model)
        for batch in batches:
            for block in blocks(batch.column("text"), folded=True):
                row, mark = document_marks(block, read)
                order = np.argsort(row, kind="stable")
                edges = np.searchsorted(row[order], np.arange(block.rows + 1))
                sets = [np.unique(mark[order[a:b]]).tobytes() for a, b in zip(edges, edges[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(block.first, block.rows), pa.array(sets, pa.binary())], names=["label", "marks"])

    return collect


def _one_of_each_copy(sets: list[np.ndarray]) -> list[int]:
    """Places of the sets, with one only of those that agree in two hash minima, as near copies mostly do."""
    seen: dict[tuple, int] = {}
    for i, s in enumerate(sets):
        lows = tuple(int((s * np.uint64(m)).min()) if len(s) else i for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))
        seen.setdefault(lows, i)
    return list(seen.values())


def learn_marks(sets: list[np.ndarray], toxic: np.ndarray, doubt: float = 0.01, precision: float = 0.75, left: float = 0.3) -> tuple[np.ndarray, np.ndarray, float]:
    """Toxic marks with their log-odds, and the log-odds of texts without any.

    Marks are chosen one by one. Each chosen mark leaves a share ``left`` of the weight of the toxic
    texts it explains, so a word that only travels with a toxic one is rarely chosen. A mark must
    explain more than chance would among that many candidates, at the probability ``doubt``, and
    at least a share ``precision`` of the texts that hold it must be toxic. Copies count once.
    """
    kept = _one_of_each_copy(sets)
    sets, toxic = [sets[i] for i in kept], toxic[kept]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    marks, code = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True)
    base = (toxic.sum() + 0.5) / (len(toxic) + 1)
    of_toxic = toxic[owner] if len(owner) else np.zeros(0, bool)
    clean = np.bincount(code[~of_toxic], minlength=len(marks))
    bad, bad_code = owner[of_toxic], code[of_toxic]
    every = np.bincount(bad_code, minlength=len(marks))
    usable = every >= precision * (every + clean)
    weight, chosen = np.ones(len(sets)), []
    while usable.any():
        new = np.bincount(bad_code, weights=weight[bad], minlength=len(marks))
        p = (new + 0.5) / (new + clean + 1)
        gain = np.where(usable & (p > base), new * np.log(p / base) + clean * np.log((1 - p) / (1 - base)), 0)
        best = int(np.argmax(gain))
        if gain[best] < log(len(marks) / doubt):
            break
        chosen.append(best)
        usable[best] = False
        weight[bad[bad_code == best]] *= left
    odds = np.log((every[chosen] + 0.5) / (clean[chosen] + 0.5))
    without = np.ones(len(sets), bool)
    without[owner[np.isin(code, chosen)]] = False
    return marks[chosen], odds, log(((without & toxic).sum() + 0.5) / ((without & ~toxic).sum() + 0.5))


def with_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, carry: list[str], rows: int = 8000) -> DataFrame:
    """The columns ``carry`` of every row of ``docs`` (doc_id, text, ...) and ``toxicity``, the probability that it is toxic.

    The language model counts all of ``docs``. At most ``rows`` labelled documents for which ``learn``
    holds are learned from. Whole texts are scored; a null text scores like an empty one, and
    without labels every text scores the same 0.5.
    """
    model = language_model(docs)
    drawn = sample(docs, labels, "toxic", learn, rows).select(F.col("label").cast("int"), "text")
    found = sorted((bytes(r.marks), r.label) for r in drawn.mapInArrow(_collector(model), "label int, marks binary").collect())
    marks, odds, floor = learn_marks([np.frombuffer(m, np.uint64) for m, _ in found], np.array([y == 1 for _, y in found], bool))
    order = np.argsort(marks)
    marks, odds = marks[order], odds[order]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _reader(model)
        likely = np.zeros(1 << 16, bool)
        likely[(marks & np.uint64(0xFFFF)).astype(np.int64)] = True
        for batch in batches:
            scores = []
            for block in blocks(batch.column("_text"), folded=True):
                row, mark = document_marks(block, read)
                hit = np.flatnonzero(likely[(mark & np.uint64(0xFFFF)).astype(np.int64)])
                best = np.full(block.rows, floor)
                if len(marks):
                    place = np.minimum(np.searchsorted(marks, mark[hit]), len(marks) - 1)
                    same = marks[place] == mark[hit]
                    np.maximum.at(best, row[hit[same]], odds[place[same]])
                scores.append(1 / (1 + np.exp(-best)))
            own = [batch.column(c) for c in carry]
            yield pa.RecordBatch.from_arrays([*own, pa.array(np.concatenate([*scores, np.zeros(0)]))], names=[*carry, "toxicity"])

    carry = [c for c in carry if c != "toxicity"]
    carried = docs.select(*carry)
    schema = StructType([*carried.schema.fields, StructField("toxicity", DoubleType())])
    return docs.select(*carry, F.col("text").alias("_text")).mapInArrow(score, schema)


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, rows: int = 8000) -> DataFrame:
    """(doc_id, held_out, score) for every row of ``docs``, learned as in ``with_toxicity`` from ids outside ``fold`` of ``folds``."""
    scored = with_toxicity(docs, labels, ~in_fold(folds, fold), ["doc_id"], rows)
    return scored.select("doc_id", in_fold(folds, fold).alias("held_out"), F.col("toxicity").alias("score"))
