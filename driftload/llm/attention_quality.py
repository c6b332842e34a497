"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of which only some may be bad, while labels are
for documents. Every passage is encoded from the statistics of its characters
and words; gated attention gives each a weight, learned from the document labels
alone; the weighted sum of encodings is scored. So a long document is not
excused by its many good passages, nor condemned by its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.llm.labelled import in_fold, sample
from driftload.llm.words import Block, blocks

PASSAGE_WORDS = 64
#: Classes of bytes: other, small letters, capitals, digits, blanks, newlines, sentence marks, symbols, parts of non-ASCII letters.
CLASSES = 9
CLASS = np.zeros(256, np.int64)
for _class, _chars in enumerate([b"", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b"\n", b".,;:!?'\"()-", b"#*$%&|<>=+_/\\^~@{}[]`"]):
    CLASS[list(_chars)] = _class
CLASS[128:] = 8
FEATURES = CLASSES**2 + 4
HIDDEN, GATES = 24, 16


def passages(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each passage of each text, and where each text's begin; a text without words is one passage."""
    counts = np.diff(block.word_edges)
    n = np.maximum(1, -(-counts // PASSAGE_WORDS))
    edges = np.concatenate(([0], np.cumsum(n)))
    text = np.repeat(np.arange(block.rows), n)
    nth = np.arange(edges[-1]) - edges[text]
    # a passage begins with its first word, the first one with its text
    first_word = block.word_edges[text] + nth * PASSAGE_WORDS
    starts = np.append(block.starts, len(block.data))
    begin = np.append(np.where(nth == 0, block.edges[text], starts[np.minimum(first_word, len(starts) - 1)]), len(block.data))
    size = np.diff(begin)
    of_byte = np.repeat(np.arange(edges[-1]), size)
    kinds = CLASS[block.data]
    pairs = of_byte[1:] * CLASSES**2 + kinds[:-1] * CLASSES + kinds[1:]
    shares = np.bincount(pairs, minlength=edges[-1] * CLASSES**2).reshape(-1, CLASSES**2) / size[:, None]

    words = block.word_hashes
    of_word = np.repeat(np.arange(edges[-1]), np.diff(np.append(np.minimum(first_word, len(words)), len(words))))
    held = np.maximum(1, np.bincount(of_word, minlength=edges[-1]))
    again = [np.concatenate((np.zeros(min(k, len(words)), bool), words[k:] == words[:-k])) for k in (1, 2)]
    extra = [np.bincount(of_word, weights=x, minlength=edges[-1]) / held for x in again]
    length = np.bincount(of_word, weights=block.ends - block.starts, minlength=edges[-1]) / held
    return np.column_stack((np.sqrt(shares), *map(np.sqrt, extra), np.log1p(length) / 3, np.log1p(held) / 5)).astype(np.float32), edges


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gated attention and scorer: ``w`` maps names to arrays."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, HIDDEN), "bias": (HIDDEN,), "tanh": (HIDDEN, GATES), "gate": (HIDDEN, GATES), "attend": (GATES,), "score": (HIDDEN,), "level": (1,)}
        self.w = {k: (rng.normal(0, 1 / s[0] ** 0.5, s) * (k not in ("bias", "level"))).astype(np.float32) for k, s in shapes.items()}

    def forward(self, x: np.ndarray, edges: np.ndarray) -> dict[str, np.ndarray]:
        w, at, n = self.w, edges[:-1], np.diff(edges)
        h = np.tanh(x @ w["encode"] + w["bias"])
        t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        s = (t * g) @ w["attend"]
        a = np.exp(s - np.repeat(np.maximum.reduceat(s, at), n))
        a /= np.repeat(np.add.reduceat(a, at), n)
        z = np.add.reduceat(a[:, None] * h, at)
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": _sigmoid(z @ w["score"] + w["level"])}

    def gradients(self, x: np.ndarray, edges: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, at, n = self.w, edges[:-1], np.diff(edges)
        f = self.forward(x, edges)
        miss = (f["p"] - y) / len(y)
        dz = np.repeat(miss[:, None] * w["score"], n, axis=0)
        gain = f["a"] * (f["h"] * dz).sum(1)
        ds = gain - f["a"] * np.repeat(np.add.reduceat(gain, at), n)
        both = ds[:, None] * w["attend"]
        dt, dg = both * f["g"] * (1 - f["t"] ** 2), both * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": x.T @ dh, "bias": dh.sum(0), "tanh": f["h"].T @ dt, "gate": f["h"].T @ dg, "attend": (f["t"] * f["g"]).T @ ds, "score": f["z"].T @ miss, "level": miss.sum(keepdims=True)}

    def fit(self, x: np.ndarray, edges: np.ndarray, y: np.ndarray, steps: int = 600, batch: int = 256, rate: float = 0.01, decay: float = 1e-4) -> AttentionModel:
        """Adam over random bags."""
        rng = np.random.default_rng(1)
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        for step in range(1, steps + 1):
            bags = rng.integers(0, len(y), min(batch, len(y)))
            rows = np.concatenate([np.arange(edges[b], edges[b + 1]) for b in bags])
            own = np.concatenate(([0], np.cumsum(edges[bags + 1] - edges[bags])))
            for k, g in self.gradients(x[rows], own, y[bags]).items():
                g = g + decay * self.w[k]
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                pace = rate * (1 - step / (steps + 1))
                self.w[k] -= (pace * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text")):
            x, edges = passages(block)
            bags = [x[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label").slice(block.first, block.rows), pa.array(bags, pa.binary())], names=["label", "bag"])


def train(docs: DataFrame, labels: DataFrame, learn, label: str = "quality", rows: int = 4000) -> AttentionModel:
    """A model learned from at most ``rows`` labelled documents; without any, one that scores 0.5 for all."""
    drawn = sample(docs, labels, label, learn, rows).select(F.col("label").cast("int"), "text")
    found = sorted((r.label, bytes(r.bag)) for r in drawn.mapInArrow(_bags, "label int, bag binary").collect())
    model = AttentionModel()
    if not found:
        model.w["score"] *= 0
        return model
    bags = [np.frombuffer(bag, np.float32).reshape(-1, FEATURES) for _, bag in found]
    edges = np.concatenate(([0], np.cumsum([len(b) for b in bags])))
    return model.fit(np.concatenate(bags), edges, np.array([y for y, _ in found], np.float32))


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2, rows: int = 4000) -> DataFrame:
    """(doc_id, held_out, score) for every row of ``docs`` (doc_id, text, ...); the score is the probability of good quality.

    Labels of ids in ``fold`` of ``folds`` are never learned from. Every passage of a text is
    encoded, whatever its length. A null text scores like an empty one; a null id is not held out.
    """
    weights = train(docs, labels, ~in_fold(folds, fold), rows=rows).w

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = AttentionModel()
        model.w = weights
        for batch in batches:
            for block in blocks(batch.column("text")):
                p = model.forward(*passages(block))["p"].astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(block.first, block.rows), pa.array(p)], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", in_fold(folds, fold).alias("held_out"), "score")
