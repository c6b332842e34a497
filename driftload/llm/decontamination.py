"""Benchmark passages leaked into documents, found by latent semantic retrieval.

Documents are encoded once as the numbers of the benchmark's terms in their
order; no other word can take part in a match. TF-IDF vectors of overlapping
passages are projected onto the leading singular vectors of the whole corpus
and the benchmark, found by a randomised decomposition whose passes are
distributed sums. Passages close to an item in that space are candidates, and so
are those that hold a few of its words in a row: an item of common words lies far
from a passage with rare ones, even from its own copy. Within a candidate, the longest common subsequence of the item and any
stretch of text not much longer than the item tells copies and paraphrases from texts on the same subject. Loose
paraphrases must hold the item's answer there, too, and short items must be copied word for word: their
words turn up in order in texts that have nothing to do with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.llm.words import blocks, mixed
from driftload.session import materialize

PIECE_WORDS = 64
#: Passages overlap by half, so every piece lies whole in one of them.
PASSAGE_WORDS = 2 * PIECE_WORDS
#: A copy may be longer than its item by this share of it.
SPREAD = 0.5
#: Items of fewer words count only as exact copies.
SHORT_WORDS = 10
RANK, EXTRA = 32, 8
#: Weight of a term that every document holds; no term has less, so every item has a direction.
LEAST_WEIGHT = 0.1
#: Words in a row that make a passage a candidate; of a shorter piece, all its words.
RUN_WORDS = 5


@dataclass
class Benchmark:
    """Pieces of at most ``PIECE_WORDS`` words of each item, as term numbers from 1."""

    terms: np.ndarray
    items: list[int]
    pieces: list[np.ndarray]


def read_benchmark(rows: list) -> Benchmark:
    """The items (item_id, text) of one block; null and empty texts have no pieces."""
    rows = [r for r in rows if r["text"]]
    items, words = [], []
    for block in blocks(pa.array([r["text"] for r in rows], pa.string()), folded=True, size=1 << 40) if rows else ():
        for r, a, b in zip(rows, block.word_edges, block.word_edges[1:]):
            n = -(-(b - a) // PIECE_WORDS)
            for piece in np.array_split(block.word_hashes[a:b], max(1, n)):
                if len(piece):
                    items.append(r["item_id"])
                    words.append(piece)
    terms = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]))
    return Benchmark(terms, items, [np.searchsorted(terms, w) + 1 for w in words])


def _encoder(terms: np.ndarray):
    kind = np.uint16 if len(terms) < 1 << 16 else np.uint32

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << 20, bool)
        known[(terms & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
        for batch in batches:
            for block in blocks(batch.column("text"), folded=True):
                words = block.word_hashes
                code = np.zeros(len(words), kind)
                at = np.flatnonzero(known[(words & np.uint64((1 << 20) - 1)).astype(np.int64)])
                place = np.minimum(np.searchsorted(terms, words[at]), len(terms) - 1)
                same = terms[place] == words[at]
                code[at[same]] = place[same] + 1
                codes = [code[a:b].tobytes() for a, b in zip(block.word_edges, block.word_edges[1:])]
                own = [batch.column(c).slice(block.first, block.rows) for c in ("doc_id", "text_id")]
                yield pa.RecordBatch.from_arrays([*own, pa.array(codes, pa.binary())], names=["doc_id", "text_id", "codes"])

    return encode, kind


def _document_counts(kind, n_terms: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(n_terms + 1, np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for codes in batch.column("codes"):
                found[np.unique(np.frombuffer(codes.as_py(), kind))] += 1
        found[0] = n
        seen = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], names=["term", "n"])

    return count


@dataclass
class Passages:
    """TF-IDF vectors of passages in sparse rows of unit length."""

    doc: np.ndarray
    begin: np.ndarray
    edges: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def times(self, dense: np.ndarray) -> np.ndarray:
        return np.add.reduceat(dense[self.term] * self.value[:, None], self.edges[:-1]) if len(self.term) else np.zeros((0, dense.shape[1]), np.float32)


def _vectors(codes: list[np.ndarray], idf: np.ndarray, width: int, overlapping: bool = True) -> Passages:
    """The passages of each text that hold any term: ``width`` words long and half over the next, or half as long and apart."""
    step = width // 2
    sizes = np.array([len(c) for c in codes], np.int64)
    word = np.concatenate([*codes, np.zeros(0, np.uint16)])
    telling = np.flatnonzero(idf[word] > 0)
    word = word[telling].astype(np.int64)
    halves = -(-sizes // step)
    first = np.concatenate(([0], np.cumsum(halves)))
    doc = np.repeat(np.arange(len(codes)), sizes)[telling]
    half = (telling - (np.cumsum(sizes) - sizes)[doc]) // step
    bits = max(1, int(len(idf)).bit_length())
    key = (first[doc] + half) << bits | word
    if overlapping:  # each word lies in the passage that begins with its half, and in the one before
        key = np.concatenate((key, key[half > 0] - (1 << bits)))
    key.sort()
    if not len(key):
        return Passages(key, key, np.zeros(1, np.int64), key, np.zeros(0, np.float32))
    new = np.flatnonzero(np.diff(key, prepend=-1))
    passage, term = key[new] >> bits, key[new] & ((1 << bits) - 1)
    value = idf[term] * np.sqrt(np.diff(np.append(new, len(key)))).astype(np.float32)
    rows = np.flatnonzero(np.diff(passage, prepend=-1))
    norm = np.sqrt(np.add.reduceat(value * value, rows))
    value /= np.repeat(norm, np.diff(np.append(rows, len(new))))
    doc = np.searchsorted(first, passage[rows], "right") - 1
    return Passages(doc, (passage[rows] - first[doc]) * step, np.append(rows, len(new)), term, value)


def _batches_of_codes(batches: Iterator[pa.RecordBatch], kind, words: int = 1 << 18) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of batches with about ``words`` words, decoded."""
    for batch in batches:
        codes = [np.frombuffer(c.as_py(), kind) for c in batch.column("codes")]
        share = np.cumsum([len(c) for c in codes]) // words
        for part in np.unique(share):
            a, b = np.searchsorted(share, [part, part + 1])
            yield batch.slice(a, b - a), codes[a:b]


def _products(kind, idf: np.ndarray, width: int, basis: np.ndarray):
    """The sums over all passages x of x (x' basis), a row for each term."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape, np.float64)
        for _, codes in _batches_of_codes(batches, kind):
            x = _vectors(codes, idf, width, overlapping=False)
            _add_products(total, x, basis)
        seen = np.flatnonzero(total.any(1))
        rows = pa.ListArray.from_arrays(pa.array(np.arange(len(seen) + 1, dtype=np.int32) * basis.shape[1]), pa.array(total[seen].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(seen), rows], names=["term", "product"])

    return multiply


def _add_products(total: np.ndarray, x: Passages, basis: np.ndarray) -> None:
    if not len(x.term):
        return
    y = x.times(basis)
    row = np.repeat(np.arange(len(y)), np.diff(x.edges))
    order = np.argsort(x.term.astype(np.uint16) if len(total) < 1 << 16 else x.term, kind="stable")
    first = np.flatnonzero(np.diff(x.term[order], prepend=-1))
    total[x.term[order[first]]] += np.add.reduceat(y[row[order]] * x.value[order, None], first)


def singular_vectors(encoded: DataFrame, kind, idf: np.ndarray, bench: Benchmark, passes: int = 2) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF passages of all documents and the benchmark.

    Randomised range finding: random directions are multiplied by the matrix and its transpose
    ``passes`` times. The benchmark's rows together weigh as much as the documents', so its own directions take part.
    """
    own = _vectors(bench.pieces, idf, PASSAGE_WORDS)
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(len(idf), min(RANK + EXTRA, len(idf)))))[0].astype(np.float32)
    for _ in range(passes):
        sums = np.zeros(basis.shape)
        terms = encoded.select("codes").mapInArrow(_products(kind, idf, PASSAGE_WORDS, basis), "term long, product array<double>")
        for r in terms.groupBy("term").agg(F.array(*(F.sum(F.col("product")[i]) for i in range(basis.shape[1]))).alias("product")).toLocalIterator():
            sums[r.term] = r.product
        items = np.zeros(basis.shape)
        _add_products(items, own, basis)
        weight = np.abs(sums).sum() / max(np.abs(items).sum(), 1e-9)
        basis = np.linalg.qr(sums + max(weight, 1.0) * items)[0].astype(np.float32)
    return basis[:, :RANK]


def places(a: np.ndarray) -> dict[int, int]:
    """For each element of a sequence, the bits of its places."""
    where: dict[int, int] = {}
    for i, x in enumerate(a.tolist()):
        where[x] = where.get(x, 0) | 1 << i
    return where


def common_subsequence(where: dict[int, int], size: int, b: np.ndarray) -> int:
    """Length of the longest common subsequence of ``b`` and the sequence of ``size`` elements with those ``places``."""
    full = (1 << size) - 1
    row = full
    for x in b.tolist():
        if match := where.get(x):
            both = row & match
            row = (row + both | row - both) & full
    return size - row.bit_count()


def closest(where: dict[int, int], size: int, words: np.ndarray, least: float) -> tuple[float, int, int]:
    """(share, begin, end) of the stretch of ``words`` that has most of an item of ``size`` words in its order; 0 below ``least``.

    Stretches are longer than the item by ``SPREAD`` at most; those of items under ``SHORT_WORDS`` are not longer at all.
    """
    span = size if size < SHORT_WORDS else int(size * (1 + SPREAD))
    least = 1.0 if size < SHORT_WORDS else least
    own = np.array([x in where for x in words.tolist()])
    count = np.concatenate(([0], np.cumsum(own)))
    ends = np.minimum(np.arange(len(words)) + span, len(words))
    best = (0.0, 0, 0)
    for i in np.flatnonzero(own & (count[ends] - count[:-1] >= least * size)).tolist():
        share = common_subsequence(where, size, words[i : ends[i]]) / size
        if share >= least and share > best[0]:
            best = (share, i, int(ends[i]))
            if share == 1:
                break
    return best


def _run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` elements in a row."""
    size = max(0, len(words) - n + 1)
    h = np.zeros(size, np.uint64)
    for i in range(n):
        h = h * np.uint64(0x9FB21C651E98DF25) + words[i : i + size]
    return mixed(h)


class Runs:
    """The runs of ``RUN_WORDS`` words of all pieces, to be found in texts."""

    def __init__(self, pieces: list[np.ndarray]):
        self.tables = []
        sizes = np.array([min(len(p), RUN_WORDS) for p in pieces])
        for n in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == n)
            hashes = [_run_hashes(pieces[i].astype(np.uint64), n) for i in own]
            piece, offset = np.repeat(own, [len(h) for h in hashes]), np.concatenate([np.arange(len(h)) for h in hashes])
            every = np.concatenate(hashes)
            order = np.argsort(every, kind="stable")
            known = np.zeros(1 << 20, bool)
            known[(every & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
            self.tables.append((n, every[order], piece[order], offset[order], known))

    def found(self, codes: list[np.ndarray], step: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(text, half, piece): the half passage of ``step`` words in which a piece begins if the run found belongs to it."""
        word = np.concatenate([*codes, np.zeros(0, np.uint16)]).astype(np.uint64)
        edges = np.concatenate(([0], np.cumsum([len(c) for c in codes], dtype=np.int64)))
        gaps = np.concatenate(([0], np.cumsum(word == 0)))
        for n, hashes, piece, offset, known in self.tables:
            h = _run_hashes(word, n)
            at = np.flatnonzero(known[(h & np.uint64((1 << 20) - 1)).astype(np.int64)])
            at = at[gaps[at + n] == gaps[at]]
            low, high = np.searchsorted(hashes, h[at]), np.searchsorted(hashes, h[at], "right")
            times = high - low
            at = np.repeat(at, times)
            entry = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
            text = np.searchsorted(edges, at, "right") - 1
            whole = at + n <= edges[text + 1]
            text, at, entry = text[whole], at[whole], entry[whole]
            yield text, np.maximum(at - edges[text] - offset[entry], 0) // step, piece[entry]


def _searcher(kind, idf: np.ndarray, bench: Benchmark, basis: np.ndarray, cosine: float, copied: float, paraphrased: float):
    own = _vectors(bench.pieces, idf, PASSAGE_WORDS)
    latent = np.zeros((len(bench.pieces), basis.shape[1]), np.float32)
    np.add.at(latent, own.doc, own.times(basis))
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    # the answer: the most telling terms among the item's last third
    where = [places(p) for p in bench.pieces]
    length = np.array([len(p) for p in bench.pieces])
    padded = np.zeros((len(length), length.max()), np.int64)
    for words, p in zip(padded, bench.pieces):
        words[: len(p)] = p
    answers = [set(sorted(p[-len(p) // 3 :].tolist(), key=lambda t: -idf[t])[:3]) for p in bench.pieces]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, step = Runs(bench.pieces), PASSAGE_WORDS // 2
        for batch, codes in _batches_of_codes(batches, kind):
            x = _vectors(codes, idf, PASSAGE_WORDS)
            y = x.times(basis)
            near = (y @ latent.T) >= cosine * np.linalg.norm(y, axis=1, keepdims=True)
            halves = max((len(c) for c in codes), default=0) // step + 1
            begins = x.doc * halves + x.begin // step
            for text, half, piece in runs.found(codes, step):
                near[np.searchsorted(begins, text * halves + half), piece] = True
            best: dict[tuple[int, int], float] = {}
            held = np.zeros(len(idf), bool)
            for row in np.flatnonzero(near.any(1)):
                # a copy that begins in the first half may end a little after the passage
                passage = codes[x.doc[row]][x.begin[row] : x.begin[row] + PASSAGE_WORDS + int(PIECE_WORDS * SPREAD)]
                held[passage] = True
                held[0] = False
                some = np.flatnonzero(near[row])
                # no subsequence is longer than the number of words that the passage holds at all
                for q in some[held[padded[some]].sum(1) >= paraphrased * length[some]]:
                    share, begin, end = closest(where[q], int(length[q]), passage, paraphrased)
                    if share >= copied or share and answers[q] <= set(passage[begin:end].tolist()):
                        key = (int(x.doc[row]), bench.items[q])
                        best[key] = max(best.get(key, 0.0), share)
                held[passage] = False
            at = pa.array([doc for doc, _ in best], pa.int64())
            found = [batch.column(c).take(at) for c in ("doc_id", "text_id")]
            yield pa.RecordBatch.from_arrays([*found, pa.array([i for _, i in best], pa.int64()), pa.array(best.values(), pa.float64())], names=["doc_id", "text_id", "item_id", "overlap"])

    return search


def leaked_passages(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.3, copied: float = 0.7, paraphrased: float = 0.55, block_items: int = 20_000) -> DataFrame:
    """(doc_id, text_id, item_id, overlap) for each document of ``docs`` (doc_id, text, ...) that holds an item of ``benchmark`` (item_id, text).

    ``overlap`` is the share of the item's words that follow in the same order within a stretch of the
    document at most half longer than the item, with A-Z lower-cased. Items of under ten words must be held whole, word for word. From ``copied`` on the item counts as leaked, from
    ``paraphrased`` on if the passage also holds the telling words of its end. Items are searched in blocks of
    ``block_items``, each against all documents, which bounds what every task is sent. Null and empty
    texts match nothing; ``text_id`` is ``xxhash64(text)``, so rows that share an id stay apart.
    """
    ids = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    n_blocks = max(1, -(-benchmark.count() // block_items))
    found = None
    for i in range(n_blocks):
        part = benchmark.select("item_id", "text").filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == i)
        bench = read_benchmark(sorted(part.collect(), key=lambda r: (r["item_id"] is None, r["item_id"] or 0, r["text"] or "")))
        encode, kind = _encoder(bench.terms)
        if not len(bench.terms):
            continue
        encoded = materialize(ids.mapInArrow(encode, "doc_id long, text_id long, codes binary"), "codes")
        counts = np.zeros(len(bench.terms) + 1)
        for r in encoded.select("codes").mapInArrow(_document_counts(kind, len(bench.terms)), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
            counts[r.term] = r.n
        share = (counts + 1) / (counts[0] + 1)
        idf = np.maximum(-np.log(share), LEAST_WEIGHT).astype(np.float32)
        idf[0] = 0
        basis = singular_vectors(encoded, kind, idf, bench)
        hits = encoded.mapInArrow(_searcher(kind, idf, bench, basis, cosine, copied, paraphrased), "doc_id long, text_id long, item_id long, overlap double")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = ids.filter("false").selectExpr("doc_id", "text_id", "0L item_id", "0D overlap")
    return found.distinct()
