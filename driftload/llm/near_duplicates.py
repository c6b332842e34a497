"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document's signature holds ``SYMBOLS`` minima of hashed word shingles, cut to
``BITS`` bits each. Two sets of similarity s differ in about (1 - s) of the
symbols, so all but a stated few of the pairs sought lie within a small
distance. The signature is split into chunks; by the pigeonhole principle a
pair within that distance differs in few symbols of some chunk. Every chunk is
therefore indexed once for each choice of symbols to leave out, which finds
*all* pairs within the distance, and each candidate is confirmed on full sets.

Groups of copies never meet as all their pairs. Equal sets are one class. Within
an index bucket every class is compared with one pivot, the class that has most
in common with the others; classes joined over pivots need no link of their own.
The others, say heavily edited copies, meet only where they can still be similar
enough: with their shingles ordered from rare to frequent, two similar sets share
one near the beginning, and its places bound how much the sets have in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.llm.components import connected_components
from driftload.llm.words import blocks, mixed, shingles
from driftload.session import broadcast_if_few, materialize

SYMBOLS, BITS, CHUNKS, LANES = 18, 20, 3, 3
#: Share of pairs exactly at the similarity sought that the distance may leave out.
MISSED = 2e-3
SIGNATURE = [f"s{i}" for i in range(SYMBOLS // LANES)]
_rng = np.random.default_rng(7)
MULTIPLIERS = _rng.integers(1, 1 << 63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def allowed_distance(similarity: float) -> int:
    """Smallest number of differing symbols that all but ``MISSED`` of the pairs at ``similarity`` keep to."""
    p, kept = 1 - similarity, 0.0
    for r in range(SYMBOLS + 1):
        kept += comb(SYMBOLS, r) * p**r * (1 - p) ** (SYMBOLS - r)
        if kept >= 1 - MISSED:
            return r
    return SYMBOLS


def index_masks(distance: int) -> list[tuple[int, ...]]:
    """The symbols that each index key is made of.

    Chunk i may hold e_i errors, with the sum of (e_i + 1) one more than the
    distance: were every chunk over its share, the pair would be too far apart.
    """
    size, masks = SYMBOLS // CHUNKS, []
    for i in range(CHUNKS):
        errors = (distance + 1) // CHUNKS + (i < (distance + 1) % CHUNKS) - 1
        chunk = range(i * size, (i + 1) * size)
        if errors >= 0:
            masks += [tuple(x for x in chunk if x not in out) for out in combinations(chunk, min(errors, size - 1))]
    return masks


def _distinct(hashes: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes of each text, and where each text's begin."""
    sets = []
    for a, b in zip(edges[:-1], edges[1:]):
        s = np.sort(hashes[a:b])
        sets.append(s[np.concatenate(([True], s[1:] != s[:-1]))] if b > a else s)
    return np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets])))


def _signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def _profiler(width: int, masks: list[tuple[int, ...]]):
    """Arrow batches of (doc_id, text) to set sizes, set fingerprints, signatures and index keys."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), folded=True):
                sets, edges = _distinct(*shingles(block, width))
                sizes, full = np.diff(edges), np.flatnonzero(np.diff(edges))
                low = np.zeros((block.rows, SYMBOLS), np.uint64)
                prints = np.zeros((block.rows, 2), np.uint64)
                if len(full):
                    at = edges[:-1][full]
                    for i, m in enumerate(MULTIPLIERS):
                        low[full, i] = np.minimum.reduceat(sets * m, at)
                    prints[full, 0] = np.add.reduceat(sets, at)
                    prints[full, 1] = np.add.reduceat(mixed(sets), at)
                symbols = mixed(low) >> np.uint64(64 - BITS)
                lanes = [sum(symbols[:, LANES * i + j] << np.uint64((BITS + 1) * j) for j in range(LANES)) for i in range(len(SIGNATURE))]
                keys = np.empty((block.rows, len(masks)), np.uint64)
                for i, mask in enumerate(masks):
                    key = np.full(block.rows, i, np.uint64)
                    for x in mask:
                        key = mixed(key) + symbols[:, x]
                    keys[:, i] = mixed(key)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, block.rows),
                        pa.array(sizes),
                        *(pa.array(_signed(prints[:, i])) for i in (0, 1)),
                        *(pa.array(_signed(x)) for x in lanes),
                        pa.ListArray.from_arrays(pa.array(np.arange(block.rows + 1, dtype=np.int32) * len(masks)), pa.array(_signed(keys.ravel()))),
                    ],
                    names=["doc_id", "n_shingles", "p0", "p1", *SIGNATURE, "keys"],
                )

    return profile


def _set_maker(width: int):
    """Arrow batches of (doc_id, text) to full sets with their fingerprints."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), folded=True):
                sets, edges = _distinct(*shingles(block, width))
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(sets)))
                more = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(sets))))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, block.rows),
                        pa.array(_signed(total[edges[1:]] - total[edges[:-1]])),
                        pa.array(_signed(more[edges[1:]] - more[edges[:-1]])),
                        pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(_signed(sets))),
                    ],
                    names=["rep", "p0", "p1", "shingles"],
                )

    return sets_of


#: Counters of shingle frequencies. More shingles share counters, which makes the order less sharp but no result wrong.
COUNTERS = 1 << 18


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        tokens = batch.column("shingles").flatten().to_numpy()
        total += np.bincount(tokens & (COUNTERS - 1), minlength=COUNTERS)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], names=["counter", "n"])


def _rare_shingles(frequency: np.ndarray, percent: int):
    """The rarest shingles of each set: as many as a similar set can lack, and one more.

    ``short`` marks those that are enough for the smaller set of a pair.
    """

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], [], [], []]
            for rep, print_, tokens in zip(*(batch.column(c) for c in ("rep", "p0", "shingles"))):
                x = tokens.values.to_numpy()
                n = len(x)
                reach = n * (100 - percent) // 100 + 1
                first = np.lexsort((x, frequency[x & (COUNTERS - 1)]))[:reach]
                place = np.arange(1, len(first) + 1)
                for column, values in zip(out, (np.full(len(first), rep.as_py()), np.full(len(first), print_.as_py()), x[first], place, place <= n * (100 - percent) // (100 + percent) + 1)):
                    column.append(values)
            kinds = (np.int64, np.int64, np.int64, np.int32, bool)
            columns = [pa.array(np.concatenate([*c, np.zeros(0, k)]).astype(k)) for c, k in zip(out, kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["rep", "p0", "token", "place", "short"])

    return rare


def _distance(a: str, b: str):
    """Number of symbols in which two signatures differ: lanes that are not zero after XOR."""
    ones = sum(((1 << BITS) - 1) << ((BITS + 1) * j) for j in range(LANES))
    high = sum(1 << ((BITS + 1) * j + BITS) for j in range(LANES))
    lanes = [F.expr(f"bit_count((({a}.{s} ^ {b}.{s}) + {ones}L) & {high}L)") for s in SIGNATURE]
    return sum(lanes[1:], lanes[0])


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs`` (doc_id, text, ...).

    Words are runs without ASCII white space, with A-Z lower-cased. Documents are
    linked when their sets of ``width``-word shingles have at least ``similarity``
    in common (Jaccard); ``component_id`` is the smallest id reachable over links and
    ``kept`` marks that document. A text of fewer words counts as one shingle; a
    null, empty or blank text has none and is linked with nothing. Rows that share
    an id are one document. Rows without an id are linked with nothing: their
    ``component_id`` is null and they are kept. Other columns are ignored.
    """
    distance = allowed_distance(similarity)
    masks = index_masks(distance)
    percent = round(100 * similarity)
    docs = docs.select("doc_id", "text")
    columns = "doc_id long, n_shingles long, p0 long, p1 long, " + ", ".join(f"{s} long" for s in SIGNATURE) + ", keys array<long>"
    rows = materialize(docs.mapInArrow(_profiler(width, masks), columns), "profiles")
    identity = ["p0", "p1", "n_shingles"]
    usable = rows.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = usable.groupBy(*identity).agg(F.min("doc_id").alias("rep"), *(F.first(c).alias(c) for c in SIGNATURE))
    classes = materialize(classes, "classes")

    # the index: one row for each class and key, without the keys that one class alone has
    entries = usable.join(classes.select(*identity, "rep"), identity).filter("doc_id = rep")
    entries = entries.select("rep", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.min("rep").alias("low"), F.max("rep").alias("high"), F.count("*").alias("n")).filter("low < high")
    members = materialize(entries.join(shared.select("key", "n"), "key").distinct(), "index")
    company = members.groupBy("rep").agg(F.sum("n").alias("company"))
    order = F.struct(-F.col("company"), "rep")
    pivots = members.join(company, "rep").groupBy("key").agg(F.min_by("rep", order).alias("pivot"))
    signed = classes.select("rep", F.struct("n_shingles", "p0", *SIGNATURE).alias("c"))
    wanted = broadcast_if_few(materialize(members.select(F.col("rep").alias("doc_id")).distinct(), "wanted"))
    sets = docs.join(wanted, "doc_id", "left_semi").mapInArrow(_set_maker(width), "rep long, p0 long, p1 long, shingles array<long>")
    sets = materialize(sets, "sets")

    def near():
        """Whether the classes ca and cb can be similar enough by signature and size."""
        small, large = F.least("ca.n_shingles", "cb.n_shingles"), F.greatest("ca.n_shingles", "cb.n_shingles")
        return (_distance("ca", "cb") <= distance) & (small * 100 >= large * percent)

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, ca, b, cb) whose full sets are similar enough."""
        pairs = pairs.select("a", "b", F.col("ca.p0").alias("pa"), F.col("cb.p0").alias("pb")).distinct()
        for x in "ab":
            own = sets.select(F.col("rep").alias(x), F.col("p0").alias(f"p{x}"), F.col("shingles").alias(f"set_{x}"))
            pairs = pairs.join(own, [x, f"p{x}"])
        common = F.size(F.array_intersect("set_a", "set_b"))
        return pairs.filter(common * 100 >= (F.size("set_a") + F.size("set_b") - common) * percent).select("a", "b")

    a, b = (signed.select(F.col("rep").alias(x), F.col("c").alias(f"c{x}")) for x in "ab")
    star = members.join(pivots, "key").filter("rep <> pivot")
    star = star.select(F.least("pivot", "rep").alias("a"), F.greatest("pivot", "rep").alias("b")).distinct()
    star = materialize(confirmed(star.join(a, "a").join(b, "b").filter(near())), "star")

    # classes that no chain of links over pivots joins yet
    hubs = connected_components(star.select("a", "b")).select(F.col("node").alias("rep"), F.col("root").alias("hub"))
    frequency = np.zeros(COUNTERS, np.int64)
    for r in sets.mapInArrow(_count_shingles, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).collect():
        frequency[r.counter] = r.n
    rare = sets.mapInArrow(_rare_shingles(frequency, percent), "rep long, p0 long, token long, place int, short boolean")
    rare = rare.join(hubs, "rep", "left").join(classes.select("rep", "p0", F.col("n_shingles").alias("size"), *SIGNATURE), ["rep", "p0"])
    rare = materialize(rare.select("token", "place", "short", "size", "rep", F.coalesce("hub", "rep").alias("hub"), *SIGNATURE), "rare")
    x, y = rare.filter("short").alias("x"), rare.alias("y")
    bound = (F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place")) + 1) * (100 + percent)
    may_link = (F.col("x.hub") != F.col("y.hub")) & (F.col("x.rep") != F.col("y.rep")) & F.expr("x.size <= y.size")
    may_link &= (F.col("x.size") * 100 >= F.col("y.size") * percent) & (bound >= (F.col("x.size") + F.col("y.size")) * percent)
    may_link &= _distance("x", "y") <= distance
    rest = x.join(y, (F.col("x.token") == F.col("y.token")) & may_link)
    rest = rest.select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b")).distinct()
    rest = confirmed(rest.join(a, "a").join(b, "b"))

    # texts that share an id belong together
    by_id = usable.join(classes.select(*identity, "rep"), identity).select("doc_id", "rep")
    spread = by_id.groupBy("doc_id").agg(F.min("rep").alias("a"), F.max("rep").alias("b"), F.collect_set("rep").alias("reps"))
    one = spread.filter("a < b").select("a", F.explode("reps").alias("b"))
    roots = connected_components(star.select("a", "b").unionByName(rest).unionByName(one))

    placed = classes.select(*identity, "rep").join(roots.withColumnRenamed("node", "rep"), "rep", "left")
    placed = placed.select(*identity, F.coalesce("root", "rep").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    out = rows.join(materialize(placed, "placed"), identity, "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
