"""Approximate nearest neighbours by hierarchical navigable small-world graphs, one for each shard.

Vectors are dealt to shards of bounded size. A shard's graph is a few flat arrays:
its nodes in order of insertion, those of the upper layers first, and for each layer
the neighbours of every node in rows of fixed width. A layer is therefore a prefix of
the nodes. Every query walks the graph of every shard; the nearest of all shards are merged.

Equal vectors are one node that lists its smallest ids, so no group of copies can
fill a neighbourhood or a shard.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftload.session import materialize

SHARD_ROWS = 16_384
#: Queries that one task holds beside one shard.
BLOCK_ROWS = 16_384
#: Neighbours a node chooses when it is inserted; the lowest layer keeps twice as many.
LINKS = 16
#: Nearest nodes among which a node chooses its neighbours.
CANDIDATES = 64
#: Nodes inserted at once.
STEP = 1024
INDEX = "width int, shard int, ids array<array<long>>, vectors binary, layers array<binary>"
FOUND = "query_id long, vec_id long, score double"


def chosen(vectors: np.ndarray, near: np.ndarray, gaps: np.ndarray, most: int) -> np.ndarray:
    """For each row of candidates, nearest first, the up to ``most`` that lie closer to the node than to one another.

    ``near`` holds node numbers, ``gaps`` their squared distances; -1 pads. Places left over go to the nearest of the rest.
    """
    points = vectors[near]
    norms = (points * points).sum(2)
    apart = norms[:, :, None] + norms[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
    kept = np.zeros(near.shape, bool)
    count = np.zeros(len(near), int)
    for i in range(near.shape[1]):
        crowded = (kept[:, :i] & (apart[:, i, :i] < gaps[:, i, None])).any(1)
        kept[:, i] = (near[:, i] >= 0) & ~crowded & (count < most)
        count += kept[:, i]
    order = np.argsort(np.where(kept, 0, np.where(near >= 0, 1, 2)), axis=1, kind="stable")[:, :most]
    return np.take_along_axis(near, order, 1)


def layer(vectors: np.ndarray, width: int) -> np.ndarray:
    """Neighbours of every node of one layer, ``width`` a row: each node links to earlier ones, and they link back."""
    n = len(vectors)
    norms = (vectors * vectors).sum(1)
    pairs = []
    for begin in range(0, n, STEP):
        rows = np.arange(begin, min(n, begin + STEP))
        gaps = norms[rows, None] + norms[None, : rows[-1] + 1] - 2 * vectors[rows] @ vectors[: rows[-1] + 1].T
        gaps[np.arange(rows[-1] + 1)[None] >= rows[:, None]] = np.inf
        near = np.argpartition(gaps, CANDIDATES, 1)[:, :CANDIDATES] if gaps.shape[1] > CANDIDATES else np.tile(np.arange(gaps.shape[1]), (len(rows), 1))
        near = np.take_along_axis(near, np.argsort(np.take_along_axis(gaps, near, 1), 1), 1)
        gaps = np.take_along_axis(gaps, near, 1)
        picked = chosen(vectors, np.where(np.isfinite(gaps), near, -1), gaps, LINKS)
        at, place = np.nonzero(picked >= 0)
        pairs.append((rows[at], picked[at, place]))
    later, earlier = (np.concatenate(x) for x in zip(*pairs))
    gaps = norms[later] + norms[earlier] - 2 * np.einsum("ij,ij->i", vectors[later], vectors[earlier])
    node, other = np.concatenate((later, earlier)), np.concatenate((earlier, later))
    # a node's own choices stay candidates, however many later nodes have linked to it from nearby
    back = np.repeat([0, 1], len(later))
    gaps = np.tile(gaps, 2)

    def rank(*keys: np.ndarray) -> np.ndarray:
        nonlocal node, other, back, gaps
        order = np.lexsort((*keys, node))
        node, other, back, gaps = node[order], other[order], back[order], gaps[order]
        return np.arange(len(node)) - np.searchsorted(node, node)

    first = rank(gaps, back) < CANDIDATES
    node, other, back, gaps = node[first], other[first], back[first], gaps[first]
    place = rank(gaps)
    near, far = np.full((n, CANDIDATES), -1), np.full((n, CANDIDATES), np.inf, vectors.dtype)
    near[node, place], far[node, place] = other, gaps
    out = [chosen(vectors, near[i : i + STEP], far[i : i + STEP], width) for i in range(0, n, STEP)]
    return np.concatenate(out).astype(np.int32)


def graph(vectors: np.ndarray) -> list[np.ndarray]:
    """The layers of a graph over vectors in random order, lowest first; each holds one in ``LINKS`` of the one below."""
    layers, n = [], len(vectors)
    while n:
        layers.append(layer(vectors[:n], LINKS if layers else 2 * LINKS))
        n //= LINKS
    return layers


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, squared distances less the query's norm) of the ``beam`` nearest nodes that each query meets; -1 pads.

    All queries walk at once; each opens the nearest node it has not opened yet, until its beam holds none.
    """
    norms = (vectors * vectors).sum(1)
    seen = np.zeros((len(queries), len(links) + 1), bool)
    seen[:, -1] = True  # where the padding of short rows points
    near, far, fresh = np.full((len(queries), beam), -1), np.full((len(queries), beam), np.inf, vectors.dtype), np.zeros((len(queries), beam), bool)
    all_rows = np.arange(len(queries))
    near[:, 0], fresh[:, 0], seen[all_rows, start] = start, True, True
    far[:, 0] = norms[start] - 2 * np.einsum("ij,ij->i", vectors[start], queries)
    while len(rows := np.flatnonzero(fresh.any(1))):
        place = np.where(fresh[rows], far[rows], np.inf).argmin(1)
        fresh[rows, place] = False
        nodes = links[near[rows, place]]
        new = ~seen[rows[:, None], nodes]
        seen[rows[:, None], nodes] = True
        gaps = norms[nodes] - 2 * (vectors[nodes] @ queries[rows, :, None])[:, :, 0]
        gaps[~new] = np.inf
        gaps = np.concatenate((far[rows], gaps), 1)
        best = np.argpartition(gaps, beam - 1, 1)[:, :beam]
        far[rows] = np.take_along_axis(gaps, best, 1)
        near[rows] = np.take_along_axis(np.concatenate((near[rows], np.where(new, nodes, -1)), 1), best, 1)
        fresh[rows] = np.take_along_axis(np.concatenate((fresh[rows], new), 1), best, 1)
    return near, far


def _build(key: tuple, points: pd.DataFrame) -> pd.DataFrame:
    """One shard's graph as a row of flat arrays."""
    points = points.iloc[np.random.default_rng(key[1]).permutation(len(points))]
    vectors = np.stack(points["vector"].to_numpy()).astype(np.float64)
    layers = [x.tobytes() for x in graph(vectors.astype(np.float32))]
    return pd.DataFrame({"width": [key[0]], "shard": [key[1]], "ids": [points["ids"].tolist()], "vectors": [vectors.tobytes()], "layers": [layers]})


def _searcher(k: int, beam: int):
    def search(key: tuple, queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(shard):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        index = shard.iloc[0]
        exact = np.frombuffer(index["vectors"]).reshape(-1, key[0])
        vectors = exact.astype(np.float32)
        layers = [np.frombuffer(x, np.int32) for x in index["layers"]]
        asked = np.stack(queries["vector"].to_numpy()).astype(np.float64)
        start, n = np.zeros(len(asked), int), [len(vectors) // LINKS**i for i in range(len(layers))]
        for i in reversed(range(1, len(layers))):
            near, _ = walk(vectors[: n[i]], layers[i].reshape(n[i], -1), asked.astype(np.float32), start, 1)
            start = near[:, 0]
        near, _ = walk(vectors, layers[0].reshape(n[0], -1), asked.astype(np.float32), start, beam)
        out = []
        for query, vector, nodes in zip(queries["query_id"], asked, near):
            nodes = nodes[nodes >= 0]
            score = np.sqrt(((exact[nodes] - vector) ** 2).sum(1))
            found = sorted((s, i) for s, node in zip(score, nodes) for i in index["ids"][node] if i != query)
            out += [(query, i, s) for s, i in found[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return search


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that have an id and a vector of finite components, not all zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return rows.filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def build_index(vectors: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The graphs over all usable rows of ``vectors`` (vec_id, embedding), one row a shard, on shared storage.

    Equal vectors are one node with the ``k + 1`` smallest ids: no answer of ``k`` rows can need more of them.
    """
    smallest = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    points = usable(vectors).withColumn("place", smallest).filter(F.col("place") <= k + 1)
    points = materialize(points.groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")), "points")
    shards = max(1, ceil(points.count() / shard_rows))
    dealt = points.withColumns({"width": F.size("vector"), "shard": F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")})
    return materialize(dealt.groupBy("width", "shard").applyInPandas(_build, INDEX), "graphs")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, beam: int = 192, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``queries`` its ``k`` nearest rows of ``vectors`` other than itself.

    Both have ``vec_id`` and ``embedding``. ``score`` is the Euclidean distance of the
    original vectors in double precision; ties go to the smaller id. A larger ``beam``
    finds more of the true neighbours and takes longer.

    Rows without an id and vectors that are null, empty, zero or hold null or
    non-finite components take no part. Vectors of different lengths are never
    compared. Repeated rows count once. A query without candidates gives no rows.
    """
    index = build_index(vectors, k, shard_rows)
    asked = usable(queries).dropDuplicates(["vec_id", "vector"]).select(F.col("vec_id").alias("query_id"), "vector", F.size("vector").alias("width"))
    asked = materialize(asked, "queries")
    blocks = max(1, ceil(asked.count() / BLOCK_ROWS))
    last = index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0]
    asked = asked.withColumns({"block": F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"), "shard": F.explode(F.sequence(F.lit(0), F.lit(last)))})
    searched = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    key = ["width", "shard", "block"]
    found = asked.groupBy(*key).cogroup(searched.groupBy(*key)).applyInPandas(_searcher(k, beam), FOUND)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
