import math

import numpy as np

from driftload.llm.graph_search import nearest_neighbours


def brute_force(rows, queries, k):
    """Every query compared with every row, in plain Python."""

    def good(v):
        return v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v) and any(v)

    out = []
    for q, a in queries:
        if q is not None and good(a):
            near = sorted({(math.dist(a, b), i) for i, b in rows if i is not None and i != q and good(b) and len(a) == len(b)})
            out += [(q, rank, i, s) for rank, (s, i) in enumerate(near[:k], 1)]
    return sorted(out)


def answers(df):
    return sorted((r.query_id, r.rank, r.vec_id, r.score) for r in df.collect())


def same(found, expected):
    assert [x[:3] for x in found] == [x[:3] for x in expected]
    assert np.allclose([x[3] for x in found], [x[3] for x in expected], rtol=1e-12, atol=0)


def test_recall_against_all_pairs(spark, data_root):
    """Over several shards; scores are exact distances."""
    vectors = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = vectors.filter("vec_id IS NOT NULL").toPandas()
    found = nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), shard_rows=1500).toPandas()
    x = np.stack(rows["embedding"].to_numpy()).astype(float)
    ids, hits, asked = rows["vec_id"].to_numpy(), 0, 0
    for q in np.flatnonzero(ids % 100 == 0):
        gaps = np.sqrt(((x - x[q]) ** 2).sum(1))
        gaps[q] = np.inf
        mine = found[found["query_id"] == ids[q]].sort_values("rank")
        assert list(mine["rank"]) == list(range(1, 11))
        assert np.allclose(gaps[[int(np.flatnonzero(ids == i)[0]) for i in mine["vec_id"]]], mine["score"], rtol=1e-12)
        hits += len(set(mine["vec_id"]) & set(ids[np.argsort(gaps)[:10]]))
        asked += 10
    assert hits >= 0.95 * asked


def test_copies_and_odd_vectors(spark):
    """Made-up vectors: many copies of one, repeated rows, other lengths, and vectors that take no part."""
    rng = np.random.default_rng(5)
    common = [1.0, 2.0, 0.5]
    rows = [(i, common if i % 3 == 0 else rng.normal(size=3).round(3).tolist()) for i in range(1, 400)]
    rows += [rows[0], rows[2], (500, None), (501, []), (502, [0.0, 0.0, 0.0]), (503, [1.0, None, 2.0]), (504, [1.0, float("nan"), 2.0]), (505, [float("inf"), 1.0, 1.0])]
    rows += [(None, common), (506, [1.0, 2.0]), (507, [1.0, 3.0]), (508, [7.0])]
    vectors = spark.createDataFrame([(*r, 0, 0) for r in rows], "vec_id long, embedding array<double>, shard int, width int")
    queries = vectors.filter("vec_id % 7 = 0 OR vec_id > 499")
    asked = {(r.vec_id, tuple(r.embedding or ())) for r in queries.collect()}
    same(answers(nearest_neighbours(vectors, queries, shard_rows=100)), brute_force(rows, asked, 10))


def test_few_and_no_rows(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<float>")
    same(answers(nearest_neighbours(vectors, vectors)), brute_force([(1, [1.0, 0.0]), (2, [0.0, 1.0])], [(1, [1.0, 0.0]), (2, [0.0, 1.0])], 10))
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0
    assert nearest_neighbours(vectors, vectors.limit(0)).count() == 0
