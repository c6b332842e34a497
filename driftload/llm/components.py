"""Connected components of a graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftload.session import materialize


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of an edge (a, b); ``root`` is the smallest node reachable, itself left out.

    Alternates two steps until nothing changes: every node hands the smallest
    node it knows to its larger neighbours, then to its smaller ones. The rounds
    grow with the logarithm of the longest chain. Minima are summed before the
    shuffle, so a node with millions of neighbours stays one row a task. Each
    round's edges are written to shared storage, so a lost executor repeats one round.
    """
    edges = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    edges = materialize(edges.filter("node <> root").distinct(), "edges")
    seen = _fingerprint(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        up = both.join(least, "node").filter("root > node")
        up = up.select(F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct()
        up = materialize(up, "edges")
        least = up.groupBy("node").agg(F.min("root").alias("low"))
        down = up.join(least, "node").filter("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = materialize(down.unionByName(least.withColumnRenamed("low", "root")).distinct(), "edges")
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    return edges
