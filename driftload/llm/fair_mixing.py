"""Mixing sources to target weights by weighted fair queueing, in DataFrame operations only.

Every source is a queue of its documents in a random but repeatable order. A
document's virtual finish time is the number of words its source has served up
to and including it, divided by the source's target; a second pass through the
source continues the count. Taking documents in order of finish time serves all
sources at their weights at once, and the mix is cut where its total is reached.

No running sum passes through one task: the sums run inside slices of about
``SLICE`` rows, and a table with one row a slice carries the totals between them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftload.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
SLICE = 1000


def source_targets(sources: DataFrame, weights: Sequence[int], share: float, repeats: int) -> DataFrame:
    """Adds ``target`` to (source, source_size, ...): the words each source gives to the mix.

    Sources weigh ``weights`` in turn, in code-point order with null last, and
    share ``share`` times all words; none gives more than ``repeats`` times its
    own. What a full source can't give is shared by weight among the others:
    sources are filled in order of the level (words per weight) at which they are full.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    most = F.col("source_size") * repeats
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) * share - F.coalesce(F.sum("most").over(before), F.lit(0))
    level = left / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    sources = sources.withColumns({"weight": weight, "most": most}).withColumn("full_at", F.col("most") / F.col("weight"))
    sources = sources.withColumn("level", level)
    shared = F.min(F.when(F.col("full_at") > F.col("level"), F.struct("full_at", "level"))).over(everyone)["level"]
    target = F.least(F.col("most").cast("double"), F.coalesce(shared * F.col("weight"), F.col("most").cast("double")))
    return sources.withColumn("target", target).drop("weight", "most", "full_at", "level")


def mix_plan(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, repeats: int = 2, seed: int = 0) -> DataFrame:
    """(doc_id, text_id, source, size, source_size, target, copies) for every row of ``docs`` (doc_id, text, source, ...).

    ``size`` is the number of words (runs without ASCII white space; null: 0),
    ``copies`` how often the mix takes the document, at most ``repeats`` times;
    ``text_id`` is ``xxhash64(text)``. The order depends on ids, texts and ``seed``
    alone, so reruns agree. Null sources form one source; null ids and repeated
    rows are rows like any other; a source without words has the target 0.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "source", size.alias("size"))
    # uniform in [0, 1): the place in the shuffled source
    rows = rows.withColumn("u", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_id"), 11) / F.lit(float(1 << 53)))
    rows = materialize(rows, "sizes")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = materialize(source_targets(sources, weights, share, repeats), "sources")
    n, budget = sources.agg(F.sum("n"), F.sum("target")).first()

    same = rows["source"].eqNullSafe(sources["source"])
    sliced = rows.join(sources, same).drop(sources["source"])
    sliced = sliced.withColumn("slice", F.floor(F.col("u") * F.ceil(F.col("n") / SLICE)))
    sliced = sliced.withColumn("key", F.xxhash64("source", F.col("source").isNull(), "slice"))
    served = F.sum("size").over(Window.partitionBy("source", "slice").orderBy("u", "doc_id", "text_id").rowsBetween(Window.unboundedPreceding, 0))
    totals = sliced.groupBy("source", "slice", "key").agg(F.sum("size").alias("slice_size"))
    earlier = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    totals = materialize(totals.select("key", F.coalesce(earlier, F.lit(0)).alias("earlier")), "slices")
    finish = [F.when(F.col("target") > 0, (F.col("earlier") + F.col("served") + i * F.col("source_size")) / F.col("target")) for i in range(repeats)]
    timed = sliced.withColumn("served", served).join(totals, "key").withColumn("finish", F.array(*finish))
    timed = materialize(timed.select("doc_id", "text_id", "source", "size", "source_size", "target", "finish"), "finish")
    if not budget:
        return timed.withColumn("copies", F.lit(0)).drop("finish")

    # the finish time at which the mix is full: first its range, then the exact place within that range
    ranges = -(-n // SLICE)
    queue = timed.select("size", F.explode("finish").alias("at")).filter("at IS NOT NULL")
    queue = queue.withColumn("range", F.least(F.floor(F.col("at") * ranges), F.lit(4 * ranges)))
    running = F.sum("words").over(Window.orderBy("range"))
    full = queue.groupBy("range").agg(F.sum("size").alias("words")).withColumn("total", running).filter(F.col("total") > budget)
    full = full.orderBy("range").first()
    cut = float("inf")
    if full:
        inside = queue.filter(F.col("range") == full["range"]).withColumn("total", F.sum("size").over(Window.orderBy("at")))
        # no document of the range may fit: then the mix ends with the range before it
        cut = inside.filter(F.col("total") <= budget - full["total"] + full["words"]).agg(F.max("at")).first()[0]
        cut = cut if cut is not None else inside.agg(F.min("at")).first()[0] * (1 - 1e-15)
    return timed.withColumn("copies", F.size(F.filter("finish", lambda at: at <= cut))).drop("finish")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``copies``, the number of times it takes each.

    Options are those of ``mix_plan``. Texts without words give nothing and are left out. Rows equal in id and text are taken equally often.
    """
    plan = mix_plan(docs, **options).filter("copies > 0 AND size > 0")
    plan = plan.groupBy("doc_id", "text_id").agg(F.max("copies").alias("_copies"))
    plan = materialize(plan.select(F.col("doc_id").alias("_doc_id"), F.col("text_id").alias("_text_id"), "_copies"), "plan")
    same = docs["doc_id"].eqNullSafe(plan["_doc_id"]) & (F.xxhash64(docs["text"]) == plan["_text_id"])
    taken = docs.join(plan, same).drop("_doc_id", "_text_id")
    return taken.drop("copies").withColumnRenamed("_copies", "copies")
