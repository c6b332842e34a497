"""From raw documents to a training mix: five stages over one corpus.

Each stage takes the documents that the one before left, written as Parquet in
between, so a lost executor repeats a part of one stage only. ``run`` applies all
of them to ``documents.parquet`` in a folder, which also holds the labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.llm.decontamination import leaked_passages
from driftload.llm.fair_mixing import mixed_documents
from driftload.llm.line_dedup import drop_repeated_lines
from driftload.llm.near_duplicates import near_duplicates
from driftload.llm.toxicity import with_toxicity
from driftload.session import broadcast_if_few, materialize


#: The columns that the stages work with. All others travel in one struct, so that their names never meet those used inside.
OWN = ("doc_id", "text", "source")


def packed(docs: DataFrame) -> DataFrame:
    return docs.select(*OWN, F.struct(F.lit(None).alias("none"), *(c for c in docs.columns if c not in OWN)).alias("others"))


def unpacked(docs: DataFrame, columns: list[str]) -> list:
    """The given columns of a packed frame."""
    return [docs[c] if c in OWN else docs["others"][c].alias(c) for c in columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely toxic than not go; every label may be learned from. Without labels all stay."""
    rows = packed(docs)
    scored = with_toxicity(rows, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.lit(True), rows.columns)
    clean = scored.filter("toxicity <= 0.5")
    return clean.select(unpacked(clean, docs.columns))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that an earlier document holds go. A document may lose its whole text, but stays; ``n_chars``, if there, follows the text."""
    cut = drop_repeated_lines(packed(docs))
    cut = cut.select(unpacked(cut, docs.columns))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays: that with the smallest id.

    Different texts that share an id are judged apart; rows equal in id and text stay once. Rows without an id all stay.
    """
    repeated = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id", F.lit(True).alias("again"))
    rows = packed(docs).join(broadcast_if_few(materialize(repeated, "repeated")), "doc_id", "left")
    # texts that share an id get numbers of their own, above all ids in use
    number = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    rows = rows.withColumn("number", F.when(F.col("again"), number).otherwise(F.col("doc_id")))
    groups = near_duplicates(rows.select(F.col("number").alias("doc_id"), "text"))
    copies = materialize(groups.filter("NOT kept").select(F.col("doc_id").alias("number")).distinct(), "copies")
    kept = rows.join(broadcast_if_few(copies), "number", "left_anti")
    kept = kept.filter("again IS NULL").unionByName(kept.filter("again").dropDuplicates(["number"]))
    return kept.select(unpacked(kept, docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go. Null and empty texts stay."""
    leaks = leaked_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = leaks.select(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text")).distinct()
    leaks = broadcast_if_few(materialize(leaks, "leaks"))
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["_doc"]) & (F.xxhash64(docs["text"]) == leaks["_text"]), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with ``copies``, how often it takes each (in place of a column of that name)."""
    mixed = mixed_documents(packed(docs))
    return mixed.select(*unpacked(mixed, [c for c in docs.columns if c != "copies"]), "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents.parquet`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
