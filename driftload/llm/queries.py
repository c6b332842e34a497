"""Jobs over a folder of corpus tables (``documents.parquet`` and others), one for each operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.llm import personal_data as personal
from driftload.llm import secrets as secret_forms
from driftload.llm.attention_quality import quality_scores
from driftload.llm.decontamination import leaked_passages
from driftload.llm.fair_mixing import mix_plan
from driftload.llm.filter_audit import filter_interactions
from driftload.llm.graph_search import nearest_neighbours
from driftload.llm.line_dedup import drop_repeated_lines
from driftload.llm.main_text import extract_main_text
from driftload.llm.near_duplicates import near_duplicates
from driftload.llm.outlier_rules import judged_documents
from driftload.llm.personal_data import personal_data
from driftload.llm.phrases import collocations
from driftload.llm.secrets import secrets
from driftload.llm.spans import count_of, joined
from driftload.llm.toxicity import toxicity_scores


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of one another: three-word shingles, 85 % in common."""
    return near_duplicates(_table(spark, folder, "documents"), width=3, similarity=0.85)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's lines before and after removal of lines that an earlier document holds, with a digest of what stays."""
    cut = drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 3, 1, 2 in turn."""
    plan = mix_plan(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, counted by kind."""
    found = personal_data(_table(spark, folder, "documents"))
    kinds = personal.BASE_KINDS
    return found.select("doc_id", *(count_of(k).alias(f"n_{k}") for k in kinds), F.sha2(joined(kinds), 256).alias("base_sha256"), joined().alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, counted by kind."""
    found = secrets(_table(spark, folder, "documents"))
    kinds = secret_forms.BASE_KINDS
    return found.select("doc_id", *(count_of(k).alias(f"n_{k}") for k in kinds), F.sha2(joined(kinds), 256).alias("base_sha256"), joined().alias("spans"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of each web page."""
    return extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from a part of the labelled ones."""
    scores = quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def outlier_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document, and whether it looks like the others of its language and source."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged_documents(_table(spark, folder, "documents")).select("doc_id", *counts, "base_failed", "kept")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from a part of the labelled ones."""
    scores = toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, whole or paraphrased."""
    found = leaked_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "overlap")


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language, in every order."""
    return filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 strongest phrases among those found 100 times or more."""
    return collocations(_table(spark, folder, "documents"))
