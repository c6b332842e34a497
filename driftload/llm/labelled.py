"""Bounded samples of labelled documents, split by id into learning and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int) -> Column:
    """Whether the CRC of the id as text falls into ``fold``; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled ids for which ``learn`` holds, drawn by hash of the id.

    Ids without a label or with contradicting ones are left out.
    """
    agreed = labels.filter(learn & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    agreed = agreed.groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("high")).filter("label = high")
    drawn = agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).select("doc_id", "label")
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
