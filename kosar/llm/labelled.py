"""Labelled documents for fitting classifiers: a training part and a held-out fifth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that no classifier learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def training_rows(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``(text, label)`` of at most ``most`` labelled documents outside the held-out fifth.

    Beyond ``most``, those with the smallest hash of their doc_id are taken,
    so every run gets the same ones. Labels other than 0 and 1 are left out.
    """
    chosen = (
        labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & ~held_out())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    # At most `most` rows of two numbers.
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
        F.broadcast(chosen), "doc_id"
    ).select("text", "label")
