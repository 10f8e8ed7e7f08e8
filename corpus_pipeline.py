"""From raw documents to packed training sequences, in five stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kosar.llm import anchor_duplicates, decontamination, packing, quality, repeated_passages
from kosar.llm.storage import stored


def _columns(documents: DataFrame, **new: Column) -> list[Column]:
    """The columns of ``documents`` out of ``row``, with ``new`` ones in their places."""
    types = dict(documents.dtypes)
    return [new.get(c, F.col(f"row.`{c}`")).cast(types[c]).alias(c) for c in documents.columns if c in new or c != "text"]


def _keyed(documents: DataFrame, name: str) -> DataFrame:
    """``(key, row)``: every row of ``documents`` with a key of its own, stored so that the keys stay."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    return stored(documents.select(F.monotonically_increasing_id().alias("key"), row.alias("row")), name)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects; empty texts are judged like others."""
    machine = quality.quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    kept = quality.scored(docs, machine, keep_text=True).where(F.col("score") >= quality.THRESHOLD)
    return kept.select(_columns(docs, text=F.col("text")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that with the smallest doc_id, the first of equal ones.

    Rows without a doc_id are kept where no row of their group has one.
    """
    keyed = _keyed(docs, "keyed-documents")
    groups = anchor_duplicates.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    ids = keyed.select("key", F.col("row.doc_id").cast("long").alias("id"))
    order = F.struct(F.col("id").isNull().alias("missing"), "id", "key")
    first = (
        groups.select(F.col("doc_id").alias("key"), "component_id")
        .join(ids, "key")
        .groupBy("component_id")
        .agg(F.min(order).alias("first"))
        .select("first.key")
    )
    return keyed.join(first, "key", "left_semi").select("row.*")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and leave out documents of which nothing is left."""
    cut = repeated_passages.without_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    new = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("row.n_chars"))}
    return cut.select(_columns(docs, **new))


def remove_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark; each row is judged by its own text."""
    keyed = _keyed(docs, "keyed-documents")
    texts = keyed.select(F.col("key").alias("doc_id"), "row.text")
    overlap = decontamination.benchmark_overlap(texts, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keyed.join(overlap.where("contaminated").select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences, one row per piece."""
    return packing.packed(docs, packing.read_vocabulary())


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("decontamination", remove_contaminated_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
