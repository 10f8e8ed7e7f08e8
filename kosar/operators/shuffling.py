"""Seeded shuffle of triplets and the training job's preview of them.

Rows of each split are ordered by ``md5('123|shuffle|basket|product')`` over
the raw keys, which any rerun reproduces whatever the input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kosar.functions.hashing import DEFAULT_SEED, digest
from kosar.operators.ordering import with_global_position

TRIPLET_COLUMNS = ["split", "position", "basket_id", "product_id", "rating"]


def shuffle_key(seed: int = DEFAULT_SEED):
    return digest(F.lit("shuffle"), F.col("basket"), F.col("product"), seed=seed)


def shuffle_rows(triplets: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Triplets with a 0-based ``position`` per split in seeded random order.

    Uses a distributed global numbering over (split, key) instead of a
    window per split, which would put a whole split in one task.
    """
    keyed = triplets.withColumn("_key", shuffle_key(seed))
    positioned = with_global_position(keyed, [F.col("split"), F.col("_key")], "_pos")
    starts = positioned.groupBy("split").agg(F.min("_pos").alias("_start"))
    return positioned.join(F.broadcast(starts), "split").select(
        "split",
        (F.col("_pos") - F.col("_start")).alias("position"),
        "basket_id",
        "product_id",
        "rating",
    )


def preview(triplets: DataFrame, n: int = 2, seed: int = DEFAULT_SEED) -> DataFrame:
    """The first ``n`` shuffled triplets of each split.

    The bound stands on ``row_number`` itself, so that Catalyst keeps only
    ``n`` rows of a split in each task before the shuffle.
    """
    w = Window.partitionBy("split").orderBy(shuffle_key(seed))
    return (
        triplets.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .withColumn("position", F.col("position") - 1)
        .select(*TRIPLET_COLUMNS)
        .withColumn("position", F.col("position").cast("long"))
    )
