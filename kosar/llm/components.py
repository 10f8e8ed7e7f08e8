"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosar.config import checkpoint_root


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Relink neighbours to the smallest node next to them.

    With ``both_ways``, each node links its larger neighbours to the smallest
    of its neighbours and itself; without, its smaller neighbours and itself.
    """
    around = links.union(links.select("low", "high")) if both_ways else links
    around = around.toDF("node", "next")
    best = around.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("low"))
    relinked = around.join(best, "node")
    if both_ways:
        relinked = relinked.where("next > node").select(F.col("next").alias("high"), "low")
    else:
        relinked = relinked.select(F.col("next").alias("high"), "low").union(
            best.select(F.col("node").alias("high"), "low")
        )
    return relinked.where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(high, low)``, high > low.

    The component is named by its smallest node. Two relinking steps in turn
    (large star, small star) make every node point at its component's
    smallest node after a number of rounds that grows with the logarithm of
    the graph; each round is checkpointed in the shared folder. Nodes without
    a link don't appear; an empty table gives an empty result.
    """
    checkpoint_root(links.sparkSession)

    def summary(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())

    links = links.distinct().checkpoint()
    before = summary(links)
    while before[0]:
        links = _to_smallest(_to_smallest(links, True), False).checkpoint()
        after = summary(links)
        if after == before:
            break
        before = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
