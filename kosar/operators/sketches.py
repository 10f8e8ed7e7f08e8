"""Bounded-memory, single-pass estimates for sizing jobs at scale.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg`` with 2^16
buckets: a relative standard error near 0.4%, so a 2% bound sits about five
deviations out); each task keeps one fixed-size sketch and sketches merge
map-side, whatever the number of keys. Frequent
products use a frequent-items sketch (``approx_top_k``) whose per-item error
is a small fraction of the rows counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosar.operators.encoding import DICTIONARIES
from kosar.operators.validation import valid_lines

LG_BUCKETS = 16
TOP_PRODUCTS = 20
TRACKED_ITEMS = 10_000


def distinct_estimate(column: str, lg_buckets: int = LG_BUCKETS):
    """Estimated number of distinct values; the sketch skips empty strings, so each gets a letter in front."""
    marked = F.concat(F.lit("k"), F.col(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(marked, lg_buckets)).cast("long")


def approx_basket_count(lines: DataFrame, lg_buckets: int = LG_BUCKETS) -> DataFrame:
    """Estimated number of distinct baskets among valid lines."""
    return valid_lines(lines).agg(distinct_estimate("basket", lg_buckets).alias("baskets"))


def approx_distinct_keys(lines: DataFrame, lg_buckets: int = LG_BUCKETS) -> DataFrame:
    """Estimated size of each dictionary, from one scan of the valid lines."""
    names = list(DICTIONARIES)
    wide = valid_lines(lines).agg(
        *[distinct_estimate(DICTIONARIES[n][0], lg_buckets).alias(n) for n in names]
    )
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {stack}) as (dictionary, keys)")


def approx_top_products(dedup: DataFrame, n: int = TOP_PRODUCTS, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Up to ``n`` products held by the most baskets, with estimated counts.

    ``dedup`` holds one line per basket and product, so a product's count is
    its number of baskets.
    """
    top = dedup.select(F.expr(f"approx_top_k(product, {int(n)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("product"), F.col("t.count").cast("long").alias("baskets")
    )
