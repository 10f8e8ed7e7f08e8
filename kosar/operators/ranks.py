"""Exact ranks in a catalogue of any size, without sorting or broadcasting it.

Baskets and products are dealt into tiles of bounded size, and every tile of
baskets meets every tile of products in a task of its own. There, products
with similar factors form groups. With ``c`` the centre of a group and ``r``
the largest distance from it, all scores of a basket ``w`` lie within
``w.c - |w| r`` and ``w.c + |w| r``. A group whose whole range lies above or
below the wanted score is counted as one; only the others are scored product
by product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosar.config import ship_package, spread
from kosar.functions.vectors import dot, zeros

# Largest tiles: a task holds one of each.
BASKETS_PER_TILE = 16_384
PRODUCTS_PER_TILE = 65_536

# Products of a group.
_GROUP = 256

# Baskets scored at once against a group, so that their scores stay in a core's cache.
_AT_ONCE = 256

# Rounding in sums of products stays far below this share of their size.
_SLACK = 1e-10
_TINY = 1e-300


def similar_groups(vectors: np.ndarray, size: int = _GROUP) -> Iterator[np.ndarray]:
    """Row numbers in groups of at most ``size``, halved along the widest direction."""
    waiting = [np.arange(len(vectors))] if len(vectors) else []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= size:
            yield rows
            continue
        part = vectors[rows]
        order = np.argsort(part[:, np.argmax(np.ptp(part, axis=0))], kind="stable")
        waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]


def count_around(
    w: np.ndarray, score: np.ndarray, own: np.ndarray, factors: np.ndarray, bias: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``w``: products ranked before its own, and products with a lower score.

    ``score`` and ``own`` are the score and id of the row's product. Of equal
    scores the smaller id comes first. A matrix product settles all scores but
    those within rounding of the wanted one. These are summed factor by factor,
    so they have the same bits as those that Spark computes.
    """
    before, lower = np.zeros(len(w), np.int64), np.zeros(len(w), np.int64)
    points = np.column_stack([factors, bias])
    asked = np.column_stack([w, np.ones(len(w))])
    length = np.linalg.norm(asked, axis=1)
    for rows in similar_groups(points):
        centre = points[rows].mean(axis=0)
        radius = np.linalg.norm(points[rows] - centre, axis=1).max()
        middle = asked @ centre
        reach = length * (radius + _SLACK * (radius + np.linalg.norm(centre)))
        above, below = middle - reach > score, middle + reach < score
        before[above] += len(rows)
        lower[below] += len(rows)
        open_ = np.flatnonzero(~(above | below))
        largest = np.linalg.norm(points[rows], axis=1).max()
        for start in range(0, len(open_), _AT_ONCE):
            some = open_[start : start + _AT_ONCE]
            rough, wanted = asked[some] @ points[rows].T, score[some, None]
            margin = _SLACK * largest * length[some, None] + _TINY
            more, less = rough > wanted + margin, rough < wanted - margin
            basket, product = np.nonzero(~(more | less))
            basket_, product = some[basket], rows[product]
            total = np.zeros(len(basket))
            for i in range(w.shape[1]):
                total += w[basket_, i] * factors[product, i]
            total += bias[product]
            close = score[basket_]
            first = (total > close) | ((total == close) & (ids[product] < own[basket_]))
            before[some] += np.count_nonzero(more, axis=1) + np.bincount(basket[first], minlength=len(some))
            lower[some] += np.count_nonzero(less, axis=1) + np.bincount(basket[total < close], minlength=len(some))
    return before, lower


def _columns(vector: Column, k: int) -> list[Column]:
    """The factors as columns; a missing or incomplete vector is all zeros, as in a score."""
    whole = F.when(dot(vector, vector, k).isNotNull(), vector).otherwise(zeros(k))
    return [whole.getItem(i).alias(f"f{i}") for i in range(k)]


def catalogue_counts(
    held: DataFrame,
    products: DataFrame,
    k: int,
    n_held: int,
    n_products: int,
    baskets_per_tile: int = BASKETS_PER_TILE,
    products_per_tile: int = PRODUCTS_PER_TILE,
) -> DataFrame:
    """``(basket_id, product_id, higher, lower, with_factors_below)`` for every row of ``held``.

    ``held`` is (basket_id, product_id, w, score) and ``products`` (product_id,
    factors, bias), with ``n_held`` and ``n_products`` rows. ``higher`` counts
    products that rank before the row's own, ``lower`` those that score less,
    and ``with_factors_below`` those with a smaller id. Without products the
    result is empty.
    """
    ship_package(held.sparkSession)
    across = max(1, -(-n_products // products_per_tile))
    down = max(1, -(-n_held // baskets_per_tile))
    names = [f"f{i}" for i in range(k)]

    def tile(row: Column, column: Column) -> Column:
        return (row * F.lit(across) + column).alias("tile")

    asked = (
        held.withColumn("row", F.pmod(F.xxhash64("basket_id", "product_id"), F.lit(down)))
        .withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(across - 1))))
        .select(tile(F.col("row"), F.col("column")), "basket_id", "product_id", "score", *_columns(F.col("w"), k))
    )
    offered = (
        products.withColumn("column", F.pmod(F.xxhash64("product_id"), F.lit(across)))
        .withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(down - 1))))
        .select(
            tile(F.col("row"), F.col("column")),
            F.col("product_id").alias("c_id"),
            F.coalesce("bias", F.lit(0.0)).alias("bias"),
            *_columns(F.col("factors"), k),
        )
    )

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        own, ids = left["product_id"].to_numpy(), right["c_id"].to_numpy()
        higher, lower = count_around(
            left[names].to_numpy(), left["score"].to_numpy(), own, right[names].to_numpy(), right["bias"].to_numpy(), ids
        )
        smaller = np.searchsorted(np.sort(ids), own)
        return left[["basket_id", "product_id"]].assign(higher=higher, lower=lower, with_factors_below=smaller)

    return (
        spread(asked, "tile")
        .groupBy("tile")
        .cogroup(spread(offered, "tile").groupBy("tile"))
        .applyInPandas(
            compare, "basket_id long, product_id long, higher long, lower long, with_factors_below long"
        )
        .groupBy("basket_id", "product_id")
        .agg(*[F.sum(c).alias(c) for c in ("higher", "lower", "with_factors_below")])
    )
