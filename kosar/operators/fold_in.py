"""Factors for baskets that a trained model has never seen.

The product side of a model stays as it is. A new basket gets the factors
``w`` that minimise the training objective over its own products: the mean,
over all pairs of a product ``i`` on the basket and a product ``j`` that is
not, of ``ln(1 + exp(s(j) - s(i)))``, plus ``lambda_reg / 2 * |w|^2``, where
``s(x) = bias(x) + w . factors(x)``. The objective is strictly convex, so its
minimum is unique and does not depend on order, partitioning or a start.

Each basket is a small problem of its own, solved by Newton's method. Baskets
with equally many products are solved together as NumPy arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosar.config import ship_package, spread
from kosar.operators.broadcasting import broadcast_if_within
from kosar.operators.scoring import FactorModel, catalogue, catalogue_size
from kosar.operators.validation import valid_lines

LAMBDA_REG = 0.5

# Every basket is compared with the whole catalogue, so each task holds its factors.
MOST_FACTOR_BYTES = 256 << 20

# Product pairs held in memory at once.
_PAIRS = 1 << 20
# A basket is solved once another Newton step would gain less than this share of its loss.
_TOLERANCE = 1e-10


def _slices(n_baskets: int, n_mine: int, n_rest: int) -> Iterator[slice]:
    width = max(1, _PAIRS // max(n_baskets * n_rest, 1))
    return (slice(a, a + width) for a in range(0, n_mine, width))


def _losses(w: np.ndarray, mine: np.ndarray, rest: np.ndarray, factors: np.ndarray, bias: np.ndarray, reg: float) -> np.ndarray:
    """The objective at each row of ``w``; ``mine`` and ``rest`` number the products on and off each basket."""
    scores = bias + w @ factors.T
    ours, others = np.take_along_axis(scores, mine, 1), np.take_along_axis(scores, rest, 1)
    total = np.zeros(len(w))
    for part in _slices(*mine.shape, rest.shape[1]):
        total += np.logaddexp(0, others[:, None, :] - ours[:, part, None]).sum(axis=(1, 2))
    return total / (mine.shape[1] * rest.shape[1]) + reg / 2 * (w * w).sum(axis=1)


def _slopes(
    w: np.ndarray, mine: np.ndarray, rest: np.ndarray, factors: np.ndarray, bias: np.ndarray, reg: float
) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and Hessian of the objective at each row of ``w``."""
    k, pairs = factors.shape[1], mine.shape[1] * rest.shape[1]
    scores = bias + w @ factors.T
    ours, others = np.take_along_axis(scores, mine, 1), np.take_along_axis(scores, rest, 1)
    off = factors[rest]
    gradient, hessian = reg * w, np.zeros((len(w), k, k)) + reg * np.eye(k)
    for part in _slices(*mine.shape, rest.shape[1]):
        on = factors[mine[:, part]]
        lost = 0.5 * (1 + np.tanh((others[:, None, :] - ours[:, part, None]) / 2))  # the logistic function, without overflow
        bend = lost * (1 - lost) / pairs
        gradient += (np.einsum("nq,nqk->nk", lost.sum(axis=1), off) - np.einsum("np,npk->nk", lost.sum(axis=2), on)) / pairs
        cross = np.einsum("npk,npl->nkl", on, bend @ off)
        hessian += np.einsum("nqk,nql->nkl", off * bend.sum(axis=1)[..., None], off)
        hessian += np.einsum("npk,npl->nkl", on * bend.sum(axis=2)[..., None], on)
        hessian -= cross + cross.transpose(0, 2, 1)
    return gradient, hessian


def minimise(
    mine: np.ndarray, rest: np.ndarray, factors: np.ndarray, bias: np.ndarray, reg: float = LAMBDA_REG
) -> tuple[np.ndarray, np.ndarray]:
    """``(w, loss)`` at the minimum for baskets with equally many products on them, by damped Newton steps."""
    w = np.zeros((len(mine), factors.shape[1]))
    loss = _losses(w, mine, rest, factors, bias, reg)
    for _ in range(100):
        gradient, hessian = _slopes(w, mine, rest, factors, bias, reg)
        step = -np.linalg.solve(hessian, gradient[..., None])[..., 0]
        gain = -(gradient * step).sum(axis=1)
        if (gain <= _TOLERANCE * loss).all():
            break
        length = np.ones(len(w))
        for _ in range(60):
            new = _losses(w + length[:, None] * step, mine, rest, factors, bias, reg)
            short = new > loss - 1e-4 * length * gain + 1e-15 * loss
            if not short.any():
                break
            length[short] /= 2
        w, loss = w + length[:, None] * step, new
    return w, loss


def solve(products: pa.Array, factors: np.ndarray, bias: np.ndarray, reg: float = LAMBDA_REG) -> tuple[np.ndarray, np.ndarray]:
    """Factors and loss for each list of product numbers.

    A basket with none of the products, or with all of them, has no pair to
    learn from: its factors and its loss are zero.
    """
    lengths = pc.list_value_length(products).to_numpy(zero_copy_only=False).astype(np.int64)
    values = products.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    n_products = len(bias)
    w, loss = np.zeros((len(products), factors.shape[1])), np.zeros(len(products))
    for size in np.unique(lengths[(lengths > 0) & (lengths < n_products)]):
        alike = np.flatnonzero(lengths == size)
        at_once = max(1, _PAIRS // (size * (n_products - size)))
        for rows in np.split(alike, range(at_once, len(alike), at_once)):
            mine = values[starts[rows][:, None] + np.arange(size)]
            absent = np.ones((len(rows), n_products), bool)
            np.put_along_axis(absent, mine, False, axis=1)
            rest = np.nonzero(absent)[1].reshape(len(rows), -1)
            w[rows], loss[rows] = minimise(mine, rest, factors, bias, reg)
    return w, loss


def unseen_baskets(lines: DataFrame, model: FactorModel) -> DataFrame:
    """``(basket, product_ids)``: baskets on valid lines that the model lacks, with the model's products on them.

    A basket's set never outgrows the catalogue, and copies of a line fold
    before the shuffle, so one basket with very many lines is no burden.
    """
    known = broadcast_if_within(catalogue(model).select("product", "product_id"), catalogue_size(model))
    return (
        valid_lines(lines)
        .select("basket", "product")
        .join(known, "product", "left")
        .groupBy("basket")
        .agg(F.collect_set("product_id").alias("product_ids"))
        .join(model.baskets.select("basket"), "basket", "left_anti")
    )


def fold_in(lines: DataFrame, model: FactorModel, reg: float = LAMBDA_REG) -> DataFrame:
    """``(basket, products, factors, loss)`` for every basket on valid lines that the model lacks.

    ``products`` counts the model's products on the basket. Baskets and
    products match byte for byte. Raises ValueError for a catalogue whose
    factors would not fit beside a task.
    """
    n_products, k = catalogue_size(model), model.k
    if n_products * (k + 1) * 8 > MOST_FACTOR_BYTES:
        raise ValueError(f"{n_products} products with {k} factors exceed the {MOST_FACTOR_BYTES} bytes a task may hold")
    spark = lines.sparkSession
    ship_package(spark)
    side = catalogue(model).select("product_id", "factors", "bias").toPandas().sort_values("product_id")
    factors = np.array(side["factors"].tolist(), dtype=np.float64).reshape(n_products, k)
    shared = spark.sparkContext.broadcast((factors, side["bias"].to_numpy(np.float64)))

    def solved(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = batch.column("product_ids")
            w, loss = solve(products, *shared.value, reg)
            flat = pa.array(w.ravel(), pa.float64())
            offsets = pa.array(np.arange(len(w) + 1) * k, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("basket"),
                    pc.list_value_length(products).cast(pa.int64()),
                    pa.ListArray.from_arrays(offsets, flat),
                    pa.array(loss, pa.float64()),
                ],
                ["basket", "products", "factors", "loss"],
            )

    return spread(unseen_baskets(lines, model), "basket").mapInArrow(
        solved, "basket string, products long, factors array<double>, loss double"
    )
