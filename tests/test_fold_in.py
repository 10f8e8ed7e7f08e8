"""Factors of new baskets: the minimum itself, odd baskets, and the answers they make possible."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
import pytest

from kosar.config import work_path
from kosar.operators import fold_in
from kosar.operators.scoring import FactorModel
from kosar.schema import BASKET_LINES


def objective(w, mine, factors, bias, reg):
    """The training objective of one basket, pair by pair."""
    scores = [b + sum(x * y for x, y in zip(w, f)) for f, b in zip(factors, bias)]
    rest = [j for j in range(len(bias)) if j not in mine]
    pairs = [math.log1p(math.exp(scores[j] - scores[i])) for i in mine for j in rest]
    return sum(pairs) / len(pairs) + reg / 2 * sum(x * x for x in w)


def descend(mine, factors, bias, reg, steps=4000):
    """A general optimiser: small steps down slopes measured by finite differences."""
    w, h = [0.0] * len(factors[0]), 1e-5
    for _ in range(steps):
        slope = []
        for f in range(len(w)):
            up, down = list(w), list(w)
            up[f] += h
            down[f] -= h
            slope.append((objective(up, mine, factors, bias, reg) - objective(down, mine, factors, bias, reg)) / (2 * h))
        if max(map(abs, slope)) < 1e-7:
            break
        w = [x - 0.5 * s for x, s in zip(w, slope)]
    return w


def test_minimum_equals_a_general_optimiser():
    random = np.random.default_rng(5)
    factors, bias = random.normal(size=(9, 3)), random.normal(size=9)
    baskets = [[0], [3, 1], [8, 2], [0, 1, 2, 3, 4, 5, 6, 7], [], list(range(9)), [4]]
    w, loss = fold_in.solve(pa.array(baskets, pa.list_(pa.int64())), factors, bias, 0.5)
    for basket, found, value in zip(baskets, w, loss):
        if 0 < len(basket) < 9:
            best = descend(basket, factors.tolist(), bias.tolist(), 0.5)
            assert found == pytest.approx(best, abs=1e-4)
            assert value == pytest.approx(objective(found, basket, factors.tolist(), bias.tolist(), 0.5), rel=1e-12)
            assert value <= objective(best, basket, factors.tolist(), bias.tolist(), 0.5) * (1 + 1e-9)
        else:
            assert not found.any() and value == 0


def test_pairs_in_slices_change_nothing(monkeypatch):
    random = np.random.default_rng(6)
    factors, bias = random.normal(size=(40, 4)), 30 * random.normal(size=40)
    baskets = pa.array([random.permutation(40)[:n].tolist() for n in (1, 12, 12, 12, 30)], pa.list_(pa.int64()))
    whole = fold_in.solve(baskets, factors, bias)
    monkeypatch.setattr(fold_in, "_PAIRS", 50)
    for a, b in zip(whole, fold_in.solve(baskets, factors, bias)):
        assert a == pytest.approx(b, abs=1e-9)


@pytest.fixture(scope="module")
def model(spark):
    products = spark.createDataFrame(
        [("alma", [1.0, 0.0], 0.0), ("tej", [0.0, 1.0], 0.5), ("zab", [0.5, -0.5], -0.5)],
        "product string, factors array<double>, bias double",
    )
    return FactorModel(spark.createDataFrame([("old", [1.0, 2.0])], "basket string, factors array<double>"), products, 2)


def lines(spark, rows):
    return spark.createDataFrame([(f"l{i}", b, u, p, None, None, None) for i, (b, u, p) in enumerate(rows)], BASKET_LINES)


def test_no_lines_and_too_large_a_catalogue(spark, model, monkeypatch):
    assert fold_in.fold_in(lines(spark, []), model).count() == 0
    monkeypatch.setattr(fold_in, "MOST_FACTOR_BYTES", 10)
    with pytest.raises(ValueError):
        fold_in.fold_in(lines(spark, []), model)
