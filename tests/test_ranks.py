"""Counting by groups gives the same ranks as comparing every product."""

from __future__ import annotations

import numpy as np

from kosar.operators import evaluation
from kosar.operators.ranks import catalogue_counts, count_around, similar_groups


def plain_score(w, f, b):
    total = w[0] * f[0]
    for x, y in zip(w[1:], f[1:]):
        total += x * y
    return b + total


def model(rng, baskets, products, k):
    """Clustered factors in coarse steps, so that many scores are equal."""
    centres = rng.normal(0, 3, (6, k))
    f = np.round(centres[rng.integers(0, 6, products)] + rng.normal(0, 0.2, (products, k)), 1)
    return np.round(rng.normal(0, 1, (baskets, k)), 1), f, np.round(rng.normal(0, 1, products), 1)


def test_groups_hold_every_row_once():
    rng = np.random.default_rng(3)
    groups = list(similar_groups(rng.normal(0, 1, (1000, 3)), 64))
    assert sorted(np.concatenate(groups).tolist()) == list(range(1000))
    assert max(map(len, groups)) <= 64
    assert list(similar_groups(np.ones((300, 2)), 256)) and not list(similar_groups(np.ones((0, 2))))


def test_counts_match_every_comparison():
    rng = np.random.default_rng(4)
    w, f, b = model(rng, 60, 3000, 4)
    ids = rng.permutation(5000)[:3000]
    own = rng.integers(0, 3000, 60)
    scores = [[plain_score(x, y, c) for y, c in zip(f.tolist(), b.tolist())] for x in w.tolist()]
    mine = np.array([row[i] for row, i in zip(scores, own)])
    before, lower = count_around(w, mine, ids[own], f, b, ids)
    for i, row in enumerate(scores):
        assert before[i] == sum(s > mine[i] or (s == mine[i] and j < ids[own[i]]) for s, j in zip(row, ids))
        assert lower[i] == sum(s < mine[i] for s in row)


def test_tiles_add_up_and_nothing_is_broadcast(spark):
    rng = np.random.default_rng(5)
    w, f, b = model(rng, 40, 150, 3)
    products = spark.createDataFrame(
        [(i, y, c) for i, (y, c) in enumerate(zip(f.tolist(), b.tolist()))], "product_id long, factors array<double>, bias double"
    )
    own = rng.integers(0, 150, 40).tolist()
    cold = {7: None}
    rows = [(i, p, cold.get(i, x), plain_score(x, f[p], b[p]) if i not in cold else b[p]) for i, (p, x) in enumerate(zip(own, w.tolist()))]
    held = spark.createDataFrame(
        [(i, p, x, float(s)) for i, p, x, s in rows], "basket_id long, product_id long, w array<double>, score double"
    )
    counted = catalogue_counts(held, products, 3, 40, 150, baskets_per_tile=9, products_per_tile=40)
    assert "Broadcast" not in counted._jdf.queryExecution().toString()
    got = {r.basket_id: r for r in counted.collect()}
    for i, p, x, s in rows:
        scores = [plain_score(x or [0.0] * 3, y, c) for y, c in zip(f.tolist(), b.tolist())]
        assert got[i].higher == sum(t > s or (t == s and j < p) for j, t in enumerate(scores))
        assert got[i].lower == sum(t < s for t in scores)
        assert got[i].with_factors_below == p


def test_popular_products_are_salted_and_a_model_without_products_works(spark):
    rng = np.random.default_rng(6)
    w, f, b = model(rng, 30, 20, 2)
    triplet = "basket_id long, product_id long, rating double"
    train = spark.createDataFrame([(i, i % 3, 0.5) for i in range(30)], triplet)
    test = spark.createDataFrame([(i, 3 + i % 20, 0.5) for i in range(30)], triplet)
    baskets = spark.createDataFrame([(i, x) for i, x in enumerate(w.tolist())], "basket_id long, factors array<double>")
    products = spark.createDataFrame(
        [(i, y, c) for i, (y, c) in enumerate(zip(f.tolist(), b.tolist()))], "product_id long, factors array<double>, bias double"
    )
    plain = {tuple(r) for r in evaluation.per_basket(test, train, baskets, products, 25, 2).collect()}
    salted = {tuple(r) for r in evaluation.per_basket(test, train, baskets, products, 25, 2, rows_per_task=4).collect()}
    assert plain == salted and len(plain) == 30
    for basket, product, _, score, rank, auc in plain:
        scores = [plain_score(w[basket], y, c) for y, c in zip(f, b)] + [0.0] * 5
        assert scores[product] == score
        assert rank == 1 + sum(s > score or (s == score and i < product) for i, s in enumerate(scores))
        others = [s for i, s in enumerate(scores) if i not in (product, basket % 3)]
        assert auc == sum(s < score for s in others) / len(others)
    cold = evaluation.per_basket(test, train, baskets, products.limit(0), 25, 2).collect()
    assert {(r["product_id"], r["rank"], r["auc"]) for r in cold} == {(i, i + 1, 0.0) for i in range(3, 23)}
