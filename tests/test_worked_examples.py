"""Worked examples: thirteen basket lines, a five-product model, one BPR step."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kosar.operators import evaluation
from kosar.operators.dedup import priority_dedup
from kosar.operators.holdout import split_lines
from kosar.plans.splitting import build_split
from kosar.schema import BASKET_LINES

# Thirteen invented lines: the expected split and ratings are written beside
# each (basket, user, product, selected, goes to, n_baskets, rating).
SMALL_LINES = [
    ("b1", "u1", "alma", True, "train", 3, 2 / 3),
    ("b1", "u1", "alma", False, "dropped", None, None),
    ("b1", "u1", "sajt", True, "test", 3, 1 / 3),
    ("b1", "u1", "tej", False, "train", 3, 2 / 3),
    ("b2", "u1", "alma", True, "train", 3, 2 / 3),
    ("b2", "u1", "sajt", True, "test", 3, 1 / 3),
    ("b2", "u1", "kenyér", None, "train", 3, 1 / 3),
    ("b3", "u1", "alma", True, "test", 3, 2 / 3),
    ("b3", "u1", "tej", True, "train", 3, 2 / 3),
    ("b4", "u2", "avocado", True, "test", 1, 1.0),
    ("b5", "u3", "sajt", True, "train", 1, 1.0),
    ("b5", "u3", "száraz törlő", True, "test", 1, 1.0),
    ("b6", "u1", "Zab", True, "test", 3, 1 / 3),
]


@pytest.fixture(scope="module")
def small_lines(spark):
    rows = [(f"l{i:02d}", b, u, p, s, None, None) for i, (b, u, p, s, *_rest) in enumerate(SMALL_LINES)]
    return spark.createDataFrame(rows, BASKET_LINES)


def test_hash_check(spark):
    from kosar.functions.hashing import digest, h32

    row = spark.range(1).select(
        digest(F.lit("b1"), F.lit("alma")).alias("d"), h32(F.lit("b1"), F.lit("alma")).alias("h")
    ).first()
    assert row["d"] == "a6393160640b5136d1056974c07e174f"
    assert row["h"] == 2788766048


def test_dedup_keeps_the_ticked_line(spark, small_lines):
    kept = {(r["basket"], r["product"]): r["selected"] for r in priority_dedup(small_lines).collect()}
    assert kept[("b1", "alma")] is True
    assert len(kept) == 12


def test_split_and_ratings_match_the_worked_table(spark, small_lines):
    data = build_split(small_lines)
    got = {
        (r["split"], r["basket"], r["product"]): r["rating"]
        for r in data.triplets.select("split", "basket", "product", "rating").collect()
    }
    want = {
        (goes, b, p): rating
        for b, _u, p, _s, goes, _n, rating in SMALL_LINES
        if goes != "dropped"
    }
    assert set(got) == set(want)
    for key, rating in want.items():
        assert got[key] == pytest.approx(rating)


def test_product_codes_follow_byte_order(spark, small_lines):
    data = build_split(small_lines)
    codes = {r["product"]: r["product_id"] for r in data.products().collect()}
    assert codes == {"Zab": 0, "alma": 1, "avocado": 2, "kenyér": 3, "sajt": 4, "száraz törlő": 5, "tej": 6}


def test_test_ratings_sources(spark, small_lines):
    from kosar.operators.holdout import test_lines, train_lines
    from kosar.operators.ratings import test_ratings

    split = split_lines(small_lines)
    got = {r["basket"]: (r["source"], r["n_baskets"]) for r in test_ratings(test_lines(split), train_lines(split)).collect()}
    assert got["b4"] == ("cold_user", 1)
    assert got["b3"] == ("train", 3)
    assert got["b1"] == ("imputed", 3)
    assert got["b6"] == ("imputed", 3)


@pytest.fixture(scope="module")
def small_model(spark):
    products = spark.createDataFrame(
        [(0, [1.0, 0.0], 0.0), (1, [0.0, 1.0], 0.25), (2, [0.5, 0.5], 0.0), (3, [1.0, 1.0], -0.25), (4, [0.5, 0.5], 0.0)],
        "product_id long, factors array<double>, bias double",
    )
    baskets = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "basket_id long, factors array<double>")
    train = spark.createDataFrame([(0, 3, 1.0), (1, 1, 0.5), (1, 3, 0.25)], "basket_id long, product_id long, rating double")
    test = spark.createDataFrame([(0, 0, 0.5), (1, 4, 0.75), (2, 0, 1.0)], "basket_id long, product_id long, rating double")
    table = evaluation.per_basket(test, train, baskets, products, 5, 2).cache()
    return table, train


def test_small_model_ranks(small_model):
    table, _ = small_model
    ranks = {r["basket_id"]: r["rank"] for r in table.collect()}
    assert ranks == {0: 1, 1: 4, 2: 2}


def test_small_model_metrics(small_model):
    table, train = small_model
    lo, hi = evaluation.rating_range(train)
    assert (lo, hi) == (0.25, 1.0)
    metrics = {r["metric"]: r["value"] for r in evaluation.all_metrics(table, lo, hi).collect()}
    expected = {
        "RMSE": 0.5,
        "Precision1": 0.333333,
        "Precision3": 0.222222,
        "Precision5": 0.2,
        "Precision10": 0.1,
        "Recall10": 1.0,
        "NDCG10": 0.687202,
        "AUC": 0.583333,
    }
    for name, value in expected.items():
        assert metrics[name] == pytest.approx(value, abs=1e-6), name
    pooled = evaluation.rmse_pooled(table, lo, hi).first()["rmse"]
    assert pooled == pytest.approx(0.540062, abs=1e-6)
