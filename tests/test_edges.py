"""Edge cases: empty input, top_n values, ties, unknown and repeated requests."""

from __future__ import annotations

import pytest

from kosar.operators import scoring
from kosar.operators.scoring import FactorModel
from kosar.plans.splitting import build_split
from kosar.schema import BASKET_LINES, RECOMMEND_REQUESTS


def test_empty_input_gives_empty_outputs(spark):
    lines = spark.createDataFrame([], BASKET_LINES)
    data = build_split(lines)
    assert data.triplets.count() == 0
    assert data.products().count() == 0


def test_null_keys_are_not_valid(spark):
    rows = [("a", None, "u", "p", True, None, None), ("b", "k", "u", "p", True, None, None)]
    data = build_split(spark.createDataFrame(rows, BASKET_LINES))
    assert data.triplets.count() == 1


@pytest.fixture(scope="module")
def model(spark):
    # Three products; "b" and "c" tie exactly for every basket.
    products = spark.createDataFrame(
        [("c", [0.5, 0.5], 0.1), ("a", [1.0, 0.0], 0.0), ("b", [0.5, 0.5], 0.1)],
        "product string, factors array<double>, bias double",
    )
    baskets = spark.createDataFrame([("x", [1.0, 1.0]), ("zero", [0.0, 0.0])], "basket string, factors array<double>")
    return FactorModel(baskets, products, 2)


def _requests(spark, rows):
    import datetime as dt

    t = dt.datetime(2026, 11, 20, 12, 0, 0)
    return spark.createDataFrame([(rid, b, n, t) for rid, b, n in rows], RECOMMEND_REQUESTS)


def test_top_n_values(spark, model):
    reqs = _requests(
        spark,
        [(1, "x", None), (2, "x", 0), (3, "x", -1), (4, "x", 100), (5, "x", -5), (6, "x", 2), (6, "x", 2)],
    )
    answers = scoring.answer(reqs, model)
    kept = {}
    for r in scoring.top_n_rows(answers).collect():
        kept.setdefault(r["request_id"], []).append((r["rank"], r["product_name"]))
    assert sorted(kept[1]) == [(1, "b"), (2, "c"), (3, "a")]
    assert 2 not in kept and 5 not in kept
    assert sorted(kept[3]) == [(1, "b"), (2, "c")]
    assert len(kept[4]) == 3
    assert sorted(kept[6]) == [(1, "b"), (2, "c")]
    records = {r["request_id"]: r for r in scoring.request_records(answers).collect()}
    assert records[2]["prediction"]["product_name"] == {} and records[2]["top_n"] == 0
    assert records[1]["top_n"] == 5
    assert records[6]["prediction"]["product_name"] == {"1": "b", "2": "c"}


def test_ties_break_by_product_id(spark, model):
    ranked = scoring.score_rank(_requests(spark, [(1, "zero", 3)]), model).orderBy("rank").collect()
    assert [r["product"] for r in ranked] == ["b", "c", "a"]
    assert ranked[0]["score"] == ranked[1]["score"]


def test_unknown_and_null_baskets_are_rejected(spark, model):
    reqs = _requests(spark, [(1, "X", 3), (2, None, 3), (3, " x", 3), (4, "x", 3)])
    answers = scoring.answer(reqs, model)
    rejected = {r["request_id"]: r["reason"] for r in answers.rejected().collect()}
    assert rejected == {1: "unknown_basket", 2: "null_basket", 3: "unknown_basket"}
    outcomes = {r["outcome"]: r["requests"] for r in scoring.request_outcomes(answers).collect()}
    assert outcomes == {"answered": 1, "empty": 0, "null_basket": 1, "unknown_basket": 2}


def test_exclude_seen_renumbers(spark, model):
    seen = spark.createDataFrame([("x", "b")], "basket string, product string")
    answers = scoring.answer(_requests(spark, [(1, "x", -1)]), model, seen)
    rows = sorted((r["rank"], r["product_name"]) for r in scoring.top_n_rows(answers).collect())
    assert rows == [(1, "c")]
