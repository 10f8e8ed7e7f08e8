"""Model store, trial log, search space, JSON log and strict serving."""

from __future__ import annotations

import datetime as dt
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from kosar.operators.holdout import basket_filter
from kosar.operators.scoring import FactorModel
from kosar.schema import BASKET_LINES, RECOMMEND_REQUESTS
from kosar.sources import store


def _model(spark, sign=1.0):
    products = spark.createDataFrame(
        [("a", [sign * 1.0, 0.0], sign * 0.5), ("b", [0.0, sign * 1.0], 0.0)],
        "product string, factors array<double>, bias double",
    )
    baskets = spark.createDataFrame([("x", [sign * 1.0, sign * 2.0])], "basket string, factors array<double>")
    return FactorModel(baskets, products, 2)


def test_model_store_keeps_runs_apart_and_replaces(spark):
    root = tempfile.mkdtemp(prefix="kosar-store-")
    store.write_model(_model(spark), root, "r1")
    store.write_model(_model(spark, -1.0), root, "r2")
    store.write_model(_model(spark), root, "r1")
    rows = {(r["side"], r["key"]): (r["factors"], r["bias"]) for r in store.read_model_rows(spark, root, "r1").collect()}
    assert rows == {("basket", "x"): ([1.0, 2.0], None), ("product", "a"): ([1.0, 0.0], 0.5), ("product", "b"): ([0.0, 1.0], 0.0)}
    loaded = store.load_model(spark, root, "r2")
    assert loaded.k == 2 and loaded.products.where(F.col("product") == "a").first()["bias"] == -0.5


def test_trial_log_appends(spark):
    root = tempfile.mkdtemp(prefix="kosar-trials-")
    row = {"experiment": "e", "run_id": "r", "trial": 0, "k": 5, "max_iter": 1, "learning_rate": 0.1,
           "lambda_reg": 0.1, "seed": 123, "rmse": 0.5, "metrics": {"RMSE": 0.5}}
    for run in ("r1", "r2"):
        store.append_trials(spark.createDataFrame([{**row, "run_id": run}], store.TRIAL_LOG_SCHEMA), root)
    store.append_trials(spark.createDataFrame([{**row, "experiment": "other"}], store.TRIAL_LOG_SCHEMA), root)
    assert sorted(r["run_id"] for r in store.read_trials(spark, root, "e").collect()) == ["r1", "r2"]


def _requests(spark, rows):
    t = dt.datetime(2026, 12, 1)
    return spark.createDataFrame([(i, b, n, t) for i, b, n in rows], RECOMMEND_REQUESTS)


def test_basket_filter(spark):
    lines = spark.createDataFrame(
        [("l1", "b1", "u", "p", True, None, None), ("l2", "b1 ", "u", "p", True, None, None)], BASKET_LINES
    )
    assert [r["line_id"] for r in basket_filter(lines, "b1").collect()] == ["l1"]
