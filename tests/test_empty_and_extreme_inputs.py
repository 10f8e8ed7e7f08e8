"""Jobs on tables without valid lines or training lines, and merges of extreme values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kosar.config import work_path
from kosar.operators import sketches, shuffling
from kosar.plans.preparation import PreparedPaths, prepare_lines
from kosar.plans.splitting import build_split, read_triplets, write_triplets
from kosar.schema import BASKET_LINES
from kosar.sources import store


def lines_of(spark, keys):
    rows = [(f"l{i}", b, u, p, True, None, None) for i, (b, u, p) in enumerate(keys)]
    return spark.createDataFrame(rows, BASKET_LINES)


def test_preparation_without_a_valid_line(spark):
    paths = PreparedPaths.under(work_path(spark, "no-valid-line"))
    assert prepare_lines(spark, lines_of(spark, [(None, "u", "p"), ("b", None, "p")]), paths).count() == 0
    assert store.read_dictionaries(spark, paths.dictionaries).count() == 0


def test_distinct_sketch_counts_the_empty_string(spark):
    lines = lines_of(spark, [("b", "u", ""), ("b", "u", "a")])
    keys = {r.dictionary: r["keys"] for r in sketches.approx_distinct_keys(lines).collect()}
    assert keys == {"product": 2, "basket": 1, "user": 1}


def test_preview_cuts_each_split_before_the_shuffle(spark):
    rows = [("train", f"b{i}", f"p{i}", i, i, 0.5) for i in range(50)] + [("test", "b", "p", 1, 1, 0.5)]
    triplets = spark.createDataFrame(rows, "split string, basket string, product string, basket_id long, product_id long, rating double")
    shown = shuffling.preview(triplets)
    assert "WindowGroupLimit" in shown._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.split, r.position) for r in shown.collect()) == [("test", 0), ("train", 0), ("train", 1)]
