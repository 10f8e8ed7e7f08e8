"""Uptake of recommendations: worked rows, and a plain loop over the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from kosar.config import work_path
from kosar.operators.uptake import recommendation_uptake
from kosar.operators.validation import valid_lines, with_parsed_times
from kosar.schema import BASKET_LINES, RECOMMEND_REQUESTS
from kosar.sources import tables

NOON = dt.datetime(2026, 11, 20, 12)


@pytest.mark.parametrize("rows_per_task", [1, 1000])
def test_worked_rows(spark, rows_per_task):
    before, at, after = "2026-11-20T11:59:59Z", "2026-11-20T12:00:00.000Z", "2026-11-20T12:00:00.001Z"
    typed = [
        ("b", "before", before), ("b", "before", after), ("b", "at", at), ("b", "after", after), ("b", "after", after),
        ("b", "untimed", "yesterday"), ("c", "other", after),
    ]
    lines = spark.createDataFrame([(str(i), b, "u", p, None, t, None) for i, (b, p, t) in enumerate(typed)], BASKET_LINES)
    requests = spark.createDataFrame([(1, "b", 4, NOON), (1, "b", 4, NOON), (2, "b", 1, NOON), (3, "b", 9, NOON)], RECOMMEND_REQUESTS)
    shown = [(1, 1, "before"), (1, 2, "at"), (1, 3, "after"), (1, 4, "untimed"), (2, 1, "after"), (2, 3, "other"), (3, 2, "at")]
    table = recommendation_uptake(
        requests, spark.createDataFrame(shown, "request_id long, rank int, product_name string"), lines, rows_per_task
    )
    assert sorted(tuple(r) for r in table.collect()) == [(1, 2, 1, 1, 1.0), (2, 2, 2, 0, None), (3, 2, 0, 1, 0.5), (4, 1, 0, 0, 0.0)]


def test_recommendations_move_once_to_the_lines(spark, no_small_tables):
    requests = spark.createDataFrame([], RECOMMEND_REQUESTS)
    shown = spark.createDataFrame([], "request_id long, rank int, product_name string").repartition(2)
    table = recommendation_uptake(requests.repartition(2), shown, spark.createDataFrame([], BASKET_LINES).repartition(2))
    plan = table._jdf.queryExecution().executedPlan().toString().splitlines()
    by_product = [line for line in plan if "Exchange hashpartitioning(basket" in line and "product" in line]
    assert len(by_product) == 2  # one for each side of the join
