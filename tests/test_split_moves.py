"""How often lines are sent between tasks."""

from __future__ import annotations

from kosar import jobs
from kosar.operators import encoding, holdout, ratings
from kosar.schema import BASKET_LINES
from kosar.sources import tables


def _exchanges(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_the_split_sends_every_line_once(spark, sf0001):
    assert len(_exchanges(jobs.leave_one_out(spark, sf0001))) == 1


def test_cold_keys_are_found_without_joins(spark, sf0001):
    assert "Join" not in jobs.cold_keys(spark, sf0001)._jdf.queryExecution().executedPlan().toString()


def test_ratings_read_one_cached_split(spark, sf0001):
    for job in (jobs.rate_lines, jobs.test_ratings):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert "InMemoryRelation" in plan and "basket_lines" not in plan.split("InMemoryRelation")[0]
        spark.catalog.clearCache()


def test_encoding_leaves_lines_in_place_for_their_owners(spark, sf0001):
    lines = tables.basket_lines(spark, sf0001)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        encoded = encoding.ordinal_encode(lines, encoding.ordinal_fit(lines))
        plan = encoded._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("SortMergeJoin") == 2 and plan.count("BroadcastHashJoin") == 1


def test_counts_of_owners_and_products_stay_in_place(spark, no_small_tables):
    lines = spark.createDataFrame([("u", "b", "p"), ("u", "c", "p"), ("v", "c", "q")], "user_key string, basket string, product string")
    pairs = ratings.count_owners(lines).pairs
    assert "SortMergeJoin" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert {(r.user_key, r.product, r.rating) for r in pairs.collect()} == {("u", "p", 1.0), ("v", "q", 1.0)}


def test_lines_without_ids_are_split_alike(spark):
    early, late = "2026-11-20T11:00:00.000Z", "2026-11-20T12:00:00.000Z"
    rows = [("1", "b", "u", "p", True, early, early), ("2", "b", "v", "p", True, early, late), ("3", "b", "v", "p", True, early, late),
            ("4", "b", "w", "q", None, None, None), ("5", "c", "u", "p", False, late, None), ("6", "c", "u", "r", False, late, None)]
    lines = spark.createDataFrame([dict(zip(("line_id", "basket", "user_key", "product", "selected", "created_at", "updated_at"), r)) for r in rows], BASKET_LINES)
    whole, lean = holdout.split_lines(lines), holdout.split_lines(lines.drop("line_id"))
    assert "line_id" not in lean.columns
    assert sorted(whole.drop("line_id").collect(), key=str) == sorted(lean.collect(), key=str)
