"""Daily counts of the staleness stream equal a plain count, across stops, late copies and failures."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from kosar.config import work_path
from kosar.operators.scoring import FactorModel
from kosar.schema import BASKET_LINES, RECOMMEND_REQUESTS
from kosar.streaming.staleness import basket_kinds, daily_counts, read_staleness, start_staleness_stream

DAY = dt.datetime(2026, 11, 20, 23, 59, 59)


def test_counts_across_restarts_and_replays(spark):
    root = work_path(spark, "staleness-test")
    model = FactorModel(
        spark.createDataFrame([("a", [1.0])], "basket string, factors array<double>"),
        spark.createDataFrame([("p", [1.0], 0.0)], "product string, factors array<double>, bias double"),
        1,
    )
    typed = [("1", "a", "u", "p"), ("2", "b", "u", "p"), ("2", "b", "u", "p"), ("3", "c", None, "p"), ("4", "d", "u", None)]
    kinds = basket_kinds(spark.createDataFrame([(*row, None, None, None) for row in typed], BASKET_LINES), model)
    first = [(1, "a", None, DAY), (2, "b", 3, DAY), (1, "a", None, DAY), (3, None, 1, DAY)]
    second = [(4, "b", 1, DAY + dt.timedelta(seconds=1)), (5, "c", 1, DAY), (2, "b", 3, DAY), (6, "A", 1, DAY)]
    third = [(7, "b", 1, DAY - dt.timedelta(days=300)), (8, "d", 1, DAY), (9, "a", 1, DAY)]

    def arrive(rows, name):
        spark.createDataFrame(rows, RECOMMEND_REQUESTS).coalesce(1).write.parquet(f"{root}/landing/{name}")

    def drain():
        start_staleness_stream(
            spark, f"{root}/landing/*", kinds, f"{root}/counts", f"{root}/checkpoint", 1, available_now=True
        ).awaitTermination()

    assert read_staleness(spark, f"{root}/counts").count() == 0
    arrive(first, "1")
    drain()
    so_far = read_staleness(spark, f"{root}/counts").collect()
    assert [(r["requests"], r["known"], r["new_basket"], r["invalid"], r["new_share"]) for r in so_far] == [(3, 1, 1, 1, 1 / 3)]
    arrive(second, "2")
    arrive(first, "1-again")
    drain()
    arrive(third, "3")
    drain()

    want = Counter()
    for _, basket, day in {(i, b, t.date()) for i, b, _, t in first + second + third}:
        want[day, {"a": "known", "b": "new_basket"}.get(basket, "invalid")] += 1
    rows = read_staleness(spark, f"{root}/counts").collect()
    got = Counter({(r["day"], kind): r[kind] for r in rows for kind in ("known", "new_basket", "invalid") if r[kind]})
    assert got == want
    assert all(r["requests"] == r["known"] + r["new_basket"] + r["invalid"] for r in rows)


def test_a_batch_written_twice_counts_once(spark):
    path = work_path(spark, "staleness-replay") + "/counts"
    rows = [(0, DAY.date(), 5, 3, 1, 1), (1, DAY.date(), 2, 0, 2, 0), (0, DAY.date(), 5, 3, 1, 1)]
    for row in rows:
        spark.createDataFrame([row], "batch long, day date, requests long, known long, new_basket long, invalid long").write.mode(
            "append"
        ).parquet(path)
    assert [tuple(r)[1:] for r in read_staleness(spark, path).collect()] == [(7, 3, 3, 1, 3 / 7)]


def test_a_stream_broadcasts_no_baskets(spark):
    requests = spark.createDataFrame([(1, "b", 5, None)], RECOMMEND_REQUESTS)
    counts = daily_counts(requests, spark.createDataFrame([("b", True)], "basket string, known boolean"))
    assert [(r.requests, r.known) for r in counts.collect()] == [(1, 1)]
    assert "Broadcast" not in counts._jdf.queryExecution().executedPlan().toString()
