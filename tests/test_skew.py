"""Salted joins give the same rows as plain ones, with every hot key salted."""

from __future__ import annotations

from kosar.config import shuffle_partitions, spread
from kosar.operators import encoding, holdout, ratings, scoring
from kosar.plans.splitting import attach_codes
from kosar.sources import tables
from kosar import jobs
import pytest
from pyspark.sql import functions as F


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_salted_ratings_match(spark, odd):
    split = holdout.split_lines(tables.basket_lines(spark, odd))
    train, test = holdout.train_lines(split), holdout.test_lines(split)
    _same(ratings.rate_lines(train, rows_per_task=3), ratings.rate_lines(train))
    _same(ratings.test_ratings(test, train, rows_per_task=2), ratings.test_ratings(test, train))


def test_salted_encoding_match(spark, odd):
    lines = tables.basket_lines(spark, odd)
    fitted = encoding.ordinal_fit(lines)
    _same(encoding.ordinal_encode(lines, fitted, rows_per_task=3), encoding.ordinal_encode(lines, fitted))
    rows = holdout.split_lines(lines).select("basket", "product", F.lit(1.0).alias("rating"))
    _same(attach_codes(rows, fitted, rows_per_task=5), attach_codes(rows, fitted))


def test_salted_serving_match(spark, odd):
    model = jobs.pinned_model(spark, odd)
    requests = tables.recommend_requests(spark, odd)
    salted = scoring.top_n_rows(scoring.answer(requests, model, rows_per_task=10))
    plain = scoring.top_n_rows(scoring.answer(requests, model))
    _same(salted, plain)


def test_salted_evaluation_joins_match(spark, odd):
    from kosar.operators import evaluation, interactions
    from kosar.plans.splitting import build_split

    data = build_split(tables.basket_lines(spark, odd))
    test, train, products = data.test_triplets(), data.train_triplets(), data.products()
    a = evaluation.popularity_auc(test, train, products, rows_per_task=3).first()["auc"]
    b = evaluation.popularity_auc(test, train, products).first()["auc"]
    assert a == pytest.approx(b, rel=1e-12), (a, b)
    _same(interactions.evaluation_split(data.triplets, rows_per_task=2), interactions.evaluation_split(data.triplets))


def test_salted_fallback_matches(spark):
    from kosar.operators import interactions

    popularity = spark.createDataFrame([("p", 9, 1), ("q", 4, 2), ("r", 4, 3)], "product string, baskets long, rank int")
    rejected = spark.createDataFrame([("a", None), ("b", 1), ("c", 0), ("d", -1), ("e", 9)], "request_id string, top_n int")
    salted = interactions.popular_fallback(rejected, popularity, rows_per_task=2)
    _same(salted, interactions.popular_fallback(rejected, popularity))
    kept = {(r.request_id, r.product_name) for r in salted.collect()}
    assert kept == {(request, p) for request, names in {"a": "pqr", "b": "p", "d": "pq", "e": "pqr"}.items() for p in names}


def test_spread_keeps_its_tasks_after_a_join_on_the_same_key(spark):
    left, right = (spark.range(1000).repartition(3).withColumn(name, F.lit(1)) for name in "ab")
    joined = left.hint("merge").join(right, "id")
    assert spread(joined, "id").rdd.getNumPartitions() >= shuffle_partitions(spark)
