"""Evaluation of the pinned model against brute-force DuckDB SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kosar import jobs
from kosar.operators import evaluation
from kosar.plans import evaluation as plan
from tests.support import assert_same_rows, duck, rows_of_spark, rows_of_sql

CASES = [
    (jobs.holdout_ranks, plan.HOLDOUT_RANKS_SQL),
    (jobs.rmse, plan.RMSE_SQL),
    (jobs.rmse_pooled, plan.RMSE_POOLED_SQL),
    (jobs.precision_at_k, plan.PRECISION_AT_K_SQL),
    (jobs.recall_at_k, plan.RECALL_AT_K_SQL),
    (jobs.ndcg_at_k, plan.NDCG_AT_K_SQL),
    (jobs.auc, plan.AUC_SQL),
    (jobs.evaluate_pinned_model, plan.EVALUATE_PINNED_MODEL_SQL),
    (jobs.popularity_auc, plan.POPULARITY_AUC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_brute_force_sql(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_sampled_auc_is_within_two_percent(spark, odd):
    exact = list(rows_of_sql(duck(odd), plan.AUC_SQL))[0][0]
    estimate = list(rows_of_spark(jobs.auc_sampled(spark, odd)))[0][0]
    assert abs(estimate - exact) <= 0.02 * exact


def test_sampled_draws_are_not_sorted(spark):
    lines = spark.createDataFrame([(0, 0), (0, 1), (1, 2)], "basket_id long, product_id long")
    factors = spark.createDataFrame([(n, [1.0, float(n)], 0.0) for n in range(3)], "id long, factors array<double>, bias double")
    result = evaluation.sampled_auc(
        lines.where("product_id > 0"),
        lines.where("product_id = 0"),
        factors.select(F.col("id").alias("basket_id"), "factors"),
        factors.withColumnRenamed("id", "product_id"),
        3,
        2,
    )
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan and "Generate explode(filter(" in plan
    # The one negative of basket 0 scores the same, which counts as wrong; those of basket 1 score lower.
    assert result.first()["auc"] == 0.5
