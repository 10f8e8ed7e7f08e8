"""Serving jobs against DuckDB SQL on the dirty tables."""

from __future__ import annotations

import pytest

from kosar import jobs
from kosar.operators import encoding, interactions, scoring
from tests.support import assert_same_rows, duck

CASES = [
    (jobs.key_lookup, encoding.KEY_LOOKUP_SQL),
    (jobs.score_rank, scoring.SCORE_RANK_SQL),
    (jobs.top_n, scoring.TOP_N_SQL),
    (jobs.recommend, scoring.RECOMMEND_SQL),
    (jobs.recommend_exclude_seen, scoring.RECOMMEND_EXCLUDE_SEEN_SQL),
    (jobs.response_maps, scoring.RESPONSE_MAPS_SQL),
    (jobs.request_record, scoring.REQUEST_RECORD_SQL),
    (jobs.request_outcomes, scoring.REQUEST_OUTCOMES_SQL),
    (jobs.answer_requests, scoring.REQUEST_RECORD_SQL),
    (jobs.prediction_log, scoring.REQUEST_RECORD_SQL),
    (jobs.recommend_all_baskets, scoring.RECOMMEND_ALL_BASKETS_SQL),
    (jobs.bought_together, interactions.BOUGHT_TOGETHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)
