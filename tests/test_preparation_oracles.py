"""Preparation, deduplication, split and rating jobs against DuckDB SQL."""

from __future__ import annotations

import pytest

from kosar import jobs
from kosar.operators import dedup, encoding, holdout, ratings, validation
from kosar.plans import splitting
from tests.support import assert_same_rows, duck

CASES = [
    (jobs.validate_lines, validation.VALIDATE_LINES_SQL),
    (jobs.parse_timestamps, validation.PARSE_TIMESTAMPS_SQL),
    (jobs.line_issues, validation.LINE_ISSUES_SQL),
    (jobs.ordinal_fit, encoding.ORDINAL_FIT_SQL),
    (jobs.ordinal_encode, encoding.ORDINAL_ENCODE_SQL),
    (jobs.ordinal_decode, encoding.ORDINAL_DECODE_SQL),
    (jobs.priority_dedup, dedup.PRIORITY_DEDUP_SQL),
    (jobs.dedup_conflicts, dedup.DEDUP_CONFLICTS_SQL),
    (jobs.leave_one_out, holdout.LEAVE_ONE_OUT_SQL),
    (jobs.remove_holdout, holdout.REMOVE_HOLDOUT_SQL),
    (jobs.split_lines, holdout.SPLIT_LINES_SQL),
    (jobs.basket_count, holdout.BASKET_COUNT_SQL),
    (jobs.split_sizes, holdout.SPLIT_SIZES_SQL),
    (jobs.cold_keys, holdout.COLD_KEYS_SQL),
    (jobs.user_product_share, ratings.USER_PRODUCT_SHARE_SQL),
    (jobs.user_product_counts, ratings.USER_PRODUCT_COUNTS_SQL),
    (jobs.user_basket_counts, ratings.USER_BASKET_COUNTS_SQL),
    (jobs.user_basket_pairs, ratings.USER_BASKET_PAIRS_SQL),
    (jobs.rate_lines, ratings.RATE_LINES_SQL),
    (jobs.rating_lookup, ratings.RATING_LOOKUP_SQL),
    (jobs.test_ratings, ratings.TEST_RATINGS_SQL),
    (jobs.build_triplets, splitting.BUILD_TRIPLETS_SQL),
    (jobs.rating_summary, splitting.RATING_SUMMARY_SQL),
    (jobs.shuffle_rows, splitting.SHUFFLE_ROWS_SQL),
    (jobs.preview, splitting.PREVIEW_SQL),
    (jobs.interaction_set, splitting.INTERACTION_SET_SQL),
    (jobs.relevance_filter, splitting.RELEVANCE_FILTER_SQL),
    (jobs.evaluation_split, splitting.EVALUATION_SPLIT_SQL),
    (jobs.product_popularity, splitting.PRODUCT_POPULARITY_SQL),
    (jobs.basket_sizes, splitting.BASKET_SIZES_SQL),
    (jobs.popular_fallback, splitting.POPULAR_FALLBACK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)
