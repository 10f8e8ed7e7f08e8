"""Stages of the corpus pipeline on documents without an id and with repeated ones."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_one_row_of_each_group_of_near_duplicates_stays(spark, documents_of, prose):
    a, b, c, d = (prose(200, n) for n in range(4))
    docs = documents_of([a, a, a, b, c, c, d, d], [3, 3, None, None, None, None, 3, 2])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(3, a), (None, b), (None, c), (2, d)])


def test_repeated_passages_leave_rows_without_an_id(spark, documents_of, prose):
    a, b = prose(80, 1), prose(90, 2)
    docs = documents_of([a, a, b, a], [1, 2, 2, None])
    kept = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, a), (2, b), (None, a)])


def test_rows_are_contaminated_by_their_own_text(spark, documents_of, prose, tmp_path):
    clean, leaked = prose(60, 1), prose(60, 2)
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents_of([clean, leaked, leaked, clean], [1, 1, None, None])
    kept = corpus_pipeline.remove_contaminated_documents(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, clean), (None, clean)])
