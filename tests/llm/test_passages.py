"""Repeated passages and benchmark passages against plain loops over all windows."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest

from kosar.llm import decontamination as dc
from kosar.llm import repeated_passages as rp
from tests.llm.conftest import ODD_TEXTS

UNSPACED = re.compile(r"[^\x20\x09-\x0D]+")


def kept_words(texts: list, ids: list) -> list[str]:
    words = [UNSPACED.findall(t or "") for t in texts]
    first: dict[tuple, int] = {}
    for i, w in sorted(zip(ids, words), key=lambda x: x[0]):
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j : j + 50]), i)
    out = []
    for i, w in zip(ids, words):
        gone = {k for j in range(len(w) - 49) if first[tuple(w[j : j + 50])] < i for k in range(j, j + 50)}
        out.append(" ".join(x for k, x in enumerate(w) if k not in gone))
    return out


@pytest.mark.parametrize("group_suffixes", [rp.GROUP_SUFFIXES, 60, 1])
def test_repeats_match_brute_force(documents_of, prose, group_suffixes):
    shared, short = prose(70, 100), prose(49, 101)
    texts = ODD_TEXTS + [f"{prose(30 + s, s)}\n{shared}  {short}\t{prose(40, s + 50)}" for s in range(8)]
    texts += [prose(200, 9), prose(200, 9), shared, short, short, prose(50, 4), prose(50, 4) + " tail", "x y " * 2000]
    texts += [f"{prose(9, s)} " + "one line that comes again and again " * 20 for s in range(3)]
    texts += [prose(90, 11) + " " + prose(90, 12), prose(90, 12) + " " + prose(90, 11)]
    ids = [1000 - 7 * i for i in range(len(texts))]
    rows = {r.doc_id: r for r in rp.without_repeats(documents_of(texts, ids), group_suffixes=group_suffixes).collect()}
    assert len(rows) == len(texts)
    for i, text, kept in zip(ids, texts, kept_words(texts, ids)):
        assert " ".join(UNSPACED.findall(rows[i].text or "")) == kept
        assert rows[i].n_words - rows[i].n_removed == len(kept.split(" ")) - (not kept)
        assert rows[i].n_removed or rows[i].text == text
        assert rows[i].row.score == "score" and rows[i].row.row == "row"


def test_each_maximal_repeat_of_a_subtree_is_one_range():
    def branch(i: int, at: int, suffixes: list[int]) -> dict:
        return {"doc_id": i, "mark": 0, "at": at, "prefix": 7, "suffixes": suffixes}

    kind = pa.schema([("doc_id", pa.int64()), ("mark", pa.int64()), ("at", pa.int32()), ("prefix", pa.int64()), ("suffixes", pa.list_(pa.int64()))])
    group = pa.RecordBatch.from_pylist(
        [branch(5, 10, [1, 2, 3, 9, 4]), branch(2, 0, [2, 3]), branch(3, 7, [4]), branch(5, 40, [3]), branch(5, 41, [2]), branch(5, 92, [3])], kind
    )
    found = [tuple(r.values()) for r in rp._repeats(group, 50).to_pylist()]
    assert found == [(5, 0, 11, 91), (5, 0, 92, 142)]


def test_repeats_in_empty_tables_and_equal_ids(documents_of, prose):
    assert rp.without_repeats(documents_of([])).count() == 0
    text = prose(80, 1)
    rows = rp.without_repeats(documents_of([text, text, text], [5, 5, None])).collect()
    assert [r.n_removed for r in rows] == [0, 0, 0]


def test_texts_with_equal_ids_are_cut_apart(documents_of, prose):
    first, own, short = prose(80, 1), prose(200, 2), prose(60, 3)
    texts = [first, first, own, f"{own} {first}", short]
    rows = rp.without_repeats(documents_of(texts, [1, 5, 5, 5, 5])).collect()
    assert sorted((r.n_words, r.n_removed) for r in rows) == [(60, 0), (80, 0), (80, 80), (200, 0), (280, 80)]
    assert {r.text for r in rows} == {first, "", own, short}


@pytest.fixture(scope="module")
def benchmark(spark, prose):
    items = [(i, prose(20 + i, 500 + i)) for i in range(6)] + [(6, "seldom seen words"), (7, None), (8, ""), (None, prose(15, 900))]
    items += [(9, prose(20, 500)), (9, prose(6, 901)), (0, prose(20, 500))]
    return spark.createDataFrame(items, "item_id long, text string")


def test_overlap_matches_brute_force(documents_of, benchmark, prose):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    windows: dict[tuple, set] = {}
    for item, text in benchmark.collect():
        words = word.findall((text or "").translate(lower))
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(item)
    texts = ODD_TEXTS + [prose(400, 1), "Seldom-seen: WORDS!", prose(30, 2) + " seldom seen, words " + prose(300, 3)]
    for i, (_, text) in enumerate(benchmark.collect()):
        words = (text or "").split()
        texts += [f"{prose(50, i)} {' '.join(words[3:16])} {prose(20, i)}", f"{prose(9, i)}. {(text or '').upper()}", " ".join(words[:12])]
    got = {r.doc_id: r for r in dc.benchmark_overlap(documents_of(texts), benchmark).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = word.findall((text or "").translate(lower))
        hit, items = set(), set()
        for n in {len(w) for w in windows}:
            for j in range(len(words) - n + 1):
                if found := windows.get(tuple(words[j : j + n])):
                    hit.update(range(j, j + n))
                    items |= found
        expected = (len(words), len(hit), sorted(str(x) for x in items if x is not None), bool(hit) and 20 * len(hit) >= len(words))
        assert (got[i].n_words, got[i].n_hit, got[i]["items"], got[i].contaminated) == expected


def test_overlap_with_empty_tables(documents_of, benchmark, prose):
    assert dc.benchmark_overlap(documents_of([]), benchmark).count() == 0
    row = dc.benchmark_overlap(documents_of([prose(50, 1)]), benchmark.limit(0)).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (50, 0, False)
