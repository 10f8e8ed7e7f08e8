"""Quality rules: every measure against a plain loop, thresholds, and odd texts."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from kosar.llm.quality_rules import Rule, judged

# Invented texts, some of them junk on purpose.
TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "a b a b a b",
    "a a a a",
    "x y z x y z q",
    "ab c a bc ab c",
    "the end\n\n  \nthe end\n the end\nthe end",
    "# * $ % & | < > #tag a#b\x1fc d",
    "Größe passt 𝒳 çà",
    " ".join(f"word{i}" for i in range(49)),
    "The cat and " + " ".join(f"word{i}" for i in range(47)),
    "The cat and " + " ".join(f"word{i % 40}" for i in range(97)),
    " ".join(f"word{i * i % 5003}" for i in range(60_000)) + " and the",
    "the and " + "###### " * 60,
    "\r\n".join(["the same line and more"] * 30),
]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {j for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for j in range(i, i + 3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "clash", -1) for i, text in enumerate([*TEXTS, TEXTS[4]])] + [(None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, n_words int")


def test_measures_equal_a_plain_loop(documents):
    rows = judged(documents).collect()
    assert len(rows) == len(TEXTS) + 2
    for row in rows:
        text = "no id" if row["doc_id"] is None else [*TEXTS, TEXTS[4]][row["doc_id"]]
        assert tuple(row)[1:7] == plain(text), text and text[:40]
        assert row["kept"] == (not row["failed"])


def test_verdicts(documents):
    failed = {row["doc_id"]: row["failed"] for row in judged(documents).collect()}
    assert failed[0] == failed[1] == ["length", "stop words"]
    assert failed[11] == ["length", "stop words"] and failed[12] == []
    assert failed[13] == failed[14] == ["repeated phrases"]
    assert failed[15] == ["repeated phrases", "symbols"]
    assert failed[16] == ["repeated phrases", "repeated lines"]


def test_own_thresholds_and_bounds(documents):
    exact = judged(documents, [Rule("six", "n_words", "one", 6, 6)], [])
    assert {row["doc_id"] for row in exact.where("kept").collect()} == {4, 7, 17}
    assert judged(documents, [], []).where("not kept").count() == 0


def test_empty_table(documents):
    assert judged(documents.limit(0)).count() == 0
