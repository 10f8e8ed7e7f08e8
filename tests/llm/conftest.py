from __future__ import annotations

import random

import pytest

# Texts made up for the tests: several languages, odd characters, empty and very long texts.
ODD_TEXTS = [None, "", " \t\n", "one", "One two", "Ünï çødé \u00a0 文字 🙂", "a" * 5000, "x y " * 3000, "\x00\x1f tab\there", "1984 !!! ???"]


@pytest.fixture(scope="session")
def prose():
    """A function that makes a text of so many words from a seed."""

    def make(words: int, seed: int) -> str:
        rng = random.Random(seed)
        syllables = ["ta", "ri", "mo", "len", "ka", "su", "vi", "nor", "pé", "zu"]
        return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def documents_of(spark):
    """A function that makes a table of documents, with extra columns whose names clash with results."""

    def make(texts: list, ids: list | None = None):
        ids = list(range(len(texts))) if ids is None else ids
        rows = [(i, t, "score", None, 7, "row") for i, t in zip(ids, texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, score string, lang string, n_chars long, `row` string")

    return make
