"""Phrases by dynamic itemset counting equal those of a plain count of everything."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from kosar.llm import collocations as module
from kosar.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, key int, n string"


def plain(rows, threshold, first=2000, inside=100):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        common = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= threshold}
        covered = set()
        for phrase, a in common.items():
            for i in range(len(phrase)):
                for j in range(i + 2, len(phrase) + 1):
                    if j - i < len(phrase) and 100 * a >= inside * found[phrase[i:j]]:
                        covered.add(phrase[i:j])
        best = []
        for phrase, a in common.items():
            if phrase not in covered:
                score, k = min((1000 * a * total[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
                best.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:first]):
            out.append((lang, rank + 1, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    # Invented texts from few words, so that phrases of every length repeat.
    dice = random.Random(3)
    words = ["The", "the", "cat", "sat", "on", "a mat", "é", "É", "x-y", "…"]
    rows = []
    for i in range(120):
        text = "".join(dice.choice(words) + dice.choice([" ", " ", " ", "\t", "  ", ", ", ".\n"]) for _ in range(dice.randrange(60)))
        rows.append((i, text, dice.choice(["en", "de", None, "und", ""]), i, "x"))
    rows += [(500, None, "en", None, None), (501, "", None, None, None), (None, " \t.,\n", "fr", None, None)]
    return rows + [(502, "go on and on and on and on " * 3000, "en", 1, "x"), rows[0], rows[0]]


@pytest.mark.parametrize("threshold, shards, first, inside, bits", [(4, 4, 2000, 100, 20), (9, 1, 5, 60, 20), (3, 3, 50, 100, 15)])
def test_equals_a_plain_count(spark, rows, threshold, shards, first, inside, bits):
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(5), threshold, first, inside, shards, bits)
    want = plain(rows, threshold, first, inside)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 10


def test_counts_passed_on_early_change_nothing(spark, rows, monkeypatch):
    table = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    whole = list(module._count(iter(table.selectExpr("coalesce(lang, 'und') as lang", "text", "cast(key as long) as doc").fillna(0).toArrow().to_batches()), 0, 1, 15, _Value()))
    monkeypatch.setattr(module, "_GATHERED", 5)
    monkeypatch.setattr(module, "slices", lambda batches, column: (batch.slice(i, 1) for batch in batches for i in range(len(batch))))
    parts = list(module._count(iter(table.selectExpr("coalesce(lang, 'und') as lang", "text", "cast(key as long) as doc").fillna(0).toArrow().to_batches()), 0, 1, 15, _Value()))
    assert len(parts) > len(whole) == 1

    def summed(batches):
        totals = Counter()
        for batch in batches:
            for row in batch.to_pylist():
                totals[row["key"], row["size"], row["since"]] += row["n"]
        return totals

    assert summed(whole) == summed(parts)


class _Value:
    """A filter in which every phrase is common from the start."""

    value = module.np.zeros(1 << 15, module.np.uint8)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA), bits=15).count() == 0


def test_large_products_are_exact(spark):
    a, n, left, right = 10**13 + 7, 10**16 + 1, 10**14 + 3, 10**15 + 9
    score = spark.range(1).select(module.exact_score(*map(module.F.lit, (a, n, left, right)))).first()[0]
    assert score == 1000 * a * n // (left * right)
