from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from kosar.llm import quality, toxicity
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def folder():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.1")


def held_out_accuracy(spark, result, folder, label):
    rows = result.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").toPandas()
    ranks = rows.score.rank()
    ones = rows[label] == 1
    auc = (ranks[ones].sum() - ones.sum() * (ones.sum() + 1) / 2) / (ones.sum() * (~ones).sum())
    return auc, (rows.predicted == rows[label]).mean()


def test_quality_on_held_out_documents(spark, folder):
    auc, accuracy = held_out_accuracy(spark, quality.document_quality(spark, folder), folder, "quality")
    assert auc > 0.98 and accuracy > 0.97


def test_toxicity_on_held_out_documents(spark, folder):
    auc, accuracy = held_out_accuracy(spark, toxicity.document_toxicity(spark, folder), folder, "toxic")
    assert auc > 0.95 and accuracy > 0.97


def test_pairwise_sum_equals_the_double_loop():
    rng = np.random.default_rng(2)
    rows = quality.features(pa.array(["a b c a", "", "Some MORE words here!"]))
    machine = quality.FactorisationMachine(
        0.3, rng.normal(size=quality.N_FEATURES), rng.normal(size=(quality.N_FEATURES, 4))
    )
    margins, _ = machine.margins(rows)
    for i, (a, b) in enumerate(zip(rows.first, rows.first[1:])):
        index, value = rows.index[a:b], rows.value[a:b]
        total = 0.3 + sum(machine.weight[index] * value)
        for p in range(b - a):
            for q in range(p):
                total += machine.vector[index[p]] @ machine.vector[index[q]] * value[p] * value[q]
        assert margins[i] == pytest.approx(total, rel=1e-4, abs=1e-4)


def test_classifiers_with_odd_rows_and_without_labels(spark, documents_of):
    documents = documents_of(ODD_TEXTS)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scores = quality.scored(documents, quality.quality_model(documents, none), keep_text=True).collect()
    assert len(scores) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in scores)
    lexicon = toxicity.toxicity_lexicon(documents, none)
    scores = toxicity.scored(documents, lexicon).collect()
    assert len(scores) == len(ODD_TEXTS) and all(r.score < 0.5 for r in scores)


def test_folding_and_exceptions():
    # Insults and disguises are made up for the test.
    lexicon = toxicity.Lexicon({" idiot ": 5.0, " scum": 5.0, " trash ": 5.0}, {" trash can "})
    assert toxicity.folded("You 1D10T,  ѕсum-bag!") == " you idiot scum bag "
    assert lexicon.density("you 1D10T") == pytest.approx(lexicon.density("you idiot"))
    assert lexicon.density("the trash can is full") == 0 < lexicon.density("you are trash")
    assert lexicon.density("idiotic") == 0 < lexicon.density("scumbag")
    assert lexicon.density("idiot " + "word " * 100) < lexicon.density("idiot")


def test_words_of_clean_texts_alone_become_exceptions(spark, documents_of):
    # Insults are made up for the test.
    toxic = [f"you grumbo {a} grumbohead" for a in "abcdefghijklmnop" * 2]
    clean = [f"the grumbolian sea is calm and blue today {a}" for a in "abcdefghijklmnop" * 8]
    texts = toxic + clean + ["long" * 50, None]
    labels = spark.createDataFrame([(i, int(i < len(toxic))) for i in range(len(texts))], "doc_id long, toxic int")
    lexicon = toxicity.toxicity_lexicon(documents_of(texts), labels)
    assert any(entry.startswith(" grumb") for entry in lexicon.weights)
    assert lexicon.density("the grumbolian coast") == 0 < lexicon.density("a grumbohead")
    assert len(toxicity.toxicity_lexicon(documents_of(texts), labels, entries=1).weights) <= 1 + len(toxicity.INSULTS)


def test_matches_equal_a_search_at_every_position():
    # Words are made up for the test.
    rng = random.Random(5)
    lexicon = toxicity.Lexicon({" ab": 2.0, " abba ": 3.0, " ba ": 1.0, " bab": 4.0}, {" abab ", " ba ab "})
    for _ in range(300):
        text = " ".join("".join(rng.choice("ab") for _ in range(rng.randint(1, 5))) for _ in range(rng.randint(0, 9)))
        whole = toxicity.folded(text)
        spared = [(i, i + len(e)) for e in lexicon.exceptions for i in range(len(whole)) if whole.startswith(e, i)]
        total = sum(
            weight
            for entry, weight in lexicon.weights.items()
            for i in range(len(whole))
            if whole.startswith(entry, i) and not any(a <= i and i + len(entry) <= b for a, b in spared)
        )
        assert lexicon.density(text) == pytest.approx(total / (len(text.split()) + 30) ** 0.5)
