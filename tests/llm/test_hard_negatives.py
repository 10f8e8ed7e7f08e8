"""Hard negatives: scores by table lookup are exact, and results equal a plain search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kosar.llm import hard_negatives
from kosar.llm.hard_negatives import bit_planes, scores, subset_tables

SCHEMA = "vec_id long, label int, embedding array<float>, score string, goals int"


@pytest.mark.parametrize("width, largest", [(1, 1), (8, 3), (13, 200), (64, 40_000)])
def test_scores_are_exact(width, largest):
    random = np.random.default_rng(width)
    anchors, rows = (random.integers(-largest, largest + 1, (n, width)) for n in (5, 40))
    rows[0] = -largest
    rows[1] = 0
    assert (scores(subset_tables(anchors), bit_planes(rows)) == rows @ anchors.T).all()


def plain(rows, every, positives=5, negatives=3, low=50, high=95):
    """Each anchor against each row, in one loop."""
    good = {}
    for i, label, vector, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or 0)):
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            good.setdefault(i, (label, [math.floor(256 * float(np.float32(x))) for x in vector]))
    out = []
    for a, (label, vector) in good.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other == label) for i, (other, v) in good.items() if i != a)
        for goal, positive, _ in [s for s in scored if s[2]][:positives]:
            fits = [s for s in scored if not s[2] and low * -goal <= 100 * -s[0] <= high * -goal][:negatives]
            out += [(a, positive, rank + 1, i, -goal, -score) for rank, (score, i, _) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [True, False])
def test_equals_a_plain_search(spark, monkeypatch, blocks):
    if blocks:
        for name, value in {"_LEAST_ROWS": 20, "_MOST_ROWS": 30, "_ANCHORS": 7, "_TABLES": 3, "_TOGETHER": 11}.items():
            monkeypatch.setattr(hard_negatives, name, value)
    random = np.random.default_rng(1)
    centres = random.normal(size=(4, 11))
    rows = []
    for i in range(150):
        vector = (centres[i % 4] + random.normal(size=11)).round(1).tolist()
        rows.append([i, int(random.integers(0, 4)), vector, "x", i])
    rows[10][2], rows[11][1], rows[12][2][3], rows[13][2][0], rows[14][2][1] = None, None, None, math.nan, -math.inf
    rows[20][2], rows[25][2], rows[30][2] = [0.0] * 11, rows[24][2], rows[24][2]
    rows += [[None, 1, [1.0] * 11, None, None], rows[15], [15, 9, [5.0] * 11, None, None]]
    rows[40][2] = rows[40][2][:7]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)
    want = plain(rows, 5)
    assert sorted(map(tuple, found.collect())) == want and len(want) > 100


def test_nothing_to_find(spark):
    rows = [(0, 1, [1.0, 0.0], None, None), (1, 2, [1.0, 0.0], None, None)]
    for some in ([], rows, [(0, 1, [0.0], None, None)], [(1, 1, [1.0], None, None)]):
        assert hard_negatives.hard_negatives(spark.createDataFrame(some, SCHEMA), F.col("vec_id") % 5 == 0).count() == 0


def test_scores_beyond_64_bits_are_refused(spark):
    table = spark.createDataFrame([(0, 1, [1e9], None, None)], SCHEMA)
    with pytest.raises(OverflowError):
        hard_negatives.hard_negatives(table, F.col("vec_id") == 0)
