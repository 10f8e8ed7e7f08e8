"""Due dates: worked rows and reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from kosar.operators.repurchase import DUE_PRODUCTS_SQL, due_products
from kosar.schema import BASKET_LINES
from kosar.sources import tables
from tests.support import assert_same_rows, duck


def test_worked_rows(spark):
    # Invented lines: (owner, product, time of creation).
    times = {
        ("u", "tej"): ["2026-01-01T23:59:59Z", "2026-01-05T00:00:00Z", "2026-01-05T09:00:00.5Z", "2026-01-08T00:00:00Z"],
        ("u", ""): ["2026-02-27T10:00:00Z", "2026-03-01T10:00:00Z"],
        ("v", "tej"): ["2026-01-01T10:00:00Z", "2026-01-01T11:00:00Z", "2026-02-30T10:00:00Z", "N/A", None],
        ("v", "Tej"): [f"2026-01-{day:02d}T10:00:00Z" for day in (30, 1, 2, 12)],
    }
    rows = [(f"{i}", f"b{i}", u, p, None, t, None) for (u, p), ts in times.items() for i, t in enumerate(ts)]
    rows += [rows[0], ("x", None, "u", "tej", True, "2026-05-01T10:00:00Z", None), ("y", "b", None, "tej", True, "2026-05-01T10:00:00Z", None)]
    got = {(r.user_key, r["product"]): tuple(r)[2:] for r in due_products(spark.createDataFrame(rows, BASKET_LINES)).collect()}
    assert got == {
        ("u", "tej"): (3, dt.date(2026, 1, 8), 3.5, dt.date(2026, 1, 12)),
        ("u", ""): (2, dt.date(2026, 3, 1), 2.0, dt.date(2026, 3, 3)),
        ("v", "Tej"): (4, dt.date(2026, 1, 30), 10.0, dt.date(2026, 2, 9)),
    }
    assert due_products(spark.createDataFrame([], BASKET_LINES)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_sql(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(due_products(tables.basket_lines(spark, path)), duck(path), DUE_PRODUCTS_SQL)
