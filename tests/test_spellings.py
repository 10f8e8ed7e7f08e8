"""Merged spellings: worked groups, a second merge, and reference SQL."""

from __future__ import annotations

import pytest

from kosar.config import work_path
from kosar.operators.spellings import MERGE_SPELLINGS_SQL, merge_spellings, plain_spelling, spelling_table
from kosar.schema import BASKET_LINES
from kosar.sources import tables
from tests.support import assert_same_rows, duck

COMPOSED, DECOMPOSED = "k\u00f6rte", "ko\u0308rte"

# Invented names: (product, lines, the spelling it becomes).
TYPED = [
    (COMPOSED, 1, DECOMPOSED),
    (DECOMPOSED, 3, DECOMPOSED),
    ("KÖRTE ", 2, DECOMPOSED),
    ("korte", 1, "korte"),
    ("Tej", 2, "Tej"),
    ("tej", 2, "Tej"),
    (" tej ", 1, "Tej"),
    ("zsemle  2\tdb", 1, "zsemle  2\tdb"),
    ("zsemle\u30002 db", 1, "zsemle  2\tdb"),
    ("zsemle 2db", 1, "zsemle 2db"),
    ("", 1, ""),
    ("  ", 1, ""),
    ("a\u200bb", 1, "a\u200bb"),
    ("ab", 1, "ab"),
    ("ΟΣ", 1, "ΟΣ"),
    ("ος", 1, "ΟΣ"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(f"{i}-{n}", f"b{n}", "u", p, None, None, None) for i, (p, count, _) in enumerate(TYPED) for n in range(count)]
    rows += [rows[0], rows[0], ("x", None, "u", COMPOSED, None, None, None), ("y", "b", "u", None, None, None, None)]
    return spark.createDataFrame(rows, BASKET_LINES)


@pytest.mark.parametrize("rows_per_task", [1, 1000])
def test_worked_groups_and_second_merge(spark, lines, rows_per_task):
    root = work_path(spark, "spellings-test")
    table = merge_spellings(lines, f"{root}/table", f"{root}/lines", rows_per_task)
    assert sorted((r["product"], r["lines"], r["merged"]) for r in table.collect()) == sorted(TYPED)
    merged = spark.read.parquet(f"{root}/lines")
    assert merged.columns == lines.columns
    want = sorted((f"{i}-{n}", to) for i, (_, count, to) in enumerate(TYPED) for n in range(count))
    assert sorted((r["line_id"], r["product"]) for r in merged.collect()) == want
    assert spelling_table(merged).where("product != merged").count() == 0


def test_no_lines(spark):
    assert spelling_table(spark.createDataFrame([], BASKET_LINES)).count() == 0


def test_only_white_space_is_trimmed():
    assert plain_spelling("\x1f A \x85 B ") == "\x1f a b"


def test_table_matches_sql(spark, odd):
    assert_same_rows(spelling_table(tables.basket_lines(spark, odd)), duck(odd), MERGE_SPELLINGS_SQL)
