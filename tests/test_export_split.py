"""Every column of a CSV export reaches the train and test lines."""

from __future__ import annotations

import os
import tempfile

import pytest

from kosar.config import work_path
from kosar.plans.export_split import column_names, split_export

KNOWN = ["objectId", "cetliId.objectId", "owner.objectId", "product", "selected", "createdAt", "updatedAt"]
TIME = "2026-01-02T03:04:05.678Z"


def write_csv(header, rows):
    """A CSV file in which None is an empty field and every text is quoted."""
    folder = tempfile.mkdtemp(prefix="kosar-export-")

    def field(value):
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8", newline="") as file:
        for row in [header, *rows]:
            file.write(",".join(map(field, row)) + "\n")
    return folder


def split(spark, header, rows):
    out = split_export(spark, write_csv(header, rows), work_path(spark, "export-split-test"))
    return out.columns, sorted((tuple(r) for r in out.collect()), key=lambda r: r[:2])


def test_added_columns_come_back_as_they_were(spark):
    header = ["note, with comma", *KNOWN, "a.b `c`", "is_test", "Basket", "note", "note", None]
    odd = ['two\nlines, "quoted"', "", None, "  padded  "]
    rows = [
        ["x", "l1", "b1", "u1", "alma", "false", TIME, "N/A", "lost", "0", "p", "q", "r", "s"],
        [odd[0], "l2", "b1", "u1", "alma", "TRUE", "2026", None, odd[1], odd[2], odd[3], "q2", "r2", "s2"],
        [None, "l3", "b1", "u1", "tej", None, TIME, TIME, None, "", None, "", None, ""],
        ["no owner", "l4", "b1", None, "zab", None, TIME, TIME, None, "", None, "", None, ""],
    ]
    columns, found = split(spark, header, rows)
    assert columns == [
        "basket", "product", "line_id", "user_key", "selected", "created_at", "updated_at",
        "note, with comma", "a.b `c`", "is_test_2", "Basket_2", "note", "note_2", "added", "is_test",
    ]
    assert [r[:3] for r in found] == [("b1", "alma", "l2"), ("b1", "tej", "l3")]
    assert found[0][5:14] == (None, None, odd[0], odd[1], odd[2], odd[3], "q2", "r2", "s2")
    assert found[1][7:14] == (None, None, "", None, "", None, "")
    assert sorted(r[-1] for r in found) == [False, True]


def test_order_of_columns_does_not_matter_and_none_need_be_added(spark):
    row = dict(zip(KNOWN, ["l1", "b1", "u1", "alma", "true", TIME, TIME]))
    columns, found = split(spark, KNOWN[::-1], [[row[name] for name in KNOWN[::-1]]])
    assert columns[-2:] == ["updated_at", "is_test"]
    assert found[0][:5] == ("b1", "alma", "l1", "u1", True)


def test_many_columns_and_no_lines(spark):
    columns, found = split(spark, [*KNOWN, *[f"extra {i}" for i in range(300)]], [])
    assert len(columns) == 308 and found == []


def test_missing_column_is_named(spark):
    with pytest.raises(ValueError, match="owner.objectId"):
        split(spark, [name for name in KNOWN if name != "owner.objectId"], [])


def test_column_names():
    assert column_names(["A", "a", "a_2", "", "x"], ["X"]) == ["A", "a_2", "a_2_2", "added", "x_2"]
