"""Strict time parsing and the CSV export reader."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from kosar.functions.times import parse_strict
from kosar.sources.csv_export import read_export


def test_strict_time_layout(spark):
    cases = {
        "2025-01-07T13:06:44.123Z": dt.datetime(2025, 1, 7, 13, 6, 44, 123000),
        "2025-01-07T13:06:44Z": dt.datetime(2025, 1, 7, 13, 6, 44),
        "2025-01-07T13:06:44.123456Z": dt.datetime(2025, 1, 7, 13, 6, 44, 123456),
        "2026-02-30T00:00:00Z": None,
        "2025-13-01T00:00:00Z": None,
        "2025-01-07T24:00:00Z": None,
        "2025-01-07T13:06:44.1234567Z": None,
        " 2025-01-07T13:06:44Z": None,
        "2025-01-07 13:06:44": None,
        "1741420800000": None,
        "N/A": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = {r["t"]: r["p"] for r in df.select("t", parse_strict(F.col("t")).alias("p")).collect()}
    assert got == cases


def test_csv_export_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="kosar-csv-")
    # Invented export rows: a comma, a quote, a line break, padding, a null
    # and an empty product, and selected in mixed case or unparseable.
    text = (
        "objectId,cetliId.objectId,owner.objectId,product,selected,createdAt,updatedAt\n"
        'l1,b1,u1,"tej 0,5 l",TRUE,2025-01-01T00:00:00.000Z,N/A\n'
        'l2,b1,u1,"say ""cheese""",false,,\n'
        'l3,b2,u2,"two\nlines",yes,x,y\n'
        'l4,b2,,"  padded ",False,,\n'
        'l5,b3,u3,"",true,,\n'
        "l6,b3,u3,,true,,\n"
    )
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = {r["line_id"]: r for r in read_export(spark, folder).collect()}
    assert rows["l1"]["product"] == "tej 0,5 l" and rows["l1"]["selected"] is True
    assert rows["l1"]["updated_at"] == "N/A"
    assert rows["l2"]["product"] == 'say "cheese"' and rows["l2"]["created_at"] is None
    assert rows["l3"]["product"] == "two\nlines" and rows["l3"]["selected"] is None
    assert rows["l4"]["product"] == "  padded " and rows["l4"]["user_key"] is None
    assert rows["l5"]["product"] == ""
    assert rows["l6"]["product"] is None
    assert len(rows) == 6
