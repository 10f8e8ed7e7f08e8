"""One spelling for each product, so that training sees one product instead of several.

People type a product in many ways: capitalised, in upper case, with blanks
around it, with accents composed or not. Two texts are spellings of one
product if they are equal after normalisation to NFC, lower-casing and
trimming, with each run of white space as one space. Accents, punctuation,
digits and the order of words tell products apart. The empty text is a
product too, and blank texts are its spellings.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosar.config import ship_package
from kosar.operators.skew import ROWS_PER_TASK, hot_keys, salted_join
from kosar.operators.validation import VALID_LINES_CTE, valid_lines

# The characters with the Unicode property White_Space, as a regular expression lists them.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_BLANKS = re.compile(f"[{WHITE_SPACE}]+")


def plain_spelling(product: str) -> str:
    """The text that all spellings of a product have in common."""
    return _BLANKS.sub(" ", unicodedata.normalize("NFC", product).lower()).strip(" ")


def _plain_spellings(products: pd.Series) -> pd.Series:
    return products.map(plain_spelling)


def spelling_table(lines: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``(product, merged, lines)`` for each distinct product text on valid lines.

    ``merged`` is the spelling with the most lines in its group, of equally
    common ones the smallest by its bytes. Identical rows count once. Texts
    are compared once each, however many lines have them.
    """
    ship_package(lines.sparkSession)
    plain = F.pandas_udf(_plain_spellings, "string")
    counts = valid_lines(lines).distinct().groupBy("product").agg(F.count(F.lit(1)).alias("lines"))
    counts = counts.withColumn("plain", plain("product"))
    best = counts.groupBy("plain").agg(
        F.min(F.struct(-F.col("lines"), F.col("product").alias("merged")))["merged"].alias("merged"),
        F.count(F.lit(1)).alias("spellings"),
    )
    hot = hot_keys(best, ["plain"], "spellings", rows_per_task)
    return salted_join(counts, best.drop("spellings"), ["plain"], hot, [F.col("product")]).select(
        "product", "merged", "lines"
    )


def merge_spellings(lines: DataFrame, table_path: str, lines_path: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Write the spelling table and the valid lines with merged product names; returns the table.

    The written lines have the columns of ``lines`` and hold identical rows
    once. They can be prepared, split and trained on like any others. Merging
    them again changes nothing.
    """
    spark = lines.sparkSession
    spelling_table(lines, rows_per_task).write.mode("overwrite").parquet(table_path)
    table = spark.read.parquet(table_path)
    changed = table.where(F.col("product") != F.col("merged"))
    hot = hot_keys(changed, ["product"], "lines", rows_per_task)
    merged = salted_join(
        valid_lines(lines).distinct(), changed.select("product", "merged"), ["product"], hot, [F.col("line_id")], "left"
    )
    merged.withColumn("product", F.coalesce("merged", "product")).select(*lines.columns).write.mode("overwrite").parquet(
        lines_path
    )
    return table


# DuckDB reference SQL. The list holds the characters that Unicode calls White_Space.
MERGE_SPELLINGS_SQL = rf"""
WITH {VALID_LINES_CTE},
counts AS (SELECT product, count(*) AS lines FROM (SELECT DISTINCT * FROM valid) GROUP BY product),
plain AS (
  SELECT product, lines, trim(regexp_replace(lower(nfc_normalize(product)),
         '[\t\n\x0B\f\r \x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+', ' ', 'g'), ' ') AS plain
  FROM counts
)
SELECT product, first_value(product) OVER (PARTITION BY plain ORDER BY lines DESC, product) AS merged, lines
FROM plain
"""
