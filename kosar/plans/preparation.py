"""The preprocessing job: validate, encode, parse times, save dictionaries.

    lines (declared schema) -> quarantine rows missing a key (with reason)
        -> fit product / basket / owner dictionaries on the valid lines
        -> attach codes, parse created/updated strictly (bad text -> null)
        -> write dictionaries, prepared lines and the quarantine table
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kosar.operators import encoding, validation
from kosar.sources import store

PREPARED_COLUMNS = [
    "line_id",
    "basket",
    "user_key",
    "product",
    "selected",
    "created_at",
    "updated_at",
    "basket_id",
    "user_id",
    "product_id",
]


@dataclass
class PreparedPaths:
    lines: str
    rejected: str
    dictionaries: str

    @classmethod
    def under(cls, root: str) -> "PreparedPaths":
        return cls(f"{root}/prepared_lines", f"{root}/quarantine", f"{root}/dictionaries")


def prepare_lines(spark: SparkSession, lines: DataFrame, paths: PreparedPaths) -> DataFrame:
    """Run the job and return the prepared lines as written."""
    accepted, rejected = validation.quarantine(lines)
    fitted = encoding.ordinal_fit(accepted)
    store.write_dictionaries(fitted, paths.dictionaries)
    fitted = store.read_dictionaries(spark, paths.dictionaries)
    prepared = validation.with_parsed_times(encoding.ordinal_encode(accepted, fitted))
    prepared.select(*PREPARED_COLUMNS).write.mode("overwrite").parquet(paths.lines)
    rejected.write.mode("overwrite").parquet(paths.rejected)
    return spark.read.parquet(paths.lines)


# DuckDB reference SQL: valid lines with codes and strictly parsed times.
def _prepare_sql() -> str:
    from kosar.operators.encoding import DICTIONARIES_CTE
    from kosar.operators.validation import strict_time_sql

    return f"""
WITH valid AS (SELECT * FROM basket_lines
               WHERE basket IS NOT NULL AND user_key IS NOT NULL AND product IS NOT NULL),
{DICTIONARIES_CTE}
SELECT v.line_id, v.basket, v.user_key, v.product, v.selected,
       {strict_time_sql('v.created_at')} AS created_at, {strict_time_sql('v.updated_at')} AS updated_at,
       b.code AS basket_id, u.code AS user_id, p.code AS product_id
FROM valid v
JOIN dict b ON b.dictionary = 'basket' AND b.key = v.basket
JOIN dict u ON u.dictionary = 'user' AND u.key = v.user_key
JOIN dict p ON p.dictionary = 'product' AND p.key = v.product
"""


PREPARE_LINES_SQL = _prepare_sql()
