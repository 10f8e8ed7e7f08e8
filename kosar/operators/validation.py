"""Validation of basket lines: quarantine, time parsing and issue counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosar.functions.times import is_bad_time, parse_strict

KEY_COLUMNS = ("basket", "user_key", "product")

# Rejection reasons in priority order: the first that applies is reported.
REJECT_REASONS = [
    ("null_basket", "basket"),
    ("null_user", "user_key"),
    ("null_product", "product"),
]

# Data-quality issues reported by line_issues, in report order.
LINE_ISSUES = [
    "null_basket",
    "null_user",
    "null_product",
    "empty_product",
    "null_selected",
    "null_created_at",
    "bad_created_at",
    "bad_updated_at",
    "updated_before_created",
    "replayed_row",
    "duplicate_key",
    "shared_basket",
]


def is_valid():
    """A line is valid when basket, owner and product are all present."""
    return F.col("basket").isNotNull() & F.col("user_key").isNotNull() & F.col("product").isNotNull()


def valid_lines(lines: DataFrame) -> DataFrame:
    """Lines with a basket, an owner and a product. The empty string is a value."""
    return lines.where(is_valid())


def reject_reason():
    expr = F.lit(None).cast("string")
    for reason, column in reversed(REJECT_REASONS):
        expr = F.when(F.col(column).isNull(), F.lit(reason)).otherwise(expr)
    return expr


def quarantine(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into (accepted, rejected-with-reason).

    One pass decides the reason; both outputs are filters of it, so repeated
    input rows stay repeated and accepted plus rejected equals the input.
    """
    tagged = lines.withColumn("reason", reject_reason())
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return accepted, rejected


def with_parsed_times(lines: DataFrame) -> DataFrame:
    """Replace the time text with UTC timestamps (null when unparseable)."""
    return lines.withColumn("created_at", parse_strict(F.col("created_at"))).withColumn(
        "updated_at", parse_strict(F.col("updated_at"))
    )


def parse_timestamps(lines: DataFrame) -> DataFrame:
    """Per line: parsed times and flags for non-null text that did not parse."""
    created = parse_strict(F.col("created_at"))
    updated = parse_strict(F.col("updated_at"))
    return lines.select(
        "line_id",
        created.alias("created_at"),
        updated.alias("updated_at"),
        is_bad_time(F.col("created_at"), created).alias("created_bad"),
        is_bad_time(F.col("updated_at"), updated).alias("updated_bad"),
    )


def line_issues(lines: DataFrame) -> DataFrame:
    """Count each data-quality issue; every issue is listed, zeros included.

    Row-level issues come from one scan with conditional sums. Copies,
    duplicate keys and shared baskets each need one grouping, always
    partially aggregated before the shuffle so a hot key cannot pile up in
    a single task.
    """
    created = parse_strict(F.col("created_at"))
    updated = parse_strict(F.col("updated_at"))

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    row_level = lines.agg(
        n(F.col("basket").isNull()).alias("null_basket"),
        n(F.col("user_key").isNull()).alias("null_user"),
        n(F.col("product").isNull()).alias("null_product"),
        n(F.col("product") == "").alias("empty_product"),
        n(F.col("selected").isNull()).alias("null_selected"),
        n(F.col("created_at").isNull()).alias("null_created_at"),
        n(is_bad_time(F.col("created_at"), created)).alias("bad_created_at"),
        n(is_bad_time(F.col("updated_at"), updated)).alias("bad_updated_at"),
        n(updated < created).alias("updated_before_created"),
    )
    copies = (
        lines.groupBy(*lines.columns)
        .count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("replayed_row"))
    )
    distinct_valid = valid_lines(lines).distinct()
    duplicate_keys = (
        distinct_valid.groupBy("basket", "product")
        .count()
        .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("duplicate_key"))
    )
    shared = (
        valid_lines(lines)
        .select("basket", "user_key")
        .distinct()
        .groupBy("basket")
        .count()
        .agg(n(F.col("count") >= 2).alias("shared_basket"))
    )
    wide = row_level.crossJoin(copies).crossJoin(duplicate_keys).crossJoin(shared)
    stack = ", ".join(f"'{name}', coalesce(`{name}`, 0L)" for name in LINE_ISSUES)
    return wide.selectExpr(f"stack({len(LINE_ISSUES)}, {stack}) as (issue, rows)")


# DuckDB reference SQL over the input tables registered as views.

# Strict time parse of a text column: the export layout, hours below 24.
def strict_time_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, "
        r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z')"
        f" AND substr({column}, 12, 2) < '24'"
        f" THEN try_cast(replace(rtrim({column}, 'Z'), 'T', ' ') AS TIMESTAMP) END"
    )


VALID_LINES_CTE = """valid AS (
  SELECT * FROM basket_lines
  WHERE basket IS NOT NULL AND user_key IS NOT NULL AND product IS NOT NULL
)"""

VALIDATE_LINES_SQL = """
SELECT line_id, basket, user_key, product, selected, created_at, updated_at,
       CASE WHEN basket IS NULL THEN 'null_basket'
            WHEN user_key IS NULL THEN 'null_user'
            ELSE 'null_product' END AS reason
FROM basket_lines
WHERE basket IS NULL OR user_key IS NULL OR product IS NULL
"""

PARSE_TIMESTAMPS_SQL = f"""
SELECT line_id, created AS created_at, updated AS updated_at,
       raw_created IS NOT NULL AND created IS NULL AS created_bad,
       raw_updated IS NOT NULL AND updated IS NULL AS updated_bad
FROM (SELECT line_id, created_at AS raw_created, updated_at AS raw_updated,
             {strict_time_sql('created_at')} AS created,
             {strict_time_sql('updated_at')} AS updated
      FROM basket_lines)
"""

LINE_ISSUES_SQL = f"""
WITH {VALID_LINES_CTE},
t AS (SELECT *, {strict_time_sql('created_at')} AS c, {strict_time_sql('updated_at')} AS u FROM basket_lines),
copies AS (SELECT count(*) - 1 AS extra FROM basket_lines
           GROUP BY line_id, basket, user_key, product, selected, created_at, updated_at),
dv AS (SELECT DISTINCT * FROM valid),
dk AS (SELECT count(*) - 1 AS extra FROM dv GROUP BY basket, product),
sb AS (SELECT basket FROM valid GROUP BY basket HAVING count(DISTINCT user_key) >= 2)
SELECT 'null_basket' AS issue, count(*) FILTER (WHERE basket IS NULL) AS rows FROM t
UNION ALL SELECT 'null_user', count(*) FILTER (WHERE user_key IS NULL) FROM t
UNION ALL SELECT 'null_product', count(*) FILTER (WHERE product IS NULL) FROM t
UNION ALL SELECT 'empty_product', count(*) FILTER (WHERE product = '') FROM t
UNION ALL SELECT 'null_selected', count(*) FILTER (WHERE selected IS NULL) FROM t
UNION ALL SELECT 'null_created_at', count(*) FILTER (WHERE created_at IS NULL) FROM t
UNION ALL SELECT 'bad_created_at', count(*) FILTER (WHERE created_at IS NOT NULL AND c IS NULL) FROM t
UNION ALL SELECT 'bad_updated_at', count(*) FILTER (WHERE updated_at IS NOT NULL AND u IS NULL) FROM t
UNION ALL SELECT 'updated_before_created', count(*) FILTER (WHERE u < c) FROM t
UNION ALL SELECT 'replayed_row', coalesce(sum(extra), 0) FROM copies
UNION ALL SELECT 'duplicate_key', coalesce(sum(extra), 0) FROM dk
UNION ALL SELECT 'shared_basket', count(*) FROM sb
"""
