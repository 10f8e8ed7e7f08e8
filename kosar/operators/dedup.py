"""Priority deduplication of basket lines.

The app lets one product sit on one basket several times. Training wants one
line per (basket, product); the ticked-off line wins, then the most recently
updated, then the most recently created, then the smallest owner and line id.
``selected`` is a priority, never a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kosar.operators.validation import valid_lines, with_parsed_times

DEDUP_KEY = ("basket", "product")

DEDUP_COLUMNS = ["basket", "product", "line_id", "user_key", "selected", "created_at", "updated_at"]


def priority_order(with_ids: bool = True):
    """Best line first: ticked, latest update, latest creation, owner, id."""
    order = [
        F.col("selected").desc_nulls_last(),
        F.col("updated_at").desc_nulls_last(),
        F.col("created_at").desc_nulls_last(),
        F.col("user_key").asc(),
    ]
    return [*order, F.col("line_id").asc()] if with_ids else order


def priority_dedup(lines: DataFrame, carried: tuple[str, ...] = (), together: str | None = None) -> DataFrame:
    """One valid line per (basket, product), times parsed.

    The kept line brings its ``carried`` columns along; they never influence the choice.
    ``together`` names a column of the key whose lines go to one task, for a next step that works on them.
    ``lines`` may lack ``line_id``, which only decides between lines that agree in all else: the result then lacks it too.

    A ranking window with ``row_number() = 1`` lets Catalyst insert a
    partial per-key limit before the shuffle, so replayed copies and repeated
    keys collapse map-side and a hot key cannot flood one reducer.
    """
    parsed = with_parsed_times(valid_lines(lines))
    columns = [c for c in DEDUP_COLUMNS if c != "line_id" or c in lines.columns]
    if together is not None:
        parsed = parsed.select(*columns, *carried).repartition(together)
    w = Window.partitionBy(*DEDUP_KEY).orderBy(*priority_order("line_id" in columns))
    return (
        parsed.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*columns, *carried)
    )


def dedup_conflicts(lines: DataFrame) -> DataFrame:
    """Keys held by 2+ distinct lines, and keys whose lines disagree on selected.

    A null ``selected`` counts as a value of its own.
    """
    distinct = valid_lines(lines).distinct()
    selected_value = F.coalesce(F.col("selected").cast("string"), F.lit("null"))
    per_key = distinct.groupBy(*DEDUP_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(selected_value).alias("values"),
    )
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("lines") >= 2, 1).otherwise(0)), F.lit(0)).cast("long").alias("duplicate_groups"),
        F.coalesce(F.sum(F.when(F.col("values") >= 2, 1).otherwise(0)), F.lit(0)).cast("long").alias("conflicting_groups"),
    )


# DuckDB reference SQL.

def _strict(column: str) -> str:
    from kosar.operators.validation import strict_time_sql

    return strict_time_sql(column)


DEDUP_CTE = f"""valid AS (
  SELECT * FROM basket_lines
  WHERE basket IS NOT NULL AND user_key IS NOT NULL AND product IS NOT NULL
),
parsed AS (
  SELECT line_id, basket, user_key, product, selected,
         {_strict('created_at')} AS created_at, {_strict('updated_at')} AS updated_at
  FROM valid
),
dedup AS (
  SELECT basket, product, line_id, user_key, selected, created_at, updated_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY basket, product
          ORDER BY selected DESC NULLS LAST, updated_at DESC NULLS LAST,
                   created_at DESC NULLS LAST, user_key, line_id) AS rn
        FROM parsed)
  WHERE rn = 1
)"""

PRIORITY_DEDUP_SQL = f"""
WITH {DEDUP_CTE}
SELECT * FROM dedup
"""

DEDUP_CONFLICTS_SQL = """
WITH dv AS (SELECT DISTINCT * FROM basket_lines
            WHERE basket IS NOT NULL AND user_key IS NOT NULL AND product IS NOT NULL),
k AS (SELECT basket, product, count(*) AS n,
             count(DISTINCT coalesce(CAST(selected AS VARCHAR), 'null')) AS v
      FROM dv GROUP BY basket, product)
SELECT count(*) FILTER (WHERE n >= 2) AS duplicate_groups,
       count(*) FILTER (WHERE v >= 2) AS conflicting_groups
FROM k
"""
