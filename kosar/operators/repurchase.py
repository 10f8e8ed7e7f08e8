"""When each person will need each product again, judged by the days they listed it before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosar.operators.validation import VALID_LINES_CTE, strict_time_sql, valid_lines, with_parsed_times


def due_products(lines: DataFrame) -> DataFrame:
    """``(user_key, product, days, last_day, gap, due_on)`` for products listed on two days or more.

    ``days`` counts the different UTC days on which the person created a line
    with the product, ``gap`` is the median number of days between one and the
    next, and ``due_on`` the last day plus that gap, rounded up; it may have
    passed. Lines without a basket, an owner, a product or a readable time of
    creation are ignored.

    Copies of a day fold before the shuffle, and a person's days with a
    product are bounded by the calendar, so no key is too large for a task.
    """
    timed = with_parsed_times(valid_lines(lines)).where(F.col("created_at").isNotNull())
    listed = (
        timed.groupBy("user_key", "product")
        .agg(F.sort_array(F.collect_set(F.to_date("created_at"))).alias("on"))
        .withColumn("days", F.size("on").cast("long"))
        .where("days > 1")
    )
    n = F.size("on") - 1
    gaps = F.sort_array(F.zip_with(F.slice("on", 2, n), F.slice("on", 1, n), F.date_diff))
    middle = F.get("gaps", F.floor((n - 1) / 2).cast("int")) + F.get("gaps", F.floor(n / 2).cast("int"))
    return (
        listed.withColumn("gaps", gaps)
        .select("user_key", "product", "days", F.element_at("on", -1).alias("last_day"), (middle / 2).alias("gap"))
        .withColumn("due_on", F.date_add("last_day", F.ceil("gap").cast("int")))
    )


DUE_PRODUCTS_SQL = f"""
WITH {VALID_LINES_CTE},
listed AS (
  SELECT DISTINCT user_key, product, CAST({strict_time_sql('created_at')} AS DATE) AS day
  FROM valid WHERE {strict_time_sql('created_at')} IS NOT NULL
),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY user_key, product ORDER BY day) AS gap FROM listed)
SELECT user_key, product, count(*) AS days, max(day) AS last_day, CAST(median(gap) AS DOUBLE) AS gap,
       max(day) + CAST(ceil(median(gap)) AS INTEGER) AS due_on
FROM gaps GROUP BY user_key, product HAVING count(*) > 1
"""
