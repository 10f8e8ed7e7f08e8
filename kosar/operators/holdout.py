"""Leave-one-out split: one held-out line per basket, chosen by seeded hash.

The test line of a basket is the one whose product has the smallest
``md5('123|basket|product')`` (ties by product bytes). The choice depends only
on the basket's own keys, never on row order, partitioning or other baskets,
so reruns and retried tasks agree. A one-product basket goes wholly to test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kosar.functions.hashing import DEFAULT_SEED, digest
from kosar.operators.dedup import priority_dedup
from kosar.operators.validation import valid_lines


def holdout_key(seed: int = DEFAULT_SEED):
    return digest(F.col("basket"), F.col("product"), seed=seed)


def split_lines(lines: DataFrame, seed: int = DEFAULT_SEED, carried: tuple[str, ...] = ()) -> DataFrame:
    """Deduplicated valid lines with ``is_test`` set on one line per basket.

    ``carried`` names further columns of ``lines`` that kept lines retain.

    Both windows lie within a basket, so lines are dealt by basket once and
    neither of them moves any line again. The text that the holdout is ordered
    by is made where the basket is, and never sent.
    """
    dedup = priority_dedup(lines, carried, together="basket")
    w = Window.partitionBy("basket").orderBy(holdout_key(seed), F.col("product"))
    return dedup.withColumn("is_test", F.row_number().over(w) == 1)


def train_lines(split: DataFrame) -> DataFrame:
    return split.where(~F.col("is_test")).drop("is_test")


def test_lines(split: DataFrame) -> DataFrame:
    return split.where(F.col("is_test")).drop("is_test")


def leave_one_out(lines: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """The held-out line of every basket: (basket, product, user_key, line_id)."""
    return test_lines(split_lines(lines, seed)).select("basket", "product", "user_key", "line_id")


def remove_holdout(dedup: DataFrame, held_out: DataFrame) -> DataFrame:
    """Deduplicated lines minus the held-out (basket, product) pairs."""
    return dedup.join(held_out.select("basket", "product"), ["basket", "product"], "left_anti")


def basket_count(lines: DataFrame) -> DataFrame:
    """Exact number of distinct baskets among valid lines (the test-set size)."""
    return valid_lines(lines).agg(F.count_distinct("basket").alias("baskets"))


def split_sizes(split: DataFrame) -> DataFrame:
    """Line counts of 'train' and 'test'; both rows always present."""
    counts = split.agg(
        F.sum(F.when(~F.col("is_test"), 1).otherwise(0)).cast("long").alias("train"),
        F.sum(F.when(F.col("is_test"), 1).otherwise(0)).cast("long").alias("test"),
    )
    return counts.selectExpr("stack(2, 'train', coalesce(train, 0L), 'test', coalesce(test, 0L)) as (split, lines)")


def cold_keys(split: DataFrame) -> DataFrame:
    """Baskets and products that occur in test but on no train line."""
    return _only_in_test(split, "basket").unionByName(_only_in_test(split, "product"))


def _only_in_test(split: DataFrame, kind: str) -> DataFrame:
    keys = split.groupBy(F.col(kind).alias("key")).agg(F.bool_and("is_test").alias("cold"))
    return keys.where("cold").select(F.lit(kind).alias("kind"), "key")


# DuckDB reference SQL.

def _dedup_cte() -> str:
    from kosar.operators.dedup import DEDUP_CTE

    return DEDUP_CTE


SPLIT_CTE = f"""{_dedup_cte()},
split AS (
  SELECT *, row_number() OVER (
           PARTITION BY basket ORDER BY md5('123|' || basket || '|' || product), product) = 1 AS is_test
  FROM dedup
),
train AS (SELECT * EXCLUDE (is_test) FROM split WHERE NOT is_test),
test AS (SELECT * EXCLUDE (is_test) FROM split WHERE is_test)"""

SPLIT_LINES_SQL = f"""
WITH {SPLIT_CTE}
SELECT basket, product, line_id, user_key, selected, is_test FROM split
"""

LEAVE_ONE_OUT_SQL = f"""
WITH {SPLIT_CTE}
SELECT basket, product, user_key, line_id FROM test
"""

REMOVE_HOLDOUT_SQL = f"""
WITH {SPLIT_CTE}
SELECT basket, product, line_id, user_key, selected, created_at, updated_at FROM train
"""

BASKET_COUNT_SQL = """
SELECT count(DISTINCT basket) AS baskets FROM basket_lines
WHERE basket IS NOT NULL AND user_key IS NOT NULL AND product IS NOT NULL
"""

SPLIT_SIZES_SQL = f"""
WITH {SPLIT_CTE}
SELECT 'train' AS split, (SELECT count(*) FROM train) AS lines
UNION ALL SELECT 'test', (SELECT count(*) FROM test)
"""

COLD_KEYS_SQL = f"""
WITH {SPLIT_CTE}
SELECT DISTINCT 'basket' AS kind, basket AS key FROM test
WHERE basket NOT IN (SELECT basket FROM train)
UNION ALL
SELECT DISTINCT 'product', product FROM test
WHERE product NOT IN (SELECT product FROM train)
"""


def basket_filter(lines: DataFrame, basket: str) -> DataFrame:
    """The lines of one basket, compared byte for byte (pushed to the scan)."""
    return lines.where(F.col("basket") == F.lit(basket))
