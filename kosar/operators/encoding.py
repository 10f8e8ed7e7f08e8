"""Ordinal dictionaries: fit, encode, decode and key lookup.

Each dictionary is a table ``(key, code)`` numbering the distinct keys
0..n-1 in ascending UTF-8 byte order, so codes are dense and reproducible
from the keys alone. Dictionaries are data, not driver objects: they are
joined to lines and saved next to a model so codes stay interpretable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosar.operators.broadcasting import MOST_BYTES, ROW_BYTES
from kosar.operators.ordering import dense_codes, dense_codes_by_group
from kosar.operators.skew import ROWS_PER_TASK, hot_keys, salted_join
from kosar.operators.validation import valid_lines

# Dictionary name -> the line column it numbers, and the code column it adds.
DICTIONARIES = {
    "product": ("product", "product_id"),
    "basket": ("basket", "basket_id"),
    "user": ("user_key", "user_id"),
}


def ordinal_fit(lines: DataFrame) -> DataFrame:
    """All three dictionaries over valid lines: (dictionary, key, code)."""
    valid = valid_lines(lines)
    keyed = None
    for name, (column, _) in DICTIONARIES.items():
        part = valid.select(F.lit(name).alias("dictionary"), F.col(column).alias("key"))
        keyed = part if keyed is None else keyed.unionByName(part)
    return dense_codes_by_group(keyed, "dictionary", "key", "code")


def dictionary(fitted: DataFrame, name: str) -> DataFrame:
    """One dictionary of :func:`ordinal_fit` as (key, code)."""
    return fitted.where(F.col("dictionary") == name).select("key", "code")


def fit_one(values: DataFrame, column: str) -> DataFrame:
    """A single dictionary over one column as (key, code)."""
    return dense_codes(values.select(F.col(column).alias("key")), "key", "code")


def ordinal_encode(lines: DataFrame, fitted: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Valid lines with basket_id, user_id and product_id attached.

    Equi-joins on the raw keys. One owner, one popular product or one
    replayed basket may hold a large share of the lines, so each join salts
    the keys whose line count reaches ``rows_per_task``. The line counts of
    all three key columns come from one pass (the keys of each line are
    exploded and counted together); only the hot keys, a table of at most
    lines / ``rows_per_task`` rows, are kept. The owners' dictionary is sent to
    the lines instead, while its size allows it, so that they stay in place.
    """
    encoded = valid_lines(lines)
    users = dictionary(fitted, "user").withColumnsRenamed({"key": "user_key", "code": "user_id"})
    owners_travel = users.count() * ROW_BYTES <= MOST_BYTES
    keyed = encoded.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("d"), F.col(col).alias("k")) for name, (col, _) in DICTIONARIES.items()])
        ).alias("x")
    )
    counts = keyed.groupBy(F.col("x.d").alias("d"), F.col("x.k").alias("k")).agg(F.count(F.lit(1)).alias("_n"))
    hot_all = hot_keys(counts, ["d", "k"], "_n", rows_per_task).cache()
    for name, (column, code) in DICTIONARIES.items():
        if name == "user" and owners_travel:
            encoded = encoded.join(F.broadcast(users), "user_key")
            continue
        d = dictionary(fitted, name).withColumnsRenamed({"key": column, "code": code})
        hot = hot_all.where(F.col("d") == name).select(F.col("k").alias(column), *[c for c in hot_all.columns if c not in ("d", "k")])
        encoded = salted_join(encoded, d, [column], hot, [F.col("line_id")])
    return encoded


def ordinal_decode(fitted: DataFrame) -> DataFrame:
    """Product codes back to names: (product_id, product)."""
    return dictionary(fitted, "product").select(
        F.col("code").alias("product_id"), F.col("key").alias("product")
    )


def key_lookup(requests: DataFrame, model_baskets: DataFrame) -> DataFrame:
    """Map request basket keys to the model's basket codes, byte for byte.

    ``model_baskets`` is the pinned model's basket side; its codes number its
    keys in byte order. One row per distinct request_id with a status of
    'ok', 'null_basket' or 'unknown_basket' and the code when 'ok'.
    """
    codes = fit_one(model_baskets, "basket").withColumnsRenamed({"key": "basket", "code": "basket_id"})
    # Rows equal in request_id are copies, so distinct rows are distinct requests.
    distinct_requests = requests.select("request_id", "basket").distinct()
    joined = distinct_requests.join(codes, "basket", "left")
    status = (
        F.when(F.col("basket").isNull(), "null_basket")
        .when(F.col("basket_id").isNull(), "unknown_basket")
        .otherwise("ok")
    )
    return joined.select("request_id", "basket", "basket_id", status.alias("status"))


# DuckDB reference SQL.

DICTIONARIES_CTE = """dict AS (
  SELECT 'product' AS dictionary, key, row_number() OVER (ORDER BY key) - 1 AS code
  FROM (SELECT DISTINCT product AS key FROM valid)
  UNION ALL
  SELECT 'basket', key, row_number() OVER (ORDER BY key) - 1
  FROM (SELECT DISTINCT basket AS key FROM valid)
  UNION ALL
  SELECT 'user', key, row_number() OVER (ORDER BY key) - 1
  FROM (SELECT DISTINCT user_key AS key FROM valid)
)"""

ORDINAL_FIT_SQL = f"""
WITH valid AS (SELECT * FROM basket_lines
               WHERE basket IS NOT NULL AND user_key IS NOT NULL AND product IS NOT NULL),
{DICTIONARIES_CTE}
SELECT dictionary, key, code FROM dict
"""

ORDINAL_ENCODE_SQL = f"""
WITH valid AS (SELECT * FROM basket_lines
               WHERE basket IS NOT NULL AND user_key IS NOT NULL AND product IS NOT NULL),
{DICTIONARIES_CTE}
SELECT v.line_id, v.basket, v.user_key, v.product,
       b.code AS basket_id, u.code AS user_id, p.code AS product_id
FROM valid v
JOIN dict b ON b.dictionary = 'basket' AND b.key = v.basket
JOIN dict u ON u.dictionary = 'user' AND u.key = v.user_key
JOIN dict p ON p.dictionary = 'product' AND p.key = v.product
"""

ORDINAL_DECODE_SQL = f"""
WITH valid AS (SELECT * FROM basket_lines
               WHERE basket IS NOT NULL AND user_key IS NOT NULL AND product IS NOT NULL),
{DICTIONARIES_CTE}
SELECT code AS product_id, key AS product FROM dict WHERE dictionary = 'product'
"""

KEY_LOOKUP_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) request_id, basket FROM recommend_requests),
codes AS (SELECT basket, row_number() OVER (ORDER BY basket) - 1 AS basket_id FROM model_basket_factors)
SELECT r.request_id, r.basket, c.basket_id,
       CASE WHEN r.basket IS NULL THEN 'null_basket'
            WHEN c.basket_id IS NULL THEN 'unknown_basket' ELSE 'ok' END AS status
FROM req r LEFT JOIN codes c ON c.basket = r.basket
"""
