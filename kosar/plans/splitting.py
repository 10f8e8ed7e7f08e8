"""The split and rating jobs: from raw lines to coded triplets.

    lines -> valid -> priority dedup -> leave one out per basket
          -> train ratings (share of owner's baskets), test ratings imputed
          -> (split, basket_id, product_id, rating) with codes fitted on all
             valid lines before the split, so cold baskets keep their codes.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosar.config import work_path
from kosar.functions.hashing import DEFAULT_SEED
from kosar.operators import encoding, holdout, ratings
from kosar.operators.skew import ROWS_PER_TASK, hot_keys, salted_join


@dataclass
class SplitData:
    """Everything the training and evaluation steps read."""

    fitted: DataFrame  # (dictionary, key, code)
    split: DataFrame  # deduplicated lines with is_test
    train_rated: DataFrame  # rate_lines over train
    test_rated: DataFrame  # test_ratings
    triplets: DataFrame  # split, basket, product, basket_id, product_id, rating

    def products(self) -> DataFrame:
        """The product dictionary as (product_id, product)."""
        return encoding.ordinal_decode(self.fitted)

    def baskets(self) -> DataFrame:
        """The basket dictionary as (basket_id, basket)."""
        return encoding.dictionary(self.fitted, "basket").select(
            F.col("code").alias("basket_id"), F.col("key").alias("basket")
        )

    def train_triplets(self) -> DataFrame:
        return self.triplets.where(F.col("split") == "train")

    def test_triplets(self) -> DataFrame:
        return self.triplets.where(F.col("split") == "test")


def attach_codes(
    df: DataFrame, fitted: DataFrame, rows_per_task: int = ROWS_PER_TASK, product_counts: DataFrame | None = None
) -> DataFrame:
    """Add basket_id and product_id; popular products are salted in the join.

    ``product_counts`` (product, _n) may be given when a cheaper source of
    the per-product line counts exists (the cached split).
    """
    basket_codes = encoding.dictionary(fitted, "basket").withColumnsRenamed(
        {"key": "basket", "code": "basket_id"}
    )
    product_codes = encoding.dictionary(fitted, "product").withColumnsRenamed(
        {"key": "product", "code": "product_id"}
    )
    if product_counts is None:
        product_counts = df.groupBy("product").agg(F.count(F.lit(1)).alias("_n"))
    hot = hot_keys(product_counts, ["product"], "_n", rows_per_task)
    with_baskets = df.join(basket_codes, "basket")
    return salted_join(with_baskets, product_codes, ["product"], hot, [F.col("basket")])


def build_split(lines: DataFrame, seed: int = DEFAULT_SEED, fitted: DataFrame | None = None) -> SplitData:
    """Dedup, hold out, rate and code the lines; the split is cached for reuse."""
    if fitted is None:
        fitted = encoding.ordinal_fit(lines)
    split = holdout.split_lines(lines, seed).cache()
    train = holdout.train_lines(split)
    test = holdout.test_lines(split)
    counted = ratings.count_owners(train)
    train_rated = ratings.rate_lines(train, counted=counted)
    test_rated = ratings.test_ratings(test, train, counted=counted)
    train_part = train_rated.select(F.lit("train").alias("split"), "basket", "product", "rating")
    test_part = test_rated.select(F.lit("test").alias("split"), "basket", "product", "rating")
    product_counts = split.groupBy("product").agg(F.count(F.lit(1)).alias("_n"))
    triplets = attach_codes(train_part.unionByName(test_part), fitted, product_counts=product_counts).select(
        "split", "basket", "product", "basket_id", "product_id", "rating"
    )
    return SplitData(fitted, split, train_rated, test_rated, triplets)


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_triplets(data: SplitData) -> SplitData:
    """The same split with its triplets written once below the shared work folder; releases the cached lines.

    For jobs that read them many times, such as fitting and measuring a model.
    """
    stored = replace(data, triplets=_stored(data.triplets, "coded-triplets"))
    data.split.unpersist()
    return stored


def build_stored_split(lines: DataFrame, seed: int = DEFAULT_SEED) -> SplitData:
    """The split with its dictionaries and triplets written once below the shared work folder.

    Triplets don't name their lines, so the lines' ids are left behind.
    """
    fitted = _stored(encoding.ordinal_fit(lines), "dictionaries")
    return store_triplets(build_split(lines.drop("line_id"), seed, fitted))


def write_split(data: SplitData, folder: str) -> dict[str, str]:
    """Write train and test lines (the split job's outputs) under ``folder``."""
    paths = {"train": f"{folder}/train_lines", "test": f"{folder}/test_lines"}
    holdout.train_lines(data.split).write.mode("overwrite").parquet(paths["train"])
    holdout.test_lines(data.split).write.mode("overwrite").parquet(paths["test"])
    return paths


def write_triplets(data: SplitData, folder: str) -> str:
    """Write coded train and test triplets in one job, partitioned by split; returns their folder."""
    data.triplets.select("basket_id", "product_id", "rating", "split").write.mode("overwrite").partitionBy(
        "split"
    ).parquet(f"{folder}/triplets")
    return f"{folder}/triplets"


def read_triplets(spark: SparkSession, path: str) -> DataFrame:
    """Triplets as written; a split without lines has no folder and no rows."""
    schema = "basket_id long, product_id long, rating double, split string"
    return spark.read.schema(schema).parquet(path).select("split", "basket_id", "product_id", "rating")


# DuckDB reference SQL: the coded triplets, extending the split and rating CTEs.

def _ctes() -> str:
    from kosar.operators.encoding import DICTIONARIES_CTE
    from kosar.operators.holdout import SPLIT_CTE
    from kosar.operators.ratings import RATINGS_CTE

    return f"{SPLIT_CTE},\n{RATINGS_CTE},\n{DICTIONARIES_CTE}"


TRIPLETS_CTE = f"""{_ctes()},
bcode AS (SELECT key AS basket, code AS basket_id FROM dict WHERE dictionary = 'basket'),
pcode AS (SELECT key AS product, code AS product_id FROM dict WHERE dictionary = 'product'),
triplets AS (
  SELECT 'train' AS split, basket, product, basket_id, product_id, rating
  FROM rated JOIN bcode USING (basket) JOIN pcode USING (product)
  UNION ALL
  SELECT 'test', basket, product, basket_id, product_id, rating
  FROM test_rated JOIN bcode USING (basket) JOIN pcode USING (product)
)"""

BUILD_TRIPLETS_SQL = f"""
WITH {TRIPLETS_CTE}
SELECT split, basket_id, product_id, rating FROM triplets
"""

RATING_SUMMARY_SQL = f"""
WITH {TRIPLETS_CTE}
SELECT split, count(*) AS lines, avg(rating) AS mean_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM triplets GROUP BY split
"""

SHUFFLE_ROWS_SQL = f"""
WITH {TRIPLETS_CTE}
SELECT split,
       row_number() OVER (PARTITION BY split ORDER BY md5('123|shuffle|' || basket || '|' || product)) - 1 AS position,
       basket_id, product_id, rating
FROM triplets
"""

PREVIEW_SQL = f"""
SELECT * FROM ({SHUFFLE_ROWS_SQL}) WHERE position < 2
"""

INTERACTION_SET_SQL = f"""
WITH {TRIPLETS_CTE},
pairs AS (SELECT basket_id, product_id, min(rating) AS rating FROM triplets
          WHERE split = 'train' GROUP BY basket_id, product_id)
SELECT count(DISTINCT basket_id) AS baskets, count(DISTINCT product_id) AS products,
       count(*) AS interactions, min(rating) AS min_rating, max(rating) AS max_rating,
       avg(rating) AS mean_rating
FROM pairs
"""

RELEVANCE_FILTER_SQL = f"""
WITH {TRIPLETS_CTE}
SELECT basket_id, product_id, rating FROM triplets WHERE split = 'test' AND rating >= 0
"""

EVALUATION_SPLIT_SQL = f"""
WITH {TRIPLETS_CTE},
tr AS (SELECT * FROM triplets WHERE split = 'train')
SELECT t.basket_id, t.product_id, t.rating,
       t.basket_id NOT IN (SELECT basket_id FROM tr) AS cold_basket,
       t.product_id NOT IN (SELECT product_id FROM tr) AS cold_product,
       t.rating >= 0 AS relevant
FROM triplets t WHERE t.split = 'test'
"""

PRODUCT_POPULARITY_SQL = f"""
WITH {_ctes()},
pop AS (SELECT product, count(*) AS baskets FROM train GROUP BY product)
SELECT product, baskets, CAST(row_number() OVER (ORDER BY baskets DESC, product) AS INTEGER) AS rank FROM pop
"""


BASKET_SIZES_SQL = f"""
WITH {_ctes()},
sizes AS (SELECT basket, count(*) AS size FROM dedup GROUP BY basket)
SELECT size, count(*) AS baskets, sum(size) AS lines FROM sizes GROUP BY size
"""


def _fallback_sql() -> str:
    from kosar.operators.scoring import keep_sql

    return f"""
WITH {_ctes()},
pop AS (SELECT product, count(*) AS baskets FROM train GROUP BY product),
ranked AS (SELECT product, baskets, CAST(row_number() OVER (ORDER BY baskets DESC, product) AS INTEGER) AS rank FROM pop),
n AS (SELECT count(*) AS n FROM ranked),
req AS (SELECT DISTINCT ON (request_id) * FROM recommend_requests),
unknown AS (SELECT * FROM req WHERE basket IS NOT NULL
            AND basket NOT IN (SELECT basket FROM model_basket_factors))
SELECT u.request_id, r.rank, r.product AS product_name, r.baskets
FROM unknown u, ranked r, n
WHERE r.rank <= {keep_sql('u.top_n', 'n.n')}
"""


POPULAR_FALLBACK_SQL = _fallback_sql()
