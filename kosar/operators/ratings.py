"""Purchase-frequency ratings.

A line's rating is the share of its owner's baskets that hold its product:
``n_product / n_baskets``, in (0, 1]. Counts are aggregated first (partial
aggregation runs map-side, so an owner with a large share of all lines costs
no more than any other) and then joined back many-to-one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosar.operators.broadcasting import broadcast_if_within
from kosar.operators.skew import ROWS_PER_TASK, hot_keys, salted_join


def user_product_counts(lines: DataFrame) -> DataFrame:
    """(user_key, product, n_product): lines per owner and product.

    After deduplication there is one line per basket and product, so this
    is the number of the owner's baskets holding the product.
    """
    return lines.groupBy("user_key", "product").agg(F.count(F.lit(1)).alias("n_product"))


def user_basket_pairs(lines: DataFrame) -> DataFrame:
    """Distinct (user_key, basket) pairs."""
    return lines.select("user_key", "basket").distinct()


def user_basket_counts(lines: DataFrame) -> DataFrame:
    """(user_key, n_baskets): each owner's distinct baskets.

    A shared basket counts for every owner holding a line in it.
    """
    return user_basket_pairs(lines).groupBy("user_key").agg(F.count(F.lit(1)).alias("n_baskets"))


def pair_ratings(lines: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """(user_key, product, n_product, n_baskets, rating) for every pair present.

    Joining the two count tables happens at the (owner, product) grain, so an
    owner with many lines contributes one row per product here, not one per
    line. ``users`` are the owners' basket counts, if the caller has them.
    """
    return (
        user_product_counts(lines)
        .join(user_basket_counts(lines) if users is None else users, "user_key")
        .withColumn("rating", F.col("n_product") / F.col("n_baskets"))
    )


@dataclass
class Counted:
    """What training lines tell about their owners, cached."""

    users: DataFrame  # user_basket_counts
    pairs: DataFrame  # pair_ratings


def count_owners(train: DataFrame) -> Counted:
    """The counts that ratings are made of.

    The owners' basket counts are sent to the pairs while their size allows
    it, so pairs stay where lines of the same owner and product will meet them.
    """
    users = user_basket_counts(train).cache()
    users = broadcast_if_within(users, users.count())
    return Counted(users, pair_ratings(train, users).cache())


def rate_lines(lines: DataFrame, rows_per_task: int = ROWS_PER_TASK, counted: Counted | None = None) -> DataFrame:
    """Lines with n_baskets, n_product and rating = n_product / n_baskets.

    One (owner, product) pair can hold many lines (an owner with a large
    share of all lines, a product on most of their baskets), so the join back
    to the lines salts pairs with at least ``rows_per_task`` lines.
    ``counted`` are the lines' counts, if the caller has them.
    """
    pairs = (counted or count_owners(lines)).pairs
    hot = hot_keys(pairs, ["user_key", "product"], "n_product", rows_per_task)
    return salted_join(lines, pairs, ["user_key", "product"], hot, [F.col("basket")])


def user_product_share(dedup: DataFrame) -> DataFrame:
    """Share of each owner's baskets holding each product, over all lines given."""
    shares = user_product_counts(dedup).join(user_basket_counts(dedup), "user_key")
    return shares.select(
        "user_key",
        "product",
        "n_product",
        "n_baskets",
        (F.col("n_product") / F.col("n_baskets")).alias("share"),
    )


def rating_lookup(train: DataFrame) -> DataFrame:
    """One train rating per (user_key, product), from the counts directly."""
    return pair_ratings(train).select("user_key", "product", "rating")


def test_ratings(
    test: DataFrame, train: DataFrame, rows_per_task: int = ROWS_PER_TASK, counted: Counted | None = None
) -> DataFrame:
    """Ratings for held-out lines from train data, with fallbacks.

    The owner's train rating for the product when there is one ('train');
    else ``1 / n_baskets`` for an owner with train lines ('imputed'); else
    rating 1 with n_baskets 1 ('cold_user'). An owner holds one test line per
    basket, so owners with at least ``rows_per_task`` train baskets are
    salted in the join by owner. ``counted`` are the counts of ``train``, if the
    caller has them.
    """
    counted = counted or count_owners(train)
    hot = hot_keys(counted.users, ["user_key"], "n_baskets", rows_per_task)
    joined = salted_join(
        test.join(counted.pairs.select("user_key", "product", "rating"), ["user_key", "product"], "left"),
        counted.users,
        ["user_key"],
        hot,
        [F.col("basket")],
        how="left",
    )
    source = (
        F.when(F.col("rating").isNotNull(), "train")
        .when(F.col("n_baskets").isNotNull(), "imputed")
        .otherwise("cold_user")
    )
    n_baskets = F.coalesce(F.col("n_baskets"), F.lit(1).cast("long"))
    rating = F.coalesce(F.col("rating"), F.lit(1.0) / n_baskets)
    return joined.select(
        "basket",
        "product",
        "user_key",
        n_baskets.alias("n_baskets"),
        rating.alias("rating"),
        source.alias("source"),
    )


def rating_summary(triplets: DataFrame) -> DataFrame:
    """Per split: lines, mean, min and max rating."""
    return triplets.groupBy("split").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


# DuckDB reference SQL; these extend the split CTEs of kosar.operators.holdout.

RATINGS_CTE = """n_baskets AS (
  SELECT user_key, count(*) AS n_baskets FROM (SELECT DISTINCT user_key, basket FROM train) GROUP BY user_key
),
n_product AS (SELECT user_key, product, count(*) AS n_product FROM train GROUP BY user_key, product),
rated AS (
  SELECT t.basket, t.product, t.user_key, b.n_baskets, p.n_product, p.n_product / b.n_baskets AS rating
  FROM train t JOIN n_baskets b USING (user_key) JOIN n_product p USING (user_key, product)
),
lookup AS (SELECT user_key, product, n_product / n_baskets AS rating FROM n_product JOIN n_baskets USING (user_key)),
test_rated AS (
  SELECT t.basket, t.product, t.user_key, coalesce(b.n_baskets, 1) AS n_baskets,
         coalesce(l.rating, 1.0 / coalesce(b.n_baskets, 1)) AS rating,
         CASE WHEN l.rating IS NOT NULL THEN 'train'
              WHEN b.n_baskets IS NOT NULL THEN 'imputed' ELSE 'cold_user' END AS source
  FROM test t LEFT JOIN lookup l USING (user_key, product) LEFT JOIN n_baskets b USING (user_key)
)"""


def _split_cte() -> str:
    from kosar.operators.holdout import SPLIT_CTE

    return SPLIT_CTE


USER_PRODUCT_SHARE_SQL = f"""
WITH {_split_cte()},
nb AS (SELECT user_key, count(DISTINCT basket) AS n_baskets FROM dedup GROUP BY user_key),
np AS (SELECT user_key, product, count(*) AS n_product FROM dedup GROUP BY user_key, product)
SELECT user_key, product, n_product, n_baskets, n_product / n_baskets AS share
FROM np JOIN nb USING (user_key)
"""

USER_PRODUCT_COUNTS_SQL = f"""
WITH {_split_cte()}
SELECT user_key, product, count(*) AS n_product FROM train GROUP BY user_key, product
"""

USER_BASKET_COUNTS_SQL = f"""
WITH {_split_cte()}
SELECT user_key, count(DISTINCT basket) AS n_baskets FROM train GROUP BY user_key
"""

USER_BASKET_PAIRS_SQL = f"""
WITH {_split_cte()}
SELECT DISTINCT user_key, basket FROM train
"""

RATE_LINES_SQL = f"""
WITH {_split_cte()}, {RATINGS_CTE}
SELECT basket, product, user_key, n_baskets, n_product, rating FROM rated
"""

RATING_LOOKUP_SQL = f"""
WITH {_split_cte()}, {RATINGS_CTE}
SELECT user_key, product, rating FROM lookup
"""

TEST_RATINGS_SQL = f"""
WITH {_split_cte()}, {RATINGS_CTE}
SELECT basket, product, user_key, n_baskets, rating, source FROM test_rated
"""
