"""The model's view of training: unique interactions, relevance and cold keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosar.operators.ordering import with_global_position
from kosar.operators.skew import ROWS_PER_TASK, hot_keys, salted_join


def interaction_set(train_triplets: DataFrame) -> DataFrame:
    """One row of statistics over unique (basket_id, product_id) pairs.

    Only a pair's presence matters to the ranking model; the rating range is
    what scores are clipped to when rating errors are measured.
    """
    pairs = train_triplets.groupBy("basket_id", "product_id").agg(F.min("rating").alias("rating"))
    return pairs.agg(
        F.count_distinct("basket_id").alias("baskets"),
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("interactions"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
        F.avg("rating").alias("mean_rating"),
    )


def relevance_filter(test_triplets: DataFrame, threshold: float = 0.0) -> DataFrame:
    """Test triplets whose rating reaches ``threshold`` (0 keeps every row)."""
    return test_triplets.where(F.col("rating") >= F.lit(threshold)).select("basket_id", "product_id", "rating")


def evaluation_split(triplets: DataFrame, threshold: float = 0.0, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Test triplets flagged cold when their basket or product has no train pair.

    A popular product holds many test rows; products are salted in that
    join by their test row count.
    """
    train = triplets.where(F.col("split") == "train")
    test = triplets.where(F.col("split") == "test")
    warm_baskets = train.select("basket_id").distinct().withColumn("_warm_b", F.lit(True))
    warm_products = train.select("product_id").distinct().withColumn("_warm_p", F.lit(True))
    hot = hot_keys(test.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")), ["product_id"], "_n", rows_per_task)
    joined = salted_join(
        test.join(warm_baskets, "basket_id", "left"), warm_products, ["product_id"], hot, [F.col("basket_id")], how="left"
    )
    return joined.select(
        "basket_id",
        "product_id",
        "rating",
        F.col("_warm_b").isNull().alias("cold_basket"),
        F.col("_warm_p").isNull().alias("cold_product"),
        (F.col("rating") >= F.lit(threshold)).alias("relevant"),
    )


def product_popularity(train_lines: DataFrame) -> DataFrame:
    """Products by number of train baskets, ranked 1..n (ties by product bytes)."""
    counts = train_lines.groupBy("product").agg(F.count(F.lit(1)).alias("baskets"))
    ranked = with_global_position(counts, [F.col("baskets").desc(), F.col("product").asc()], "_pos")
    return ranked.select("product", "baskets", (F.col("_pos") + 1).cast("int").alias("rank"))


def basket_sizes(dedup: DataFrame) -> DataFrame:
    """Baskets and lines per basket size (distinct products after dedup).

    Size-1 baskets lose their only line to the holdout and go cold; the
    largest sizes bound the per-basket windows of the split.
    """
    sizes = dedup.groupBy("basket").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(
        F.count(F.lit(1)).alias("baskets"), F.sum("size").cast("long").alias("lines")
    )


def popular_fallback(
    rejected: DataFrame, popularity: DataFrame, n_default: int = 5, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Popularity top-N for requests whose basket the model does not know.

    ``rejected`` holds distinct requests (request_id, top_n) and
    ``popularity`` (product, baskets, rank) from :func:`product_popularity`.
    ``top_n`` follows the serving rules: null means ``n_default``, a
    negative value drops that many from the end of the popularity list.
    Each request is expanded to the ranks it keeps, which then find their
    products; every request wants the first ranks, so hot ranks are salted.
    """
    from kosar.operators.scoring import keep_count

    keep = keep_count(F.col("top_n"), F.lit(popularity.count()), n_default).cast("int")
    wanted = (
        rejected.select("request_id", keep.alias("_keep"))
        .where("_keep > 0")
        .select("request_id", F.explode(F.sequence(F.lit(1), F.col("_keep"))).alias("rank"))
    )
    hot = hot_keys(wanted.groupBy("rank").agg(F.count(F.lit(1)).alias("requests")), ["rank"], "requests", rows_per_task)
    return salted_join(wanted, popularity, ["rank"], hot, [F.col("request_id")]).select(
        "request_id", "rank", F.col("product").alias("product_name"), "baskets"
    )


def bought_together(dedup: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, with their lift over chance.

    ``dedup`` holds one line per basket and product. The pairs of a basket
    are counted where they arise, so what is shuffled grows with the
    different pairs, not with the baskets.
    """
    held = dedup.select("basket", "product")
    baskets = held.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        held.withColumnRenamed("product", "product_a")
        .join(held.withColumnRenamed("product", "product_b"), "basket")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    total = held.agg(F.countDistinct("basket").alias("total"))
    return (
        pairs.join(baskets.toDF("product_a", "baskets_a"), "product_a")
        .join(baskets.toDF("product_b", "baskets_b"), "product_b")
        .crossJoin(F.broadcast(total))
        .withColumn("lift", F.col("baskets").cast("double") * F.col("total") / (F.col("baskets_a").cast("double") * F.col("baskets_b")))
        .select("product_a", "product_b", "baskets_a", "baskets_b", "baskets", "lift")
    )


# DuckDB reference SQL: pairs of products over all valid lines, each basket and product once.
BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT basket, product FROM basket_lines
              WHERE basket IS NOT NULL AND user_key IS NOT NULL AND product IS NOT NULL),
     n AS (SELECT product, count(*) AS baskets FROM held GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, any_value(na.baskets) AS baskets_a,
       any_value(nb.baskets) AS baskets_b, count(*) AS baskets,
       count(*)::DOUBLE * (SELECT count(DISTINCT basket) FROM held)
         / (any_value(na.baskets)::DOUBLE * any_value(nb.baskets)) AS lift
FROM held a JOIN held b ON a.basket = b.basket AND a.product < b.product
JOIN n na ON na.product = a.product JOIN n nb ON nb.product = b.product
GROUP BY a.product, b.product
"""
