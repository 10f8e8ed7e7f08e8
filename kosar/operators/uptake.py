"""How often people put recommended products on their lists afterwards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosar.operators.skew import ROWS_PER_TASK, hot_keys, salted_join
from kosar.operators.validation import valid_lines, with_parsed_times


def first_listed(lines: DataFrame) -> DataFrame:
    """``(basket, product, listed_at)``: when each product was first put on each basket.

    Lines without a basket, an owner, a product or a readable time of creation are ignored.
    """
    timed = with_parsed_times(valid_lines(lines)).where(F.col("created_at").isNotNull())
    return timed.groupBy("basket", "product").agg(F.min("created_at").alias("listed_at"))


def recommendation_uptake(
    requests: DataFrame, recommendations: DataFrame, lines: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """``(rank, recommended, listed, added, uptake)`` for every rank that occurs.

    ``requests`` has a basket and the time ``requested_at`` for each
    ``request_id`` (repeated rows are one request), ``recommendations`` a
    ``product_name`` for each request and rank. A recommendation is listed if
    its product was on the basket at the time of the request, and added if it
    came later. ``uptake`` is the share of added ones among those not listed
    yet, null where all were.

    Only the first time a product reaches a basket decides between the two,
    so lines are reduced to that before they meet the recommendations.
    Recommendations that share a basket and a product are spread over several
    tasks where they are very many. Only baskets with enough requests for that
    are searched for them.
    """
    keys = ["basket", "product"]
    asked = requests.select("request_id", "basket", "requested_at").distinct()
    shown = recommendations.select("request_id", "rank", F.col("product_name").alias("product")).join(asked, "request_id")
    ranks = recommendations.agg(F.max("rank")).first()[0] or 0
    per_basket = asked.where(F.col("basket").isNotNull()).groupBy("basket").agg(F.count(F.lit(1)).alias("n"))
    busy = per_basket.where(F.col("n") * F.lit(ranks) >= F.lit(rows_per_task)).select("basket").cache()
    searched = shown.where(F.lit(False)) if busy.isEmpty() else shown.join(busy, "basket", "left_semi")
    hot = hot_keys(searched.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")), keys, "rows", rows_per_task)
    met = salted_join(shown, first_listed(lines), keys, hot, [F.col("request_id")], "left")

    def times(condition: Column) -> Column:
        return F.sum(F.when(condition, 1).otherwise(0))

    counts = met.groupBy("rank").agg(
        F.count(F.lit(1)).alias("recommended"),
        times(F.col("listed_at") <= F.col("requested_at")).alias("listed"),
        times(F.col("listed_at") > F.col("requested_at")).alias("added"),
    )
    open_ones = F.col("recommended") - F.col("listed")
    return counts.withColumn("uptake", F.when(open_ones > 0, F.col("added") / open_ones))
