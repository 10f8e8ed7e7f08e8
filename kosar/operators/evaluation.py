"""Leave-one-out evaluation of a factor model.

Each test basket has one held-out product. Its rank among all products of the
product dictionary is found by *counting* the candidates that score higher,
not by sorting the catalogue per basket. Candidates without factors (products
the model never saw) all score exactly 0, so they are counted analytically.
Products with factors are counted in groups (see ``ranks``).

Metrics are computed per basket and averaged over baskets:

    RMSE        |clip(score, lo, hi) - rating|, lo/hi the train rating range
    Precision@k 1/k if rank <= k else 0
    Recall@k    1 if rank <= k else 0
    NDCG@k      1/log2(rank + 1) if rank <= k else 0
    AUC         share of negatives (products on neither the basket's train nor
                test lines) scoring strictly below the held-out product;
                baskets with no negative are skipped
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosar.config import spread
from kosar.functions.hashing import DEFAULT_SEED, u01
from kosar.functions.vectors import score
from kosar.operators.broadcasting import broadcast_if_within, factor_row_bytes
from kosar.operators.ordering import with_global_position
from kosar.operators.ranks import catalogue_counts
from kosar.operators.skew import ROWS_PER_TASK, hot_keys, salted_join

PRECISION_KS = (1, 3, 5, 10)
TOP_K = 10


def _lit_long(value: int) -> Column:
    return F.lit(int(value)).cast("long")


def per_basket(
    test: DataFrame,
    train: DataFrame,
    basket_factors: DataFrame,
    product_factors: DataFrame,
    n_products: int,
    k: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Per test basket: score, rank and AUC of its held-out product.

    ``test`` and ``train`` are triplets (basket_id, product_id, rating);
    ``basket_factors`` is (basket_id, factors) and ``product_factors``
    (product_id, factors, bias), either possibly covering only part of the
    dictionary; ``n_products`` is the dictionary size.
    """
    cands = product_factors.select("product_id", F.col("factors").alias("c_f"), F.col("bias").alias("c_b"))
    n_cands = cands.count()
    n_plain = n_products - n_cands  # products without factors: score 0
    lines = train.select("product_id").union(test.select("product_id"))
    hot = hot_keys(lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")), ["product_id"], "n", rows_per_task)

    pos = salted_join(
        test.select("basket_id", "product_id", "rating").join(
            basket_factors.select("basket_id", F.col("factors").alias("w")), "basket_id", "left"
        ),
        cands,
        ["product_id"],
        hot,
        [F.col("basket_id")],
        "left",
    ).select(
        "basket_id",
        "product_id",
        "rating",
        "w",
        score(F.col("w"), F.col("c_f"), F.col("c_b"), k).alias("score"),
    )
    s = F.col("score")
    counts = catalogue_counts(pos, product_factors, k, test.count(), n_cands)
    compared = pos.join(counts, ["basket_id", "product_id"], "left").fillna(
        0, ["higher", "lower", "with_factors_below"]
    )

    plain_ahead = (
        F.when(s < 0, _lit_long(n_plain))
        .when(s == 0, F.col("product_id") - F.col("with_factors_below"))
        .otherwise(_lit_long(0))
    )
    plain_lower = F.when(s > 0, _lit_long(n_plain)).otherwise(_lit_long(0))

    # The basket's own train products are not negatives: count them apart.
    own = (
        salted_join(train.select("basket_id", "product_id"), cands, ["product_id"], hot, [F.col("basket_id")], "left")
        .join(pos.select("basket_id", "w", "score"), "basket_id")
        .withColumn("t_score", score(F.col("w"), F.col("c_f"), F.col("c_b"), k))
        .groupBy("basket_id")
        .agg(
            F.count(F.lit(1)).alias("n_train"),
            F.sum(F.when(F.col("t_score") < F.col("score"), 1).otherwise(0)).cast("long").alias("train_lower"),
        )
    )

    out = compared.join(own, "basket_id", "left").fillna({"n_train": 0, "train_lower": 0})
    negatives = _lit_long(n_products) - F.col("n_train") - 1
    return out.select(
        "basket_id",
        "product_id",
        "rating",
        "score",
        (F.col("higher") + plain_ahead + 1).alias("rank"),
        F.when(
            negatives > 0, (F.col("lower") + plain_lower - F.col("train_lower")) / negatives
        ).alias("auc"),
    )


def holdout_ranks(basket_table: DataFrame) -> DataFrame:
    return basket_table.select("basket_id", "product_id", "score", "rank", "rating")


def rating_range(train: DataFrame) -> tuple[float | None, float | None]:
    """Smallest and largest training rating; both None without training lines."""
    return tuple(train.agg(F.min("rating").cast("double"), F.max("rating").cast("double")).first())


def _clipped_error(lo: float | None, hi: float | None) -> Column:
    """Prediction within the training range minus rating; null without a range."""
    if lo is None:
        return F.lit(None).cast("double")
    prediction = F.least(F.greatest(F.col("score"), F.lit(lo)), F.lit(hi))
    return prediction - F.col("rating")


def rmse_per_basket(basket_table: DataFrame, lo: float, hi: float) -> DataFrame:
    """Root mean square error per basket, averaged over baskets."""
    per = basket_table.groupBy("basket_id").agg(
        F.sqrt(F.avg(F.pow(_clipped_error(lo, hi), 2))).alias("err")
    )
    return per.agg(F.avg("err").alias("rmse"))


def rmse_pooled(basket_table: DataFrame, lo: float, hi: float) -> DataFrame:
    """Root mean square error pooled over all test lines."""
    return basket_table.agg(F.sqrt(F.avg(F.pow(_clipped_error(lo, hi), 2))).alias("rmse"))


def precision_at_k(basket_table: DataFrame, ks=PRECISION_KS) -> DataFrame:
    aggs = [
        F.avg(F.when(F.col("rank") <= kk, 1.0 / kk).otherwise(0.0)).alias(f"p{kk}") for kk in ks
    ]
    wide = basket_table.agg(*aggs)
    stack = ", ".join(f"{kk}, p{kk}" for kk in ks)
    return wide.selectExpr(f"stack({len(ks)}, {stack}) as (k, precision)").withColumn("k", F.col("k").cast("int"))


def recall_at_k(basket_table: DataFrame, kk: int = TOP_K) -> DataFrame:
    return basket_table.agg(
        F.lit(kk).cast("int").alias("k"), F.avg(F.when(F.col("rank") <= kk, 1.0).otherwise(0.0)).alias("recall")
    )


def ndcg_gain(kk: int = TOP_K) -> Column:
    return F.when(F.col("rank") <= kk, F.lit(1.0) / F.log2(F.col("rank") + 1)).otherwise(0.0)


def ndcg_at_k(basket_table: DataFrame, kk: int = TOP_K) -> DataFrame:
    return basket_table.agg(F.lit(kk).cast("int").alias("k"), F.avg(ndcg_gain(kk)).alias("ndcg"))


def auc(basket_table: DataFrame) -> DataFrame:
    """Mean per-basket AUC; baskets without negatives are skipped (null)."""
    return basket_table.agg(F.avg("auc").alias("auc"))


def all_metrics(basket_table: DataFrame, lo: float, hi: float) -> DataFrame:
    """The eight metrics as (metric, value) rows, from one aggregation."""
    err = _clipped_error(lo, hi)
    wide = basket_table.agg(
        F.avg(F.abs(err)).alias("RMSE"),
        *[F.avg(F.when(F.col("rank") <= kk, 1.0 / kk).otherwise(0.0)).alias(f"Precision{kk}") for kk in PRECISION_KS],
        F.avg(F.when(F.col("rank") <= TOP_K, 1.0).otherwise(0.0)).alias(f"Recall{TOP_K}"),
        F.avg(ndcg_gain()).alias(f"NDCG{TOP_K}"),
        F.avg("auc").alias("AUC"),
    )
    from kosar.functions.naming import METRIC_NAMES

    stack = ", ".join(f"'{m}', `{m}`" for m in METRIC_NAMES)
    return wide.selectExpr(f"stack({len(METRIC_NAMES)}, {stack}) as (metric, value)")


def sampled_auc(
    test: DataFrame,
    train: DataFrame,
    basket_factors: DataFrame,
    product_factors: DataFrame,
    n_products: int,
    k: int,
    samples: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Mean AUC estimated from ``samples`` seeded negative draws per basket.

    Draws are uniform over the dictionary codes; draws that land on the
    basket's own products are discarded. The cost is linear in baskets
    times ``samples`` whatever the catalogue size, for catalogues too large
    to compare in full. A basket's products travel with it as one list, so its
    draws are made, checked and counted where the basket is and never sorted.
    """
    cands = product_factors.select(
        F.col("product_id").alias("c_id"), F.col("factors").alias("c_f"), F.col("bias").alias("c_b")
    )
    cands = broadcast_if_within(cands, cands.count(), factor_row_bytes(k))
    held = (
        train.select("basket_id", "product_id")
        .unionByName(test.select("basket_id", "product_id"))
        .groupBy("basket_id")
        .agg(F.collect_set("product_id").alias("held"))
    )
    pos = (
        test.select("basket_id", "product_id")
        .join(basket_factors.select("basket_id", F.col("factors").alias("w")), "basket_id", "left")
        .join(cands, F.col("product_id") == F.col("c_id"), "left")
        .select("basket_id", "product_id", "w", score(F.col("w"), F.col("c_f"), F.col("c_b"), k).alias("score"))
        .join(held, "basket_id")
    )

    def product(draw: Column) -> Column:
        return F.floor(u01(F.lit("neg"), F.col("basket_id"), draw, seed=seed) * F.lit(n_products)).cast("long")

    draws = F.transform(F.sequence(F.lit(0), F.lit(samples - 1)), product)
    kept = spread(pos, "basket_id").select(
        "basket_id", "w", "score", F.explode(F.filter(draws, lambda drawn: ~F.array_contains("held", drawn))).alias("neg_id")
    )
    scored = kept.join(cands, F.col("neg_id") == F.col("c_id"), "left").withColumn(
        "neg_score", score(F.col("w"), F.col("c_f"), F.col("c_b"), k)
    )
    per = scored.groupBy("basket_id").agg(
        F.avg(F.when(F.col("neg_score") < F.col("score"), 1.0).otherwise(0.0)).alias("auc")
    )
    return per.agg(F.avg("auc").alias("auc"))


def popularity_auc(
    test: DataFrame, train: DataFrame, products: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """AUC when every basket ranks products by their number of train triplets.

    ``products`` is the dictionary (product_id, ...). The number of products
    less popular than a value comes from one distributed ordering of the
    products by popularity, so no basket is compared with the catalogue.
    Popular products are hot join keys for the lines; their popularity is
    their train line count, so it names them for salting directly.
    """
    pop = (
        products.select("product_id")
        .join(train.groupBy("product_id").agg(F.count(F.lit(1)).alias("pop")), "product_id", "left")
        .fillna({"pop": 0})
    )
    n_products = products.count()
    ordered = with_global_position(pop, [F.col("pop").asc(), F.col("product_id").asc()], "_pos")
    below = ordered.groupBy("pop").agg(F.min("_pos").alias("below"))
    hot = hot_keys(pop, ["product_id"], "pop", rows_per_task)
    pos = salted_join(
        test.select("basket_id", "product_id"), pop.join(below, "pop"), ["product_id"], hot, [F.col("basket_id")]
    )
    train_pop = salted_join(
        train.select("basket_id", "product_id"), pop, ["product_id"], hot, [F.col("basket_id")]
    ).select("basket_id", F.col("pop").alias("t_pop"))
    own = (
        train_pop.join(pos.select("basket_id", "pop"), "basket_id")
        .groupBy("basket_id")
        .agg(
            F.count(F.lit(1)).alias("n_train"),
            F.sum(F.when(F.col("t_pop") < F.col("pop"), 1).otherwise(0)).cast("long").alias("train_lower"),
        )
    )
    joined = pos.join(own, "basket_id", "left").fillna({"n_train": 0, "train_lower": 0})
    negatives = _lit_long(n_products) - F.col("n_train") - 1
    per = joined.select(F.when(negatives > 0, (F.col("below") - F.col("train_lower")) / negatives).alias("auc"))
    return per.agg(F.avg("auc").alias("auc"))
