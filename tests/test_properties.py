"""Properties of the split, ratings and codes on the dirty tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from kosar.operators import encoding, holdout
from kosar.operators.dedup import priority_dedup
from kosar.operators.ordering import with_global_position
from kosar.plans.splitting import build_split
from kosar.sources import tables


def test_one_test_line_per_basket_and_disjoint_cover(spark, odd):
    lines = tables.basket_lines(spark, odd)
    split = holdout.split_lines(lines)
    per_basket = split.groupBy("basket").agg(F.sum(F.col("is_test").cast("int")).alias("t"))
    assert per_basket.where(F.col("t") != 1).count() == 0
    dedup = priority_dedup(lines)
    assert split.count() == dedup.count()
    assert split.select("basket", "product").distinct().count() == split.count()


def test_ratings_lie_in_unit_interval(spark, odd):
    data = build_split(tables.basket_lines(spark, odd))
    bad = data.triplets.where((F.col("rating") <= 0) | (F.col("rating") > 1) | F.col("rating").isNull())
    assert bad.count() == 0
    tests = data.test_triplets().groupBy("basket_id").count()
    assert tests.where(F.col("count") != 1).count() == 0


def test_decode_inverts_encode(spark, odd):
    lines = tables.basket_lines(spark, odd)
    fitted = encoding.ordinal_fit(lines)
    encoded = encoding.ordinal_encode(lines, fitted)
    decoded = encoded.join(encoding.ordinal_decode(fitted).withColumnRenamed("product", "decoded"), "product_id")
    assert decoded.where(F.col("decoded") != F.col("product")).count() == 0
    codes = encoding.ordinal_decode(fitted).agg(F.min("product_id"), F.max("product_id"), F.count("*")).first()
    assert codes[0] == 0 and codes[1] == codes[2] - 1


def test_split_ignores_input_order_and_partitioning(spark, odd):
    lines = tables.basket_lines(spark, odd)
    shuffled = lines.repartition(13).orderBy(F.rand(7)).repartition(5)
    a = holdout.split_lines(lines).select("basket", "product", "line_id", "is_test")
    b = holdout.split_lines(shuffled).select("basket", "product", "line_id", "is_test")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_global_position_is_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, 9).select((F.col("id") * 7919 % 5000).alias("v"))
    out = with_global_position(df, [F.col("v")], "pos", partitions=11)
    assert out.where(F.col("pos") != F.col("v")).count() == 0


def test_distributed_and_window_codes_agree(spark, odd):
    from kosar.operators.ordering import dense_codes_by_group

    lines = tables.basket_lines(spark, odd).where(F.col("basket").isNotNull())
    keyed = lines.select(F.lit("basket").alias("d"), F.col("basket").alias("k")).unionByName(
        lines.where(F.col("product").isNotNull()).select(F.lit("product").alias("d"), F.col("product").alias("k"))
    )
    small = dense_codes_by_group(keyed, "d", "k", "c")
    large = dense_codes_by_group(keyed, "d", "k", "c", small_limit=0)
    assert small.exceptAll(large).count() == 0 and large.exceptAll(small).count() == 0
