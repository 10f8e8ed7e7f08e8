"""Declared schemas of the inputs and of the tables the jobs persist."""

from __future__ import annotations

from pyspark.sql import types as T

BASKET_LINES = T.StructType(
    [
        T.StructField("line_id", T.StringType()),
        T.StructField("basket", T.StringType()),
        T.StructField("user_key", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("selected", T.BooleanType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("updated_at", T.StringType()),
    ]
)

MODEL_BASKET_FACTORS = T.StructType(
    [
        T.StructField("basket", T.StringType()),
        T.StructField("factors", T.ArrayType(T.DoubleType())),
    ]
)

MODEL_PRODUCT_FACTORS = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("factors", T.ArrayType(T.DoubleType())),
        T.StructField("bias", T.DoubleType()),
    ]
)

RECOMMEND_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("basket", T.StringType()),
        T.StructField("top_n", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

PREDICTION = T.StructType(
    [
        T.StructField("product_name", T.MapType(T.StringType(), T.StringType())),
        T.StructField("score", T.MapType(T.StringType(), T.DoubleType())),
    ]
)

PREDICTION_RECORD = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("basket", T.StringType()),
        T.StructField("top_n", T.IntegerType()),
        T.StructField("prediction", PREDICTION),
    ]
)

TABLE_SCHEMAS = {
    "basket_lines": BASKET_LINES,
    "model_basket_factors": MODEL_BASKET_FACTORS,
    "model_product_factors": MODEL_PRODUCT_FACTORS,
    "recommend_requests": RECOMMEND_REQUESTS,
}
