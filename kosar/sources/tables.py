"""The four input tables, read by name from a folder with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kosar.config import apply_session_defaults
from kosar.schema import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the declared schema for ``name``.

    Declaring the schema skips inference and makes a missing or retyped
    column an error at the scan instead of a surprise downstream.
    """
    apply_session_defaults(spark)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def basket_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "basket_lines")


def model_basket_factors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_basket_factors")


def model_product_factors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_product_factors")


def recommend_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "recommend_requests")
