"""Persisted artifacts: dictionaries, model factors and the trial log.

Everything is a Parquet table under a root folder the caller chooses (any
Hadoop file-system URI). Models of all runs share one table partitioned by
``run_id`` and ``side``; writing a run replaces only that run's partitions,
and loading a run reads only its partitions (partition pruning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from kosar.operators.scoring import FactorModel

DICTIONARY_NAMES = ("product", "basket", "user")

MODEL_STORE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("code", T.LongType()),
        T.StructField("factors", T.ArrayType(T.DoubleType())),
        T.StructField("bias", T.DoubleType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("side", T.StringType()),
    ]
)

TRIAL_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("trial", T.IntegerType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("lambda_reg", T.DoubleType()),
        T.StructField("seed", T.LongType()),
        T.StructField("rmse", T.DoubleType()),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("experiment", T.StringType()),
    ]
)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, or an empty frame of ``schema`` if none exists yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- dictionaries

def write_dictionaries(fitted: DataFrame, folder: str) -> None:
    """Write the dictionaries in one job; a rerun replaces, never appends.

    The table is partitioned by dictionary name, so each dictionary is its
    own folder ``<folder>/dictionary=<name>`` holding a (key, code) table.
    """
    (
        fitted.select("key", "code", "dictionary")
        .write.mode("overwrite")
        .partitionBy("dictionary")
        .parquet(folder)
    )


def read_dictionaries(spark: SparkSession, folder: str) -> DataFrame:
    """The three dictionaries read back as (dictionary, key, code)."""
    rows = spark.read.schema("key string, code long, dictionary string").parquet(folder)
    return rows.where(F.col("dictionary").isin(*DICTIONARY_NAMES)).select("dictionary", "key", "code")


# ----------------------------------------------------------------------- models

def write_model(
    model: FactorModel,
    root: str,
    run_id: str,
    basket_codes: DataFrame | None = None,
    product_codes: DataFrame | None = None,
) -> None:
    """Write both sides of ``model`` under ``run_id``, replacing only that run.

    ``basket_codes`` (basket, basket_id) and ``product_codes`` (product,
    product_id) save the dictionaries with the factors, so the codes a model
    was trained on stay interpretable.
    """
    baskets = model.baskets.select(F.col("basket").alias("key"), "factors", F.lit(None).cast("double").alias("bias"))
    if basket_codes is not None:
        baskets = baskets.join(basket_codes.withColumnsRenamed({"basket": "key", "basket_id": "code"}), "key", "left")
    else:
        baskets = baskets.withColumn("code", F.lit(None).cast("long"))
    products = model.products.select(F.col("product").alias("key"), "factors", "bias")
    if product_codes is not None:
        products = products.join(
            product_codes.withColumnsRenamed({"product": "key", "product_id": "code"}), "key", "left"
        )
    else:
        products = products.withColumn("code", F.lit(None).cast("long"))
    rows = baskets.withColumn("side", F.lit("basket")).unionByName(products.withColumn("side", F.lit("product")))
    (
        rows.withColumn("run_id", F.lit(run_id))
        .select(*[f.name for f in MODEL_STORE_SCHEMA.fields])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id", "side")
        .parquet(root)
    )


def read_model_rows(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Stored rows of one run: (side, key, code, factors, bias)."""
    store = spark.read.schema(MODEL_STORE_SCHEMA).parquet(root)
    return store.where(F.col("run_id") == run_id).select("side", "key", "code", "factors", "bias")


def load_model(spark: SparkSession, root: str, run_id: str, k: int | None = None) -> FactorModel:
    """The pinned run's model, ready for scoring."""
    rows = read_model_rows(spark, root, run_id)
    if k is None:
        k = int(rows.where(F.col("side") == "product").select(F.max(F.size("factors"))).first()[0] or 0)
    baskets = rows.where(F.col("side") == "basket").select(F.col("key").alias("basket"), "factors")
    products = rows.where(F.col("side") == "product").select(F.col("key").alias("product"), "factors", "bias")
    return FactorModel(baskets, products, k)


# ------------------------------------------------------------------- trial log

def append_trials(trials: DataFrame, root: str) -> None:
    """Append trial rows to the log, partitioned by experiment; never overwrite."""
    (
        trials.select(*[f.name for f in TRIAL_LOG_SCHEMA.fields])
        .write.mode("append")
        .partitionBy("experiment")
        .parquet(root)
    )


def read_trials(spark: SparkSession, root: str, experiment: str | None = None) -> DataFrame:
    log = spark.read.schema(TRIAL_LOG_SCHEMA).parquet(root)
    return log if experiment is None else log.where(F.col("experiment") == experiment)


# DuckDB reference SQL: the pinned model written under run 'pinned' and read back.
MODEL_WRITE_SQL = """
SELECT 'pinned' AS run_id, 'basket' AS side, basket AS key, factors, CAST(NULL AS DOUBLE) AS bias
FROM model_basket_factors
UNION ALL
SELECT 'pinned', 'product', product, factors, bias FROM model_product_factors
"""
