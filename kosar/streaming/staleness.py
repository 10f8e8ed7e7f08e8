"""Track per day how many requests ask for baskets newer than the model.

A rising share says that it is time to retrain. Requests arrive as files, some
of them late and some again. The stream remembers every request id, so a
request counts once however far apart its copies arrive, and counts for its
own day however late it is. Nothing waits on event time.

Each micro-batch appends its counts to a table under its own number. A batch
that runs again after a failure appends the same rows again; readers take one
row for each batch and day, so the sums stay right at any moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kosar.config import apply_session_defaults
from kosar.operators.scoring import FactorModel
from kosar.operators.validation import valid_lines
from kosar.sources.store import read_or_empty
from kosar.streaming.requests import request_source

COUNTS = ["requests", "known", "new_basket", "invalid"]
COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("day", T.DateType()),
        *[T.StructField(name, T.LongType()) for name in COUNTS],
    ]
)


def basket_kinds(lines: DataFrame, model: FactorModel) -> DataFrame:
    """``(basket, known)``: the model's baskets, and those that only valid lines have."""
    known = model.baskets.select("basket")
    new = valid_lines(lines).select("basket").distinct().join(known, "basket", "left_anti")
    return known.withColumn("known", F.lit(True)).union(new.withColumn("known", F.lit(False)))


def daily_counts(requests: DataFrame, kinds: DataFrame) -> DataFrame:
    """``(day, requests, known, new_basket, invalid)`` of distinct requests, by their UTC day.

    Requests are counted by basket before they meet the baskets, so one that
    is asked about very often is a single row there. Neither side is broadcast:
    a stream would send it through Spark's driver in every micro-batch.
    """
    by_basket = requests.groupBy("basket", F.to_date("requested_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    known = F.col("known")
    return (
        by_basket.join(kinds.hint("merge"), "basket", "left")
        .groupBy("day")
        .agg(
            F.sum("n").alias("requests"),
            F.sum(F.when(known, F.col("n")).otherwise(0)).alias("known"),
            F.sum(F.when(~known, F.col("n")).otherwise(0)).alias("new_basket"),
            F.sum(F.when(known.isNull(), F.col("n")).otherwise(0)).alias("invalid"),
        )
    )


def start_staleness_stream(
    spark: SparkSession,
    source_dir: str,
    kinds: DataFrame,
    counts_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start counting; ``kinds`` comes from :func:`basket_kinds`, best read from a stored table.

    ``counts_path`` and ``checkpoint`` belong together: a new checkpoint needs
    a new table. A stopped stream resumes from its checkpoint without gaps or
    repeats. The request ids are kept in the session's state store; where they
    outgrow the executors' memory, choose Spark's RocksDB store before the
    first start.
    """
    apply_session_defaults(spark)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        counted = daily_counts(batch, kinds).select(F.lit(batch_id).cast("long").alias("batch"), "day", *COUNTS)
        counted.coalesce(1).write.mode("append").parquet(counts_path)  # a row for each day

    writer = (
        request_source(spark, source_dir, max_files_per_trigger)
        .dropDuplicates(["request_id"])
        .writeStream.foreachBatch(count_batch)
        .option("checkpointLocation", checkpoint)
        .queryName("kosar_staleness")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_staleness(spark: SparkSession, counts_path: str) -> DataFrame:
    """``(day, requests, known, new_basket, invalid, new_share)`` so far; readable while the stream runs."""
    batches = read_or_empty(spark, counts_path, COUNTS_SCHEMA).groupBy("batch", "day").agg(F.max(F.struct(*COUNTS)).alias("c"))
    days = batches.groupBy("day").agg(*[F.sum(f"c.{name}").alias(name) for name in COUNTS])
    return days.withColumn("new_share", F.col("new_basket") / F.col("requests"))
