"""Answer recommendation requests continuously as files of requests arrive.

The stream reads request files with a declared schema; each micro-batch is
answered by the batch serving job against a model pinned when the stream
starts. Progress lives in the checkpoint, so a stopped stream resumes where
it left off. Ranking windows are not allowed on a streaming DataFrame, hence
``foreachBatch``; its at-least-once delivery is made exactly-once in effect by
the log's per-request idempotent append. Nothing waits on event time: a
request stamped earlier than others is answered like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kosar.operators.scoring import FactorModel, catalogue
from kosar.plans.serving import ServingPaths, answer_requests
from kosar.schema import RECOMMEND_REQUESTS


def request_source(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RECOMMEND_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_request_stream(
    spark: SparkSession,
    source_dir: str,
    model: FactorModel,
    paths: ServingPaths,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the serving stream; the model's catalogue is numbered once here."""
    catalogue(model)

    def answer_batch(batch: DataFrame, batch_id: int) -> None:
        answer_requests(batch.sparkSession, batch, model, paths, release=True)

    writer = (
        request_source(spark, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(answer_batch)
        .option("checkpointLocation", checkpoint)
        .queryName("kosar_requests")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
