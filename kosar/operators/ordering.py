"""Distributed global positions: dense 0-based numbering in a sort order.

A window without PARTITION BY would number rows in a single task, and
collecting keys to the driver would not scale. Instead the rows are
range-partitioned on the sort key, sorted within partitions and checkpointed
(so the sampled range boundaries and the row order are fixed even when a task
is retried), then each row's position is its place in its partition plus the
number of rows in all earlier partitions. Only one count per partition ever
reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "_kosar_part"
_ROW = "_kosar_row"
_OFFSET = "_kosar_offset"


def _checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's shared checkpoint folder."""
    from kosar.config import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_global_position(
    df: DataFrame, order: list[Column], position: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add ``position``: 0..n-1 following ``order`` across the whole frame.

    Rows that tie on ``order`` get distinct positions in an arbitrary but
    fixed order, so callers pass a total order.
    """
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = _checkpoint(ranged.sortWithinPartitions(*order))
    numbered = ranged.withColumn(_PART, F.spark_partition_id()).withColumn(
        _ROW, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    counts = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PART,
        (
            F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))
        ).alias(_OFFSET),
    ).fillna({_OFFSET: 0})
    return (
        numbered.join(F.broadcast(offsets), _PART)
        .withColumn(position, (F.col(_OFFSET) + F.col(_ROW)).cast("long"))
        .drop(_PART, _ROW, _OFFSET)
    )


# At most this many distinct keys are numbered by one window in one task;
# larger key sets take the distributed path above.
SMALL_KEY_SET = 1_000_000


def dense_codes_by_group(
    df: DataFrame, group: str, key: str, code: str = "code", small_limit: int = SMALL_KEY_SET
) -> DataFrame:
    """Number the distinct ``key`` values of each ``group`` 0..n-1 in key order.

    Keys compare as UTF-8 bytes (Spark's binary string order), so case,
    padding and Unicode normal form make different keys. The distinct pairs
    are counted first: a key set of at most ``small_limit`` entries is
    numbered by a ranking window (one sort, no checkpoint); a larger one by
    the distributed global positions, one range shuffle for all groups.
    """
    distinct = _checkpoint(df.select(group, key).distinct())
    if distinct.count() <= small_limit:
        w = Window.partitionBy(group).orderBy(F.col(key))
        return distinct.select(group, key, (F.row_number().over(w) - 1).cast("long").alias(code))
    positioned = with_global_position(distinct, [F.col(group), F.col(key)], "_pos")
    starts = positioned.groupBy(group).agg(F.min("_pos").alias("_start"))
    return (
        positioned.join(F.broadcast(starts), group)
        .select(group, key, (F.col("_pos") - F.col("_start")).alias(code))
    )


def dense_codes(df: DataFrame, key: str, code: str = "code", small_limit: int = SMALL_KEY_SET) -> DataFrame:
    """Number the distinct values of one column 0..n-1 in byte order."""
    distinct = _checkpoint(df.select(key).distinct())
    if distinct.count() <= small_limit:
        return distinct.select(key, (F.row_number().over(Window.orderBy(F.col(key))) - 1).cast("long").alias(code))
    positioned = with_global_position(distinct, [F.col(key)], code)
    return positioned.select(key, code)
