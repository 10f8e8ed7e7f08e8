"""Hard negatives for contrastive training, scored by the method of the Four Russians.

An anchor's positives are the rows of its own label that are most like it. Its
hard negatives have another label and score almost as high as a positive.

Vectors become whole numbers first. A task cuts the dimensions into groups of
eight and writes down, for an anchor and each group, the sums of all 256
subsets of its eight numbers. The numbers of a candidate are stored as planes
of bits, so eight dimensions of one plane are a byte that picks its subset sum
from the table. Doubling the running total between planes gives the whole
inner product, without a multiplication and without rounding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosar.config import ship_package, shuffle_partitions
from kosar.llm.storage import stored

SCALE = 256

# Anchors in one block, and the bounds of candidates in one.
_ANCHORS = 4096
_LEAST_ROWS, _MOST_ROWS = 1024, 1 << 16
# Anchors whose tables a task holds at once, and candidates scored together.
_TABLES, _TOGETHER = 128, 4096


def bit_planes(values: np.ndarray) -> np.ndarray:
    """``planes[p, g, i]``: bit p of the eight numbers of row i in group g; the last plane holds the signs."""
    n_bits = int(np.maximum(values, ~values).max(initial=0)).bit_length() + 1
    padded = np.pad(values, ((0, 0), (0, -values.shape[1] % 8)))
    planes = [np.packbits((padded >> p & 1).astype(np.uint8), axis=1, bitorder="little").T for p in range(n_bits)]
    return np.ascontiguousarray(np.stack(planes))


def subset_tables(anchors: np.ndarray) -> np.ndarray:
    """``tables[g, byte, a]``: the sum of the numbers of anchor a in group g whose bits are set in the byte."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    groups = padded.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    tables = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + groups[:, bit, None]
    return tables


def scores(tables: np.ndarray, planes: np.ndarray, total: type = np.int64) -> np.ndarray:
    """``scores[i, a]``: the inner products of candidates and anchors, plane by plane from the signs down."""
    out = np.zeros((planes.shape[2], tables.shape[2]), total)
    for p in range(len(planes) - 1, -1, -1):
        plane = tables[0][planes[p, 0]].astype(total)
        for table, group in zip(tables[1:], planes[p, 1:]):
            plane += table[group]
        out = out * 2 + plane if p < len(planes) - 1 else -plane
    return out


# Fills up the goals of anchors that have fewer than others.
_NOTHING = np.iinfo(np.int64).min


def _pack(key: tuple[pa.Scalar], table: pa.Table, width: int, planes: bool) -> pa.Table:
    """All rows ``(vec_id, label, vector, goals)`` of one block in a single row: numbers, or planes of their bits."""
    ids, labels = (table.column(c).to_numpy().astype(np.int64) for c in ("vec_id", "label"))
    numbers = _matrix(table.column("vector"), width, 0)
    goals = table.column("goals")
    goals = _matrix(goals, max(map(len, goals.to_pylist())), _NOTHING)
    arrays = (ids, labels, bit_planes(numbers) if planes else numbers, goals)
    return pa.table({"block": pa.array([key[0].as_py()], pa.int32())} | {
        name: pa.array([array.tobytes()], pa.binary()) for name, array in zip(("ids", "labels", "numbers", "goals"), arrays)
    })


def _matrix(lists: pa.ChunkedArray, width: int, missing: int) -> np.ndarray:
    """Lists of numbers as rows of equal width."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    out = np.full((len(lists), width), missing, np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _match(batches: Iterable[pa.RecordBatch], width: int, largest: int, most: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """The ``most`` best candidates of a block for each anchor of a block.

    An anchor without goals gets rows of its own label. One with goals gets,
    for each of them, rows of other labels that score from ``low`` to ``high``
    percent of it.
    """
    sums = np.int16 if width * largest < 1 << 15 else np.int64
    total = np.int32 if width * largest * largest < 1 << 31 else np.int64
    for row in (row for batch in batches for row in batch.to_pylist()):
        ids, labels, anchor_ids, anchor_labels = (
            np.frombuffer(row[c], np.int64) for c in ("ids", "labels", "anchor_ids", "anchor_labels")
        )
        planes = np.frombuffer(row["numbers"], np.uint8).reshape(-1, -(-width // 8), len(ids))
        anchors, goals = (np.frombuffer(row[c], np.int64).reshape(len(anchor_ids), -1) for c in ("anchor_numbers", "goals"))
        # No goal of an anchor lets lower scores in.
        least = -(-low * np.where(goals == _NOTHING, np.iinfo(np.int32).max, goals).min(axis=1) // 100) if goals.size else None
        by_label = np.argsort(anchor_labels, kind="stable")
        for some in np.split(by_label, range(_TABLES, len(by_label), _TABLES)):
            tables = subset_tables(anchors[some].astype(sums))
            near = np.arange(len(ids)) if goals.size else np.flatnonzero(np.isin(labels, anchor_labels[some]))
            for part in np.split(near, range(_TOGETHER, len(near), _TOGETHER)):
                found = scores(tables, planes[:, :, part], total)
                same = labels[part][:, None] == anchor_labels[some]
                if not goals.size:
                    i, a = np.nonzero(same & (ids[part][:, None] != anchor_ids[some]))
                    yield _best(anchor_ids[some][a], ids[part][i], found[i, a], most)
                    continue
                i, a = np.nonzero(~same & (found >= least[some]))
                hundredfold = 100 * found[i, a].astype(np.int64)
                for goal in goals[some].T:
                    fits = (goal[a] != _NOTHING) & (low * goal[a] <= hundredfold) & (hundredfold <= high * goal[a])
                    yield _best(anchor_ids[some][a[fits]], ids[part][i[fits]], hundredfold[fits] // 100, most, goal[a[fits]])


def _best(anchor: np.ndarray, ids: np.ndarray, score: np.ndarray, most: int, goal: np.ndarray | None = None) -> pa.RecordBatch:
    """The best rows of each anchor: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -score.astype(np.int64), anchor))
    at = anchor[order]
    order = order[np.arange(len(at)) - np.searchsorted(at, at) < most]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(anchor[order]),
            pa.nulls(len(order), pa.int64()) if goal is None else pa.array(goal[order]),
            pa.array(ids[order]),
            pa.array(score[order].astype(np.int64)),
        ],
        ["anchor_id", "goal", "vec_id", "score"],
    )


def _blocks(rows: DataFrame, blocks: int, width: int, planes: bool) -> DataFrame:
    """One row for each of so many blocks; rows are dealt out by a hash of their ids, which are all different."""
    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), "vec_id", "label", "vector", "goals")
    pack = partial(_pack, width=width, planes=planes)
    return dealt.groupBy("block").applyInArrow(
        lambda key, table: pack(key, table), "block int, ids binary, labels binary, numbers binary, goals binary"
    )


def _ranked(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a
    condition on ``vec_id``. Numbers are multiplied by 256 and rounded down
    first; a score is the inner product of such vectors. For each of an
    anchor's ``positives`` best other rows of its own label, the result has up
    to ``negatives`` best rows of other labels that score from ``low`` to
    ``high`` percent of it. Of equal scores, the smaller ``vec_id`` comes first.

    Rows with a null id, label or vector, or with a number that is null,
    infinite or not a number, take no part. Rows that repeat a vec_id count
    once, as the one with the smallest label and vector. Missing numbers of
    shorter vectors are zero. Other columns are ignored. Anchors without
    positives, and empty tables, give no rows. Raises OverflowError if a score
    could exceed 64 bits.

    Every anchor meets every row, in blocks: each block of rows is sent to one
    task together with all anchors, in blocks of their own.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.transform(vector, lambda x: F.floor(x * SCALE)).alias("vector")
    ).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    rows = stored(
        whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"), "vectors"
    )
    n, n_anchors, width, largest = rows.agg(
        F.count("*"), F.count_if(is_anchor), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))
    ).first()
    if not n_anchors or not largest:
        return spark.createDataFrame([], _RESULT)
    if width * (largest + 1) ** 2 >= 1 << 56:
        raise OverflowError(f"scores of {width} numbers up to {largest} may exceed 64 bits")
    tasks = shuffle_partitions(spark)
    blocks = -(-n // min(_MOST_ROWS, max(_LEAST_ROWS, n // (4 * tasks))))
    no_goals = F.array().cast("array<long>").alias("goals")
    candidates = stored(_blocks(rows.select("*", no_goals), blocks, width, True).drop("goals"), "bit-planes")
    anchors = rows.where(is_anchor)

    def matched(anchors: DataFrame, most: int) -> DataFrame:
        packed = _blocks(anchors, -(-n_anchors // _ANCHORS), width, False).select(
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
            F.col("ids").alias("anchor_ids"),
            F.col("labels").alias("anchor_labels"),
            F.col("numbers").alias("anchor_numbers"),
            "goals",
        )
        # Few bytes and much work: a set number of partitions is not merged.
        met = candidates.repartition(tasks, "block").join(packed.repartition(tasks, "block"), "block")
        match = partial(_match, width=width, largest=largest + 1, most=most, low=low, high=high)
        return met.mapInArrow(match, "anchor_id long, goal long, vec_id long, score long")

    best = stored(_ranked(matched(anchors.select("*", no_goals), positives), ["anchor_id"], positives), "positives")
    goals = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("goals"))
    found = _ranked(matched(anchors.join(goals, "vec_id"), negatives), ["anchor_id", "goal"], negatives)
    return best.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("goal")).join(
        found.select("anchor_id", "goal", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")),
        ["anchor_id", "goal"],
    ).select("anchor_id", "positive_id", "rank", "negative_id", F.col("goal").alias("positive_score"), "negative_score")


_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
