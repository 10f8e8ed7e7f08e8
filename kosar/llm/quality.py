"""Document quality scored by a factorisation machine.

A document's features are its hashed words, statistics of its structure and
its length. Every feature has a weight and a short vector; the product of two
vectors weighs the pair. The sum over all pairs equals half the difference of
the squared sum and the sum of squares, so a score takes time in proportion
to the features, not to their pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosar.config import ship_package
from kosar.llm.labelled import held_out, training_rows
from kosar.llm.wordarrays import UNSPACED, Words, find_words, slices

TRAINING_ROWS = 6_000
THRESHOLD = 0.3

_WORD_BUCKETS = 1 << 14
_STEPS = 12  # a statistic is cut into so many ranges, each a feature of its own
_RANK = 6

_UPPER, _DIGIT, _BREAK = (np.isin(np.arange(256), [*map(ord, c)]) for c in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\n"))
_MARK = np.isin(np.arange(256), [c for c in range(0x21, 0x7F) if not chr(c).isalnum()])
_STOP = np.isin(np.arange(256), [*map(ord, ".,;:!?'\"-()")])


def statistics(words: Words, distinct: np.ndarray) -> np.ndarray:
    """One row of statistics for each document, all between 0 and 1."""
    n_bytes, n_words = np.diff(words.offset), np.diff(words.first)

    def share(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[words.data])])
        return (total[words.offset[1:]] - total[words.offset[:-1]]) / np.maximum(n_bytes, 1)

    def of_words(flag: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flag)])
        return (total[words.first[1:]] - total[words.first[:-1]]) / np.maximum(n_words, 1)

    same = np.concatenate([[False], words.value[1:] == words.value[:-1]])[: len(words.value)]
    marked = (_MARK & ~_STOP)[words.data[words.end - 1]]
    alone = words.end - words.start == 1
    return np.stack(
        [
            np.log2(n_bytes + 1) / 24,
            np.log2(n_words + 1) / 20,
            np.minimum(n_bytes / np.maximum(n_words, 1) / 24, 1),
            share(_UPPER),
            share(_DIGIT),
            np.minimum(4 * share(_MARK), 1),
            np.minimum(4 * share(_MARK & ~_STOP), 1),
            np.minimum(20 * share(_BREAK), 1),
            distinct / np.maximum(n_words, 1),
            of_words(same),
            of_words(marked),
            of_words(alone),
        ],
        axis=1,
    )


@dataclass
class Features:
    """Sparse rows: row i has ``value[j]`` at ``index[j]`` for j from ``first[i]`` up to ``first[i + 1]``."""

    index: np.ndarray
    value: np.ndarray
    first: np.ndarray


N_FEATURES = _WORD_BUCKETS + 12 * _STEPS


def features(texts: pa.Array) -> Features:
    """Hashed words, weighted by the logarithm of their counts to unit length, and ranges of the statistics."""
    words = find_words(texts, UNSPACED)
    n = len(words.first) - 1
    keys = (words.document().astype(np.uint64) << np.uint64(32)) | (words.value >> np.uint64(32))
    keys, counts = np.unique(keys, return_counts=True)
    row = (keys >> np.uint64(32)).astype(np.int64)
    weight = np.log1p(counts)
    norm = np.sqrt(np.bincount(row, weight**2, n))
    stats = statistics(words, np.bincount(row, minlength=n))
    steps = np.minimum((stats * _STEPS).astype(np.int64), _STEPS - 1)
    columns = steps.shape[1]
    index = np.concatenate(
        [(keys % np.uint64(_WORD_BUCKETS)).astype(np.int64), (_WORD_BUCKETS + np.arange(columns) * _STEPS + steps).ravel()]
    )
    value = np.concatenate([weight / np.maximum(norm[row], 1e-9), np.full(n * columns, columns**-0.5)])
    row = np.concatenate([row, np.repeat(np.arange(n), columns)])
    order = np.argsort(row, kind="stable")
    return Features(index[order].astype(np.int32), value[order].astype(np.float32), np.searchsorted(row[order], np.arange(n + 1)))


@dataclass
class FactorisationMachine:
    """Weights and vectors of all features, and the score of a row without any."""

    bias: float
    weight: np.ndarray
    vector: np.ndarray

    def margins(self, rows: Features) -> tuple[np.ndarray, np.ndarray]:
        """(log odds, sums of the weighted vectors) of each row; every row has features."""
        weighted = self.vector[rows.index] * rows.value[:, None]
        sums = np.add.reduceat(weighted, rows.first[:-1])
        squares = np.add.reduceat((weighted**2).sum(axis=1), rows.first[:-1])
        linear = np.add.reduceat(self.weight[rows.index] * rows.value, rows.first[:-1])
        return self.bias + linear + 0.5 * ((sums**2).sum(axis=1) - squares), sums

    def scores(self, rows: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(rows)[0].astype(np.float64), -30, 30)))


def fit(rows: list[tuple[Features, int]], epochs: int = 12, rate: float = 0.1, decay: float = 1e-5) -> FactorisationMachine:
    """Fit by logistic loss with adaptive steps; the same rows give the same model.

    Without rows of both labels the machine returns the smoothed share of label 1.
    """
    random = np.random.default_rng(7)
    labels = np.array([label for _, label in rows], np.float32)
    share = (labels.sum() + 1) / (len(labels) + 2)
    machine = FactorisationMachine(
        float(np.log(share / (1 - share))),
        np.zeros(N_FEATURES, np.float32),
        random.normal(0, 0.01, (N_FEATURES, _RANK)).astype(np.float32),
    )
    if len(set(labels.tolist())) < 2:
        return machine
    seen = np.full((N_FEATURES, 1 + _RANK), 1e-6, np.float32)
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for chosen in np.array_split(order, max(1, len(rows) // 64)):
            parts = [rows[i][0] for i in chosen]
            sizes = np.array([len(p.index) for p in parts])
            batch = Features(
                np.concatenate([p.index for p in parts]), np.concatenate([p.value for p in parts]), np.r_[0, np.cumsum(sizes)]
            )
            margin, sums = machine.margins(batch)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) / len(chosen)
            slope = (np.repeat(error, sizes) * batch.value)[:, None]
            own = machine.vector[batch.index] * batch.value[:, None]
            steps = np.hstack([slope, slope * (np.repeat(sums, sizes, axis=0) - own)])
            places, which = np.unique(batch.index, return_inverse=True)
            gradient = np.stack([np.bincount(which, column, len(places)) for column in steps.T], axis=1).astype(np.float32)
            gradient += decay * np.hstack([machine.weight[places, None], machine.vector[places]])
            seen[places] += gradient**2
            step = rate * gradient / np.sqrt(seen[places])
            machine.weight[places] -= step[:, 0]
            machine.vector[places] -= step[:, 1:]
            machine.bias -= rate * float(error.sum())
    return machine


def quality_model(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> FactorisationMachine:
    """Learn ``labels.quality`` from at most ``most`` labelled documents, none of the held-out fifth.

    Spark reads and converts the texts; only the features of these documents
    come to the driver, about 5 kB each.
    """
    ship_package(documents.sparkSession)

    def convert(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "text"):
            found = features(batch.column("text"))
            ends = pa.array(found.first.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (found.index, found.value)] + [batch.column("label")],
                ["index", "value", "label"],
            )

    sample = training_rows(documents, labels, "quality", most)
    table = sample.mapInArrow(convert, "index array<int>, value array<float>, label int").toArrow()
    columns = (table.column(c).combine_chunks() for c in ("index", "value", "label"))
    rows = [
        (Features(i.values.to_numpy(), v.values.to_numpy(), np.array([0, len(i)])), label.as_py())
        for i, v, label in zip(*columns)
    ]
    return fit(sorted(rows, key=lambda r: (r[1], r[0].index.tobytes(), r[0].value.tobytes())))


def scored(documents: DataFrame, machine: FactorisationMachine, keep_text: bool = False) -> DataFrame:
    """``(score, row)`` for every row: how likely quality label 1 is, and the input's columns apart from ``text``.

    With ``keep_text``, ``text`` stands between them.
    Whole texts are read. Null and empty texts get the score of a document
    without words. Equal texts have equal scores.
    """
    ship_package(documents.sparkSession)
    others = [f"`{c}`" for c in documents.columns if c != "text"]
    whole = documents.select(F.col("text").cast("string"), F.struct(*others).alias("row"))

    def score(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "text"):
            scores = pa.array(machine.scores(features(batch.column("text"))))
            columns = [scores, *([batch.column("text")] if keep_text else []), batch.column("row")]
            yield pa.RecordBatch.from_arrays(columns, ["score", *(["text"] if keep_text else []), "row"])

    kind = whole.schema["row"].dataType.simpleString()
    return whole.mapInArrow(score, f"score double, {'text string, ' * keep_text}row {kind}")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table; ``predicted`` is 1 from a score of 0.3 on."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    machine = quality_model(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored(documents, machine).select(F.col("row.doc_id").cast("long").alias("doc_id"), "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
