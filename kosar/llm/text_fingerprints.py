"""SimHash fingerprints whose distance tells how alike two texts are.

Every pair of neighbouring words is a term. Its hash votes for or against
each bit, with more weight the more often it occurs. The share of differing
bits estimates the angle between the texts' term vectors. Tables keyed by
blocks of bits find all fingerprints within a distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kosar.config import ship_package
from kosar.llm.storage import stored
from kosar.llm.wordarrays import LOWER, UNSPACED, find_words, mix, slices

BITS = 128

_SLICE_BYTES = 1 << 19


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of BITS / 64 numbers for each text; null and empty texts give zeros."""
    words = find_words(texts, UNSPACED, LOWER)
    last = words.left() == 1
    following = np.where(last, np.uint64(1), np.concatenate([words.value[1:], np.zeros(1, np.uint64)])[: len(last)])
    single = np.repeat(np.diff(words.first) == 1, np.diff(words.first))
    kept = ~last | single  # the last word begins no pair, unless it is the only one
    terms, of = mix(words.value + mix(following))[kept], words.document()[kept]
    order = np.lexsort((terms, of))
    terms, of = terms[order], of[order]
    new = np.flatnonzero(np.r_[True, (terms[1:] != terms[:-1]) | (of[1:] != of[:-1])][: len(terms)])
    weight = np.log1p(np.diff(np.r_[new, len(terms)])).astype(np.float32)
    terms, of = terms[new], of[new]
    out = np.zeros((len(texts), BITS // 64), np.uint64)
    if len(terms):
        first = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        half = np.add.reduceat(weight, first)[:, None] / 2
        for part in range(BITS // 64):
            bits = np.unpackbits(mix(terms + np.uint64(part)).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            votes = np.add.reduceat(bits * weight[:, None], first)  # against half of all votes, instead of signs
            out[of[first], part] = np.packbits(votes > half, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated cosine of two texts' term vectors, from 0 to 1; 1 for equal fingerprints."""
    return np.clip(np.cos(np.pi * np.bitwise_count(a ^ b).sum(axis=1) / BITS), 0, 1)


def as_text(rows: np.ndarray) -> list[str]:
    """Fingerprints in hexadecimal digits."""
    return [row.tobytes().hex() for row in np.ascontiguousarray(rows)]


def edited(text: str, following: str) -> str:
    """``text`` with its second half replaced by as many characters from the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def edit_likeness(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """Fingerprints of texts and of their edited selves, and how alike they are to each other and to what follows."""
    changed = [edited(a, b) for a, b in zip(texts, following)]
    new = fingerprints(pa.array(changed, pa.string()))
    if following[:-1] == texts[1:]:  # a row of successors: each is fingerprinted once
        every = fingerprints(pa.array([*texts, *following[-1:]], pa.string()))
        own, other = every[: len(texts)], every[len(every) - len(texts) :]
    else:
        own, other = (fingerprints(pa.array(x, pa.string())) for x in (texts, following))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.int64()),
            pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
            pa.array(as_text(own), pa.string()),
            pa.array(as_text(new), pa.string()),
            pa.array(likeness(own, new)),
            pa.array(likeness(own, other)),
        ],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )


_RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def fingerprints_after_edit(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint beside that of an edited copy and that of its successor.

    The successor is the next document by descending doc_id, for the last one
    the first. The edited copy has its second half replaced by the
    successor's beginning. Both likenesses run from 0 to 1.

    Null texts count as empty, rows without a doc_id come last, and rows that
    repeat a doc_id follow each other by a hash of their texts. A single
    document is its own successor. Other columns are ignored.

    Documents are sorted into ranges, so a successor is mostly the next row of
    the same task. Only the first and the last row of each range are matched
    up afterwards.
    """
    ship_package(documents.sparkSession)
    order = [F.col("doc_id").desc_nulls_last(), F.col("tie")]
    ranged = (
        documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text")
    )
    names = ["part", "head", "tail_id", "tail"]

    def compare(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, ids, texts = None, [], []
        for batch in slices(rows, "text", _SLICE_BYTES):
            ids += batch.column("doc_id").to_pylist()
            texts += batch.column("text").to_pylist()
            head = texts[0] if head is None else head
            if len(ids) > 1:
                found = edit_likeness(ids[:-1], texts[:-1], texts[1:])
                nothing = [pa.nulls(len(found), t) for t in (pa.int32(), pa.string(), pa.int64(), pa.string())]
                yield pa.RecordBatch.from_arrays([*found.columns, *nothing], [*found.schema.names, *names])
                ids, texts = ids[-1:], texts[-1:]
        if texts:
            found = edit_likeness([], [], [])
            ends = [[TaskContext.get().partitionId()], [head], ids, texts]
            types = (pa.int32(), pa.string(), pa.int64(), pa.string())
            columns = [*(pa.nulls(1, c.type) for c in found.columns), *(pa.array(e, t) for e, t in zip(ends, types))]
            yield pa.RecordBatch.from_arrays(columns, [*found.schema.names, *names])

    compared = stored(
        ranged.mapInArrow(compare, f"{_RESULT}, part int, head string, tail_id long, tail string"), "compared"
    )
    # One row for each range of documents.
    ends = compared.where("part is not null").select(*names)
    by_part = Window.orderBy("part")
    whole = by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    matched = ends.select(
        "tail_id", "tail", F.coalesce(F.lead("head").over(by_part), F.first("head").over(whole)).alias("following")
    )

    def join_ends(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            yield edit_likeness(*(batch.column(c).to_pylist() for c in ("tail_id", "tail", "following")))

    inner = compared.where("part is null").drop(*names)
    return inner.union(matched.mapInArrow(join_ends, _RESULT))


def within_distance(queries: DataFrame, index: DataFrame, most: int) -> DataFrame:
    """``(query, fingerprint, distance)``: all of ``index`` within ``most`` bits of each of ``queries``.

    Both have a column ``fingerprint``; equal ones are compared once, so the
    result holds pairs of different fingerprints and each query with itself
    if the index has it. The bits are cut into ``most + 2`` blocks. Two
    fingerprints in reach agree in two of them at least, and there is a table
    for every choice of two. Null fingerprints find nothing.
    """
    edges = [BITS // 4 * i // (most + 2) for i in range(most + 3)]  # in hexadecimal digits
    if most + 2 > BITS // 4:
        raise ValueError(f"most must be at most {BITS // 4 - 2}")
    blocks = [F.substring("fingerprint", a + 1, b - a) for a, b in zip(edges, edges[1:])]
    keys = F.array(*[F.concat_ws(":", F.lit(f"{i},{j}"), blocks[i], blocks[j]) for i, j in combinations(range(most + 2), 2)])

    def tables(df: DataFrame, name: str) -> DataFrame:
        return df.select("fingerprint").dropna().distinct().select(F.col("fingerprint").alias(name), F.explode(keys).alias("key"))

    def number(name: str, part: int) -> str:
        return f"cast(conv(substring({name}, {1 + 8 * part}, 8), 16, 10) as long)"

    distance = " + ".join(f"bit_count({number('query', p)} ^ {number('fingerprint', p)})" for p in range(BITS // 32))
    return (
        tables(queries, "query")
        .join(tables(index, "fingerprint"), "key")
        .select("query", "fingerprint", F.expr(distance).alias("distance"))
        .where(F.col("distance") <= most)
        .distinct()
    )


def edited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and likenesses of the whole ``documents`` table."""
    return fingerprints_after_edit(spark.read.parquet(f"{folder}/documents.parquet"))
