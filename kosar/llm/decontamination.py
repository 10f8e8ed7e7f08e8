"""Find benchmark passages in documents with winnowed fingerprints.

Fingerprints are hashes of k words; of every w consecutive ones the smallest
is kept. With k + w - 1 = the passage length, any shared passage keeps the
same fingerprint on both sides, so joining fingerprints misses none. Hits are
then extended over the words around them, word for word.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosar.config import ship_package
from kosar.llm.storage import stored
from kosar.llm.wordarrays import ALPHANUMERIC, LOWER, Words, find_words, slices, winnow

PASSAGE_WORDS = 13
FINGERPRINT_WORDS = 6

# A document is contaminated if at least one word in so many is a hit.
WORDS_PER_HIT = 20

# Bits of the filter that says which fingerprints may occur in the benchmark.
# Its size is fixed; a large benchmark only lets more of them through to the join.
_FILTER_BITS = 1 << 23

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _winnowed(words: Words, passage: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the fingerprints kept in every passage."""
    hashes = words.runs(FINGERPRINT_WORDS)
    kept = winnow(hashes, words.left() >= FINGERPRINT_WORDS, passage - FINGERPRINT_WORDS + 1)
    at = np.flatnonzero(kept)
    return at, hashes[at]


def _whole_runs(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all runs of n words, told apart from other lengths."""
    at = np.flatnonzero(words.left() >= n)
    return at, words.runs(n)[at] ^ np.uint64(n)


def _item_fingerprints(items: DataFrame, passage: int) -> DataFrame:
    """``(item, hash, short)`` of the benchmark texts.

    An item shorter than a passage has one hash, of all its words; ``short``
    is their number, 0 for longer items.
    """

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "text"):
            words = find_words(batch.column("text"), ALPHANUMERIC, LOWER)
            sizes, of = np.diff(words.first), words.document()
            for n in [0, *np.unique(sizes[(sizes > 0) & (sizes < passage)]).tolist()]:
                at, hashes = _whole_runs(words, n) if n else _winnowed(words, passage)
                own = sizes[of[at]] == n if n else sizes[of[at]] >= passage
                columns = [batch.column("item").take(pa.array(of[at][own])), pa.array(hashes[own].view(np.int64))]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(np.full(own.sum(), n, np.int32))], ["item", "hash", "short"]
                )

    return items.select("item", "text").mapInArrow(batches, "item long, hash long, short int")


def _filter(fingerprints: DataFrame) -> np.ndarray:
    """A bit for each fingerprint's remainder by the filter's size, in 64-bit parts."""
    place = F.pmod("hash", F.lit(_FILTER_BITS))
    parts = fingerprints.groupBy(F.shiftright(place, 6).alias("part")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(hash, {_FILTER_BITS}) & 63 as int))")).alias("bits")
    )
    out = np.zeros(_FILTER_BITS // 64, np.int64)
    for part, bits in parts.collect():  # at most _FILTER_BITS / 64 rows
        out[part] = bits
    return out.view(np.uint64)


def _passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % np.uint64(_FILTER_BITS)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _suspects(documents: DataFrame, table: np.ndarray, short: list[int], passage: int) -> DataFrame:
    """``(doc_id, n_words, hashes, spans)``: fingerprints that pass the filter, and the text around them."""

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "text"):
            words = find_words(batch.column("text"), ALPHANUMERIC, LOWER)
            hits = [_winnowed(words, passage), *(_whole_runs(words, n) for n in short)]
            at, hashes = (np.concatenate(x) for x in zip(*hits))
            found = np.flatnonzero(_passes(table, hashes))
            found = found[np.argsort(at[found], kind="stable")]
            at, hashes = at[found], hashes[found].view(np.int64)
            of = np.searchsorted(words.first, at, "right") - 1
            all_hashes: list[list[int] | None] = [None] * len(batch)
            all_spans: list[list[str] | None] = [None] * len(batch)
            for i in np.unique(of).tolist():
                a, b = np.searchsorted(of, [i, i + 1])
                all_hashes[i] = np.unique(hashes[a:b]).tolist()
                spans: list[list[int]] = []
                for place in at[a:b].tolist():
                    start = max(int(words.first[i]), place - passage)
                    end = min(int(words.first[i + 1]), place + 2 * passage)
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = end
                    else:
                        spans.append([start, end])
                all_spans[i] = [words.text(*span) for span in spans]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(words.first).astype(np.int64)),
                    pa.array(all_hashes, pa.list_(pa.int64())),
                    pa.array(all_spans, pa.list_(pa.string())),
                ],
                ["doc_id", "n_words", "hashes", "spans"],
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        batches, "doc_id long, n_words long, hashes array<long>, spans array<string>"
    )


def shared_words(spans: list[str], items: list[dict], passage: int = PASSAGE_WORDS) -> tuple[int, list[str]]:
    """(words of ``spans`` inside passages of ``items``, the ids of items with such a passage)."""
    windows: dict[int, dict[tuple, set]] = {}
    for item in items:
        words = _WORD.findall(item["text"].encode().lower())
        n = min(passage, len(words))
        known = windows.setdefault(n, {})
        for i in range(len(words) - n + 1):
            known.setdefault(tuple(words[i : i + n]), set()).add(item["item_id"])
    hit, ids = 0, set()
    for span in spans:
        words = _WORD.findall(span.encode().lower())
        inside = bytearray(len(words))
        for n, known in windows.items():
            for i in range(len(words) - n + 1):
                if found := known.get(tuple(words[i : i + n])):
                    ids |= found
                    inside[i : i + n] = b"\1" * n
        hit += sum(inside)
    return hit, sorted(i for i in ids if i is not None)


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_hit, items, contaminated)`` for every row of ``documents``.

    Words are runs of letters, digits and non-ASCII characters, A-Z as a-z.
    ``n_hit`` counts the words inside any ``passage`` consecutive words of a
    benchmark text; a shorter benchmark text counts as a whole. ``items`` are
    the item_ids (as strings, sorted, each once) with such a passage.
    A document is contaminated if at least one word in 20 is a hit.

    Null and empty texts have no words and no hits, an empty benchmark hits
    nothing. Repeated rows are judged one by one; benchmark rows without an
    id hit words but aren't listed. Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    # Equal texts are searched for once; their ids are joined to the hits afterwards.
    items = stored(
        benchmark.select(F.col("item_id").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .distinct()
        .withColumn("item", F.monotonically_increasing_id()),
        "benchmark",
    )
    fingerprints = stored(_item_fingerprints(items, passage), "benchmark-fingerprints")
    short = [n for (n,) in fingerprints.where("short > 0").select("short").distinct().collect()]  # under `passage` values
    suspects = stored(
        _suspects(documents, _filter(fingerprints), short, passage).withColumn("row", F.monotonically_increasing_id()),
        "suspects",
    )
    matches = (
        suspects.select("row", F.explode("hashes").alias("hash"))
        .join(fingerprints.select("hash", "item").distinct(), "hash")
        .select("row", "item")
        .distinct()
        .join(items, "item")
        .groupBy("row")
        .agg(F.collect_list(F.struct("item_id", "text")).alias("found"))
    )

    def extend(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            shared = [shared_words(r["spans"], r["found"], passage) for r in batch.select(["spans", "found"]).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    pa.array([n for n, _ in shared], pa.int64()),
                    pa.array([ids for _, ids in shared], pa.list_(pa.string())),
                ],
                ["row", "n_hit", "items"],
            )

    hits = (
        suspects.where("hashes is not null")
        .select("row", "spans")
        .join(matches, "row")
        .mapInArrow(extend, "row long, n_hit long, items array<string>")
    )
    return (
        suspects.select("row", "doc_id", "n_words")
        .join(hits, "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
        .withColumn("contaminated", F.expr(f"n_hit > 0 and {WORDS_PER_HIT} * n_hit >= n_words"))
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark hits of the whole ``documents`` table; the item ids as one SHA-256 digest."""
    overlap = benchmark_overlap(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
