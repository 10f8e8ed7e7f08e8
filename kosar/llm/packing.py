"""Pack tokenized documents into training sequences of nearly equal length.

Documents longer than a sequence fill whole sequences first. What remains, cut
into pieces of a quarter of a sequence at most, is divided by multiway
differencing (Karmarkar-Karp): every piece begins as a partition with one filled window; the two partitions with the largest
imbalances are merged again and again, the fullest windows of one with the
emptiest of the other. If a window exceeds the capacity, the division is
repeated with more windows.
"""

from __future__ import annotations

import heapq
import os
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kosar.config import ship_package

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
VOCABULARY = "byte_bpe_50k"

# Pieces divided at once, and tokens held by a task before it does so.
_PIECES = 2_000
_TOKENS = 4_000_000

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Vocabulary(NamedTuple):
    """A byte-level BPE vocabulary: its full definition, and its tokens with their ranks."""

    definition: str
    ranks: bytes


@lru_cache(maxsize=1)
def encoder(vocabulary: Vocabulary) -> Callable[[str], np.ndarray]:
    """A function from texts to token ids; special tokens written out in a text get their own ids."""
    exact = Tokenizer.from_str(vocabulary.definition)
    special = {token.content: number for number, token in exact.get_added_tokens_decoder().items()}
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
    ranks = {token: rank for token, rank in ranks.items() if rank not in special.values()}
    quick = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return quick.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern gives up on a million blanks in a row
            return np.array(exact.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def balanced_windows(sizes: list[int], windows: int) -> list[list[int]]:
    """The indexes of ``sizes`` in so many groups of nearly equal sums."""
    # A window is a tree of merged windows: numbers below len(sizes) are pieces, others join two windows.
    joined: list[tuple[int, int]] = []
    heap = []
    for i, size in enumerate(sizes):
        sums, trees = np.zeros(windows, np.int64), np.full(windows, -1)
        sums[0], trees[0] = size, i
        heap.append((-size if windows > 1 else 0, i, sums, trees))
    heapq.heapify(heap)
    for turn in range(len(sizes), 2 * len(sizes) - 1):
        (_, _, a, left), (_, _, b, right) = heapq.heappop(heap), heapq.heappop(heap)
        sums, right = a + b[::-1], right[::-1]
        trees = np.where(left < 0, right, left)
        both = np.flatnonzero((left >= 0) & (right >= 0))
        trees[both] = len(sizes) + len(joined) + np.arange(len(both))
        joined += zip(left[both].tolist(), right[both].tolist())
        order = np.argsort(-sums, kind="stable")
        sums, trees = sums[order], trees[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), turn, sums - sums[-1], trees))
    groups = []
    for tree in heap[0][3].tolist() if heap else []:
        group, open_trees = [], [tree] if tree >= 0 else []
        while open_trees:
            tree = open_trees.pop()
            if tree < len(sizes):
                group.append(tree)
            else:
                open_trees += joined[tree - len(sizes)]
        groups.append(sorted(group))
    return groups


def windows_within(sizes: list[int], capacity: int) -> list[list[int]]:
    """Balanced windows, as few as keep each sum within ``capacity``."""
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        groups = balanced_windows(sizes, windows)
        fullest = max((sum(sizes[i] for i in group) for group in groups), default=0)
        if fullest <= capacity:
            return [group for group in groups if group]
        windows += 1 + windows // 200


def packed(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int = SEQUENCE_TOKENS, end: int = END_OF_DOCUMENT
) -> DataFrame:
    """One row per piece of a document: where it comes from and which sequence holds it.

    ``(doc_id, start, length, ids, doc_tokens, sequence_id, offset)``: tokens
    ``start`` up to ``start + length`` of the document, which ends with
    ``end``, stand from ``offset`` on in sequence ``sequence_id``. ``ids`` are
    these tokens as little-endian unsigned 32-bit numbers.

    Null and empty texts are just the end token. Repeated rows are packed
    each. Every task packs its own documents, without a shuffle; sequence ids
    hold the task's partition, so they are unique and a repeated task gives
    the same rows. Other columns are ignored.
    """
    ship_package(documents.sparkSession)

    def rows_of(group: list[tuple], sequence: int) -> Iterator[tuple]:
        offset = 0
        for doc_id, ids, start, stop in group:
            yield doc_id, start, stop - start, ids[start:stop].tobytes(), len(ids), sequence, offset
            offset += stop - start

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        encode = encoder(vocabulary)
        rests: list[tuple] = []
        held = 0

        def divided() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, held
            rows = []
            for group in windows_within([stop - start for _, _, start, stop in rests], capacity):
                rows += rows_of([rests[i] for i in group], sequence)
                sequence += 1
            rests.clear()
            held = 0
            yield table(rows)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), end).astype("<u4")
                whole = len(ids) // capacity * capacity
                for start in range(0, whole, capacity * 64):
                    rows = []
                    for at in range(start, min(whole, start + capacity * 64), capacity):
                        rows += rows_of([(doc_id, ids, at, at + capacity)], sequence)
                        sequence += 1
                    yield table(rows)
                if rest := len(ids) - whole:
                    parts = -(-rest * 4 // capacity)
                    cuts = [whole + rest * i // parts for i in range(parts + 1)]
                    rests += [(doc_id, ids, *part) for part in zip(cuts, cuts[1:])]
                    held += len(ids)
                if len(rests) >= _PIECES or held >= _TOKENS:
                    yield from divided()
        if rests:
            yield from divided()

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    number = pa.int64()
    schema = pa.schema(
        {"doc_id": number, "start": number, "length": number, "ids": pa.binary(), "doc_tokens": number}
        | {"sequence_id": number, "offset": number}
    )
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def read_vocabulary(folder: str | None = None) -> Vocabulary:
    """The vocabulary's two files in ``folder``, by default the one that TOKENIZER_DIR names."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(f"{path}.json", encoding="utf-8") as definition, open(f"{path}.tiktoken", "rb") as ranks:
        return Vocabulary(definition.read(), ranks.read())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences; each piece's tokens as a checksum."""
    pieces = packed(spark.read.parquet(f"{folder}/documents.parquet"), read_vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
