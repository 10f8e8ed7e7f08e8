"""Near-duplicate documents: SimHash fingerprints compared at anchor points.

Two fingerprints that differ in few bits differ in at most one bit of one of
their blocks. In each block a covering code supplies the anchors: every value
lies within one bit of exactly one code word, its home. A fingerprint is
copied to every anchor within that radius plus one bit, so of two linked
fingerprints one always visits the other's home, and fingerprints only need
comparing where they meet.

Wider blocks have more anchors, but it takes more of them to leave one with a
single differing bit. Their width is chosen by the number of fingerprints, so
that comparisons don't grow with its square. An anchor that is home to very
many fingerprints is split: each part holds some of them and gets all visitors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosar.config import ship_package
from kosar.llm.components import components
from kosar.llm.storage import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
FINGERPRINT_BITS = 64

# Pairs compared at once.
_PAIRS = 1 << 21

# Fingerprints at home in one part of an anchor, about.
HOME_ROWS = 1 << 16

# Comparisons that take as long as sending a fingerprint to one more anchor.
_VISIT = 50

# Keys hold the anchor, then the block, then the part of the anchor.
_MOST_WIDTH, _BLOCK_AT, _PART_AT = 40, 40, 46

_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: a bit is set if more than half of its shingles' hashes have it.

    Words are cut at white space and A-Z count as a-z. A text shorter than a
    shingle is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda a, b: a + b + 1))
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = zip(starts, ends[shingle_words - 1 :] or ends[-1:])
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], _SEED) for a, b in spans], np.uint64)
    counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(sum(1 << i for i in np.flatnonzero(2 * counts > len(hashes)).tolist()))


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)`` for every row of ``documents``; null texts count as empty."""
    ship_package(documents.sparkSession)

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = batch.column("text").cast(pa.binary())
            bits = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        batches, "doc_id long, bits long"
    )


class CoveredBlock:
    """Anchors for some bits of a fingerprint, given as (shift, width) of each piece.

    The first 2**r - 1 bits carry a Hamming code, whose words cover every
    value within one bit; bits beyond them are taken as they are.
    """

    def __init__(self, *pieces: tuple[int, int]):
        self.pieces = pieces
        self.width = sum(width for _, width in pieces)
        self.coded = 2 ** ((self.width + 1).bit_length() - 1) - 1

    def values(self, bits: np.ndarray) -> np.ndarray:
        out, at = np.zeros(len(bits), np.uint64), 0
        for shift, width in self.pieces:
            out |= ((bits >> np.uint64(shift)) & np.uint64((1 << width) - 1)) << np.uint64(at)
            at += width
        return out

    def cost(self, fingerprints: int) -> float:
        """The work that each of so many evenly spread fingerprints makes here, in comparisons."""
        visits = 1 + self.coded // 2 + self.width - self.coded
        return visits * (_VISIT + fingerprints * (self.coded + 1) / 2**self.width)

    def syndrome(self, values: np.ndarray) -> np.ndarray:
        """The place (from 1) of the bit that parts a value from its code word; 0 for code words."""
        out = np.zeros(len(values), np.uint64)
        for row in range(self.coded.bit_length()):
            mask = sum(1 << (i - 1) for i in range(1, self.coded + 1) if i >> row & 1)
            out |= (np.bitwise_count(values & np.uint64(mask)).astype(np.uint64) & np.uint64(1)) << np.uint64(row)
        return out

    def home(self, values: np.ndarray) -> np.ndarray:
        """The anchor that covers each value."""
        place = self.syndrome(values)
        return np.where(place > 0, values ^ (np.uint64(1) << (np.maximum(place, np.uint64(1)) - np.uint64(1))), values)

    def within_reach(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(indexes, anchors): each value's home and the anchors one bit further, each once."""
        yield np.arange(len(values)), self.home(values)
        place = self.syndrome(values)
        for bit in range(self.width):
            other = np.uint64(bit + 1) ^ place  # flipping this place too leads to the same anchor
            new = np.flatnonzero(other > bit + 1) if bit < self.coded else np.arange(len(values))
            if len(new):
                yield new, self.home(values[new] ^ np.uint64(1 << bit))


def _placings(pieces: int, bits: int) -> Iterator[tuple[int, ...]]:
    """All ways to spread differing bits over pieces."""
    if pieces == 1:
        yield (bits,)
        return
    for first in range(bits + 1):
        for rest in _placings(pieces - 1, bits - first):
            yield first, *rest


@lru_cache
def block_layouts(max_bits: int) -> list[list[CoveredBlock]]:
    """Sets of blocks that leave one block with at most one of ``max_bits`` differing bits, wherever they lie.

    The fingerprint is cut into pieces, and some pieces together make a block.
    Blocks are added, the most useful first, until every case is met.
    """
    layouts = []
    for n in range(2, max(7, max_bits // 2 + 1) + 1):
        edges = [FINGERPRINT_BITS * i // n for i in range(n + 1)]
        pieces = [(a, b - a) for a, b in zip(edges, edges[1:])]
        for joined in range(1, n * _MOST_WIDTH // FINGERPRINT_BITS + 1):
            open_cases = set(_placings(n, max_bits))
            chosen = []
            while open_cases:
                met = {c: {p for p in open_cases if sum(p[i] for i in c) <= 1} for c in combinations(range(n), joined)}
                best = max(met, key=lambda c: len(met[c]))
                if not met[best]:
                    break
                open_cases -= met[best]
                chosen.append(CoveredBlock(*(pieces[i] for i in best)))
            if not open_cases:
                layouts.append(chosen)
    return layouts


def covered_blocks(max_bits: int, fingerprints: int) -> list[CoveredBlock]:
    """The blocks that take the least work for so many fingerprints."""
    return min(block_layouts(max_bits), key=lambda blocks: sum(b.cost(fingerprints) for b in blocks))


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that keep the components of links ``a - b``, one for each node but the smallest of each."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for end in (a, b):
            np.minimum.at(new, label[end], low)
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def meeting_links(
    anchor: np.ndarray, bits: np.ndarray, home_anchor: np.ndarray, home_bits: np.ndarray, max_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between fingerprints and those at home at the same anchor; ``home_anchor`` is sorted.

    What is yielded has the same components as the links found, but at most
    one link a node.
    """
    first = np.searchsorted(home_anchor, anchor, "left")
    sizes = np.searchsorted(home_anchor, anchor, "right") - first
    pairs = np.cumsum(sizes)
    done = 0
    while done < len(bits):
        to = max(done + 1, int(np.searchsorted(pairs, (pairs[done - 1] if done else 0) + _PAIRS, "right")))
        n = sizes[done:to]
        left = np.repeat(bits[done:to], n)
        right = home_bits[np.arange(len(left)) + np.repeat(first[done:to] - np.cumsum(n) + n, n)]
        near = np.flatnonzero((np.bitwise_count(left ^ right) <= max_bits) & (left != right))
        if len(near):
            yield smallest_linked(left[near].view(np.int64), right[near].view(np.int64))
        done = to


def _visits(distinct: DataFrame, blocks: list[CoveredBlock], home_only: bool) -> DataFrame:
    """``(anchor, bits, home)``: the anchors of every fingerprint, or only its homes."""

    def visits(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            bits = batch.column("bits").to_numpy(zero_copy_only=False).view(np.uint64)
            for i, block in enumerate(blocks):
                for at, (index, anchors) in enumerate(block.within_reach(block.values(bits))):
                    keys = anchors.astype(np.int64) | (i << _BLOCK_AT)
                    home = pa.array(np.full(len(index), at == 0))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(bits[index].view(np.int64)), home], ["anchor", "bits", "home"]
                    )
                    if home_only:
                        break

    return distinct.select("bits").mapInArrow(visits, "anchor long, bits long, home boolean")


def linked_fingerprints(
    distinct: DataFrame, max_bits: int = MAX_BITS, expected: int | None = None, home_rows: int = HOME_ROWS
) -> DataFrame:
    """``(high, low)``: links between the different fingerprints ``bits`` within ``max_bits``.

    Fingerprints have the same components under these links as under all
    links, but groups don't expand into all their pairs. ``expected`` is their
    number, if known; it decides on speed alone. An anchor that is home to
    more than ``home_rows`` is split into parts of about that size.
    """
    blocks = covered_blocks(max_bits, distinct.count() if expected is None else expected)
    visits = _visits(distinct, blocks, False)
    # At most one large anchor for each home_rows fingerprints of a block.
    large = (
        _visits(distinct, blocks, True)
        .groupBy("anchor")
        .agg(F.ceil(F.count(F.lit(1)) / F.lit(home_rows)).alias("parts"))
        .where("parts > 1")
    )
    if not large.isEmpty():
        part = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))
        visits = (
            visits.join(F.broadcast(large), "anchor", "left")
            .withColumn("part", part)
            .select(
                F.col("anchor").bitwiseOR(F.shiftleft("part", _PART_AT)).alias("anchor"),
                "bits",
                (F.col("home") & (F.pmod(F.xxhash64("bits"), F.coalesce("parts", F.lit(1))) == F.col("part"))).alias("home"),
            )
        )

    def compare(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Those at home come first, so only they are kept while visitors pass.
        home_anchor, home_bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in rows:
            if not batch.num_rows:
                continue
            anchor, bits = batch.column("anchor").to_numpy(), batch.column("bits").to_numpy().view(np.uint64)
            home = batch.column("home").to_numpy(zero_copy_only=False)
            home_anchor = np.concatenate([home_anchor, anchor[home]])
            home_bits = np.concatenate([home_bits, bits[home]])
            for high, low in meeting_links(anchor, bits, home_anchor, home_bits, max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(low)], ["high", "low"])
            still = home_anchor == anchor[-1]
            home_anchor, home_bits = home_anchor[still], home_bits[still]

    return (
        visits.repartition("anchor")
        .sortWithinPartitions("anchor", F.desc("home"))
        .mapInArrow(compare, "high long, low long")
    )


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc_id that links lead to, the
    row's own included. Equal fingerprints are compared once. Null and empty
    texts have fingerprint 0. Rows without a doc_id are linked like others
    but never name a component, so one of such rows alone has a null
    component_id. Other columns of ``documents`` are ignored.
    """
    marked = stored(fingerprints(documents, shingle_words), "fingerprints")
    classes = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    linked = components(linked_fingerprints(classes, max_bits, marked.count()))
    named = classes.join(linked.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_class = named.join(smallest, "component").select("bits", "component_id")
    return marked.join(of_class, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
