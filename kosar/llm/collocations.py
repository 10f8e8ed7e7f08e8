"""Phrases whose words stand together more often than by chance, by dynamic itemset counting.

The documents are cut into shards that are scanned in turn, over and over.
Counting starts with single words. As soon as both shorter phrases inside a
longer one have reached the threshold, the longer one is counted as well,
from the next shard on, until it has seen every shard once. So lengths
interleave: pairs of common words are counted while rarer words are still on
their way, and phrases that cannot reach the threshold are never counted.

Which phrases have reached the threshold, and after which scan, stands in a
filter of fixed size that every task gets. It never misses a phrase. It may
take a rare one for a common one; that one is then counted over its own full
cycle, found to be rare and dropped. Counts are exact either way.

Phrases are told apart by 64-bit hashes. With its count, each keeps the number
of one document that has it, where its text is read at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kosar.config import ship_package, work_path
from kosar.llm.storage import stored
from kosar.llm.wordarrays import LOWER, Words, find_words, mix, slices

LONGEST = 5
THRESHOLD = 100
SHARDS = 4
FIRST = 2000
NO_LANGUAGE = "und"

# Places of the filter, a byte each, and how many of them a phrase takes. More
# phrases than fit well only mean that more rare ones are counted.
PLACES_BITS = 25
_TAKEN = 3
_NEVER = 255
_BITMAP = 32768  # bits of one of Spark's bitmaps

# Bytes that end a piece of text, and those that words consist of.
_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_WORD = ~_ENDS & ~np.isin(np.arange(256), [0x20, 0x09])

# Distinct phrases that a task gathers before it passes their counts on.
_GATHERED = 1 << 21


def _phrases(batch: pa.RecordBatch) -> tuple[Words, Callable[[int], np.ndarray], Callable[[int], np.ndarray]]:
    """The words of a batch, the key of the phrase of n words from each word on, and where such a phrase exists.

    The phrase of no words has a key for each language. It occurs at every word.
    """
    words = find_words(batch.column("text"), _WORD, LOWER)
    ends = np.concatenate([[0], np.cumsum(_ENDS[words.data])])
    piece = ends[words.start] + words.document() if len(words.start) else words.start
    languages, of = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    seeds = find_words(pa.array([f"={name}" for name in languages], pa.string()), np.ones(256, bool)).value
    seed = seeds[of][words.document()]

    def keys(n: int) -> np.ndarray:
        return mix(words.runs(n) + seed) if n else mix(seed)

    def whole(n: int) -> np.ndarray:
        fits = words.left() >= n
        return fits & (piece == np.concatenate([piece[n - 1 :], np.full(min(n - 1, len(piece)), -1)])[: len(piece)])

    return words, keys, whole


def _places(keys: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    return ((keys >> np.uint64(i * 20)) & np.uint64((1 << bits) - 1) for i in range(_TAKEN))


def _since(keys: np.ndarray, reached: np.ndarray, bits: int) -> np.ndarray:
    """From which scan on each phrase counts as common, ``_NEVER`` for those that do not yet."""
    since = np.zeros(len(keys), np.uint8)
    for places in _places(keys, bits):
        np.maximum(since, reached[places], out=since)
    return since


def _count(batches: Iterable[pa.RecordBatch], step: int, shards: int, bits: int, reached: Broadcast) -> Iterator[pa.RecordBatch]:
    """``(key, size, since, n, doc)`` of the phrases that are due in this scan, summed over the task as far as memory allows."""
    nothing = tuple(np.zeros(0, kind) for kind in (np.uint64, np.uint16, np.int64, np.int64))
    found = [nothing]

    def merged() -> tuple[np.ndarray, ...]:
        keys, marks, counts, docs = (np.concatenate(column) for column in zip(*found))
        unique, first, at = np.unique(keys, return_index=True, return_inverse=True)
        return unique, marks[first], np.bincount(at, counts, len(unique)).astype(np.int64), docs[first]

    def rows() -> pa.RecordBatch:
        keys, marks, counts, docs = merged()
        columns = [keys.view(np.int64), (marks >> 8).astype(np.int32), (marks & 255).astype(np.int32), counts, docs]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["key", "size", "since", "n", "doc"])

    def add(keys: np.ndarray, size: int, since: np.ndarray, docs: np.ndarray) -> None:
        due = (since <= step) & (step < since.astype(np.int64) + shards)
        unique, first, counts = np.unique(keys[due], return_index=True, return_counts=True)
        found.append((unique, since[due][first] + np.uint16(size << 8), counts, docs[due][first]))

    for batch in slices(batches, "text"):
        words, keys, whole = _phrases(batch)
        at = np.arange(len(words.start))  # where phrases of common parts begin
        docs = batch.column("doc").to_numpy()[words.document()]
        own = keys(1)
        if step < shards:
            for size in (0, 1):
                add(keys(size), size, np.zeros(len(own), np.uint8), docs)
        for size in range(2, LONGEST + 1):
            since = np.full(len(words.start) + 1, _NEVER, np.uint8)
            since[at] = _since(own, reached.value, bits)
            at = at[(since[at] != _NEVER) & (since[at + 1] != _NEVER)]
            at = at[whole(size)[at]]
            own = keys(size)[at]
            add(own, size, np.maximum(since[at], since[at + 1]), docs[at])
        if sum(len(columns[0]) for columns in found) > _GATHERED:
            found[:] = [merged()]
            if len(found[0][0]) > _GATHERED // 2:
                yield rows()
                found[:] = [nothing]
    yield rows()


_TEXTS = "key long, lang string, phrase string, left array<long>, right array<long>, every long"


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each phrase that a document is asked for, and the keys of its parts; each phrase is asked for once."""
    for batch in slices(batches, "text"):
        words, keys, whole = _phrases(batch)
        of, languages = words.document(), batch.column("lang").to_pylist()
        asked = batch.column("keys").flatten().to_numpy().view(np.uint64)
        every = [keys(n).view(np.int64) for n in range(LONGEST + 1)]
        columns = [[] for _ in range(6)]
        for size in range(2, LONGEST + 1):
            at = np.flatnonzero(whole(size))
            at = at[np.isin(every[size][at].view(np.uint64), asked)]
            at = at[np.unique(every[size][at], return_index=True)[1]]
            for i in at.tolist():
                text = " ".join(part for part in words.text(i, i + size).replace("\t", " ").split(" ") if part)
                left = [every[k][i] for k in range(1, size)]
                right = [every[size - k][i + k] for k in range(1, size)]
                for column, value in zip(columns, (every[size][i], languages[of[i]], text, left, right, every[0][i])):
                    column.append(value)
        types = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]
        names = ["key", "lang", "phrase", "left", "right", "every"]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], names)


def _mark(keys: DataFrame, filter_: np.ndarray, bits: int, step: int) -> bool:
    """Enter phrases into the filter as common from ``step`` on; false if there are none.

    Only bitmaps of the filter's own size reach the driver, however many phrases there are.
    """
    places = [F.shiftrightunsigned("key", i * 20).bitwiseAND((1 << bits) - 1) for i in range(_TAKEN)]
    bitmaps = (
        keys.select(F.explode(F.array(*places)).alias("place"))
        .groupBy(F.shiftright("place", 15).alias("part"))
        .agg(F.bitmap_construct_agg(F.col("place").bitwiseAND(_BITMAP - 1)).alias("bitmap"))
        .collect()
    )
    for row in bitmaps:
        part = filter_[row["part"] * _BITMAP : (row["part"] + 1) * _BITMAP]
        taken = np.unpackbits(np.frombuffer(row["bitmap"], np.uint8), bitorder="little")[: len(part)].astype(bool)
        part[taken] = np.minimum(part[taken], step)
    return bool(bitmaps)


def common_phrases(shards: list[DataFrame], threshold: int = THRESHOLD, bits: int = PLACES_BITS) -> DataFrame:
    """``(key, size, n, doc)`` of all phrases of up to ``LONGEST`` words that occur ``threshold`` times or more.

    ``shards`` are ``(lang, text, doc)`` tables that can be read again and
    again. ``doc`` is the number of a document, in the result of one that has
    the phrase. The phrase of no words counts all words of a language.
    Each scan adds to a table of the phrases on their way. A phrase leaves it
    once its cycle is over.
    """
    spark, cycle = shards[0].sparkSession, len(shards)
    if not 1 <= cycle < _NEVER // (LONGEST + 1):
        raise ValueError(f"there can be at most {_NEVER // (LONGEST + 1) - 1} shards")
    reached = np.full(1 << bits, _NEVER, np.uint8)
    folder = work_path(spark, "phrase-counts")
    counting = spark.createDataFrame([], "key long, size int, since int, n long, doc long")
    step, last = 0, cycle
    while step < last:
        shared = spark.sparkContext.broadcast(reached)
        scan = partial(_count, step=step, shards=cycle, bits=bits, reached=shared)
        new = shards[step % cycle].mapInArrow(scan, counting.schema).withColumn("before", F.lit(0).cast("long"))
        both = new.union(counting.withColumn("before", F.col("n")))
        totals = both.groupBy("key", "size", "since").agg(
            F.sum("n").alias("n"), F.sum("before").alias("before"), F.min("doc").alias("doc")
        )
        over = F.col("since") + cycle <= step + 1
        totals.where(~over | (F.col("n") >= threshold)).withColumn("over", over).write.partitionBy("over").parquet(
            f"{folder}/step={step}"
        )
        written = spark.read.schema("key long, size int, since int, n long, before long, doc long, over boolean").parquet(
            f"{folder}/step={step}"
        )
        grown = written.where((F.col("n") >= threshold) & (F.col("before") < threshold) & F.col("size").between(1, LONGEST - 1))
        step += 1
        if _mark(grown, reached, bits, step):
            last = step + cycle
        shared.destroy()
        counting = written.where("not over").select("key", "size", "since", "n", "doc")
    every = spark.read.schema("key long, size int, n long, doc long, over boolean, step int").parquet(folder)
    return every.where("over").select("key", "size", "n", "doc")


def exact_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """``1000 * a * n / (left * right)``, rounded down; products of up to 38 digits are exact."""
    times = F.lit(1000).cast("decimal(4, 0)") * a.cast("decimal(17, 0)") * n.cast("decimal(17, 0)")
    return F.call_function("div", times, left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)"))


def collocations(
    documents: DataFrame,
    threshold: int = THRESHOLD,
    first: int = FIRST,
    inside: int = 100,
    shards: int = SHARDS,
    bits: int = PLACES_BITS,
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``first`` best phrases of 2 to 5 words of each language.

    Texts are lower-cased (A-Z) and end a phrase at ``.,;:!?`` and line
    breaks. A phrase that occurs ``a`` times is cut in two where that makes it
    least surprising: ``score`` is ``1000 * a * n / (l * r)``, rounded down,
    with the counts ``l`` and ``r`` of its parts and ``n`` words in all. A
    phrase inside a longer one with at least ``inside`` percent of its count
    is left out.

    Null texts are empty, and documents without a language are taken as one
    named ``und``. Repeated documents count as often as they occur. Documents
    without common phrases, and empty tables, give no rows.
    """
    spark = documents.sparkSession
    ship_package(spark)
    folder = work_path(spark, "phrase-shards")
    texts = documents.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
        F.col("text").cast("string").alias("text"),
        F.monotonically_increasing_id().alias("doc"),
    )
    texts.withColumn("shard", F.pmod("doc", F.lit(shards)).cast("int")).write.partitionBy("shard").parquet(folder)
    numbered = spark.read.schema("lang string, text string, doc long, shard int").parquet(folder)
    counts = common_phrases([numbered.where(F.col("shard") == i).drop("shard") for i in range(shards)], threshold, bits)

    asked = counts.where("size > 1").groupBy("doc").agg(F.collect_list("key").alias("keys"))
    found = stored(numbered.drop("shard").join(asked, "doc").mapInArrow(_read, _TEXTS), "phrase-texts")
    phrases = found.join(counts.select("key", F.col("n").alias("a")), "key")

    longer = phrases.select(F.explode(F.array(F.element_at("left", -1), F.col("right")[0])).alias("key"), "a")
    covered = longer.groupBy("key").agg(F.max("a").alias("longer"))
    kept = phrases.join(covered, "key", "left").where(f"longer is null or 100 * longer < {int(inside)} * a")

    cuts = kept.select("key", "a", "every", "lang", "phrase", F.posexplode(F.arrays_zip("left", "right")).alias("k", "part"))
    parts = cuts.select("key", "a", "every", "lang", "phrase", "k", F.col("part.left").alias("left"), F.col("part.right").alias("right"))
    cut = (
        parts.join(counts.select(F.col("key").alias("left"), F.col("n").alias("l")), "left")
        .join(counts.select(F.col("key").alias("right"), F.col("n").alias("r")), "right")
        .join(counts.where("size = 0").select(F.col("key").alias("every"), "n"), "every")
        .withColumn("score", exact_score(*map(F.col, ("a", "n", "l", "r"))))
        .groupBy("key")
        .agg(F.min(F.struct("score", "k", "l", "r", "n", "a", "lang", "phrase")).alias("best"))
        .select("best.*")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        cut.withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= first)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of each language in the whole ``documents`` table."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
