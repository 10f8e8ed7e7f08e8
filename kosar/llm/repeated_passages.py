"""Remove passages that an earlier document already has.

All suffixes of all documents form one suffix tree, which is never held whole.
Suffixes are grouped by prefixes of varying length, each ending at the next
*anchor*: a place that a minimum of word hashes chooses by content alone, so
suffixes with an equal path of 50 words have equal prefixes. A group holds one
subtree, and one task sorts its suffixes; those that stand together with an
equal path hang below one internal node at least 50 words deep. Consecutive
suffixes of a document below nodes that an earlier document also reaches are
one maximal repeat within the group.

Only suffixes whose anchor occurs in several documents are sent to groups. A
prefix whose group would not fit a task is lengthened to the full 50 words.
Such a group has one node, of which only the smallest doc_id is needed. That is
a minimum by key, which starts before the shuffle, so a passage that a third of
all documents hold never meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosar.config import ship_package
from kosar.llm.storage import stored
from kosar.llm.wordarrays import UNSPACED, Words, find_words, slices, sliding
from kosar.operators.skew import hot_keys, salted_join

PASSAGE_WORDS = 50

# Suffixes of one subtree that a task holds at most, in about 50 MB.
GROUP_SUFFIXES = 1 << 20

# The end of a range that covers all words, however many.
TO_THE_END = 2**31 - 1


def _suffixes(words: Words, passage: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(places of suffixes that are ``passage`` words long, the anchor each leads to, where branches begin).

    The anchor is the smallest hash of a fifth of a passage within the
    suffix. A branch ends where its anchor is passed, so it has fewer
    suffixes than a passage has words.
    """
    size = max(1, passage // 5)
    start = np.flatnonzero(words.left() >= passage)
    hashes = words.runs(size)
    anchor = sliding(hashes, passage - size + 1, np.minimum)[start]
    passed = hashes[start] == anchor
    begins = np.r_[True, (start[1:] != start[:-1] + 1) | (anchor[1:] != anchor[:-1]) | passed[:-1]][: len(start)]
    return start, anchor, np.flatnonzero(begins)


def _anchors(documents: DataFrame, passage: int) -> DataFrame:
    """``(doc_id, mark, anchor)``: the anchors of every document, each once."""

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "text"):
            words = find_words(batch.column("text"), UNSPACED)
            start, anchor, begins = _suffixes(words, passage)
            of, values = words.document()[start[begins]], anchor[begins].view(np.int64)
            order = np.lexsort((values, of))
            of, values = of[order], values[order]
            new = np.r_[True, (of[1:] != of[:-1]) | (values[1:] != values[:-1])][: len(of)]
            rows_of = pa.array(of[new])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows_of), batch.column("mark").take(rows_of), pa.array(values[new])],
                ["doc_id", "mark", "anchor"],
            )

    return documents.select("doc_id", "mark", "text").mapInArrow(batches, "doc_id long, mark long, anchor long")


def _branches(documents: DataFrame, passage: int) -> DataFrame:
    """``(doc_id, mark, at, prefix, suffixes)`` for ``documents`` with their ``shared`` anchors.

    A branch is the suffixes from word ``at`` on that lead to one shared
    anchor, each as the hash of its path of ``passage`` words.
    """

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "text"):
            words = find_words(batch.column("text"), UNSPACED)
            start, anchor, begins = _suffixes(words, passage)
            of, shared = words.document()[start[begins]], batch.column("shared")
            owner = np.repeat(np.arange(len(batch)), shared.value_lengths().to_numpy())
            known = shared.flatten().to_numpy().view(np.uint64)
            # A document's number in the batch is mixed in, so each looks up its own anchors.
            own = [h + i.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) for h, i in ((anchor[begins], of), (known, owner))]
            chosen = np.flatnonzero(np.isin(*own))
            if not len(chosen):
                continue
            ends = np.r_[begins[1:], len(start)][chosen]
            sizes = ends - begins[chosen]
            first = np.cumsum(sizes) - sizes
            every = np.arange(sizes.sum()) - np.repeat(first - begins[chosen], sizes)
            suffix = words.runs(passage)[start[every]].view(np.int64)
            place = start[begins[chosen]] - words.first[of[chosen]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(of[chosen])),
                    batch.column("mark").take(pa.array(of[chosen])),
                    pa.array(place.astype(np.int32)),
                    pa.array(anchor[begins[chosen]].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.r_[first, len(every)].astype(np.int32)), pa.array(suffix)),
                ],
                ["doc_id", "mark", "at", "prefix", "suffixes"],
            )

    return documents.mapInArrow(batches, "doc_id long, mark long, at int, prefix long, suffixes array<long>")


def _repeats(group: pa.RecordBatch, passage: int) -> pa.RecordBatch:
    """``(doc_id, mark, start, end)``: the repeats in whole subtrees; those of a text that touch are one."""
    suffixes = group.column("suffixes")
    sizes, suffix = suffixes.value_lengths().to_numpy(), suffixes.flatten().to_numpy()
    branch = np.repeat(np.arange(len(sizes)), sizes)
    step = np.arange(len(suffix)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = np.argsort(suffix)
    path, document = suffix[order], group.column("doc_id").to_numpy()[branch[order]]
    node = np.flatnonzero(np.r_[True, path[1:] != path[:-1]])
    earliest = np.minimum.reduceat(document, node)
    again = np.zeros(len(suffix) + 1, bool)
    again[order] = document > np.repeat(earliest, np.diff(np.r_[node, len(path)]))
    begins = np.r_[step == 0, True]  # a new branch begins here
    starts = np.flatnonzero(again[:-1] & (begins[:-1] | ~again[np.arange(len(suffix)) - 1]))
    ends = np.flatnonzero(again[:-1] & (begins[1:] | ~again[1:]))
    doc_id, mark, at = (group.column(c).to_numpy()[branch[starts]] for c in ("doc_id", "mark", "at"))
    start, end = at + step[starts], at + step[ends] + passage
    order = np.lexsort((start, mark, doc_id))
    doc_id, mark, start, end = doc_id[order], mark[order], start[order], end[order]
    apart = (doc_id[1:] != doc_id[:-1]) | (mark[1:] != mark[:-1]) | (start[1:] > end[:-1])
    first, last = (np.flatnonzero(edge[: len(start)]) for edge in (np.r_[True, apart], np.r_[apart, True]))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(doc_id[first]),
            pa.array(mark[first]),
            pa.array(start[first].astype(np.int32)),
            pa.array(end[last].astype(np.int32)),
        ],
        ["doc_id", "mark", "start", "end"],
    )


def _repeats_in_subtrees(branches: DataFrame, passage: int, most: int) -> DataFrame:
    """``(doc_id, mark, start, end)`` for branches whose subtrees have ``most`` suffixes at most."""

    def search(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in rows:
            held.append(batch)
            size += len(batch.column("suffixes").flatten())
            if size < most:
                continue
            whole = pa.concat_batches(held)
            prefix = whole.column("prefix").to_numpy()
            done = int(np.searchsorted(prefix, prefix[-1]))  # the last subtree may go on in the next batch
            if done:
                yield _repeats(whole.slice(0, done), passage)
            held = [whole.slice(done)]
            size = len(held[0].column("suffixes").flatten())
        if size:
            yield _repeats(pa.concat_batches(held), passage)

    subtrees = branches.repartition("prefix").sortWithinPartitions("prefix")
    return subtrees.mapInArrow(search, "doc_id long, mark long, start int, end int")


def _repeats_at_full_depth(branches: DataFrame, passage: int, most: int) -> DataFrame:
    """``(doc_id, mark, start, end)`` for branches of any number, each suffix grouped by its whole path."""
    opened = branches.select("doc_id", "mark", "at", F.posexplode("suffixes").alias("step", "suffix"))
    nodes = opened.groupBy("suffix").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
    nodes = stored(nodes.where("a < b"), "nodes")
    start = F.col("at") + F.col("step")
    return (
        salted_join(opened, nodes, ["suffix"], hot_keys(nodes, ["suffix"], "n", most), [F.col("doc_id"), F.col("at")])
        .where("doc_id > a")
        .select("doc_id", "mark", start.alias("start"), (start + passage).alias("end"))
    )


def repeated_ranges(documents: DataFrame, passage: int = PASSAGE_WORDS, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """``(doc_id, mark, starts, ends)``: word ranges that a document with a smaller doc_id also has.

    ``mark`` is the hash of the text that the ranges belong to, as rows with
    one doc_id may differ in text. An end may lie beyond the last word. A
    subtree of ``group_suffixes`` or more is split by the whole path.
    """
    ship_package(documents.sparkSession)
    texts = (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .where("doc_id is not null")
        .withColumn("mark", F.xxhash64("text"))
    )
    every = stored(_anchors(texts, passage), "anchors")
    # A text that an earlier document has as a whole repeats from end to end; only the first is searched.
    marks = texts.select("doc_id", "mark", F.hash("text").alias("check"), F.length("text").alias("size"))
    firsts = marks.groupBy("mark", "check", "size").agg(F.min("doc_id").alias("a"))
    twins = marks.join(firsts, ["mark", "check", "size"]).where("doc_id > a").select("doc_id", "mark")
    whole = every.join(twins, ["doc_id", "mark"], "left_semi").select("doc_id", "mark").distinct()
    anchors = every.join(twins, ["doc_id", "mark"], "left_anti")
    several = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
    several = stored(several.where("a < b").select("anchor", "n"), "shared-anchors")
    shared = (
        salted_join(anchors, several, ["anchor"], hot_keys(several, ["anchor"], "n"), [F.col("doc_id")])
        .groupBy("doc_id", "mark")
        .agg(F.collect_set("anchor").alias("shared"))
    )
    branches = stored(_branches(texts.join(shared, ["doc_id", "mark"]), passage), "branches")
    sizes = branches.groupBy("prefix").agg(F.sum(F.size("suffixes")).alias("n"))
    large = hot_keys(sizes, ["prefix"], "n", group_suffixes).select("prefix")
    if large.isEmpty():
        repeats = _repeats_in_subtrees(branches, passage, group_suffixes)
    else:
        large = F.broadcast(stored(large, "large-prefixes"))  # one for every group_suffixes suffixes at most
        repeats = _repeats_in_subtrees(branches.join(large, "prefix", "left_anti"), passage, group_suffixes).union(
            _repeats_at_full_depth(branches.join(large, "prefix", "left_semi"), passage, group_suffixes)
        )
    return (
        repeats.union(whole.select("doc_id", "mark", F.lit(0), F.lit(TO_THE_END)))
        .groupBy("doc_id", "mark")
        .agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
        .select("doc_id", "mark", F.col("ranges.start").alias("starts"), F.col("ranges.end").alias("ends"))
    )


def without_repeats(
    documents: DataFrame, passage: int = PASSAGE_WORDS, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """``(doc_id, text, n_words, n_removed, row)`` for every row of ``documents``.

    Words end at white space. ``text`` lacks every word covered by ``passage``
    consecutive words that also occur in a document with a smaller doc_id;
    what stays keeps its spacing, and a text that loses nothing is unchanged.
    ``row`` holds the input's columns apart from ``text``.

    Null texts stay null and have no words. Rows that repeat a doc_id are not
    repeats of each other, and each loses only what its own text repeats; rows
    without a doc_id lose nothing.
    """
    others = [f"`{c}`" for c in documents.columns if c != "text"]
    whole = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.struct(*others).alias("row"))
    kind = whole.schema["row"].dataType.simpleString()

    def cut(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(rows, "text"):
            words = find_words(batch.column("text"), UNSPACED)
            texts = batch.column("text").to_pylist()
            removed = np.zeros(len(batch), np.int64)
            starts, ends = batch.column("starts"), batch.column("ends")
            for i in np.flatnonzero(starts.is_valid().to_numpy(zero_copy_only=False)).tolist():
                a, b = int(words.first[i]), int(words.first[i + 1])
                depth = np.zeros(b - a + 1, np.int64)
                np.add.at(depth, starts[i].values.to_numpy(), 1)
                np.add.at(depth, np.minimum(ends[i].values.to_numpy(), b - a), -1)
                gone = np.cumsum(depth)[:-1] > 0
                removed[i] = gone.sum()
                edges = np.flatnonzero(np.diff(np.r_[True, gone, True])) + a  # kept ranges begin and end here
                pieces = [
                    words.data[words.start[s] : words.start[e] if e < b else words.end[e - 1]].tobytes()
                    for s, e in edges.reshape(-1, 2).tolist()
                ]
                texts[i] = b"".join(pieces).decode().rstrip(" \t\n\v\f\r") if removed[i] else texts[i]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(texts, pa.string()),
                    pa.array(np.diff(words.first).astype(np.int64)),
                    pa.array(removed),
                    batch.column("row"),
                ],
                ["doc_id", "text", "n_words", "n_removed", "row"],
            )

    ranges = repeated_ranges(documents, passage, group_suffixes)
    return (
        whole.withColumn("mark", F.xxhash64("text"))
        .join(ranges, ["doc_id", "mark"], "left")
        .mapInArrow(cut, f"doc_id long, text string, n_words long, n_removed long, row {kind}")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table without repeated passages; kept words as a SHA-256 digest."""
    kept = without_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    single = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(single, 256).alias("kept_sha256"))
