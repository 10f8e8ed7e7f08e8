"""Toxicity from a weighted lexicon that is matched in one pass over each text.

Texts are folded first: letters lose case and accents, look-alikes from other
scripts and digits that stand for letters become those letters, and anything
else parts words. An Aho-Corasick automaton then finds all entries at once.
An entry is the beginning of a word or a whole one; matches inside an
exception phrase don't count. The sum of weights is set against the square root
of the length, since long toxic texts repeat themselves less.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosar.config import ship_package
from kosar.llm.labelled import held_out, training_rows
from kosar.llm.storage import stored

TRAINING_ROWS = 10_000
LEXICON_ENTRIES = 2_000

# Insults known without any labels, as whole words, and their weight.
INSULTS = ("idiot", "idiots", "moron", "morons", "scum", "stupid", "loser", "pathetic", "worthless", "disgusting")
_INSULT_WEIGHT = 5.0

# Phrases in which such words are harmless.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "clown nose", "sore loser", "idiot proof", "stupid mistake of mine")

# Letters of other scripts, each before the Latin letter it looks like.
_LOOK_ALIKES = "аaвbсcԁdеeғfһhнhіiјjкkӏlмmпnоoрpԛqѕsтtцuѵvшwхxуyαaβbεeηnιiκkνvοoρpτtυuωwχxγy"
_DIGITS = "0o1i3e4a5s7t8b9g"

# An entry needs this much evidence: its times in toxic texts by its weight.
_EVIDENCE = 40.0

# An entry needs so many toxic texts, and one text counts it so many times at most, however often it repeats it.
_TEXTS_OF_ENTRY = 3
_TIMES_IN_TEXT = 3

# An entry that is the beginning of a word has so many letters at most; it matches longer words as well.
_BEGINNING_LETTERS = 40

# Words added to a text's length, so that one match in a short text isn't decisive.
_SHORT_TEXT = 30


class _Folding(dict):
    """Character code to folded character, worked out when first met."""

    def __missing__(self, code: int) -> str:
        letter = unicodedata.normalize("NFKD", chr(code)).casefold()[:1]
        self[code] = letter if letter.isalnum() else "" if unicodedata.combining(chr(code)) else " "
        return self[code]


_FOLDING = _Folding()
for _pairs in (_LOOK_ALIKES, _LOOK_ALIKES.upper(), _DIGITS):
    _FOLDING.update({ord(a): b.lower() for a, b in zip(_pairs[::2], _pairs[1::2])})


def folded(text: str) -> str:
    """The folded words of a text, with one space before and after each."""
    return f" {' '.join(text.translate(_FOLDING).split())} "


@dataclass
class Lexicon:
    """Weights by entry, exception phrases, and the line that turns a density of matches into log odds.

    An entry begins with a space; one that ends with a space is a whole word.
    """

    weights: dict[str, float]
    exceptions: set[str]
    slope: float = 10.0
    bias: float = -4.0
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for entry in self.weights.keys() | self.exceptions:
                self._automaton.add_word(entry, (len(entry), self.weights.get(entry, 0.0), entry in self.exceptions))
            if len(self._automaton):
                self._automaton.make_automaton()
        return self._automaton

    def density(self, text: str) -> float:
        """Weight of the matches, set against the length of the text."""
        text = folded(text)
        if not len(self.automaton()):
            return 0.0
        found = [(end - size + 1, end, weight, harmless) for end, (size, weight, harmless) in self.automaton().iter(text)]
        spared = [(a, b) for a, b, _, harmless in found if harmless]
        total = sum(w for a, b, w, harmless in found if not harmless and not any(s <= a and b <= e for s, e in spared))
        return total / (text.count(" ") - 1 + _SHORT_TEXT) ** 0.5

    def score(self, text: str) -> float:
        """How likely a text is toxic, from 0 to 1."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.density(text) + self.bias, -30, 30))))


def beginnings(word: str) -> list[str]:
    """Lexicon entries that match a word: its beginnings from three letters on, and all of it."""
    return [f" {word[:n]}" for n in range(3, min(len(word), _BEGINNING_LETTERS) + 1)] + [f" {word} "]


def choose_entries(found: list[tuple[str, int, float]], most: int = LEXICON_ENTRIES) -> dict[str, float]:
    """Weights of the entries to use, ``most`` at most, from ``(entry, times in toxic texts, weight)``.

    Entries are taken by how much they tell in all; one that begins with, or
    is the beginning of, an entry taken before is left out. Of entries that
    match the same words, the longest stands.
    """
    weights: dict[str, float] = {}
    inner: set[str] = set()  # beginnings of the entries taken
    for entry, _, weight in sorted(found, key=lambda f: (-f[1] * f[2], -len(f[0]), f[0])):
        starts = [entry[:n] for n in range(2, len(entry) + 1)]
        if len(weights) < most and entry not in inner and weights.keys().isdisjoint(starts):
            weights[entry] = weight
            inner.update(starts)
    return weights


def harmless_words(counts: DataFrame, entries: Iterable[str]) -> set[str]:
    """Whole words that begin like one of ``entries`` but are no more frequent in toxic texts.

    ``counts`` is ``(entry, clean, weight)`` for all words, also those that no toxic text has.
    """
    taken = counts.sparkSession.createDataFrame([(entry,) for entry in entries], "start string")
    starts = F.transform(F.sequence(F.lit(2), F.length("entry") - 1), lambda n: F.substring("entry", F.lit(1), n))
    words = counts.where(f"endswith(entry, ' ') and length(entry) > 2 and clean >= {_TEXTS_OF_ENTRY} and weight < 1")
    found = words.select("entry", F.explode(starts).alias("start")).join(F.broadcast(taken), "start", "left_semi")
    return {row.entry for row in found.select("entry").distinct().collect()}


def fit_line(density: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and bias of a logistic regression with one input, by Newton's method with a small penalty."""
    x = np.stack([density, np.ones_like(density)], axis=1)
    scale = np.array([max(density.std(), 1e-6), 1.0])
    x, line = x / scale, np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (p - label) + 0.01 * line
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope)
        line -= np.clip(step, -2, 2)
    slope, bias = (line / scale).tolist()
    return slope, bias


def toxicity_lexicon(
    documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS, entries: int = LEXICON_ENTRIES
) -> Lexicon:
    """Learn a lexicon from ``labels.toxic`` of at most ``most`` documents, none of the held-out fifth.

    It has at most ``entries`` entries, those that tell most; words that begin
    like an entry but are harmless are sought among all words of these documents.
    Without toxic or without clean examples only the known insults are used.
    """
    ship_package(documents.sparkSession)
    sample = training_rows(documents, labels, "toxic", most).distinct()

    def count(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, list[int]] = {}
        for batch in rows:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = folded(text or "").split()
                found: Counter = Counter({"": len(words)})
                for word, times in Counter(words).items():
                    for entry in beginnings(word):
                        found[entry] += min(times, _TIMES_IN_TEXT)
                for entry, times in found.items():
                    total = totals.setdefault(entry, [0, 0, 0])
                    total[1 - label] += times
                    total[2] += label
            if len(totals) > 300_000:
                yield as_batch(totals)
                totals = {}
        yield as_batch(totals)

    def as_batch(totals: dict[str, list[int]]) -> pa.RecordBatch:
        columns = zip(*totals.values()) if totals else ([], [], [])
        return pa.RecordBatch.from_arrays(
            [pa.array(totals.keys(), pa.string()), *(pa.array(c, pa.int64()) for c in columns)], ["entry", "toxic", "clean", "texts"]
        )

    counts = (
        sample.mapInArrow(count, "entry string, toxic long, clean long, texts long")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.sum("texts").alias("texts"))
    )
    counts = stored(counts, "lexicon-counts")
    known = {f" {word} ": _INSULT_WEIGHT for word in INSULTS}
    harmless = {f" {phrase} " for phrase in EXCEPTIONS}
    words = counts.where("entry = ''").first()
    if not words or not words.toxic or not words.clean:
        return Lexicon(known, harmless)
    weight = F.log((F.col("toxic") + 0.5) / (words.toxic + 1)) - F.log((F.col("clean") + 0.5) / (words.clean + 1))
    counts = counts.where("entry != ''").withColumn("weight", weight)
    telling = counts.where(f"texts >= {_TEXTS_OF_ENTRY} and weight > 1.5 and toxic * weight >= {_EVIDENCE}")
    weights = choose_entries([tuple(row) for row in telling.select("entry", "toxic", "weight").collect()], entries)
    harmless |= harmless_words(counts, weights)
    weights = {k: w for k, w in known.items() if not any(k[:n] in weights for n in range(2, len(k)))} | weights
    lexicon = Lexicon(weights, harmless)

    def measure(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            density = [lexicon.density(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(density, pa.float64()), batch.column("label")], ["density", "label"])

    points = sample.mapInArrow(measure, "density double, label int").toArrow().sort_by([("density", "ascending"), ("label", "ascending")])
    lexicon.slope, lexicon.bias = fit_line(points["density"].to_numpy(), points["label"].to_numpy().astype(float))
    return lexicon


def scored(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(doc_id, score)`` for every row of ``documents``: how likely its whole text is toxic.

    Null and empty texts have no matches and so a low score. Equal texts have
    equal scores. Other columns are ignored. An empty table gives an empty result.
    """
    ship_package(documents.sparkSession)
    lexicon = Lexicon(lexicon.weights, lexicon.exceptions, lexicon.slope, lexicon.bias)

    def score(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            scores = [lexicon.score(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table; ``predicted`` is 1 from a score of 0.5 on."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    lexicon = toxicity_lexicon(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return scored(documents, lexicon).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
