"""Quality rules: a table of thresholds that becomes one projection of column expressions.

Junk gives itself away by simple ratios: hardly any stop words, many symbols,
very long or very short words, lines or phrases that repeat. The measures and
the verdict are built-in functions throughout, so documents never leave
Spark's own execution, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters that separate words.
_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "[#*$%&|<>]"

# Common function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from have in is it of on or that the this to was with",
    "das dem den der des die ein eine im ist mit nicht sich und von zu",
    "ce dans de du en est et il je la le les ne pas pour que qui se sur un une",
    "al con del el en es la las lo los no para por que se su un una y",
)


class Rule(NamedTuple):
    """A document fails where ``amount`` is under ``least`` or over ``most`` times ``per``."""

    name: str
    amount: str
    per: str
    least: float | None
    most: float | None


# No document is good that fails one of these.
BASE_RULES = (
    Rule("length", "n_words", "one", 50, None),
    Rule("repeated phrases", "n_repeat_words", "n_words", None, 0.5),
)

# After Rae et al., "Scaling Language Models" (2021), with wider word lengths for languages that join words.
RULES = (
    Rule("word length", "word_chars", "n_words", 2.5, 12),
    Rule("symbols", "n_symbols", "n_words", None, 0.1),
    Rule("stop words", "n_stop_words", "one", 2, None),
    Rule("repeated lines", "n_dup_lines", "n_lines", None, 0.3),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _paired(items: Column, pair: Callable[[Column, Column], Column]) -> Column:
    """``pair`` of each item with the next; the last one meets null."""
    return F.zip_with(items, F.slice(items, 2, F.greatest(F.size(items), F.lit(1))), pair)


def _covered(places: Column, width: int) -> Column:
    """How many places lie in windows of ``width`` that begin at these ones, given in order."""
    steps = _paired(places, lambda a, b: F.least(F.coalesce(b - a, F.lit(width)), F.lit(width)))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def repeated_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a run of ``width`` words that the array has twice or more.

    Runs are compared by 64-bit hashes. Sorted ones stand beside their equals,
    so a text of any length takes little more than its share of time.
    """
    runs = words
    for _ in range(width - 1):
        # The hash of a run follows from the two shorter runs inside it; the last of these grows no further.
        runs = _let(runs, lambda shorter: F.slice(_paired(shorter, lambda a, b: F.xxhash64(a, b)), 1, F.greatest(F.size(shorter) - 1, F.lit(0))))

    def count(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda run, place: F.struct(run.alias("run"), place.alias("place"))))
        twins = _let(placed, lambda p: _paired(p, lambda a, b: F.when(a["run"] == b["run"], F.array(a["place"], b["place"]))))
        places = F.sort_array(F.flatten(F.filter(twins, lambda twin: twin.isNotNull())))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(_let(places, lambda p: _covered(p, width)))

    return _let(runs, count)


def measures(text: Column) -> dict[str, Column]:
    """What the rules are about, by name; null texts have no words."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, f"[{_SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    stop_words = {word for language in STOP_WORDS for word in language.split()}
    stop_words = sorted(stop_words | {word.capitalize() for word in stop_words})
    found = _let(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda word: word.isin(stop_words))).alias("n_stop_words"),
        ),
    )
    repeats = _let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    return {"words": found, "lines": repeats, "n_symbols": F.regexp_count(text, F.lit(_SYMBOLS))}


def failed(rules: Sequence[Rule]) -> Column:
    """The names of the rules that a row of measures fails."""
    fails = []
    for rule in rules:
        amount, per = F.col(rule.amount), F.lit(1) if rule.per == "one" else F.col(rule.per)
        under = F.lit(False) if rule.least is None else amount < rule.least * per
        over = F.lit(False) if rule.most is None else amount > rule.most * per
        fails.append(F.when(under | over, F.lit(rule.name)))
    return F.array_compact(F.array(*fails)) if fails else F.array().cast("array<string>")


def judged(documents: DataFrame, rules: Sequence[Rule] = RULES, base: Sequence[Rule] = BASE_RULES) -> DataFrame:
    """The measures of each document, and whether it passes.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words in three-word runs found twice or more),
    ``base_failed``, ``kept``, ``n_lines``, ``n_stop_words`` and ``failed``,
    the names of the rules broken.

    Null and empty texts have no words and fail. Each row is judged by its own
    text, so repeated rows stay repeated. Other columns are ignored. An empty
    table gives an empty one.
    """
    found = measures(F.col("text"))
    measured = documents.select("doc_id", *[column.alias(name) for name, column in found.items()])
    plain = measured.select(
        "doc_id",
        *[F.col(f"words.{name}").cast("long").alias(name) for name in ("n_words", "word_chars", "n_repeat_words", "n_stop_words")],
        *[F.col(f"lines.{name}").cast("long").alias(name) for name in ("n_lines", "n_dup_lines")],
        F.col("n_symbols").cast("long"),
    )
    verdicts = plain.select("*", failed(base).alias("base"), failed(rules).alias("other"))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.size("base") > 0).alias("base_failed"),
        (F.size("base") + F.size("other") == 0).alias("kept"),
        "n_lines", "n_stop_words",
        F.concat("base", "other").alias("failed"),
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for the whole ``documents`` table."""
    return judged(spark.read.parquet(f"{folder}/documents.parquet"))
