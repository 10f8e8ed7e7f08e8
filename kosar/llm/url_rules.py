"""Allow or block URLs by rules for hosts and paths.

Each address is expanded into its host suffixes, each with the beginnings of
its path that are as long as some rule's. Expressions and rules meet in an
equi-join on a short hash; full digests then confirm the match, and the
longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
RULE_SCHEMA = "verdict string, host string, path string"


def _upper_to_lower(text: Column) -> Column:
    """A-Z as a-z; other letters stay, unlike with ``lower``."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host and path of a URL column; both empty for null and for URLs without ``://``."""
    text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    part = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return _upper_to_lower(F.regexp_extract(text, part, 1)), F.regexp_extract(text, part, 2)


def judged(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    A rule ``(verdict, host, path)`` fits its host and all subdomains if the
    URL's path begins with the rule's. Of several that fit, the longest wins,
    then the one with the longer host, then 'block'. Addresses without a rule
    have a null ``rule`` and the ``default`` verdict; so do null URLs and
    those without ``://``, whose host and path are empty.

    Rules with a null are left out; rule hosts count as lower case. Equal
    addresses are judged once. Other columns of ``pages`` are ignored.
    """
    host, path = host_and_path()
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    digest = F.sha2(F.concat_ws("\n", "expression_host", "expression_path"), 256)
    rules = (
        rules.dropna(subset=["verdict", "host", "path"])
        .select("verdict", _upper_to_lower(F.col("host")).alias("expression_host"), F.col("path").alias("expression_path"))
        .withColumn("digest", digest)
        .withColumn("short", F.substring("digest", 1, 8))
    )
    # One small row: how long the paths of rules are, so that only such beginnings are tried.
    lengths = rules.agg(F.collect_set(F.length("expression_path")).alias("lengths"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    expressions = (
        pages.where("host != ''")
        .select("host", "path")
        .distinct()
        .crossJoin(F.broadcast(lengths))
        .select("host", "path", F.explode(F.filter("lengths", lambda n: n <= F.length("path"))).alias("n"))
        .select("host", "path", F.substring("path", F.lit(1), F.col("n")).alias("expression_path"), F.explode(suffixes).alias("expression_host"))
        .withColumn("digest", digest)
        .withColumn("short", F.substring("digest", 1, 8))
        .select("host", "path", "short", "digest")
    )
    longest = F.struct(
        (F.length("expression_host") + F.length("expression_path")).alias("length"),
        F.length("expression_host").alias("host_length"),
        F.col("verdict"),
        F.concat("expression_host", "expression_path").alias("rule"),
    )
    found = (
        expressions.withColumnRenamed("digest", "own")
        .join(rules, "short")
        .where("own = digest")
        .groupBy("host", "path")
        .agg(F.max(longest).alias("best"))
    )
    return pages.join(found, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on every URL of the ``pages`` table."""
    return judged(spark.read.parquet(f"{folder}/pages.parquet"), spark.createDataFrame(RULES, RULE_SCHEMA))
