"""Split a CSV export into train and test lines, with every column it has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosar.operators.dedup import DEDUP_COLUMNS
from kosar.operators.holdout import split_lines
from kosar.sources.csv_export import ADDED, read_export_with_added


def column_names(headers: list[str], taken: list[str]) -> list[str]:
    """A name for each added column: its header, numbered where a table could not hold it beside the others.

    Tables tell column names apart by more than case. An added column without a header is called ``added``.
    """
    used, names = {name.lower() for name in taken}, []
    for header in headers:
        name, n = header or ADDED, 1
        while name.lower() in used:
            n += 1
            name = f"{header or ADDED}_{n}"
        used.add(name.lower())
        names.append(name)
    return names


def split_export(spark: SparkSession, export: str, out: str) -> DataFrame:
    """Deduplicate and split the lines of a CSV export without losing any of its columns.

    Writes the train lines to ``<out>/is_test=false`` and the test lines to
    ``<out>/is_test=true`` and returns both. Lines are chosen as for a table
    of lines; columns that the library does not know never influence the
    choice and come back as text, null and the empty string told apart.
    """
    lines, headers = read_export_with_added(spark, export)
    split = split_lines(lines, carried=(ADDED,))
    names = column_names(headers, [*DEDUP_COLUMNS, "is_test"])
    added = [F.col(ADDED)[i].alias(name) for i, name in enumerate(names)]
    whole = split.select(*DEDUP_COLUMNS, *added, "is_test")
    whole.write.mode("overwrite").partitionBy("is_test").parquet(out)
    return spark.read.schema(whole.schema).parquet(out)
