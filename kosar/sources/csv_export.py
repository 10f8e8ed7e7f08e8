"""Read the app's CSV export of basket lines.

The export has a header row with the app's names (``objectId``,
``cetliId.objectId``, ``owner.objectId``, ``product``, ``selected``,
``createdAt``, ``updatedAt``). Columns are matched by header name, never by
position, and read with a declared schema: text stays text byte for byte,
``selected`` is a boolean (true/false in any case, anything else null) and
the times stay text for :mod:`kosar.functions.times` to parse strictly. An
export may have further columns, which can be carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Export header -> our column name, in export order.
EXPORT_COLUMNS = [
    ("objectId", "line_id"),
    ("cetliId.objectId", "basket"),
    ("owner.objectId", "user_key"),
    ("product", "product"),
    ("selected", "selected"),
    ("createdAt", "created_at"),
    ("updatedAt", "updated_at"),
]


# Columns of the export that this library does not know, as one array of text.
ADDED = "added"


def _reader(spark: SparkSession) -> DataFrameReader:
    """CSV with doubled quotes; commas, line breaks and padding inside fields stay as they are."""
    return (
        spark.read.option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
    )


def read_export_with_added(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """Basket lines from a headed CSV export, and the headers of its other columns.

    Fields may be quoted with doubled quotes and hold commas or line breaks
    (``multiLine``). An empty unquoted field is null; a quoted empty field is
    the empty string. Columns that the library does not know come as text in
    the array column ``added``, in the order of the returned headers, so
    neither their names nor their number can get in the way. Where files of
    one export have different headers, reading fails.
    """
    first = _reader(spark).option("header", "false").csv(path).first()
    header = [] if first is None else list(first)
    missing = [source for source, _ in EXPORT_COLUMNS if source not in header]
    if missing:
        raise ValueError(f"the export at {path} lacks the columns {missing}")
    # Spark compares the names with each file's header; it can only do so for names that differ.
    telling = all(header) and len({name.lower() for name in header}) == len(header)
    names = header if telling else [f"column{i}" for i in range(len(header))]
    raw = (
        _reader(spark)
        .option("header", "true")
        .option("enforceSchema", "false" if telling else "true")
        .schema(T.StructType([T.StructField(name, T.StringType()) for name in names]))
        .csv(path)
        .toDF(*[f"column{i}" for i in range(len(header))])
    )
    places = {source: header.index(source) for source, _ in EXPORT_COLUMNS}
    columns = []
    for source, target in EXPORT_COLUMNS:
        text = F.col(f"column{places[source]}")
        if source == "selected":
            text = F.when(F.lower(text) == "true", True).when(F.lower(text) == "false", False)
        columns.append(text.alias(target))
    others = [i for i in range(len(header)) if i not in places.values()]
    added = F.array(*[F.col(f"column{i}") for i in others]).cast("array<string>")
    return raw.select(*columns, added.alias(ADDED)), [header[i] or "" for i in others]


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Basket lines from a headed CSV export, renamed and typed, without columns of its own."""
    return read_export_with_added(spark, path)[0].drop(ADDED)
