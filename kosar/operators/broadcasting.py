"""Broadcast only what has a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table that may be shipped whole to every task.
MOST_BYTES = 256 << 20

# A row of an id and a short text.
ROW_BYTES = 64


def broadcast_if_within(df: DataFrame, rows: int, row_bytes: int = ROW_BYTES, most_bytes: int = MOST_BYTES) -> DataFrame:
    """``broadcast(df)`` when ``rows`` of ``row_bytes`` are within the bound, else ``df``."""
    return F.broadcast(df) if rows * row_bytes <= most_bytes else df


def factor_row_bytes(k: int) -> int:
    """The size of a row with ``k`` factors."""
    return ROW_BYTES + 8 * k
