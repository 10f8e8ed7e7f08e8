"""Joins that stay balanced when one key holds a large share of the rows.

Adaptive execution splits a skewed partition only when both join inputs come
straight from a shuffle; many joins here have an aggregate on one side (the
counts being joined back), so hot keys are salted explicitly instead:

* the per-key row counts (which the jobs already compute) name the hot keys,
  those with at least ``rows_per_task`` rows; there are at most
  total_rows / rows_per_task of them, so that table has a proven size bound
  and is broadcast;
* rows of a hot key on the large side get a salt from a hash of their own
  columns, spreading them over ``ceil(rows / rows_per_task)`` buckets;
* the small side's rows for that key are replicated once per bucket.

Cold keys keep salt 0 and join exactly as before. When no key is hot (one
cheap check of the counts), the plain join is planned and nothing is salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one key one task should join at most (a few hundred MB of lines).
ROWS_PER_TASK = 2_000_000
_SALT = "_kosar_salt"
_SALTS = "_kosar_salts"


def hot_keys(counts: DataFrame, keys: list[str], count_col: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys with at least ``rows_per_task`` rows and their number of buckets."""
    return counts.where(F.col(count_col) >= F.lit(rows_per_task)).select(
        *keys, F.ceil(F.col(count_col) / F.lit(rows_per_task)).cast("int").alias(_SALTS)
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    hot: DataFrame,
    spread_by: list[Column],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """``big`` joined to ``small`` on ``keys``, hot keys salted.

    ``spread_by`` are columns of ``big`` whose hash spreads a hot key's rows
    over its buckets; ``how`` is 'inner' or 'left' (``big`` is the outer
    side); ``condition`` is an extra join condition over both sides.
    """
    if hot.isEmpty():
        if condition is None:
            return big.join(small, keys, how)
        joined = big.alias("_b").join(
            small.alias("_s"), [F.col(f"_b.{k}") == F.col(f"_s.{k}") for k in keys] + [condition], how
        )
        return joined.select(
            *[F.col(f"_b.{c}") for c in big.columns], *[F.col(f"_s.{c}") for c in small.columns if c not in keys]
        )
    salts = F.broadcast(hot)
    big_salted = big.join(salts, keys, "left").withColumn(
        _SALT, F.coalesce(F.pmod(F.xxhash64(*spread_by), F.col(_SALTS)).cast("int"), F.lit(0))
    ).drop(_SALTS)
    small_salted = small.join(salts, keys, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1))
    ).drop(_SALTS)
    on = keys + [_SALT]
    if condition is None:
        return big_salted.join(small_salted, on, how).drop(_SALT)
    joined = big_salted.alias("_b").join(
        small_salted.alias("_s"),
        [F.col(f"_b.{k}") == F.col(f"_s.{k}") for k in on] + [condition],
        how,
    )
    left_cols = [F.col(f"_b.{c}") for c in big_salted.columns if c != _SALT]
    right_cols = [F.col(f"_s.{c}") for c in small_salted.columns if c not in on]
    return joined.select(*left_cols, *right_cols)
