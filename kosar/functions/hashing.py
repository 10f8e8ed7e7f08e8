"""Seeded, partition-independent pseudo-random draws.

Every random choice (holdout line, shuffle order, negative samples, initial
factors, search parameters) is derived from the MD5 digest of the seed and
the raw keys, so a result never depends on row order, partitioning or retries,
and any SQL engine with ``md5`` can reproduce it.

    digest(parts) = md5(seed | part1 | part2 ...)   as lowercase hex
    h32(parts)    = first 8 hex digits of the digest, as a long
    u01(parts)    = h32(parts) / 2**32, in [0, 1)
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 123


def _as_col(part) -> Column:
    if isinstance(part, Column):
        return part.cast("string")
    return F.lit(str(part))


def digest(*parts, seed: int = DEFAULT_SEED) -> Column:
    """Lowercase hex MD5 of ``seed|part1|part2...`` (UTF-8)."""
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *[_as_col(p) for p in parts]))


def h32(*parts, seed: int = DEFAULT_SEED) -> Column:
    """The first 32 bits of :func:`digest` as a non-negative long."""
    return F.conv(F.substring(digest(*parts, seed=seed), 1, 8), 16, 10).cast("long")


def u01(*parts, seed: int = DEFAULT_SEED) -> Column:
    """A uniform draw in [0, 1) from :func:`h32`."""
    return h32(*parts, seed=seed) / F.lit(4294967296.0)


def py_digest(*parts, seed: int = DEFAULT_SEED) -> str:
    """Driver-side twin of :func:`digest` for scalar parameters."""
    text = "|".join([str(seed), *[str(p) for p in parts]])
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def py_u01(*parts, seed: int = DEFAULT_SEED) -> float:
    """Driver-side twin of :func:`u01`."""
    return int(py_digest(*parts, seed=seed)[:8], 16) / 4294967296.0
