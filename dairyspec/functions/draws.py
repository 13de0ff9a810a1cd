"""Seeded, partition-independent random draws.

A draw is a uniform number in [0, 1) hashed from a seed, a purpose tag, the keys of
the group it is drawn in and the row id.  The same inputs always give the same draw,
whatever the partitioning or the retry, unlike ``rand(seed)`` which depends on the
row's position in its partition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MASK = 0x7FFFFFFFFFFFFFFF
_SCALE = float(2 ** 63)


def draw(seed: int, purpose: str, *cols) -> Column:
    """Uniform [0, 1) value from xxhash64 of (seed, purpose, cols...)."""
    parts = [F.lit(int(seed)), F.lit(purpose)] + [F.col(c) if isinstance(c, str) else c for c in cols]
    return (F.xxhash64(*parts).bitwiseAND(F.lit(_MASK)).cast("double") / F.lit(_SCALE))
