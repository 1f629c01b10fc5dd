"""Deterministic pseudo-random draws as column expressions.

A draw depends only on a seed, a salt naming the purpose and a row id, never on
partitioning or task order, so a rerun or a retried task gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def uniform_unit(seed: int, salt: str, row_id: Column | str) -> Column:
    """A uniform double in [0, 1) from 53 bits of ``xxhash64(seed, salt, row_id)``."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    h = F.xxhash64(F.lit(int(seed)).cast("long"), F.lit(salt), rid.cast("long"))
    bits = F.shiftrightunsigned(h, 11)  # top 53 bits, non-negative
    return bits.cast("double") / F.lit(_TWO_POW_53)


def uniform_int(seed: int, salt: str, row_id: Column | str, n: int) -> Column:
    """A uniform integer in [0, n) drawn per row (53-bit resolution, negligible bias)."""
    return F.floor(uniform_unit(seed, salt, row_id) * F.lit(n)).cast("long")
