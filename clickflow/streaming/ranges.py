"""Dense integer ranges generated on executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHUNK = 4096


def dense_range(bounds: DataFrame, lo: str, hi: str, name: str) -> DataFrame:
    """Every integer from ``lo`` to ``hi`` of a one-row DataFrame, as column ``name``.

    The range is cut into chunks first and each chunk is expanded separately,
    so no single row expands into the whole range. A null bound gives no rows.
    """
    starts = bounds.where(F.col(lo).isNotNull() & F.col(hi).isNotNull()).select(
        F.explode(F.sequence(F.col(lo), F.col(hi), F.lit(_CHUNK).cast("long"))).alias("_start"),
        F.col(hi).alias("_hi"),
    )
    return starts.select(
        F.explode(F.sequence("_start", F.least(F.col("_start") + (_CHUNK - 1), F.col("_hi")))).alias(name)
    )
