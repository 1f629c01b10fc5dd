"""Parallel reads of stored counters from a database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_counters_by_days(
    spark: SparkSession,
    url: str,
    table: str,
    days: list[str],
    min_cnt: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Counter rows of the given days with ``cnt >= min_cnt``, one parallel query per day.

    Each day becomes one JDBC partition (``WHERE dt = '<day>'``), so the days
    are read by separate tasks; the count predicate is pushed into every query.
    """
    predicates = ["dt = '{}'".format(d.replace("'", "''")) for d in days]
    df = spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
    return df.where(F.col("cnt") >= min_cnt).select("dt", "userid", "adid", F.col("cnt").cast("long"))
