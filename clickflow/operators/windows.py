"""Time windows over arrival time, built from panes.

A sliding window of length L every step S (L a multiple of S) is the sum of
L / S consecutive panes of length S. Rows are counted once per pane (with the
partial aggregate before the shuffle), and only the small pane aggregates are
fanned out to the windows that contain them, instead of copying every input
row into each of its windows. A tumbling window is the case L == S.

Windows are [end - L, end) with ``end`` on the step grid counted from an
origin, so an instant on a boundary belongs to the later window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.time import interval_index, parse_duration_micros, window_end_micros


def panes_per_window(length: str, step: str) -> int:
    length_us, step_us = parse_duration_micros(length), parse_duration_micros(step)
    if length_us % step_us:
        raise ValueError("window length must be a multiple of the step")
    return length_us // step_us


def pane_counts(
    df: DataFrame, ts_col: str, keys: list[str], step: str, origin: str, value: Column | None = None
) -> DataFrame:
    """Per (pane, *keys): the number of rows, or the sum of ``value``, as ``cnt``."""
    measure = F.count(F.lit(1)) if value is None else F.sum(value)
    return (
        df.withColumn("_pane", interval_index(ts_col, origin, step))
        .groupBy("_pane", *keys)
        .agg(measure.cast("long").alias("cnt"))
    )


def windows_from_panes(
    panes: DataFrame, keys: list[str], length: str, step: str, origin: str
) -> DataFrame:
    """Sum pane aggregates into every window containing them; (window_end, *keys, cnt).

    Pane p covers [origin + p*S, origin + (p+1)*S) and lies in the windows whose
    end index is p .. p + n - 1, where n = L / S. Only windows with a positive
    total are kept, so there are no zero rows and no rows for empty windows.
    """
    n = panes_per_window(length, step)
    if n == 1:
        fanned = panes.withColumn("_end", F.col("_pane"))
    else:
        fanned = panes.withColumn("_end", F.explode(F.sequence(F.col("_pane"), F.col("_pane") + (n - 1))))
    return (
        fanned.groupBy("_end", *keys)
        .agg(F.sum("cnt").cast("long").alias("cnt"))
        .where(F.col("cnt") > 0)
        .select(window_end_micros(F.col("_end"), origin, step).alias("window_end"), *keys, "cnt")
    )


def sliding_counts(
    df: DataFrame,
    ts_col: str,
    keys: list[str],
    length: str,
    step: str,
    origin: str,
    value: Column | None = None,
) -> DataFrame:
    """Counts (or sums of ``value``) per window and key over sliding windows."""
    return windows_from_panes(pane_counts(df, ts_col, keys, step, origin, value), keys, length, step, origin)


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
