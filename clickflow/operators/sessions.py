"""Visits and bursts of clicks by the clicks' own time, whatever order they arrive in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.time import floor_div

SESSION_GAP_MS = 30 * 60_000
BURST_MS = 60 * 60_000
# Clicks of one user are first grouped within slices of this length, so a busy user is not one task's work.
SLICE_MS = 6 * 60 * 60_000


def click_sessions(clicks: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions as ``userid, start_ms, end_ms, clicks, ad_ids``; a gap of ``gap_ms`` or more starts a new one.

    ``clicks`` need userid, adid and ts_ms. Sessions may touch at slice borders until :func:`joined_sessions`.
    """
    piece = ["userid", "_slice"]
    order = Window.partitionBy(*piece).orderBy("ts_ms")
    starts = F.col("ts_ms") - F.lag("ts_ms").over(order) >= gap_ms  # within a slice, so it can't overflow
    counted = clicks.groupBy("userid", "ts_ms", floor_div("ts_ms", SLICE_MS).alias("_slice")).agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("adid").alias("ads")
    )
    numbered = counted.select("*", F.coalesce(starts, F.lit(False)).cast("int").alias("_new"))
    numbered = numbered.withColumn("_session", F.sum("_new").over(order))
    return numbered.groupBy(*piece, "_session").agg(
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
        F.sum("n").cast("long").alias("clicks"),
        F.array_distinct(F.flatten(F.collect_set("ads"))).alias("ad_ids"),
    ).select("userid", "start_ms", "end_ms", "clicks", "ad_ids")


def joined_sessions(sessions: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sessions of several deliveries or slices, joined where less than ``gap_ms`` lies between them.

    A late click is a session of its own until then. It can lengthen a session or join two.
    """
    order = Window.partitionBy("userid").orderBy("start_ms", "end_ms")
    reached = F.max("end_ms").over(order.rowsBetween(Window.unboundedPreceding, -1))
    # A difference too large for a number is a gap, too.
    starts = F.coalesce(F.try_subtract("start_ms", reached) >= gap_ms, F.lit(True)).cast("int")
    numbered = sessions.withColumn("_new", starts).withColumn("_session", F.sum("_new").over(order))
    return numbered.groupBy("userid", "_session").agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("clicks").cast("long").alias("clicks"),
        F.array_distinct(F.flatten(F.collect_set("ad_ids"))).alias("ad_ids"),
    ).select("userid", "start_ms", "end_ms", "clicks", "ad_ids")


def click_bursts(clicks_with_dt: DataFrame, threshold: int = 30, length_ms: int = BURST_MS) -> DataFrame:
    """Users who click one ad ``threshold`` times or more within ``length_ms``, days apart or not.

    ``peak`` is the most clicks of the pair in such a span, ``burst_start_ms`` the
    first click that opens one, ``max_daily`` the pair's busiest day; ``missed``
    tells bursts that no daily count shows. Time is cut into slices of the same
    length. A span reaches into one more slice at most, so each slice is counted
    with a copy of the next one's clicks and a busy pair spreads over many tasks.
    A span holds its slice's clicks from its start on and those of the next slice that
    lie before the same place there, so one running sum counts them all.
    """
    pair = ["userid", "adid"]
    own = floor_div("ts_ms", length_ms)
    place = F.pmod("ts_ms", F.lit(length_ms))
    copies = F.array(F.struct(own.alias("slice"), F.lit(1).alias("sign")), F.struct((own - 1).alias("slice"), F.lit(-1).alias("sign")))
    sliced = clicks_with_dt.select(*pair, "dt", "ts_ms", place.alias("place"), F.inline(copies))
    # The hash comes first as numbers sort faster than texts.
    piece = Window.partitionBy(F.xxhash64(*pair, "slice"), *pair, "slice").orderBy(F.desc("place"))
    following = F.count(F.when(F.col("sign") < 0, 1)).over(piece.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    from_here = F.sum("sign").over(piece.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    spans = sliced.select(*pair, "dt", "ts_ms", "sign", (following + from_here).alias("within")).where("sign > 0")
    top = F.max(F.struct("within", (-F.col("ts_ms")).alias("back"))).alias("top")
    days = spans.groupBy(*pair, "dt").agg(F.count(F.lit(1)).alias("n"), top)
    return days.groupBy(*pair).agg(F.max("n").alias("max_daily"), F.max("top").alias("top")).where(F.col("top.within") >= threshold).select(
        *pair,
        F.col("top.within").cast("long").alias("peak"),
        (-F.col("top.back")).alias("burst_start_ms"),
        "max_daily",
        (F.col("max_daily") < threshold).alias("missed"),
    )
