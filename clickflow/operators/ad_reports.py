"""Reports over clicks and the blacklist: reviews, rankings, lateness, places, sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.time import MS_PER_DAY, floor_div
from clickflow.operators.blacklist import cutoffs
from clickflow.operators.windows import sliding_counts, top_k_per_group


def admitted_rollup(
    clicks: DataFrame, bans: DataFrame, blacklist: DataFrame, keys: list[str]
) -> DataFrame:
    """Admitted clicks counted per ``keys``, without joining click by click.

    Clicks are first counted per (userid, batch_id, *keys); only those partial
    counts meet the list of cut-off batches, then they are summed per key.
    """
    cut = cutoffs(bans, blacklist).withColumnRenamed("userid", "_uid")
    partial = clicks.groupBy("userid", "batch_id", *keys).agg(F.count(F.lit(1)).alias("n"))
    return (
        partial.join(cut, (partial["userid"] == cut["_uid"]) & (partial["batch_id"] > cut["ban_batch"]), "left_anti")
        .groupBy(*keys)
        .agg(F.sum("n").cast("long").alias("cnt"))
    )


def dropped_rollup(
    clicks: DataFrame, bans: DataFrame, blacklist: DataFrame, keys: list[str]
) -> DataFrame:
    """Rejected clicks (seeded users, or after the ban batch) counted per ``keys``."""
    cut = cutoffs(bans, blacklist).withColumnRenamed("userid", "_uid")
    partial = clicks.groupBy("userid", "batch_id", *keys).agg(F.count(F.lit(1)).alias("n"))
    return (
        partial.join(cut, (partial["userid"] == cut["_uid"]) & (partial["batch_id"] > cut["ban_batch"]), "left_semi")
        .groupBy(*keys)
        .agg(F.sum("n").cast("long").alias("cnt"))
    )


def banned_user_review(running: DataFrame, bans: DataFrame, threshold: int) -> DataFrame:
    """Per banned user: ban batch, the counter that triggered it, admitted and dropped clicks.

    ``running`` holds (dt, userid, adid, batch_id, n, running) for non-listed users.
    The trigger is the smallest (dt, adid) in binary text order among the user's
    keys with a click in the ban batch and a running total at the threshold.
    """
    with_ban = running.join(bans, "userid")
    trigger = (
        with_ban.where((F.col("batch_id") == F.col("ban_batch")) & (F.col("running") >= threshold))
        .groupBy("userid")
        .agg(F.min(F.struct("dt", "adid")).alias("_t"))
    )
    tallies = with_ban.groupBy("userid", "ban_batch").agg(
        F.sum(F.when(F.col("batch_id") <= F.col("ban_batch"), F.col("n")).otherwise(0)).cast("long").alias("admitted"),
        F.sum(F.when(F.col("batch_id") > F.col("ban_batch"), F.col("n")).otherwise(0)).cast("long").alias("dropped"),
    )
    return tallies.join(trigger, "userid").select(
        "userid",
        "ban_batch",
        F.col("_t.dt").alias("trigger_dt"),
        F.col("_t.adid").alias("trigger_adid"),
        "admitted",
        "dropped",
    )


def top_ads_per_area_day(area_ad_counts: DataFrame, k: int = 3) -> DataFrame:
    """The k most-clicked ads per (dt, area): count descending, then adid ascending."""
    ranked = top_k_per_group(
        area_ad_counts, ["dt", "area"], [F.col("cnt").desc(), F.col("adid").asc()], k
    )
    return ranked.select("dt", "area", F.col("rank").cast("int"), "adid", "cnt")


def late_clicks_by_day(clicks_with_dt: DataFrame) -> DataFrame:
    """Per click day: clicks, clicks that arrived on a later UTC day, and the largest delay.

    Days compare as integer day numbers. The delay is msg_ts minus ts_ms,
    truncated toward zero to whole milliseconds; an overflowing delay is skipped.
    """
    msg_us = F.unix_micros("msg_ts")
    msg_ms = floor_div(msg_us, 1000)
    rem_us = F.pmod(msg_us, F.lit(1000).cast("long"))
    diff = F.try_subtract(msg_ms, F.col("ts_ms"))
    delay = F.when((diff < 0) & (rem_us > 0), diff + 1).otherwise(diff)
    late = floor_div(msg_us, 86_400_000_000) > F.floor(F.col("ts_ms") / F.lit(MS_PER_DAY))
    return clicks_with_dt.groupBy("dt").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(late, True)).cast("long").alias("late"),
        F.max(delay).cast("long").alias("max_delay_ms"),
    )


def windowed_ad_clicks(
    clicks: DataFrame, length: str = "12 seconds", step: str = "6 seconds",
    origin: str = "2026-03-02T00:00:00Z",
) -> DataFrame:
    """Clicks per ad over sliding arrival-time windows (window_end, adid, cnt)."""
    return sliding_counts(clicks, "msg_ts", ["adid"], length, step, origin)


def approx_distinct_users(clicks_with_dt: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per (dt, adid).

    rsd 1% keeps the estimate well inside 5% relative error; the sketch has a
    fixed size per group, whatever the number of clicks.
    """
    return clicks_with_dt.groupBy("dt", "adid").agg(
        F.approx_count_distinct("userid", rsd=rsd).cast("double").alias("users_est")
    )


def daily_click_percentiles(daily_counts: DataFrame) -> DataFrame:
    """Nearest-rank p50, p90, p99 of counter values per day, computed exactly.

    Counter values are small integers, so the day's distribution is first
    reduced to a histogram (dt, cnt, keys); the cumulative sum over each day's
    histogram finds the value at rank ceil(q * n). A day's window holds one row
    per distinct count, not one per key.
    """
    hist = daily_counts.groupBy("dt", "cnt").agg(F.count(F.lit(1)).alias("m"))
    w_cum = Window.partitionBy("dt").orderBy("cnt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy("dt")
    cum = hist.withColumn("cum", F.sum("m").over(w_cum)).withColumn("n", F.sum("m").over(w_all))

    def at(q: float) -> Column:
        target = F.ceil(F.lit(q) * F.col("n"))
        return F.min(F.when(F.col("cum") >= target, F.col("cnt")))

    return cum.groupBy("dt").agg(
        F.max("n").cast("long").alias("keys"),
        at(0.5).cast("long").alias("p50"),
        at(0.9).cast("long").alias("p90"),
        at(0.99).cast("long").alias("p99"),
    )


def unknown_places(clicks: DataFrame, cities: DataFrame) -> DataFrame:
    """Clicks whose (area, city) matches no city row exactly, counted per pair.

    The city table is a small dimension; the anti-join on both columns lets
    adaptive execution broadcast it after checking its size.
    """
    places = cities.select("area", "city").where(F.col("area").isNotNull()).distinct()
    return (
        clicks.groupBy("area", "city").agg(F.count(F.lit(1)).alias("cnt"))
        .join(places, ["area", "city"], "left_anti")
        .select("area", "city", F.col("cnt").cast("long"))
    )


def batch_preview(clicks_with_batch: DataFrame, k: int = 10) -> DataFrame:
    """The first k clicks of each batch by (ts_ms, kafka_partition, msg_offset)."""
    ranked = top_k_per_group(
        clicks_with_batch,
        ["batch_id"],
        [F.col("ts_ms").asc(), F.col("kafka_partition").asc(), F.col("msg_offset").asc()],
        k,
        rank_col="pos",
    )
    return ranked.select(
        "batch_id", F.col("pos").cast("int"), "kafka_partition", "msg_offset", "ts_ms", "userid", "adid"
    )


def reach_growth(admitted: DataFrame) -> DataFrame:
    """Per ad and day: users reached, those reached for the first time, and all reached so far.

    Users count once a day. Each is new on the first day, so the reach is a running
    sum of new users over an ad's days, and no set of users is ever built.
    """
    days = admitted.select("adid", "userid", "dt").distinct()
    first = F.min("dt").over(Window.partitionBy("adid", "userid"))
    daily = days.withColumn("new", (F.col("dt") == first).cast("long")).groupBy("dt", "adid").agg(
        F.count(F.lit(1)).alias("users"), F.sum("new").alias("new_users")
    )
    so_far = Window.partitionBy("adid").orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("reach", F.sum("new_users").over(so_far))
