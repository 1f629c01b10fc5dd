"""Ad-click jobs over stored tables: each function takes (spark, base_dir).

``base_dir`` holds the input tables as ``<name>.parquet``. Every function
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.clicks import format_click_line
from clickflow.operators import ad_reports, audience, cleaning, offsets, risk, sessions
from clickflow.operators import blacklist as bl
from clickflow.operators.clicks import format_lines, parse_clicks, quarantine, with_batch_id, with_click_day
from clickflow.operators.generate import generate_clicks
from clickflow.operators.messages import as_source_records, message_values, redelivery_dedup
from clickflow.session import new_run_dir
from clickflow.sources.tables import read_table

THRESHOLD = bl.DEFAULT_THRESHOLD
COUNTER_SCAN_DAYS = ("2026-03-01", "2026-03-02")
COUNTER_SCAN_MIN_CNT = 25


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_messages")


def clicks(spark: SparkSession, base_dir: str, mode: str = "quarantine") -> DataFrame:
    """Valid clicks with their day (UTC) and arrival batch."""
    return with_batch_id(with_click_day(parse_clicks(messages(spark, base_dir), mode)))


def _blacklist_inputs(spark: SparkSession, base_dir: str):
    return (
        clicks(spark, base_dir),
        read_table(spark, base_dir, "counter_snapshot"),
        read_table(spark, base_dir, "black_list_initial"),
    )


def _evaluate(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD):
    c, counters, seed = _blacklist_inputs(spark, base_dir)
    return c, counters, seed, bl.evaluate_blacklist(c, counters, seed, threshold)


# --- parsing and message views ---------------------------------------------

def ad_log_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed clicks of the click topic; malformed messages go to the quarantine."""
    return parse_clicks(messages(spark, base_dir))


def ad_log_parse_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """As :func:`ad_log_parse`, but the job fails on the first malformed message."""
    return parse_clicks(messages(spark, base_dir), mode="strict")


def ad_log_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Click-topic messages that are not clicks, with the reason."""
    return quarantine(messages(spark, base_dir))


def ad_message_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each click-topic message's value as UTF-8 text."""
    return message_values(messages(spark, base_dir))


def click_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click with the UTC day of its own timestamp."""
    return with_click_day(ad_log_parse(spark, base_dir)).select("kafka_partition", "msg_offset", "ts_ms", "dt")


def format_ad_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click written back as a space-separated line."""
    return format_lines(ad_log_parse(spark, base_dir))


def assign_click_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click with its 3-second arrival batch."""
    return with_batch_id(ad_log_parse(spark, base_dir)).select("kafka_partition", "msg_offset", "batch_id")


def redelivery_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct message of any topic, with its number of captured copies."""
    return redelivery_dedup(messages(spark, base_dir))


def source_kafka_read(spark: SparkSession, base_dir: str, topic: str = "ad_log") -> DataFrame:
    """The click topic's records in the message source's schema (captured table as broker)."""
    return as_source_records(messages(spark, base_dir), topic)


# --- counting ----------------------------------------------------------------

def daily_user_ad_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per day, user and ad over every valid click."""
    return bl.daily_user_ad_count(clicks(spark, base_dir))


def daily_area_city_ad_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per day, area, city and ad over every valid click."""
    return bl.daily_area_city_ad_count(clicks(spark, base_dir))


def late_clicks_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per click day: clicks, clicks that arrived on a later day, largest delay."""
    return ad_reports.late_clicks_by_day(clicks(spark, base_dir))


def windowed_ad_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks per ad over 12-second windows every 6 seconds of arrival time."""
    return ad_reports.windowed_ad_clicks(ad_log_parse(spark, base_dir))


def approx_distinct_users_per_ad_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per day and ad."""
    return ad_reports.approx_distinct_users(clicks(spark, base_dir))


def approx_daily_click_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: number of user-ad counters and their p50, p90 and p99."""
    return ad_reports.daily_click_percentiles(daily_user_ad_count(spark, base_dir))


def unknown_places_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks whose (area, city) is not in the city table, counted per pair."""
    return ad_reports.unknown_places(ad_log_parse(spark, base_dir), read_table(spark, base_dir, "city_weights"))


def batch_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first ten clicks of each arrival batch, in (ts_ms, partition, offset) order."""
    return ad_reports.batch_preview(with_batch_id(ad_log_parse(spark, base_dir)))


def missing_offsets(spark: SparkSession, base_dir: str, topic: str = "ad_log") -> DataFrame:
    """Offset ranges missing from the captured click topic, to fetch them again."""
    return offsets.missing_offsets(messages(spark, base_dir), topic)


def click_bursts(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Users who click one ad 30 times or more within an hour, also across midnight."""
    return sessions.click_bursts(clicks(spark, base_dir), threshold)


def ad_reach_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users that each ad reached each day with admitted clicks, the new ones among them, and its reach so far."""
    return ad_reports.reach_growth(admitted_clicks(spark, base_dir))


def ban_threshold_comparison(
    spark: SparkSession, base_dir: str, thresholds: tuple[int, ...] = (10, 20, 30, 40, 50, 100)
) -> DataFrame:
    """Users banned, clicks admitted and clicks dropped at other ban thresholds, to choose one."""
    return bl.compare_thresholds(*_blacklist_inputs(spark, base_dir), list(thresholds))


# --- stored counters and list -----------------------------------------------

def threshold_offenders(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Users with a stored counter at or above the threshold."""
    return bl.threshold_offenders(read_table(spark, base_dir, "counter_snapshot"), threshold)


def counter_scan_by_days(
    spark: SparkSession,
    base_dir: str,
    days: tuple[str, ...] = COUNTER_SCAN_DAYS,
    min_cnt: int = COUNTER_SCAN_MIN_CNT,
) -> DataFrame:
    """Stored counters of the given days with at least ``min_cnt`` clicks.

    Both predicates are literals, so they reach the Parquet scan (row-group
    skipping) or, on a JDBC source, the database.
    """
    counters = read_table(spark, base_dir, "counter_snapshot")
    return counters.where(F.col("dt").isin(list(days)) & (F.col("cnt") >= min_cnt)).distinct()


def blacklist_anti_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks of users not on the stored blacklist."""
    return bl.drop_listed(ad_log_parse(spark, base_dir), read_table(spark, base_dir, "black_list_initial"))


def counter_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored count, added count and new total for every key touched by the clicks."""
    return bl.counter_lookup(daily_user_ad_count(spark, base_dir), read_table(spark, base_dir, "counter_snapshot"))


def counter_upsert_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored counter table after merging all clicks' counts into it."""
    stored = bl.stored_counters(read_table(spark, base_dir, "counter_snapshot"))
    return bl.merge_counts(stored, daily_user_ad_count(spark, base_dir))


def blacklist_insert_if_absent(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """The blacklist after adding users whose new counter total reaches the threshold."""
    looked_up = counter_lookup(spark, base_dir)
    candidates = looked_up.where(F.col("total") >= threshold).select("userid")
    return bl.insert_if_absent(read_table(spark, base_dir, "black_list_initial"), candidates)


# --- the blacklist loop, closed form ----------------------------------------

def ban_batches_closed_form(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Users the streaming blacklist bans, with the batch of each ban."""
    return _evaluate(spark, base_dir, threshold)[3].bans


def admitted_clicks(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Clicks the streaming blacklist lets through."""
    c, _, seed, res = _evaluate(spark, base_dir, threshold)
    return bl.admitted(c, res.bans, seed).select(
        "kafka_partition", "msg_offset", "batch_id", "dt", "ts_ms", "area", "city", "userid", "adid"
    )


def ad_blacklist_counters(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Final counter table of the blacklist loop, computed on the stored table at once."""
    _, counters, _, res = _evaluate(spark, base_dir, threshold)
    return bl.final_counters(counters, res.admitted_counts)


def ad_blacklist_bans(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Final blacklist of the loop: seeded users (null batch) and banned users."""
    _, _, seed, res = _evaluate(spark, base_dir, threshold)
    return bl.ban_table(res.bans, seed)


def banned_user_review(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Per banned user: when, which counter triggered it, clicks admitted and dropped."""
    res = _evaluate(spark, base_dir, threshold)[3]
    return ad_reports.banned_user_review(res.running, res.bans, threshold)


def dropped_clicks_per_user_day(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Clicks the blacklist rejected, per user and day."""
    c, _, seed, res = _evaluate(spark, base_dir, threshold)
    out = ad_reports.dropped_rollup(c, res.bans, seed, ["userid", "dt"])
    return out.select("userid", "dt", F.col("cnt").alias("dropped"))


def top_ads_per_area_day(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """The three most-clicked ads per day and area among admitted clicks."""
    c, _, seed, res = _evaluate(spark, base_dir, threshold)
    counts = ad_reports.admitted_rollup(c, res.bans, seed, ["dt", "area", "adid"])
    return ad_reports.top_ads_per_area_day(counts)


def area_city_ad_count_admitted(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Admitted clicks per day, area, city and ad (table form of the per-place job)."""
    c, _, seed, res = _evaluate(spark, base_dir, threshold)
    return ad_reports.admitted_rollup(c, res.bans, seed, ["dt", "area", "city", "adid"])


def sink_kafka_records(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Admitted clicks as keyless topic records whose value is the UTF-8 click line."""
    adm = admitted_clicks(spark, base_dir, threshold)
    return adm.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(format_click_line(), "UTF-8").alias("value"),
    )


def click_producer(
    spark: SparkSession,
    base_dir: str,
    n: int = 1_000_000,
    t0: str = "2026-03-02T00:00:00Z",
    seed: int = 42,
) -> DataFrame:
    """Synthetic click lines with cities drawn by weight, as keyless topic records."""
    return generate_clicks(spark, read_table(spark, base_dir, "city_weights"), n, t0, seed)


# --- cleaned clicks -----------------------------------------------------------

def clean_clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every readable click once, with its day (UTC) and arrival batch."""
    read = cleaning.read_clicks(messages(spark, base_dir), read_table(spark, base_dir, "city_weights"))
    return with_batch_id(with_click_day(read.where(F.col("change").isNotNull()).drop("value")))


def _evaluate_clean(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD):
    c, seed = clean_clicks(spark, base_dir), read_table(spark, base_dir, "black_list_initial")
    return c, seed, bl.evaluate_blacklist(c, read_table(spark, base_dir, "counter_snapshot"), seed, threshold)


def valid_clicks(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """The cleaned clicks that the blacklist admits."""
    c, seed, res = _evaluate_clean(spark, base_dir, threshold)
    return bl.admitted(c, res.bans, seed)


def ban_corrections(spark: SparkSession, base_dir: str, threshold: int = THRESHOLD) -> DataFrame:
    """Users whose ban was a mistake, was missed or came too early or late, by a run on cleaned clicks."""
    clean = _evaluate_clean(spark, base_dir, threshold)[2]
    return cleaning.ban_corrections(ban_batches_closed_form(spark, base_dir, threshold), clean.bans, clean.per_batch)


def ad_click_spikes(spark: SparkSession, base_dir: str, history: int = 24, factor: int = 4) -> DataFrame:
    """Hours in which an ad got far more clicks than in the day before, clicks of banned users included."""
    return audience.click_spikes(clean_clicks(spark, base_dir), history, factor)


def ad_audience_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every pair of ads, how many users clicked both."""
    return audience.audience_overlap(valid_clicks(spark, base_dir))


def ban_risk_model(spark: SparkSession, base_dir: str, early: int = 10, threshold: int = THRESHOLD) -> DataFrame:
    """Ban-risk scores of users observed once a counter reaches ``early`` clicks, before the ban.

    Training passes over the observed users many times, so they are stored first, and the
    running counts behind them are worked out once.
    """
    res = _evaluate(spark, base_dir, threshold)[3]
    path = f"{new_run_dir(spark, 'ban-risk')}/observations"
    running = res.running.persist()
    try:
        observed = risk.observations(running, res.bans, early, threshold)
        observed.write.parquet(path)
    finally:
        running.unpersist()
    return risk.fit_and_score(spark.read.schema(observed.schema).parquet(path))


# --- DuckDB reference SQL over the same tables (views named as the tables) -----------

THRESHOLD_OFFENDERS_SQL = """
SELECT DISTINCT userid FROM counter_snapshot WHERE cnt >= 30"""

COUNTER_SCAN_BY_DAYS_SQL = """
SELECT DISTINCT dt, userid, adid, cnt FROM counter_snapshot
WHERE dt IN ('2026-03-01', '2026-03-02') AND cnt >= 25"""

