"""Parse click-topic messages into typed clicks, and derive click columns.

``parse_clicks`` returns the valid clicks; ``quarantine`` returns the rest with a
reason. Both come from one projection, so every message lands in exactly one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.clicks import (
    click_fields,
    format_click_line,
    parsed_timestamp,
    reject_reason,
)
from clickflow.functions.time import click_day, interval_index
from clickflow.operators.messages import CLICK_TOPIC, topic_messages

# Arrival batches of the ad-click stream: 3 s long, counted from this instant.
AD_BATCH_ORIGIN = "2026-03-02T00:00:00Z"
AD_BATCH_INTERVAL = "3 seconds"


def with_parse(distinct_messages: DataFrame) -> DataFrame:
    """Add ``_fields``, ``ts_ms`` and ``reason`` (null for a valid click) to messages.

    The fields come out of a one-element ``inline`` generator. The generator is
    a barrier to predicate pushdown, so the later ``reason`` filter stays above
    the dedup aggregate: each line is split once, after the shuffle, by as many
    tasks as there are shuffle partitions, instead of once in the pushed-down
    filter and again in the projection.
    """
    return (
        distinct_messages.select("*", F.inline(F.array(F.struct(click_fields("value").alias("_fields")))))
        .withColumn("ts_ms", parsed_timestamp(F.col("_fields")))
        .withColumn("reason", reject_reason(F.col("value"), F.col("_fields"), F.col("ts_ms")))
    )


def parse_clicks(
    messages: DataFrame, mode: str = "quarantine", topic: str = CLICK_TOPIC
) -> DataFrame:
    """Valid clicks of the click topic, one per distinct message.

    ``mode='quarantine'`` silently leaves malformed messages to :func:`quarantine`;
    ``mode='strict'`` fails the job on the first malformed message it meets.
    """
    if mode not in ("quarantine", "strict"):
        raise ValueError(f"unknown parse mode {mode!r}")
    parsed = with_parse(topic_messages(messages, topic))
    if mode == "strict":
        parsed = parsed.withColumn(
            "reason",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(
                    F.lit("malformed click message at partition "),
                    F.col("kafka_partition").cast("string"),
                    F.lit(" offset "),
                    F.col("msg_offset").cast("string"),
                    F.lit(": "),
                    F.col("reason"),
                )),
            ),
        )
    return parsed.where(F.col("reason").isNull()).select(
        "kafka_partition",
        "msg_offset",
        "msg_ts",
        "ts_ms",
        F.get("_fields", 1).alias("area"),
        F.get("_fields", 2).alias("city"),
        F.get("_fields", 3).alias("userid"),
        F.get("_fields", 4).alias("adid"),
    )


def quarantine(messages: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    """Messages of the click topic that are not clicks, with the first failing reason."""
    return (
        with_parse(topic_messages(messages, topic))
        .where(F.col("reason").isNotNull())
        .select("kafka_partition", "msg_offset", "value", "reason")
    )


def with_click_day(clicks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``dt``, the day of the click's own timestamp (never its arrival time)."""
    return clicks.withColumn("dt", click_day("ts_ms", tz))


def with_batch_id(
    df: DataFrame,
    ts_col: str = "msg_ts",
    origin: str = AD_BATCH_ORIGIN,
    interval: str = AD_BATCH_INTERVAL,
) -> DataFrame:
    """Add ``batch_id``, the arrival batch that a stream with this interval forms."""
    return df.withColumn("batch_id", interval_index(ts_col, origin, interval))


def format_lines(clicks: DataFrame) -> DataFrame:
    """Clicks written back as space-separated lines (``line`` column)."""
    return clicks.select("kafka_partition", "msg_offset", format_click_line().alias("line"))
