"""Operators on captured topic messages: dedup, value extraction, record view.

A captured message is identified by (topic, kafka_partition, msg_offset).
A replayed capture repeats the identical row; a producer retry repeats the
value at a new offset and is a separate message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions.text import decode_utf8

CLICK_TOPIC = "ad_log"


def redelivery_dedup(messages: DataFrame) -> DataFrame:
    """One row per distinct message with ``copies``, the number of captured rows.

    Copies are identical rows, so grouping on every column equals grouping on the
    message id. That keeps the aggregation a hash aggregate with only a count
    buffer (a ``first()`` over binary columns would force a sort aggregate), and
    the partial aggregate collapses copies before the shuffle.
    """
    cols = ["topic", "kafka_partition", "msg_offset", "msg_ts", "key", "value"]
    return messages.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def topic_messages(messages: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    """Distinct messages of one topic: (kafka_partition, msg_offset, msg_ts, value).

    The topic filter reaches the Parquet scan; only the four needed columns are read.
    """
    return (
        messages.where(F.col("topic") == F.lit(topic))
        .select("kafka_partition", "msg_offset", "msg_ts", "value")
        .distinct()
    )


def message_values(messages: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    """Each message's value as UTF-8 text (invalid bytes become U+FFFD)."""
    return topic_messages(messages, topic).select(
        "kafka_partition", "msg_offset", decode_utf8("value").alias("line")
    )


def as_source_records(messages: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    """The records of ``topic`` in the message source's fixed schema.

    Columns are those of Spark's Kafka source: key, value, topic, partition,
    offset, timestamp. Nothing is decoded or filtered by content.
    """
    return (
        messages.where(F.col("topic") == F.lit(topic))
        .select("key", "value", "topic", "kafka_partition", "msg_offset", "msg_ts")
        .distinct()
        .select(
            "key",
            "value",
            "topic",
            F.col("kafka_partition").alias("partition"),
            F.col("msg_offset").alias("offset"),
            F.col("msg_ts").alias("timestamp"),
        )
    )
