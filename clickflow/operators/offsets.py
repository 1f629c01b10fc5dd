"""Gaps in the offsets of captured topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.time import floor_div
from clickflow.operators.messages import CLICK_TOPIC

# Offsets of one topic partition are searched in blocks of this many, each by itself.
BLOCK = 1 << 20


def missing_offsets(messages: DataFrame, topic: str = CLICK_TOPIC, block: int = BLOCK) -> DataFrame:
    """Each unbroken range of offsets without a message, between a topic partition's first and last.

    ``before_ts`` and ``after_ts`` are the arrival times of the messages around it.
    Neighbours are compared within blocks of offsets; the first and last message of
    each block then show the gaps between blocks. Repeated rows change nothing.
    """
    partition, offset = "kafka_partition", F.col("msg_offset")
    seen = messages.where(F.col("topic") == topic).select(partition, "msg_offset", "msg_ts", floor_div(offset, block).alias("block"))
    order = Window.partitionBy(partition, "block").orderBy("msg_offset")
    after = F.lead(F.struct("msg_offset", "msg_ts")).over(order)
    marked = seen.select("*", after.alias("after"), F.lag("msg_offset").over(order).isNull().alias("first"))
    inside = marked.where(F.col("after.msg_offset") > offset + 1)
    edges = marked.where(F.col("first") | F.col("after").isNull())
    following = F.lead(F.struct("msg_offset", "msg_ts")).over(Window.partitionBy(partition).orderBy("msg_offset"))
    between = edges.withColumn("next", following).where(F.col("after").isNull() & (F.col("next.msg_offset") > offset + 1))
    columns = [partition, "msg_offset", "msg_ts"]
    gaps = inside.select(*columns, "after").union(between.select(*columns, "next"))
    return gaps.select(
        partition,
        (offset + 1).alias("first_offset"),
        (F.col("after.msg_offset") - 1).alias("last_offset"),
        (F.col("after.msg_offset") - offset - 1).alias("missing"),
        F.col("msg_ts").alias("before_ts"),
        F.col("after.msg_ts").alias("after_ts"),
    )
