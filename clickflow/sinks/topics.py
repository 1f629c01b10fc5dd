"""Reading and publishing topic records with Spark's Kafka connector.

The connector jar must be on the cluster's classpath. Records use the
connector's schema: key and value are bytes; publishing writes no key for the
click lines, as a producer without partitioning keys would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_click_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str = "ad_log", starting_offsets: str = "earliest"
) -> DataFrame:
    """The click topic as a stream in the captured-message schema the jobs read.

    Consumed offsets are tracked in the query's checkpoint, so a restarted
    query resumes after the last committed micro-batch.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .select(
            "topic",
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("msg_ts"),
            "key",
            "value",
        )
    )


def publish(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write (key, value) records to a topic from every partition in parallel."""
    (
        records.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def publish_stream(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint_dir: str):
    """Continuously publish a stream of (key, value) records; returns the running query."""
    return (
        records.select("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )
