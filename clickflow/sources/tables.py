"""Fixed schemas and readers for the stored input tables.

Every table is read with a declared schema (no inference), so a stream and a
batch read of the same folder agree, and Catalyst can prune columns and push
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickflow.sinks.store import FileSystem

AD_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("value", T.StringType()),
])

NUMBER_QUEUE = T.StructType([
    T.StructField("dataset_id", T.LongType()),
    T.StructField("queued_ts", T.TimestampType()),
    T.StructField("value", T.LongType()),
])

CITY_WEIGHTS = T.StructType([
    T.StructField("city_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])

BLACK_LIST_INITIAL = T.StructType([
    T.StructField("userid", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

COUNTER_SNAPSHOT = T.StructType([
    T.StructField("dt", T.StringType()),
    T.StructField("userid", T.StringType()),
    T.StructField("adid", T.StringType()),
    T.StructField("cnt", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "ad_messages": AD_MESSAGES,
    "text_lines": TEXT_LINES,
    "number_queue": NUMBER_QUEUE,
    "city_weights": CITY_WEIGHTS,
    "black_list_initial": BLACK_LIST_INITIAL,
    "counter_snapshot": COUNTER_SNAPSHOT,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``: a ``name.parquet`` file or folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_table_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of one input table with its fixed schema.

    A file source needs a folder, so a single ``name.parquet`` file is watched
    through its parent folder with a glob filter; a ``name.parquet`` folder is
    watched directly, and new files dropped into it arrive as new micro-batches.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if FileSystem(spark).is_folder(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
