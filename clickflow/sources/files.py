"""File-based stream sources: new text files as lines, queued datasets as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.sources.tables import NUMBER_QUEUE


def text_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in ``folder``, with the file they came from.

    The scalable stand-in for a socket feed: producers drop files, each new file
    is read once (the checkpoint records which files were taken), and files are
    read in parallel. Each line becomes one ``value`` row; a line break inside a
    line cannot be represented, so producers write one record per line.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder).withColumn("source_file", F.input_file_name())


def queue_stream(spark: SparkSession, folder: str, one_at_a_time: bool = False) -> DataFrame:
    """Queued datasets of integers (Parquet files in ``folder``) as a stream.

    With ``one_at_a_time`` each micro-batch takes a single file, oldest first;
    otherwise a micro-batch takes every file queued since the last one.
    """
    reader = spark.readStream.schema(NUMBER_QUEUE)
    if one_at_a_time:
        reader = reader.option("maxFilesPerTrigger", 1)
    return reader.parquet(folder)
