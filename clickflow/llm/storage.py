"""Files and written tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickflow.session import work_root


BATCH_BYTES = 4 << 20


def in_small_batches(documents: DataFrame) -> DataFrame:
    """The same rows, of which Python workers get at most about 4 MB at once, or one row if it is longer.

    Spark would otherwise hand over 10,000 rows, however long their texts are, and
    hold each batch several times. The setting stays with the session, since the
    rows are read after this call.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return documents


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name below the one that ``spark.checkpoint.dir`` names."""
    return f"{work_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one file through Spark's Hadoop file system client, a piece at a time."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, True)
    try:
        for start in range(0, len(data), 1 << 22):
            out.write(bytearray(data[start : start + (1 << 22)]))
    finally:
        out.close()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once as Parquet to the shared folder and read back.

    Later steps neither repeat the work behind them nor lose it with an executor.
    """
    spark = df.sparkSession
    path = shared_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
