"""Spark session settings suited to these jobs."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "clickflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with adaptive execution on, UTC time and the web UI off.

    Adaptive execution coalesces small shuffle partitions, turns joins against
    small sides into broadcast joins after measuring them, and splits skewed
    join partitions (one user can send a tenth of all clicks).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints and stored state live below it. Raises if unset: a
    machine-local folder would not survive the loss of an executor host.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stream state")
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's checkpoint and stored tables."""
    return f"{work_root(spark).rstrip('/')}/clickflow-runs/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def stream_state_partitions(spark: SparkSession, partitions: int | None = None):
    """Size the state partitions of stream queries started inside the block.

    A stateful stream operator fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` when its checkpoint is created, and keeps
    it for life. Batch jobs often run with many shuffle partitions (adaptive
    execution coalesces them), but every state partition is a task in every
    micro-batch, so new stream queries here get one per core of the cluster
    instead. The session setting is restored on leaving the block.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, previous)
