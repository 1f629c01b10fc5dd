"""Generic retry-safe stream jobs built on ``foreachBatch`` and the commit-logged store.

``TransformJob`` applies any table-to-table function to every micro-batch and
stores each batch's output as a delta; ``fold`` merges the deltas (for example
summing counts per key when one arrival batch reaches the job in two
micro-batches). ``SnapshotJob`` stores the full result of every micro-batch
(complete output mode) and serves the latest committed one.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickflow.sinks.store import CommitLog, DeltaTable, FileSystem, skip_committed
from clickflow.streaming.ledger import MessageLedger


class CheckpointMismatch(RuntimeError):
    """Stored output and stream checkpoint do not belong together."""


class StoredStream:
    """A stream job whose output lives in a commit-logged store tied to one checkpoint."""

    def __init__(self, spark: SparkSession, state_dir: str, checkpoint_dir: str):
        self.spark = spark
        self.state_dir = state_dir.rstrip("/")
        self.checkpoint_dir = checkpoint_dir.rstrip("/")
        self.log = CommitLog(spark, self.state_dir)
        self.fs = FileSystem(spark)

    def _checkpoint_id(self) -> str | None:
        text = self.fs.read_text(f"{self.checkpoint_dir}/metadata")
        return json.loads(text)["id"] if text else None

    def check_pairing(self) -> None:
        """Refuse a checkpoint that did not build the stored output, and the reverse."""
        owner = self.fs.read_text(f"{self.state_dir}/_owner")
        ck = self._checkpoint_id()
        if owner and ck != owner:
            raise CheckpointMismatch(f"{self.state_dir} belongs to stream {owner}, not {self.checkpoint_dir}")
        # A process that died between start() and claim() leaves a checkpoint without any finished micro-batch.
        if ck and not owner and self.fs.list_names(f"{self.checkpoint_dir}/commits"):
            raise CheckpointMismatch(f"checkpoint {self.checkpoint_dir} has progress but {self.state_dir} is new")

    def claim(self, query: StreamingQuery) -> None:
        if not self.fs.exists(f"{self.state_dir}/_owner"):
            self.fs.write_text_atomic(f"{self.state_dir}/_owner", self._checkpoint_id() or str(query.id))

    def _start(self, stream: DataFrame, handler, output_mode: str, available_now: bool, trigger: str | None):
        self.check_pairing()
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option(
            "checkpointLocation", self.checkpoint_dir
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
        query = writer.start()
        self.claim(query)
        return query


class TransformJob(StoredStream):
    """Apply ``transform`` to every micro-batch; keep each batch's output exactly once.

    With ``messages_once`` the input is topic messages, and those that an
    earlier micro-batch had are left out.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        checkpoint_dir: str,
        transform: Callable[[DataFrame], DataFrame],
        schema: T.StructType,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        messages_once: bool = False,
    ):
        super().__init__(spark, state_dir, checkpoint_dir)
        self.seen = MessageLedger(spark, self.log) if messages_once else None
        self.transform = transform
        self.table = DeltaTable(spark, self.log, "output", schema, fold)

    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        if self.log.is_committed(epoch):
            skip_committed(batch)
            return
        if self.seen:
            batch = self.seen.unseen(batch, epoch).persist()
            self.seen.record(epoch, batch)
        self.table.write(epoch, batch.transform(self.transform))
        if self.seen:
            batch.unpersist()
        self.log.commit(epoch)

    def start(self, stream: DataFrame, available_now: bool = True, trigger: str | None = None) -> StreamingQuery:
        return self._start(stream, self.process_batch, "append", available_now, trigger)

    def result(self) -> DataFrame:
        return self.table.read()


class SnapshotJob(StoredStream):
    """Store the complete result of every micro-batch of a stateful query; serve the latest."""

    def __init__(self, spark: SparkSession, state_dir: str, checkpoint_dir: str, schema: T.StructType):
        super().__init__(spark, state_dir, checkpoint_dir)
        self.table = DeltaTable(spark, self.log, "snapshot", schema)

    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        if self.log.is_committed(epoch):
            skip_committed(batch)
            return
        self.table.write(epoch, batch)
        self.log.commit(epoch)

    def start(self, stream: DataFrame, available_now: bool = True, trigger: str | None = None) -> StreamingQuery:
        return self._start(stream, self.process_batch, "complete", available_now, trigger)

    def result(self) -> DataFrame:
        committed = self.log.committed()
        if not committed:
            return self.spark.createDataFrame([], self.table.schema)
        return self.spark.read.schema(self.table.schema).parquet(self.table.delta_path(committed[-1]))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input; re-raise its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.id} failed: {exc}")
