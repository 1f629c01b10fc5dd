"""Tables of stream jobs: Spark writes one folder for each micro-batch and table.

A micro-batch first writes its rows for every table, overwriting what a failed
attempt left there, then records itself with one small marker. Readers
take the folders of recorded micro-batches only, so a micro-batch shows in all
tables or in none, and one that is replayed is not applied twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class FileSystem:
    """Small file operations through Spark's Hadoop file system client."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def is_folder(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())

    def qualified(self, path: str) -> str:
        """The path with its file system's scheme, the cluster's default one if it names none."""
        fs, p = self._path(path)
        return p.makeQualified(fs.getUri(), fs.getWorkingDirectory()).toString()

    def version(self, path: str) -> tuple[tuple[str, int, int], ...]:
        """Names, sizes and times of a file, or of all files directly in a folder: it changes when they do."""
        fs, p = self._path(path)
        if not fs.exists(p):
            return ()
        return tuple(sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p)))

    def list_names(self, path: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def read_text(self, path: str) -> str | None:
        fs, p = self._path(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_text_atomic(self, path: str, text: str) -> None:
        """Write a small file under a temporary name, then rename it into place."""
        fs, p = self._path(path)
        tmp = self._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.tmp")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if fs.exists(p):
            fs.delete(tmp, False)
            return
        if not fs.rename(tmp, p):
            fs.delete(tmp, False)
            if not fs.exists(p):
                raise OSError(f"could not commit {path}")


def skip_committed(batch: DataFrame) -> None:
    """Run a replayed, already-stored micro-batch without storing it again.

    Stateful operators upstream of the handler (deduplication, aggregation)
    must still process the batch so their state versions advance, so the batch
    is executed into the no-op sink.
    """
    batch.write.format("noop").mode("overwrite").save()


def _epoch_name(epoch: int) -> str:
    # Fixed width with an offset keeps names sortable; -1 is the seeding epoch.
    return f"{epoch + 1:020d}"


class CommitLog:
    """The epochs whose deltas are complete, one marker file per epoch."""

    def __init__(self, spark: SparkSession, root: str):
        self.fs = FileSystem(spark)
        self.root = root.rstrip("/")

    def committed(self) -> list[int]:
        return sorted(int(n) - 1 for n in self.fs.list_names(f"{self.root}/_commits") if n.isdigit())

    def is_committed(self, epoch: int) -> bool:
        return self.fs.exists(f"{self.root}/_commits/{_epoch_name(epoch)}")

    def info(self, epoch: int) -> dict:
        """What was recorded with an epoch; nothing if it isn't committed."""
        return json.loads(self.fs.read_text(f"{self.root}/_commits/{_epoch_name(epoch)}") or "{}")

    def commit(self, epoch: int, info: dict | None = None) -> None:
        self.fs.write_text_atomic(f"{self.root}/_commits/{_epoch_name(epoch)}", json.dumps(info or {}))


class DeltaTable:
    """A table stored as one folder of Parquet files for each recorded epoch.

    ``fold`` turns the rows of all epochs into the table's current rows: a sum
    per key for counters. Without it the table is all of its rows. An epoch can also
    write the current rows of all folded tables; later markers name it as ``whole``,
    and reading starts there.
    """

    def __init__(
        self,
        spark: SparkSession,
        log: CommitLog,
        name: str,
        schema: T.StructType,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: list[str] | None = None,
    ):
        self.spark = spark
        self.log = log
        self.name = name
        self.schema = schema
        self.fold = fold
        self.partition_by = list(partition_by or [])
        self.root = f"{log.root}/{name}"

    def delta_path(self, epoch: int) -> str:
        return f"{self.root}/epoch={_epoch_name(epoch)}"

    def write(self, epoch: int, df: DataFrame) -> None:
        """Write this epoch's rows, replacing any partial attempt.

        Rows of a partition value go to one file, or to several where the value
        has very many, rather than to one per task and value.
        """
        df = df.select(*self.schema.names)
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.mode("overwrite")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.delta_path(epoch))

    def written(self) -> list[int]:
        """The epochs with a folder, recorded or not, in order."""
        return sorted(int(name.removeprefix("epoch=")) - 1 for name in self.log.fs.list_names(self.root) if name.startswith("epoch="))

    def read_epochs(self, *epochs: int) -> DataFrame:
        """The rows that some epochs wrote; an epoch without any contributes nothing."""
        paths = [self.delta_path(epoch) for epoch in sorted(set(epochs).intersection(self.written()))]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths).select(*self.schema.names)

    def raw(self, before: int | None = None) -> DataFrame:
        """The rows of all recorded epochs, or of those before one, that make up the table."""
        epochs = [e for e in self.log.committed() if before is None or e < before]
        if epochs and self.fold:
            whole = self.log.info(epochs[-1]).get("whole", epochs[0])
            epochs = [e for e in epochs if e >= whole]
        return self.read_epochs(*epochs)

    def read(self, before: int | None = None, where=None) -> DataFrame:
        """The table's current rows, from recorded epochs only.

        ``where`` filters the stored rows before they are folded; on a
        partition column it prunes whole folders of every epoch.
        """
        raw = self.raw(before=before)
        raw = raw if where is None else raw.where(where)
        return self.fold(raw) if self.fold else raw
