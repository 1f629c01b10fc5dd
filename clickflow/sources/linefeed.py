"""A partitioned, replayable user-defined stream source of text lines.

The feed is a Parquet log of lines with increasing ``line_id`` (the stand-in for
an external line server). The stream's offset is the last line id handed out;
each micro-batch splits the lines with ids in (start, end] by the row groups that
hold them, read in parallel by executor tasks, so more lines make more tasks, not
larger ones. Gaps between ids, however wide, make none.
Because offsets are ids, a restart resumes exactly after the last committed
batch, and a replayed batch reads exactly the same lines.

Register with ``spark.dataSource.register(LineFeedDataSource)`` and read with
``spark.readStream.format("linefeed").option("path", ...).option("channel", ...)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

LINES_PER_TASK = 100_000
SCHEMA = "line_id bigint, arrival_ts timestamp, value string"


class IdRange(InputPartition):
    """Lines with ids in (lo, hi] from some row groups, given by file."""

    def __init__(self, lo: int, hi: int, groups: dict[str, list[int]]):
        self.lo = lo
        self.hi = hi
        self.groups = groups


class LineFeedStreamReader(DataSourceStreamReader):
    def __init__(self, path: str, channel: str | None, lines: int):
        self.path = path
        self.channel = channel
        self.lines = max(1, lines)  # about as many as one task reads

    def _row_groups(self) -> Iterator[tuple[str, int, int, int | None, int | None]]:
        """File, number, rows, smallest and largest id of every row group, from statistics without scanning the data."""
        import pyarrow.dataset as ds

        for frag in ds.dataset(self.path, format="parquet").get_fragments():
            md = frag.metadata
            idx = md.schema.names.index("line_id")
            for g in range(md.num_row_groups):
                group = md.row_group(g)
                st = group.column(idx).statistics
                known = st is not None and st.has_min_max
                yield frag.path, g, group.num_rows, int(st.min) if known else None, int(st.max) if known else None

    def initialOffset(self) -> dict:
        return {"line_id": -1}

    def latestOffset(self) -> dict:
        return {"line_id": max((last for *_, last in self._row_groups() if last is not None), default=-1)}

    def partitions(self, start: dict, end: dict) -> list[IdRange]:
        lo, hi = int(start["line_id"]), int(end["line_id"])
        if hi <= lo:
            return []
        parts, small, held = [], {}, 0
        for file, g, rows, first, last in self._row_groups():
            # Without statistics a group may hold any id.
            a, b = (lo, hi) if first is None else (max(lo, first - 1), min(hi, last))
            if b <= a:
                continue
            if rows > self.lines:
                width = -(-(b - a) // -(-rows // self.lines))
                parts += [IdRange(x, min(x + width, b), {file: [g]}) for x in range(a, b, width)]
                continue
            if small and held + rows > self.lines:
                parts.append(IdRange(lo, hi, small))
                small, held = {}, 0
            small.setdefault(file, []).append(g)
            held += rows
        return [*parts, IdRange(lo, hi, small)] if small else parts

    def read(self, partition: IdRange) -> Iterator[pa.RecordBatch]:
        import pyarrow.dataset as ds

        flt = (ds.field("line_id") > partition.lo) & (ds.field("line_id") <= partition.hi)
        if self.channel is not None:
            flt = flt & (ds.field("channel") == self.channel)
        log = ds.dataset(self.path, format="parquet")
        for frag in log.get_fragments():
            if frag.path in partition.groups:
                # One batch after the other, so a task holds little of its range at once.
                yield from frag.subset(row_group_ids=partition.groups[frag.path]).to_batches(
                    log.schema, columns=["line_id", "arrival_ts", "value"], filter=flt, batch_size=10_000
                )

    def commit(self, end: dict) -> None:
        # Offsets are ids in an immutable log; nothing to release.
        return None


class LineFeedDataSource(DataSource):
    """``linefeed``: lines of one channel of a Parquet line log, as a replayable stream."""

    @classmethod
    def name(cls) -> str:
        return "linefeed"

    def schema(self) -> StructType | str:
        return SCHEMA

    def streamReader(self, schema: StructType) -> LineFeedStreamReader:
        return LineFeedStreamReader(
            self.options["path"],
            self.options.get("channel"),
            int(self.options.get("lines", LINES_PER_TASK)),
        )


def linefeed_stream(spark: SparkSession, path: str, channel: str | None = None, lines: int = LINES_PER_TASK) -> DataFrame:
    """A streaming DataFrame of (line_id, arrival_ts, value) from the line log at ``path``.

    This module is shipped to executors by value, so workers need no installed
    copy of the package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(LineFeedDataSource)
    reader = spark.readStream.format("linefeed").option("path", path).option("lines", str(lines))
    if channel is not None:
        reader = reader.option("channel", channel)
    return reader.load()
