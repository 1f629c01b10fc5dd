"""Windowed totals of a stream, each window emitted once its time has passed.

Progress is measured by the input: a window is complete when a row has arrived
that is later than its end by ``delay``. Until then its rows are kept as one
total for each step and key, so the stored state covers open windows only.
Rows that come later still count: they are emitted as a correction to add to the
windows already out. A micro-batch costs no more late in the day than early.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.time import interval_index, parse_duration_micros, window_end_micros
from clickflow.operators.windows import panes_per_window
from clickflow.sinks.store import DeltaTable, skip_committed
from clickflow.streaming.batch_jobs import StoredStream
from clickflow.streaming.ledger import MessageLedger


class WindowJob(StoredStream):
    """Reduce values by key over windows of ``length`` that end every ``step``.

    ``rows`` turns a micro-batch into rows with ``ts_col``, the key columns and
    ``value``; ``reduce`` is any aggregate whose results can be reduced again,
    such as a sum or a maximum. With ``messages_once`` the input is topic
    messages, and copies of earlier ones are left out.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        checkpoint_dir: str,
        rows: Callable[[DataFrame], DataFrame],
        ts_col: str,
        keys: T.StructType,
        length: str,
        step: str,
        origin: str,
        delay: str = "1 minute",
        reduce: Callable[[str], Column] = F.sum,
        messages_once: bool = False,
    ):
        super().__init__(spark, state_dir, checkpoint_dir)
        self.rows, self.ts_col, self.reduce = rows, ts_col, reduce
        self.step, self.origin = step, origin
        self.panes = panes_per_window(length, step)
        self.delay = -(-parse_duration_micros(delay) // parse_duration_micros(step))
        self.keys = [f.name for f in keys.fields]
        total = T.StructField("cnt", T.LongType())
        # Windows and panes are numbered by the step in which they end.
        self.emitted = DeltaTable(spark, self.log, "windows", T.StructType([T.StructField("window", T.LongType()), *keys.fields, total]))
        self.open = DeltaTable(spark, self.log, "open_panes", T.StructType([T.StructField("pane", T.LongType()), *keys.fields, total]))
        self.seen = MessageLedger(spark, self.log) if messages_once else None

    def start(self, stream: DataFrame, available_now: bool = True, trigger: str | None = None) -> StreamingQuery:
        return self._start(stream, self.process_batch, "append", available_now, trigger or self.step)

    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        if self.log.is_committed(epoch):
            skip_committed(batch)
            return
        if self.seen:
            batch = self.seen.unseen(batch, epoch).persist()
            self.seen.record(epoch, batch)
        progress = self.log.info(epoch - 1)
        pane = interval_index(self.ts_col, self.origin, self.step)
        first, last = batch.agg(F.min(pane), F.max(pane)).first()
        if last is not None:
            closed = progress.get("closed", first - 1)
            now = max(closed, last - 1 - self.delay)
            new = self._reduced(self.rows(batch).withColumn("pane", pane).withColumnRenamed("value", "cnt"), "pane").persist()
            windows, panes = self._advance(new, self._open_panes(progress), closed, now)
            self.emitted.write(epoch, windows)
            self.open.write(epoch, panes)
            new.unpersist()
            progress = {"closed": now, "state": epoch}
        if self.seen:
            batch.unpersist()
        self.log.commit(epoch, progress)

    def _open_panes(self, progress: dict) -> DataFrame:
        if "state" not in progress:
            return self.spark.createDataFrame([], self.open.schema)
        return self.open.read_epochs(progress["state"])

    def _reduced(self, rows: DataFrame, time: str) -> DataFrame:
        return rows.groupBy(time, *self.keys).agg(self.reduce("cnt").cast("long").alias("cnt"))

    def _windows_of(self, panes: DataFrame) -> DataFrame:
        """Each pane's total once for each window that contains it."""
        ends = F.sequence("pane", F.col("pane") + (self.panes - 1))
        return panes.select(F.explode(ends).alias("window"), *self.keys, "cnt")

    def _advance(self, new: DataFrame, kept: DataFrame, closed: int, now: int) -> tuple[DataFrame, DataFrame]:
        """What to emit when the last complete window moves from ``closed`` to ``now``, and the panes still open."""
        window = F.col("window")
        out = self._windows_of(new).where(window <= now).union(self._windows_of(kept).where((window > closed) & (window <= now)))
        still_open = new.union(kept).where(F.col("pane") + (self.panes - 1) > now)
        return self._reduced(out, "window"), self._reduced(still_open, "pane")

    def result(self, with_open: bool = True) -> DataFrame:
        """``window_end``, keys and ``cnt`` of all emitted windows, corrections included.

        ``with_open`` adds the windows that are still open, as they stand: all
        that a feed which has ended will ever have.
        """
        epochs = self.log.committed()
        out = self.emitted.read_epochs(*epochs)
        progress = self.log.info(epochs[-1]) if epochs else {}
        if with_open and "state" in progress:
            panes = self._open_panes(progress).where(F.col("pane").isNotNull())
            out = out.union(self._windows_of(panes).where(F.col("window") > progress["closed"]))
        return self._reduced(out, "window").select(window_end_micros(F.col("window"), self.origin, self.step).alias("window_end"), *self.keys, "cnt")


class IncrementalWindowJob(WindowJob):
    """Sums over sliding windows, each made from the window before it.

    The stored state has each key's total in the last complete window (without a
    pane) and the panes that have yet to leave. The next window adds the pane that
    enters and subtracts the one that leaves; keys whose total falls to zero are dropped.
    """

    def _advance(self, new: DataFrame, kept: DataFrame, closed: int, now: int) -> tuple[DataFrame, DataFrame]:
        pane, cnt = F.col("pane"), F.col("cnt")

        def change(rows: DataFrame, window: Column, by: Column) -> DataFrame:
            return rows.select(window.cast("long").alias("window"), *self.keys, by.alias("cnt"))

        ring = kept.where(pane.isNotNull())
        inside = new.where(pane > closed - self.panes)  # late rows of the last window count as if they had been in it
        changes = [
            change(kept.where(pane.isNull()), F.lit(closed), cnt),
            change(inside, F.greatest(pane, F.lit(closed)), cnt),
            change(ring.where(pane > closed), pane, cnt),
            change(inside.union(ring), pane + self.panes, -cnt),
        ]
        order = Window.partitionBy(*self.keys).orderBy("window")
        moved = self._reduced(changes[0].union(changes[1]).union(changes[2]).union(changes[3]), "window")
        totals = moved.select(
            F.col("window").alias("since"),
            (F.lead("window").over(order) - 1).alias("until"),
            *self.keys,
            F.sum("cnt").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cnt"),
        ).where("cnt > 0").persist()
        since, until = F.greatest("since", F.lit(closed + 1)), F.least("until", F.lit(now))
        complete = totals.where(since <= until).select(F.explode(F.sequence(since, until)).alias("window"), *self.keys, "cnt")
        late = self._reduced(self._windows_of(new).where(F.col("window") <= closed), "window")
        carried = totals.where((F.col("since") <= now) & (F.col("until") >= now)).select(F.lit(None).cast("long").alias("pane"), *self.keys, "cnt")
        leaving = self._reduced(new.union(ring).where(pane > now - self.panes), "pane")
        return complete.union(late), carried.union(leaving)
