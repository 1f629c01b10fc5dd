"""The messages a stream job has processed, so that each counts once however late a copy comes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.time import floor_div
from clickflow.operators.offsets import BLOCK
from clickflow.sinks.store import CommitLog, DeltaTable

RANGE_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("first", T.LongType()),
    T.StructField("last", T.LongType()),
])


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of offsets (``RANGE_SCHEMA``), joined where they overlap or follow each other."""
    order = Window.partitionBy("kafka_partition").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first") > reached + 1, F.lit(False)).cast("int")
    numbered = ranges.withColumn("_apart", apart).withColumn("_range", F.sum("_apart").over(order))
    joined = numbered.groupBy("kafka_partition", "_range").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return joined.select(*RANGE_SCHEMA.names)


def offset_ranges(messages: DataFrame, block: int = BLOCK) -> DataFrame:
    """The offsets of distinct messages as ranges; rows are put in order within blocks of offsets only."""
    part = ["kafka_partition", floor_div("msg_offset", block).alias("_block")]
    rows = messages.select("msg_offset", *part)
    place = F.row_number().over(Window.partitionBy("kafka_partition", "_block").orderBy("msg_offset"))
    runs = rows.withColumn("_run", F.col("msg_offset") - place).groupBy("kafka_partition", "_block", "_run")
    return joined_ranges(runs.agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")).select(*RANGE_SCHEMA.names))


class MessageLedger:
    """The offsets that a job has consumed, as ranges for each topic partition.

    A topic's offsets follow each other, so the ranges are few however many
    messages they stand for, and a micro-batch costs no more late in the day
    than early. Nothing is ever too late to count.
    """

    def __init__(self, spark: SparkSession, log: CommitLog):
        self.log = log
        self.table = DeltaTable(spark, log, "consumed_offsets", RANGE_SCHEMA)

    def _recorded(self, before: int | None) -> list[int]:
        return [e for e in self.table.written() if (before is None or e < before) and self.log.is_committed(e)]

    def consumed(self, before: int | None = None) -> DataFrame:
        """All ranges consumed so far, or before an epoch."""
        return self.table.read_epochs(*self._recorded(before)[-1:])

    def unseen(self, batch: DataFrame, epoch: int) -> DataFrame:
        """The batch's messages that no earlier micro-batch had, each once.

        Copies are identical rows, so they are found by hashing whole rows. By offset alone,
        all messages would be sorted twice.
        """
        once = batch.distinct()
        if not self._recorded(epoch):
            return once
        once = once.withColumn("_block", floor_div("msg_offset", BLOCK))
        spans = once.groupBy("kafka_partition").agg(F.min("msg_offset").alias("low"), F.max("msg_offset").alias("high"))
        near = self.consumed(epoch).join(spans, "kafka_partition").where("first <= high AND last >= low")
        blocks = F.sequence(floor_div(F.greatest("first", "low"), BLOCK), floor_div(F.least("last", "high"), BLOCK))
        seen = near.select("kafka_partition", F.explode(blocks).alias("_block"), "first", "last")
        same_place = (once["kafka_partition"] == seen["kafka_partition"]) & (once["_block"] == seen["_block"])
        within = once["msg_offset"].between(seen["first"], seen["last"])
        return once.join(seen, same_place & within, "left_anti").drop("_block")

    def record(self, epoch: int, messages: DataFrame) -> None:
        """Store all ranges consumed up to and with this epoch."""
        self.table.write(epoch, joined_ranges(offset_ranges(messages).union(self.consumed(epoch))))
