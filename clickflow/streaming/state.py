"""Keyed state folded by a user function, batch after batch.

``update_state_by_key`` keeps one state value per key in Spark's state store
(checkpointed with the query). Each micro-batch hands a key's new values to
``update(values, state) -> state`` one Arrow batch at a time, so even a key
holding a large share of the rows never has all its values in memory at once.
Returning ``None`` drops the key's state.

Only keys with new values are emitted per micro-batch, so the results are kept
by :class:`LatestPerKeyJob`, which serves each key's latest emitted value.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window
from pyspark.sql.streaming.state import GroupStateTimeout

from clickflow.streaming.batch_jobs import TransformJob


def update_state_by_key(
    stream: DataFrame,
    keys: list[str],
    value_col: str,
    update: Callable,
    state_type: T.DataType = T.LongType(),
    output_col: str = "state",
    combine: str | None = None,
) -> DataFrame:
    """A stream of (keys..., output_col): each key's state after every batch that touched it.

    ``combine`` names a pandas aggregate, such as ``sum``, that may stand for several
    values. Tasks then combine a key's values before the exchange, so one that is in a
    large share of the rows does not send them all to one task.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    key_fields = [f for f in stream.schema.fields if f.name in keys]
    out_schema = T.StructType(key_fields + [T.StructField(output_col, state_type)])
    state_schema = T.StructType([T.StructField("s", state_type)])
    fold = _folder(list(keys), value_col, update, output_col)
    rows = stream.select(*keys, value_col)
    if combine:
        rows = rows.mapInPandas(_combiner(list(keys), value_col, combine), rows.schema)
    return rows.groupBy(*keys).applyInPandasWithState(
        fold, out_schema, state_schema, "update", GroupStateTimeout.NoTimeout
    )


def _combiner(keys: list[str], value_col: str, combine: str):
    def combined(batches):
        for pdf in batches:
            yield pdf.groupby(keys, dropna=False, sort=False, as_index=False)[value_col].agg(combine)

    return combined


def _folder(keys: list[str], value_col: str, update: Callable, output_col: str):
    def fold(key, batches, state):
        import pandas as pd

        current = state.get[0] if state.exists else None
        for pdf in batches:
            current = update(pdf[value_col], current)
        if current is None:
            if state.exists:
                state.remove()
            return
        state.update((current,))
        row = {k: [v] for k, v in zip(keys, key)}
        row[output_col] = [current]
        yield pd.DataFrame(row)

    return fold


def count_update(values, state):
    """Running count: the number of new values added to the stored count."""
    return (state or 0) + len(values)


def sum_update(values, state):
    """Running sum of the values."""
    return (state or 0) + int(values.sum())


class LatestPerKeyJob(TransformJob):
    """Store every micro-batch's emitted rows; serve each key's row from the latest batch."""

    def __init__(self, spark, state_dir: str, checkpoint_dir: str, schema: T.StructType, keys: list[str]):
        stamped = T.StructType(list(schema.fields) + [T.StructField("_epoch", T.LongType())])
        super().__init__(spark, state_dir, checkpoint_dir, lambda df: df, stamped)
        self.keys = keys
        self.columns = [f.name for f in schema.fields]

    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        super().process_batch(batch.withColumn("_epoch", F.lit(epoch).cast("long")), epoch)

    def start(self, stream: DataFrame, available_now: bool = True, trigger: str | None = None):
        return self._start(stream, self.process_batch, "update", available_now, trigger)

    def result(self) -> DataFrame:
        latest = Window.partitionBy(*self.keys).orderBy(F.col("_epoch").desc())
        return (
            self.table.raw()
            .withColumn("_rank", F.row_number().over(latest))
            .where(F.col("_rank") == 1)
            .select(*self.columns)
        )
