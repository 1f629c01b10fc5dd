"""File stream sources: text files as lines, queued datasets one per micro-batch."""

from __future__ import annotations

import os
import time
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from clickflow.sources.files import queue_stream, text_file_stream
from clickflow.sources.linefeed import LineFeedStreamReader


def test_text_files_become_lines(spark, scratch):
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write("a b\n_x_\n\nc  d \n")
    q = text_file_stream(spark, folder).writeStream.format("memory").queryName("text_lines_t").start()
    q.processAllAvailable()
    q.stop()
    got = sorted(r.value for r in spark.sql("SELECT value FROM text_lines_t").collect())
    assert got == sorted(["a b", "_x_", "", "c  d "])


def test_queue_one_dataset_per_batch(spark, scratch):
    folder = os.path.join(scratch, "queue")
    os.makedirs(folder)
    base = time.time() - 100
    ts = datetime(2026, 3, 2, 8, tzinfo=timezone.utc)
    for i, values in enumerate([[1, 2, 3], [4, 4], [2**31 - 1, 2**31 - 1]]):
        path = os.path.join(folder, f"q{i}.parquet")
        table = pa.table({"dataset_id": [i] * len(values), "queued_ts": [ts] * len(values), "value": values},
                         schema=pa.schema([("dataset_id", pa.int64()), ("queued_ts", pa.timestamp("us", tz="UTC")),
                                           ("value", pa.int64())]))
        pq.write_table(table, path)
        os.utime(path, (base + i, base + i))
    sums = []

    def handle(df, epoch):
        sums.append([tuple(r) for r in df.groupBy("dataset_id").agg({"value": "sum"}).collect()])

    q = queue_stream(spark, folder, one_at_a_time=True).writeStream.foreachBatch(handle).trigger(availableNow=True).start()
    q.awaitTermination()
    assert sums == [[(0, 6)], [(1, 8)], [(2, 2 * (2**31 - 1))]]


def test_gaps_between_line_ids_make_no_tasks(scratch):
    ids = [i + gap for gap in (0, 10**12, 10**15) for i in range(1, 31)]
    ts = datetime(2026, 3, 2, 8, tzinfo=timezone.utc)
    for i, (part, size) in enumerate(((ids[:50], 50), (ids[50:], 3))):
        table = pa.table({"line_id": part, "arrival_ts": [ts] * len(part), "channel": ["a"] * len(part), "value": ["x"] * len(part)})
        pq.write_table(table, os.path.join(scratch, f"{i}.parquet"), row_group_size=size)
    reader = LineFeedStreamReader(scratch, "a", 10)
    for start, end in ((-1, 10**15 + 30), (5, 10**12 + 25), (10**15 + 30, 10**15 + 30)):
        tasks = reader.partitions({"line_id": start}, {"line_id": end})
        assert len(tasks) <= 10
        read = [i for task in tasks for batch in reader.read(task) for i in batch["line_id"].to_pylist()]
        assert sorted(read) == [i for i in ids if start < i <= end]
    assert reader.latestOffset() == {"line_id": 10**15 + 30}
