"""Window streams emit each window once, correct it for late lines, and go on after a restart."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from clickflow.sources.tables import TEXT_LINES
from clickflow.streaming import jobs
from clickflow.streaming.batch_jobs import run_to_end
from clickflow.streaming.windows import IncrementalWindowJob, WindowJob
from tests.model import TEXT_ORIGIN_US, micros, window_counts
from tests.test_streaming import LINE_SCHEMA, ORIGIN, _write_files


def spoken_lines(draw, first, last, n):
    """Made-up lines at random seconds of a span after 08:00."""
    return [
        {"line_id": draw.randrange(1 << 40), "arrival_ts": ORIGIN + timedelta(hours=8, seconds=draw.uniform(first, last)),
         "channel": "socket", "value": " ".join(draw.choices("a b c dd ee".split(), k=draw.randrange(5)))}
        for _ in range(n)
    ]


def run_job(spark, folder, kind, length, inputs):
    job = jobs.window_word_count_job(spark, folder, length, "6 seconds", "12 seconds", kind)
    run_to_end(job.start(spark.readStream.schema(TEXT_LINES).option("maxFilesPerTrigger", 1).parquet(inputs)))
    return job


def counts_of(df):
    return Counter({(micros(r.window_end), r.word): r.cnt for r in df.collect()})


@pytest.mark.parametrize(("kind", "length"), [(WindowJob, 6), (WindowJob, 18), (IncrementalWindowJob, 12), (IncrementalWindowJob, 18)])
def test_late_lines_count_and_restarts_change_nothing(spark, scratch, kind, length):
    draw = random.Random(length)
    parts = [
        spoken_lines(draw, 0, 60, 40),
        spoken_lines(draw, 50, 130, 40),  # overlaps the file before it
        [],
        spoken_lines(draw, 100, 110, 5) + spoken_lines(draw, 7000, 7060, 30),
        spoken_lines(draw, -4000, 140, 30),  # hours late
        spoken_lines(draw, 7050, 7100, 20),
    ]
    folder, seen = f"{scratch}/run", []
    for i in range(0, len(parts), 2):  # a new job object each time, as after a restart
        _write_files(f"{scratch}/new{i}", parts[i : i + 2], LINE_SCHEMA)
        seen += [row for part in parts[i : i + 2] for row in part]
        spark.read.parquet(f"{scratch}/new{i}").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        job = run_job(spark, folder, kind, f"{length} seconds", f"{scratch}/in")
        assert counts_of(job.result()) == window_counts(seen, length * 1_000_000, 6_000_000, TEXT_ORIGIN_US)


@pytest.mark.parametrize("kind", [WindowJob, IncrementalWindowJob])
def test_windows_are_emitted_once_complete(spark, scratch, kind):
    draw = random.Random(2)
    parts = [spoken_lines(draw, 20 * i, 20 * i + 20, 20) for i in range(6)]
    _write_files(f"{scratch}/in", parts, LINE_SCHEMA)
    job = run_job(spark, f"{scratch}/run", kind, "12 seconds", f"{scratch}/in")
    out = job.emitted.raw()
    assert out.groupBy("window", "word").count().where("count > 1").isEmpty()
    rows = [row for part in parts for row in part]
    whole = window_counts(rows, 12_000_000, 6_000_000, TEXT_ORIGIN_US)
    complete = counts_of(job.result(with_open=False))
    # All windows that ended 12 seconds before the last line's step are out, and no others.
    last = max(micros(r["arrival_ts"]) for r in rows)
    bound = last - (last - TEXT_ORIGIN_US) % 6_000_000 - 12_000_000
    assert complete == {k: v for k, v in whole.items() if k[0] <= bound}
    assert job.open.read_epochs(5).agg(F.min("pane")).first()[0] >= (bound - TEXT_ORIGIN_US) // 6_000_000 - 2


def test_a_failed_micro_batch_is_redone(spark, scratch, monkeypatch):
    draw = random.Random(3)
    parts = [spoken_lines(draw, 30 * i, 30 * i + 30, 20) for i in range(3)]
    _write_files(f"{scratch}/in", parts, LINE_SCHEMA)
    monkeypatch.setattr("clickflow.sinks.store.CommitLog.commit", lambda *_: 1 / 0)
    with pytest.raises(Exception, match="division"):
        run_job(spark, f"{scratch}/run", IncrementalWindowJob, "12 seconds", f"{scratch}/in")
    monkeypatch.undo()
    job = run_job(spark, f"{scratch}/run", IncrementalWindowJob, "12 seconds", f"{scratch}/in")
    assert counts_of(job.result()) == window_counts([r for p in parts for r in p], 12_000_000, 6_000_000, TEXT_ORIGIN_US)


def test_other_reductions(spark, data_root):
    most = jobs.window_reduce_word_count(spark, f"{data_root}/sf0.001", F.max)
    assert {r.cnt for r in most.select("cnt").distinct().collect()} == {1}
