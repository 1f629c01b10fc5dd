"""Queries that SQL can state exactly, compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from clickflow.plans import ads, text
from clickflow.streaming import jobs
from tests import model

TABLES = ("text_lines", "number_queue", "counter_snapshot")

CASES = [
    (ads.threshold_offenders, ads.THRESHOLD_OFFENDERS_SQL),
    (ads.counter_scan_by_days, ads.COUNTER_SCAN_BY_DAYS_SQL),
    (text.tokenize_lines, text.TOKENIZE_LINES_SQL),
    (text.batch_word_count, text.BATCH_WORD_COUNT_SQL),
    (jobs.socket_word_count_underscore, text.SOCKET_UNDERSCORE_WORD_COUNT_SQL),
    (jobs.kafka_word_count, text.KAFKA_WORD_COUNT_SQL),
    (jobs.receiver_word_count, text.RECEIVER_WORD_COUNT_SQL),
    (jobs.transform_word_count, text.SOCKET_WORD_COUNT_SQL),
    (jobs.running_word_count, text.RUNNING_WORD_COUNT_SQL),
    (jobs.update_state_by_key, text.RUNNING_WORD_COUNT_SQL),
    (jobs.word_pairs_output, text.WORD_PAIRS_SQL),
    (text.tumbling_window_word_count, text.TUMBLING_WINDOW_WORD_COUNT_SQL),
    (jobs.tumbling_window_word_count, text.TUMBLING_WINDOW_WORD_COUNT_SQL),
    (jobs.sliding_window_word_count, text.SLIDING_WINDOW_WORD_COUNT_SQL),
    (text.sliding_window_word_count, text.SLIDING_WINDOW_WORD_COUNT_SQL),
    (text.window_reduce_word_count, text.SLIDING_WINDOW_WORD_COUNT_SQL),
    (text.incremental_window_word_count, text.SLIDING_WINDOW_WORD_COUNT_SQL),
    (text.top_words_per_sliding_window, text.TOP_WORDS_PER_SLIDING_WINDOW_SQL),
    (jobs.queue_stream_sum, text.QUEUE_STREAM_SUM_SQL),
    (text.queue_sum_one_at_a_time, text.QUEUE_SUM_ONE_AT_A_TIME_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return model.micros(v)
    return v


@pytest.fixture(scope="module")
def duck(table_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(table_dir, t)}.parquet')")
    return con


@pytest.mark.parametrize("fn,sql", CASES, ids=[f"{f.__module__.rsplit('.', 1)[-1]}.{f.__name__}" for f, _ in CASES])
def test_query_equals_sql(spark, table_dir, duck, fn, sql):
    df = fn(spark, table_dir)
    got = sorted(tuple(_norm(v) for v in r) for r in df.collect())
    res = duck.execute(sql)
    cols = [d[0] for d in res.description]
    assert cols == df.columns
    expected = sorted(tuple(_norm(v) for v in r) for r in res.fetchall())
    assert got == expected
