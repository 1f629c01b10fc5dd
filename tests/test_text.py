"""Word-count, window and queue jobs against the brute-force model."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from clickflow.operators.words import tokenize
from clickflow.plans import text
from tests import model
from tests.conftest import load_rows

SOCKET = "socket"


@pytest.fixture(scope="module")
def rows(table_dir):
    return {"lines": load_rows(table_dir, "text_lines"), "queue": load_rows(table_dir, "number_queue")}


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _ts_us(ts):
    return model.micros(ts)


def test_split_golden_cases(spark):
    cases = [
        ("a b", " ", ["a", "b"]),
        ("a  b", " ", ["a", "", "b"]),
        (" a", " ", ["", "a"]),
        ("a b  ", " ", ["a", "b"]),
        ("", " ", [""]),
        (" ", " ", []),
        ("a\tb", " ", ["a\tb"]),
        ("a b \n", " ", ["a", "b", "\n"]),
        ("a_A b_", "_", ["a", "A b"]),
        ("__x__", "_", ["", "", "x"]),
        (None, " ", []),
    ]
    for i, (value, delim, expected) in enumerate(cases):
        df = spark.createDataFrame([(i, value)], "line_id long, value string")
        got = [r.token for r in tokenize(df, delim).orderBy("pos").collect()]
        assert got == expected, (value, got)


def test_tokenize_lines(spark, table_dir, rows):
    expected = sorted(
        (r["line_id"], i + 1, t)
        for r in rows["lines"] if r["value"] is not None
        for i, t in enumerate(model.java_split(r["value"], " "))
    )
    assert _rows(text.tokenize_lines(spark, table_dir), "line_id", "pos", "token") == expected


def test_batch_word_counts_per_feed(spark, table_dir, rows):
    for channel, delim, secs in [(None, " ", 3), ("socket", "_", 2), ("kafka", " ", 3), ("receiver", " ", 5)]:
        src = [r for r in rows["lines"] if channel is None or r["channel"] == channel]
        expected = model.word_batches(src, delim, model.TEXT_ORIGIN_US, secs * 1_000_000)
        if channel is None:
            df = text.batch_word_count(spark, table_dir)
        else:
            df = text.channel_batch_word_count(spark, table_dir, channel, delim, f"{secs} seconds")
        assert _rows(df, "batch_id", "word", "cnt") == sorted((*k, v) for k, v in expected.items())


def test_windows_agree_with_model(spark, table_dir, rows):
    socket = [r for r in rows["lines"] if r["channel"] == SOCKET]
    sliding = model.window_counts(socket, 12_000_000, 6_000_000, model.TEXT_ORIGIN_US)
    expected = sorted((*k, v) for k, v in sliding.items())
    for fn in (text.sliding_window_word_count, text.window_reduce_word_count, text.incremental_window_word_count):
        got = sorted((_ts_us(r.window_end), r.word, r.cnt) for r in fn(spark, table_dir).collect())
        assert got == expected, fn.__name__
    tumbling = model.window_counts(socket, 6_000_000, 6_000_000, model.TEXT_ORIGIN_US)
    got = sorted((_ts_us(r.window_end), r.word, r.cnt) for r in text.tumbling_window_word_count(spark, table_dir).collect())
    assert got == sorted((*k, v) for k, v in tumbling.items())


def test_top_words_per_sliding_window(spark, table_dir, rows):
    socket = [r for r in rows["lines"] if r["channel"] == SOCKET]
    sliding = model.window_counts(socket, 12_000_000, 6_000_000, model.TEXT_ORIGIN_US)
    per = {}
    for (end, w), n in sliding.items():
        per.setdefault(end, []).append((-n, w.encode("utf-8"), w, n))
    expected = sorted(
        (end, rank, w, n)
        for end, items in per.items()
        for rank, (_, _, w, n) in enumerate(sorted(items)[:3], start=1)
    )
    got = sorted((_ts_us(r.window_end), r.rank, r.word, r.cnt) for r in text.top_words_per_sliding_window(spark, table_dir).collect())
    assert got == expected


def test_running_count_and_pairs(spark, table_dir, rows):
    socket = [r for r in rows["lines"] if r["channel"] == SOCKET]
    counts = Counter(w for r in socket if r["value"] is not None for w in model.java_split(r["value"], " "))
    assert _rows(text.running_word_count(spark, table_dir), "word", "cnt") == sorted(counts.items())
    assert text.word_pairs_output(spark, table_dir).count() == sum(counts.values())


def test_frequent_words_and_distinct_estimates(spark, table_dir, rows):
    counts = Counter(w for r in rows["lines"] if r["value"] is not None for w in model.java_split(r["value"], " "))
    n = sum(counts.values())
    got = {r.word: r.cnt_est for r in text.approx_top_words(spark, table_dir).collect()}
    for w, c in counts.items():
        if c >= 0.001 * n:
            assert w in got
        if c < 0.0005 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.0001 * n

    per = {}
    for r in rows["lines"]:
        if r["channel"] != SOCKET or r["value"] is None:
            continue
        pane = (model.micros(r["arrival_ts"]) - model.TEXT_ORIGIN_US) // 6_000_000
        per.setdefault(model.TEXT_ORIGIN_US + (pane + 1) * 6_000_000, set()).update(model.java_split(r["value"], " "))
    got = {_ts_us(r.window_end): r.words_est for r in text.approx_distinct_words_per_window(spark, table_dir).collect()}
    assert set(got) == {k for k, v in per.items() if v}
    for k, v in per.items():
        if v:
            assert abs(got[k] - len(v)) <= (0.05 * len(v) if len(v) >= 100 else 5)


def test_weighted_city_assign_shares(spark, table_dir, rows):
    cities = load_rows(table_dir, "city_weights")
    total = sum(c["weight"] for c in cities)
    df = text.weighted_city_assign(spark, table_dir, seed=7)
    got = df.collect()
    assert sorted(r.line_id for r in got) == sorted(r["line_id"] for r in rows["lines"])
    n = len(got)
    share = Counter(r.city_id for r in got)
    for c in cities:
        p = c["weight"] / total
        if p == 0:
            assert share[c["city_id"]] == 0
        else:
            assert abs(share[c["city_id"]] - n * p) <= 3 * math.sqrt(n * p * (1 - p)) + 1
    again = sorted((r.line_id, r.city_id) for r in text.weighted_city_assign(spark, table_dir, seed=7).repartition(3).collect())
    assert again == sorted((r.line_id, r.city_id) for r in got)


def test_queue_sums(spark, table_dir, rows):
    per_batch, per_set = Counter(), Counter()
    for r in rows["queue"]:
        per_batch[(model.micros(r["queued_ts"]) - model.TEXT_ORIGIN_US) // 4_000_000] += r["value"]
        per_set[r["dataset_id"]] += r["value"]
    assert _rows(text.queue_stream_sum(spark, table_dir), "batch_id", "total") == sorted(per_batch.items())
    assert _rows(text.queue_sum_one_at_a_time(spark, table_dir), "dataset_id", "total") == sorted(per_set.items())
