"""Periodic runs against their definition."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm.periodic import find_runs, lyndon_lengths, periodic_runs
from clickflow.llm.queries import periodic_report
from tests.llm.brute import ODD_TEXTS, WORD


def plain_runs(words, least_periods=4, least_length=6):
    """Every stretch that no longer one with the same period contains, by its smallest period."""
    smallest = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(least_length, least_periods * q):
                smallest.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted(((s, length, q) for (s, length), q in smallest.items()), key=lambda r: (r[0], r[2]))


def periodic_words(draw):
    words = [draw.randrange(3) for _ in range(draw.randrange(9))]
    while len(words) < 60 and draw.random() < 0.8:
        words += words[draw.randrange(len(words) + 1) :] * draw.randrange(1, 5) + [draw.randrange(4)]
    return words[:80]


def test_longest_lyndon_words():
    draw = random.Random(1)
    for _ in range(400):
        s = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randrange(20))]
        ends = [max(e for e in range(i + 1, len(s) + 1) if all(s[i:e] < s[k:e] for k in range(i + 1, e))) for i in range(len(s))]
        assert lyndon_lengths(s) == [e - i for i, e in enumerate(ends)]


@pytest.mark.parametrize(("periods", "length"), [(4, 6), (2, 2), (3, 5)])
def test_runs_equal_their_definition(periods, length):
    draw = random.Random(periods)
    for _ in range(500):
        words = periodic_words(draw)
        assert find_runs(np.array(words, dtype=int), periods, length) == plain_runs(words, periods, length)


def test_long_periodic_texts_take_linear_time():
    assert find_runs(np.zeros(300_000, dtype=int)) == [(0, 300_000, 1)]
    assert find_runs(np.arange(300_000) % 50_000) == [(0, 300_000, 50_000)]


def test_runs_of_texts(spark):
    draw = random.Random(3)
    texts = ODD_TEXTS + [" ".join(f"w{w}" for w in periodic_words(draw)) for _ in range(200)]
    rows = [(i, t, [i], "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, starts array<int>, collapsed string").repartition(3)
    for r in df.select("doc_id", periodic_runs(F.col("text")).alias("r")).select("doc_id", "r.*").collect():
        words = WORD.findall(texts[r.doc_id] or "")
        runs = plain_runs(words)
        assert list(zip(r.starts, r.lengths, r.periods, strict=True)) == runs
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert df.limit(0).select(periodic_runs(F.col("text"))).count() == 0


def test_the_run_with_most_periods_is_reported(spark):
    rows = [(1, "a a a a a a b c b c b c b c b c b c d"), (2, "x y x y x y x y " + "z " * 9), (3, None)]
    found = {r.doc_id: r for r in periodic_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1][1:6] == (2, 0, 6, 1, 6000)
    assert found[2][1:6] == (2, 8, 9, 1, 9000)
    assert found[3][1:6] == (0, None, None, None, None)
