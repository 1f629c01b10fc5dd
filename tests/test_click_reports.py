"""Sessions, bursts, missing offsets, thresholds and reach against brute force, on the small and the dirty tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from clickflow.operators.blacklist import compare_thresholds
from clickflow.operators.offsets import missing_offsets
from clickflow.operators.sessions import click_bursts, click_sessions, joined_sessions
from clickflow.plans import ads
from clickflow.sinks.store import CommitLog
from clickflow.sources.tables import read_table
from clickflow.streaming import jobs
from clickflow.streaming.ledger import MessageLedger
from tests import model
from tests.conftest import load_rows, shuffle_keys
from tests.test_streaming import ORIGIN


@pytest.fixture(scope="module")
def clicks(table_dir):
    return model.clicks_of(load_rows(table_dir, "ad_messages"))


def plain_sessions(clicks, gap):
    by_user = defaultdict(list)
    for c in clicks:
        by_user[c["userid"]].append((c["ts_ms"], c["adid"]))
    out = []
    for user, rows in by_user.items():
        session = []
        for row in sorted(rows):
            if session and row[0] - session[-1][0] >= gap:
                out.append((user, session[0][0], session[-1][0], len(session), len({a for _, a in session})))
                session = []
            session.append(row)
        out.append((user, session[0][0], session[-1][0], len(session), len({a for _, a in session})))
    return sorted(out)


def plain_bursts(clicks, threshold, length):
    times, daily = defaultdict(list), Counter()
    for c in clicks:
        times[c["userid"], c["adid"]].append(c["ts_ms"])
        daily[c["userid"], c["adid"], c["dt"]] += 1
    out = []
    for pair, ts in times.items():
        peak, start = max((sum(s <= t < s + length for t in ts), -s) for s in set(ts))
        most = max(n for (user, ad, _), n in daily.items() if (user, ad) == pair)
        if peak >= threshold:
            out.append((*pair, peak, -start, most, most < threshold))
    return sorted(out)


def test_sessions_of_a_stream(spark, table_dir, clicks, tmp_path):
    read_table(spark, table_dir, "ad_messages").repartition(3).write.parquet(f"{tmp_path}/ad_messages.parquet")
    found = jobs.click_sessions(spark, str(tmp_path), max_files_per_trigger=1)
    assert sorted(map(tuple, found.collect())) == plain_sessions(clicks, 1_800_000)


def made_up_clicks(draw, n, span):
    """Clicks of three users on two ads, some at the same instant and some decades away."""
    times = [draw.randrange(span) for _ in range(n)] + [5, 5, -(2**62), 2**62]
    return [{"userid": f"u{draw.randrange(3)}", "adid": str(draw.randrange(2)), "ts_ms": t, "dt": str(t // 86_400_000)} for t in times]


@pytest.mark.parametrize("seed", range(3))
def test_late_clicks_lengthen_and_join_sessions(spark, seed):
    draw = random.Random(seed)
    rows = made_up_clicks(draw, 300, 100 * 3_600_000)
    df = [click_sessions(spark.createDataFrame(rows[i::3]), 900_000) for i in range(3)]
    joined = joined_sessions(joined_sessions(df[0].union(df[1]), 900_000).union(df[2]), 900_000)
    found = sorted((r.userid, r.start_ms, r.end_ms, r.clicks, len(r.ad_ids)) for r in joined.collect())
    assert found == plain_sessions(rows, 900_000)
    assert joined_sessions(df[0].limit(0)).count() == 0


def test_bursts(spark, table_dir, clicks):
    found = sorted(map(tuple, ads.click_bursts(spark, table_dir, 10).collect()))
    assert found == plain_bursts(clicks, 10, 3_600_000)
    rows = made_up_clicks(random.Random(7), 400, 40 * 3_600_000)
    found = sorted(map(tuple, click_bursts(spark.createDataFrame(rows), 6, 3_600_000).collect()))
    assert found and found == plain_bursts(rows, 6, 3_600_000)


def test_bursts_take_one_pass_over_the_clicks(spark):
    rows = spark.createDataFrame(made_up_clicks(random.Random(8), 10, 1000))
    plan = click_bursts(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1 and "Join" not in plan


def test_missing_offsets(spark, table_dir):
    draw = random.Random(5)
    made_up = [(p, o) for p in range(3) for o in sorted({draw.randrange(-20, 300) for _ in range(60)} | {40, 41})] + [(3, 9), (0, 40)]
    made_up = spark.createDataFrame([("t", p, o, ORIGIN + timedelta(seconds=o)) for p, o in made_up], "topic string, kafka_partition int, msg_offset long, msg_ts timestamp")
    for df, topic, block in ((made_up, "t", 16), (read_table(spark, table_dir, "ad_messages"), "ad_log", 1 << 20)):
        seen = defaultdict(dict)
        for r in df.where(df.topic == topic).collect():
            seen[r.kafka_partition][r.msg_offset] = r.msg_ts
        expected = []
        for partition, times in seen.items():
            offsets = sorted(times)
            expected += [(partition, a + 1, b - 1, b - a - 1, times[a], times[b]) for a, b in zip(offsets, offsets[1:]) if b - a > 1]
        assert sorted(map(tuple, missing_offsets(df, topic, block).collect())) == sorted(expected)


def test_first_messages_are_neither_sorted_nor_joined(spark, tmp_path):
    batch = spark.createDataFrame([(0, 1, b"a"), (0, 1, b"a"), (0, 2, b"a")], "kafka_partition int, msg_offset long, value binary")
    new = MessageLedger(spark, CommitLog(spark, f"{tmp_path}/state")).unseen(batch, 0)
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Join" not in plan
    assert sorted((r.kafka_partition, r.msg_offset) for r in new.collect()) == [(0, 1), (0, 2)]


def test_consumed_offsets_are_ranges(spark, tmp_path):
    draw = random.Random(6)
    ledger = MessageLedger(spark, CommitLog(spark, f"{tmp_path}/state"))
    seen = set()
    for epoch in range(4):
        batch = [(draw.randrange(2), draw.randrange(60) + draw.choice([0, 0, 1 << 21])) for _ in range(40)]
        new = ledger.unseen(spark.createDataFrame(batch, "kafka_partition int, msg_offset long"), epoch)
        assert sorted(map(tuple, new.collect())) == sorted(set(batch) - seen)
        ledger.record(epoch, new)
        if epoch != 2:  # an epoch that fails before it is recorded counts for nothing
            ledger.log.commit(epoch)
            seen |= set(batch)
    ranges = ledger.consumed().collect()
    assert sorted((r.kafka_partition, o) for r in ranges for o in range(r["first"], r["last"] + 1)) == sorted(seen)
    assert len(ranges) == sum((p, o - 1) not in seen for p, o in seen)


def test_thresholds_are_compared_from_one_running_total(spark, table_dir, clicks):
    snapshot = load_rows(table_dir, "counter_snapshot")
    seed = [r["userid"] for r in load_rows(table_dir, "black_list_initial")]
    expected = []
    for threshold in (3, 30, 1000):
        _, bans, _, admitted = model.simulate_blacklist(clicks, snapshot, seed, threshold)
        expected.append((threshold, len(bans), len(admitted), len(clicks) - len(admitted)))
    found = ads.ban_threshold_comparison(spark, table_dir, (30, 3, 1000, 30))
    assert sorted(map(tuple, found.collect())) == expected


def test_threshold_comparison_shuffles_clicks_once_by_key(spark):
    # Users "a" and null reach three clicks in batch 2, "b" was listed before, and "c" clicks once.
    rows = [("d", user, "1", batch) for user in ("a", None, "b") for batch in (1, 1, 2, 3)] + [("d", "c", "1", 1)]
    clicks = spark.createDataFrame(rows, "dt string, userid string, adid string, batch_id long")
    counters = spark.createDataFrame([("d", "c", "1", 2), ("d", "c", "1", 2)], "dt string, userid string, adid string, cnt long")
    found = compare_thresholds(clicks, counters, spark.createDataFrame([("b",)], "userid string"), [3, 4, 9])
    assert sorted(map(tuple, found.collect())) == [(3, 3, 4, 9), (4, 2, 5, 8), (9, 0, 5, 8)]
    keys = shuffle_keys(compare_thresholds(clicks, counters, spark.createDataFrame([("b",)], "userid string"), [3, 4, 9]))
    assert keys.count("dt, userid, adid, batch_id") == 1
    assert [tuple(r)[1:] for r in compare_thresholds(clicks.limit(0), counters, counters, [3]).collect()] == [(0, 0, 0)]


def test_reach_grows_by_new_users(spark, table_dir):
    users = defaultdict(set)
    for r in ads.admitted_clicks(spark, table_dir).collect():
        users[r.adid, r.dt].add(r.userid)
    expected = []
    for (ad, day), today in users.items():
        before = set().union(*(u for (a, d), u in users.items() if a == ad and d < day))
        expected.append((day, ad, len(today), len(today - before), len(today | before)))
    assert sorted(map(tuple, ads.ad_reach_growth(spark, table_dir).collect())) == sorted(expected)


def test_topic_read_resumes_after_consumed_offsets(spark, table_dir, tmp_path):
    messages = read_table(spark, table_dir, "ad_messages")
    messages.where("msg_offset % 3 = 0").write.parquet(f"{tmp_path}/ad_messages.parquet")
    jobs.source_kafka_read(spark, str(tmp_path), run=f"{tmp_path}/run")
    messages.repartition(2).write.mode("append").parquet(f"{tmp_path}/ad_messages.parquet")
    found = jobs.source_kafka_read(spark, str(tmp_path), run=f"{tmp_path}/run", max_files_per_trigger=1)
    whole = ads.source_kafka_read(spark, table_dir)
    assert found.count() == whole.count() and found.exceptAll(whole).isEmpty()


def test_replayed_word_pairs_leave_no_extra_rows(spark, data_root, tmp_path, monkeypatch):
    lines = read_table(spark, f"{data_root}/sf0.001", "text_lines")
    lines.repartition(4).write.parquet(f"{tmp_path}/text_lines.parquet")
    written = []

    def fail_after_writing(log, epoch, info=None):
        written.append(epoch)
        raise RuntimeError("stopped between writing and recording")

    run = f"{tmp_path}/run"
    monkeypatch.setattr(jobs, "new_run_dir", lambda *_: run)
    with monkeypatch.context() as patch:
        patch.setattr("clickflow.sinks.store.CommitLog.commit", fail_after_writing)
        with pytest.raises(Exception, match="stopped"):
            jobs.word_pairs_output(spark, str(tmp_path))
    monkeypatch.setattr("clickflow.operators.words.word_pairs", lambda df, pairs=jobs.wd.word_pairs: pairs(df.coalesce(1)))
    assert written and jobs.word_pairs_output(spark, str(tmp_path)).count() == jobs.wd.word_pairs(lines.where("channel = 'socket'")).count()
