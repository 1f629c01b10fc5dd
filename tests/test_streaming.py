"""Stream jobs: replay equals the table form, recovery after crashes, retries, pairing checks."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickflow.sources.tables import AD_MESSAGES, TEXT_LINES
from clickflow.streaming.ad_blacklist import STEPS, AdBlacklistJob
from clickflow.streaming.batch_jobs import CheckpointMismatch
from clickflow.streaming.batch_jobs import SnapshotJob, run_to_end
from clickflow.streaming import batch_jobs, jobs
from clickflow.operators import words as wd
from clickflow.sources.linefeed import linefeed_stream
from clickflow.streaming.batch_jobs import TransformJob

ORIGIN = datetime(2026, 3, 2, tzinfo=timezone.utc)
D1_MS = int(ORIGIN.timestamp() * 1000) + 3_600_000  # 2026-03-02 01:00 UTC
D2_MS = D1_MS + 86_400_000  # the next day


def _write_files(folder: str, parts: list[list[dict]], arrow_schema: pa.Schema) -> None:
    """One Parquet file per part, with increasing modification times (stream order)."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for i, rows in enumerate(parts):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=arrow_schema), path)
        os.utime(path, (base + i, base + i))


MSG_SCHEMA = pa.schema([
    ("topic", pa.string()), ("kafka_partition", pa.int32()), ("msg_offset", pa.int64()),
    ("msg_ts", pa.timestamp("us", tz="UTC")), ("key", pa.binary()), ("value", pa.binary()),
])
LINE_SCHEMA = pa.schema([
    ("line_id", pa.int64()), ("arrival_ts", pa.timestamp("us", tz="UTC")),
    ("channel", pa.string()), ("value", pa.string()),
])


def golden_batches() -> list[list[dict]]:
    """Clicks of three 3-second batches (made up for the test): (batch, day ms, user, ad, clicks)."""
    plan = [
        (0, D1_MS, "u1", "1", 29), (0, D1_MS, "u2", "1", 20), (0, D1_MS, "u2", "2", 20),
        (0, D1_MS, "u3", "1", 29), (0, D1_MS, "u4", "1", 35),
        (1, D1_MS, "u1", "1", 1), (1, D1_MS, "u1", "2", 2), (1, D2_MS, "u3", "1", 1), (1, D1_MS, "u4", "2", 5),
        (2, D2_MS, "u1", "3", 4), (2, D1_MS, "u3", "1", 1),
    ]
    out = [[], [], []]
    offset = 0
    for b, ts, user, ad, n in plan:
        for _ in range(n):
            msg_ts = ORIGIN + timedelta(seconds=3 * b + 1, microseconds=offset)
            value = f"{ts} area city {user} {ad}".encode()
            out[b].append({"topic": "ad_log", "kafka_partition": 0, "msg_offset": offset,
                           "msg_ts": msg_ts, "key": None, "value": value})
            offset += 1
    # A replayed copy, a malformed line and another topic: none may change the counts.
    out[1].append(dict(out[0][0]))
    out[2].append({"topic": "ad_log", "kafka_partition": 1, "msg_offset": 0,
                   "msg_ts": ORIGIN + timedelta(seconds=7), "key": None, "value": b"x area city u9 1"})
    out[2].append({"topic": "ad_log_canary", "kafka_partition": 0, "msg_offset": 0,
                   "msg_ts": ORIGIN + timedelta(seconds=7), "key": None, "value": f"{D1_MS} a c u9 1".encode()})
    return out


EXPECTED_COUNTERS = {
    ("2026-03-02", "u1", "1"): 30, ("2026-03-02", "u1", "2"): 2, ("2026-03-02", "u2", "1"): 20,
    ("2026-03-02", "u2", "2"): 20, ("2026-03-02", "u3", "1"): 30, ("2026-03-02", "u4", "1"): 35,
    ("2026-03-03", "u3", "1"): 1,
}
EXPECTED_BANS = {"u4": 0, "u1": 1, "u3": 2}


def _job(spark, root, **kw):
    return AdBlacklistJob(spark, f"{root}/state", f"{root}/checkpoint", **({"hold": "0 seconds"} | kw))


def _run(spark, root, inputs, seed_counters=None, seed_list=None, **kw):
    job = _job(spark, root, **kw)
    empty_counters = spark.createDataFrame([], "dt string, userid string, adid string, cnt bigint")
    empty_list = spark.createDataFrame([], "userid string, listed_at timestamp, reason string")
    job.seed(seed_counters or empty_counters, seed_list or empty_list)
    stream = spark.readStream.schema(AD_MESSAGES).option("maxFilesPerTrigger", 1).parquet(inputs)
    run_to_end(job.start(stream))
    return job.finish()


def _check_golden(job):
    counters = {(r.dt, r.userid, r.adid): r.cnt for r in job.counter_table().collect()}
    assert counters == EXPECTED_COUNTERS
    bans = {r.userid: r.ban_batch for r in job.ban_table().collect()}
    assert bans == EXPECTED_BANS
    per_batch = sorted((r.batch_id, r.admitted) for r in job.admitted_per_batch().collect())
    assert per_batch == [(0, 133), (1, 4), (2, 1)]
    reasons = [r.reason for r in job.quarantine_table().collect()]
    assert reasons == ["bad_timestamp"]


def test_golden_blacklist_one_file_per_batch(spark, scratch):
    _write_files(f"{scratch}/in", golden_batches(), MSG_SCHEMA)
    _check_golden(_run(spark, f"{scratch}/run", f"{scratch}/in"))


def test_batch_split_across_micro_batches(spark, scratch):
    b = golden_batches()
    parts = [b[0][:60], b[0][60:], b[1][:3], b[1][3:], b[2]]
    _write_files(f"{scratch}/in", parts, MSG_SCHEMA)
    _check_golden(_run(spark, f"{scratch}/run", f"{scratch}/in"))


@pytest.mark.parametrize("step", ["counters", "black_list", "commit"])
@pytest.mark.parametrize("hold", ["0 seconds", "3 seconds"])
def test_crash_mid_batch_then_resume(spark, scratch, step, hold):
    _write_files(f"{scratch}/in", golden_batches(), MSG_SCHEMA)
    with pytest.raises(Exception, match="injected"):
        _run(spark, f"{scratch}/run", f"{scratch}/in", fail_at=(1, step), hold=hold)
    _check_golden(_run(spark, f"{scratch}/run", f"{scratch}/in", hold=hold))


@pytest.mark.parametrize(("hold", "order"), [(None, [4, 1, 3, 0, 2]), (None, [4, 3, 2, 1, 0]), ("6 seconds", [1, 0, 3, 2, 4])])
def test_files_in_any_order_give_the_same_bans(spark, scratch, hold, order):
    b = golden_batches()
    parts = [b[0][:60], b[0][60:], b[1][:3], b[1][3:], b[2]]
    _write_files(f"{scratch}/in", [parts[i] for i in order], MSG_SCHEMA)
    # At most one message a step: each hour, here all batches, is one.
    _check_golden(_run(spark, f"{scratch}/run", f"{scratch}/in", hold=hold, max_messages=1))


def test_batches_are_processed_in_bounded_steps(spark, scratch):
    hours = [[dict(row, msg_ts=row["msg_ts"] + timedelta(hours=i)) for row in b] for i, b in enumerate(golden_batches())]
    _write_files(f"{scratch}/in", hours[::-1], MSG_SCHEMA)
    job = _run(spark, f"{scratch}/run", f"{scratch}/in", hold=None, max_messages=1)
    assert len([step for step in job.log.committed() if step % STEPS]) == 4  # one a clock hour, and the seed
    assert {(r.dt, r.userid, r.adid): r.cnt for r in job.counter_table().collect()} == EXPECTED_COUNTERS


def test_messages_after_their_batch_still_count(spark, scratch):
    b = golden_batches()
    _write_files(f"{scratch}/in", [b[0], b[2], b[1]], MSG_SCHEMA)
    job = _run(spark, f"{scratch}/run", f"{scratch}/in")
    assert job.inbox.read().count() == sum(map(len, b)) - 2  # one copy, one of another topic
    assert job.counter_table().where("userid = 'u4'").agg({"cnt": "sum"}).first()[0] == 35
    assert {r.userid for r in job.ban_table().collect()} == set(EXPECTED_BANS)


def test_retried_batch_changes_nothing(spark, scratch):
    _write_files(f"{scratch}/in", golden_batches(), MSG_SCHEMA)
    job = _run(spark, f"{scratch}/run", f"{scratch}/in")
    batch = spark.read.schema(AD_MESSAGES).parquet(f"{scratch}/in/part-0001.parquet")
    job.process_batch(batch, 1)
    _check_golden(job)


def test_new_checkpoint_with_old_state_is_refused(spark, scratch):
    _write_files(f"{scratch}/in", golden_batches(), MSG_SCHEMA)
    _run(spark, f"{scratch}/run", f"{scratch}/in")
    other = AdBlacklistJob(spark, f"{scratch}/run/state", f"{scratch}/other-checkpoint")
    stream = spark.readStream.schema(AD_MESSAGES).parquet(f"{scratch}/in")
    with pytest.raises(CheckpointMismatch):
        other.start(stream)


def test_seeded_users_and_counters(spark, scratch):
    """A seeded user is never counted; a stored counter continues with the stream's clicks."""
    _write_files(f"{scratch}/in", golden_batches(), MSG_SCHEMA)
    counters = spark.createDataFrame([("2026-03-02", "u2", "1", 10)], "dt string, userid string, adid string, cnt bigint")
    seed = spark.createDataFrame([("u3", None, "manual")], "userid string, listed_at timestamp, reason string")
    job = _run(spark, f"{scratch}/run", f"{scratch}/in", seed_counters=counters, seed_list=seed)
    bans = {r.userid: r.ban_batch for r in job.ban_table().collect()}
    assert bans == {"u3": None, "u4": 0, "u2": 0, "u1": 1}
    got = {(r.dt, r.userid, r.adid): r.cnt for r in job.counter_table().collect()}
    assert got[("2026-03-02", "u2", "1")] == 30
    assert ("2026-03-02", "u3", "1") not in got


def _lines(n_files: int) -> list[list[dict]]:
    """Socket lines over a few batches (made-up words), split into ``n_files`` parts."""
    texts = ["a b", "a", "b c", "a  b", " x", "c c c", "a_b b", "", "z "]
    rows = [
        {"line_id": i, "arrival_ts": ORIGIN + timedelta(hours=8, seconds=2 * i), "channel": "socket", "value": t}
        for i, t in enumerate(texts)
    ]
    size = -(-len(rows) // n_files)
    return [rows[i:i + size] for i in range(0, len(rows), size)]


def test_running_word_count_resumes_from_checkpoint(spark, scratch):
    parts = _lines(3)
    from collections import Counter
    from tests.model import java_split

    expected = Counter(w for p in parts for r in p for w in java_split(r["value"], " "))
    _write_files(f"{scratch}/in", parts[:1], LINE_SCHEMA)

    def run():
        job = SnapshotJob(spark, f"{scratch}/state", f"{scratch}/ck", jobs.WORD_COUNT_SCHEMA)
        stream = spark.readStream.schema(TEXT_LINES).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        run_to_end(job.start(wd.running_word_count(stream)))
        return job

    run()
    _write_files(f"{scratch}/in2", parts[1:], LINE_SCHEMA)
    for name in os.listdir(f"{scratch}/in2"):
        os.replace(f"{scratch}/in2/{name}", f"{scratch}/in/late-{name}")
    job = run()
    assert {r.word: r.cnt for r in job.result().collect()} == dict(expected)
    other = SnapshotJob(spark, f"{scratch}/state", f"{scratch}/ck-new", jobs.WORD_COUNT_SCHEMA)
    with pytest.raises(batch_jobs.CheckpointMismatch):
        other.check_pairing()


def test_linefeed_source_reads_each_line_once_across_restart(spark, scratch):
    rows = [
        {"line_id": i, "arrival_ts": ORIGIN + timedelta(seconds=i), "channel": "receiver" if i % 3 else "kafka",
         "value": f"w{i} x"}
        for i in range(1, 40)
    ]
    _write_files(f"{scratch}/log", [rows[:20]], LINE_SCHEMA)
    def drain():
        job = TransformJob(spark, f"{scratch}/state", f"{scratch}/ck", lambda df: df, jobs.LINE_SCHEMA)
        return jobs.drain(job, linefeed_stream(spark, f"{scratch}/log", "receiver", lines=7))

    first = drain()
    assert sorted(r.line_id for r in first.collect()) == [r["line_id"] for r in rows[:20] if r["channel"] == "receiver"]
    _write_files(f"{scratch}/log2", [rows[20:]], LINE_SCHEMA)
    os.replace(f"{scratch}/log2/part-0000.parquet", f"{scratch}/log/part-0001.parquet")
    got = sorted(r.line_id for r in drain().collect())
    assert got == [r["line_id"] for r in rows if r["channel"] == "receiver"]


def test_receiver_words_of_lines_with_far_apart_ids(spark, scratch):
    rows = [{"line_id": i * 10**13, "arrival_ts": datetime(2026, 3, 2, 8, 0, i, tzinfo=timezone.utc), "channel": "receiver", "value": "a b a"}
            for i in range(10)]
    _write_files(f"{scratch}/text_lines.parquet", [rows[:6], rows[6:]], LINE_SCHEMA)
    counts = jobs.receiver_word_count(spark, scratch).collect()
    assert sorted(map(tuple, counts)) == [(0, "a", 10), (0, "b", 5), (1, "a", 10), (1, "b", 5)]


EDIT_SCHEMA = pa.schema([("userid", pa.string()), ("action", pa.string()), ("edited_at", pa.timestamp("us", tz="UTC"))])


def test_outside_list_edits_take_effect_from_the_next_batch(spark, scratch):
    batches = golden_batches()
    _write_files(f"{scratch}/all", batches, MSG_SCHEMA)
    os.makedirs(f"{scratch}/in")
    os.replace(f"{scratch}/all/part-0000.parquet", f"{scratch}/in/part-0000.parquet")
    edits = f"{scratch}/edits"

    def run():
        job = _job(spark, f"{scratch}/run", edits_dir=edits)
        job.seed(spark.createDataFrame([], "dt string, userid string, adid string, cnt bigint"),
                 spark.createDataFrame([], "userid string, listed_at timestamp, reason string"))
        stream = spark.readStream.schema(AD_MESSAGES).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        run_to_end(job.start(stream))
        return job

    run()
    # Operators' edits, made up for the test: unban u4, list u2 by hand.
    os.makedirs(edits)
    now = datetime(2026, 3, 2, 0, 5, tzinfo=timezone.utc)
    pq.write_table(pa.Table.from_pylist(
        [{"userid": "u4", "action": "remove", "edited_at": now}, {"userid": "u2", "action": "add", "edited_at": now}],
        schema=EDIT_SCHEMA), f"{edits}/e1.parquet")
    for name in ("part-0001.parquet", "part-0002.parquet"):
        os.replace(f"{scratch}/all/{name}", f"{scratch}/in/{name}")
    job = run()
    counters = {(r.dt, r.userid, r.adid): r.cnt for r in job.counter_table().collect()}
    assert counters == {**EXPECTED_COUNTERS, ("2026-03-02", "u4", "2"): 5}
    assert {r.userid: r.ban_batch for r in job.ban_table().collect()} == EXPECTED_BANS
    assert {r.userid: r.ban_batch for r in job.list_table().collect()} == {"u1": 1, "u3": 2, "u2": None}
    per_batch = sorted((r.batch_id, r.admitted) for r in job.admitted_per_batch().collect())
    assert per_batch == [(0, 133), (1, 9), (2, 1)]


def test_summed_up_counters_stay_the_same(spark, scratch):
    b = golden_batches()
    parts = [b[0][:60], b[0][60:], b[1][:3], b[1][3:], b[2]]
    _write_files(f"{scratch}/in", parts, MSG_SCHEMA)
    job = _run(spark, f"{scratch}/run", f"{scratch}/in", sum_up_every=1)
    assert job.log.info(job.log.committed()[-1])["whole"] > 0
    _check_golden(job)


def test_windowed_ad_clicks_stream_equals_table(spark, scratch):
    from clickflow.plans import ads

    b = golden_batches()
    parts = [b[0][:60], b[0][60:], b[1][:3], b[1][3:], b[2]]
    _write_files(f"{scratch}/ad_messages.parquet", parts, MSG_SCHEMA)
    streamed = jobs.windowed_ad_clicks(spark, scratch, max_files_per_trigger=1)
    table = ads.windowed_ad_clicks(spark, scratch)
    assert sorted(tuple(r) for r in streamed.collect()) == sorted(tuple(r) for r in table.collect())


def test_admitted_per_batch_fills_gaps_with_zero(spark, scratch):
    b = golden_batches()
    # A malformed message (made up for the test) arriving in batch 5: batches 3 to 5 admit nothing.
    b[2].append({"topic": "ad_log", "kafka_partition": 1, "msg_offset": 9,
                 "msg_ts": ORIGIN + timedelta(seconds=16), "key": None, "value": b"1772409600000 too few"})
    _write_files(f"{scratch}/in", b, MSG_SCHEMA)
    job = _run(spark, f"{scratch}/run", f"{scratch}/in")
    per_batch = sorted((r.batch_id, r.admitted) for r in job.admitted_per_batch().collect())
    assert per_batch == [(0, 133), (1, 4), (2, 1), (3, 0), (4, 0), (5, 0)]
    assert sorted(r.reason for r in job.quarantine_table().collect()) == ["bad_timestamp", "too_few_fields"]
