"""Ad-click jobs against the brute-force model, on the small and the dirty tables."""

from __future__ import annotations

from collections import Counter

import pytest

from clickflow.plans import ads
from tests import model
from tests.conftest import load_rows


@pytest.fixture(scope="module")
def inputs(table_dir):
    msgs = load_rows(table_dir, "ad_messages")
    return {
        "messages": msgs,
        "clicks": model.clicks_of(msgs),
        "snapshot": load_rows(table_dir, "counter_snapshot"),
        "seed": [r["userid"] for r in load_rows(table_dir, "black_list_initial")],
        "cities": load_rows(table_dir, "city_weights"),
    }


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_parse_and_quarantine_partition_messages(spark, table_dir, inputs):
    expected_ok, expected_bad = [], []
    for m in model.distinct_messages(inputs["messages"]):
        c, reason = model.parse(m)
        if c is None:
            expected_bad.append((m["kafka_partition"], m["msg_offset"], reason))
        else:
            expected_ok.append(tuple(c[k] for k in ("kafka_partition", "msg_offset", "ts_ms", "area", "city", "userid", "adid")))
    got_ok = _rows(ads.ad_log_parse(spark, table_dir), "kafka_partition", "msg_offset", "ts_ms", "area", "city", "userid", "adid")
    got_bad = _rows(ads.ad_log_quarantine(spark, table_dir), "kafka_partition", "msg_offset", "reason")
    assert got_ok == sorted(expected_ok)
    assert got_bad == sorted(expected_bad)


def test_message_values_decode_with_replacement(spark, table_dir, inputs):
    expected = sorted(
        (m["kafka_partition"], m["msg_offset"], None if m["value"] is None else m["value"].decode("utf-8", "replace"))
        for m in model.distinct_messages(inputs["messages"])
    )
    got = _rows(ads.ad_message_values(spark, table_dir), "kafka_partition", "msg_offset", "line")
    assert got == expected


def test_redelivery_copies_sum_to_rows(spark, table_dir, inputs):
    df = ads.redelivery_dedup_report(spark, table_dir)
    counts = Counter((m["topic"], m["kafka_partition"], m["msg_offset"]) for m in inputs["messages"])
    got = {(r.topic, r.kafka_partition, r.msg_offset): r.copies for r in df.collect()}
    assert got == dict(counts)


def test_click_day_batch_and_format_round_trip(spark, table_dir, inputs):
    days = _rows(ads.click_day(spark, table_dir), "kafka_partition", "msg_offset", "dt")
    assert days == sorted((c["kafka_partition"], c["msg_offset"], c["dt"]) for c in inputs["clicks"])
    batches = _rows(ads.assign_click_batches(spark, table_dir), "kafka_partition", "msg_offset", "batch_id")
    assert batches == sorted((c["kafka_partition"], c["msg_offset"], c["batch_id"]) for c in inputs["clicks"])
    lines = {(r.kafka_partition, r.msg_offset): r.line for r in ads.format_ad_log(spark, table_dir).collect()}
    for c in inputs["clicks"]:
        line = lines[(c["kafka_partition"], c["msg_offset"])]
        assert line == " ".join([str(c["ts_ms"]), c["area"], c["city"], c["userid"], c["adid"]])


def test_daily_counts(spark, table_dir, inputs):
    user = Counter((c["dt"], c["userid"], c["adid"]) for c in inputs["clicks"])
    got = _rows(ads.daily_user_ad_count(spark, table_dir), "dt", "userid", "adid", "cnt")
    assert got == sorted((*k, v) for k, v in user.items())
    place = Counter((c["dt"], c["area"], c["city"], c["adid"]) for c in inputs["clicks"])
    got = _rows(ads.daily_area_city_ad_count(spark, table_dir), "dt", "area", "city", "adid", "cnt")
    assert got == sorted((*k, v) for k, v in place.items())


def test_blacklist_closed_form_equals_batch_simulation(spark, table_dir, inputs):
    counters, bans, per_batch, admitted_keys = model.simulate_blacklist(
        inputs["clicks"], inputs["snapshot"], inputs["seed"]
    )
    got_bans = _rows(ads.ban_batches_closed_form(spark, table_dir), "userid", "ban_batch")
    assert got_bans == sorted(bans.items())
    got_counters = _rows(ads.ad_blacklist_counters(spark, table_dir), "dt", "userid", "adid", "cnt")
    assert got_counters == sorted((*k, v) for k, v in counters.items())
    got_admitted = _rows(ads.admitted_clicks(spark, table_dir), "kafka_partition", "msg_offset")
    assert got_admitted == sorted(admitted_keys)


def test_dropped_and_review(spark, table_dir, inputs):
    _, bans, _, admitted_keys = model.simulate_blacklist(inputs["clicks"], inputs["snapshot"], inputs["seed"])
    dropped = Counter(
        (c["userid"], c["dt"]) for c in inputs["clicks"]
        if (c["kafka_partition"], c["msg_offset"]) not in admitted_keys
    )
    got = _rows(ads.dropped_clicks_per_user_day(spark, table_dir), "userid", "dt", "dropped")
    assert got == sorted((*k, v) for k, v in dropped.items())
    review = {r.userid: r for r in ads.banned_user_review(spark, table_dir).collect()}
    assert set(review) == set(bans)
    for u, b in bans.items():
        mine = [c for c in inputs["clicks"] if c["userid"] == u]
        adm = sum((c["kafka_partition"], c["msg_offset"]) in admitted_keys for c in mine)
        assert review[u].ban_batch == b
        assert (review[u].admitted, review[u].dropped) == (adm, len(mine) - adm)


def test_top_ads_per_area_day(spark, table_dir, inputs):
    _, _, _, admitted_keys = model.simulate_blacklist(inputs["clicks"], inputs["snapshot"], inputs["seed"])
    counts = Counter(
        (c["dt"], c["area"], c["adid"]) for c in inputs["clicks"]
        if (c["kafka_partition"], c["msg_offset"]) in admitted_keys
    )
    groups = {}
    for (dt, area, adid), n in counts.items():
        groups.setdefault((dt, area), []).append((-n, adid.encode("utf-8"), adid, n))
    expected = []
    for (dt, area), items in groups.items():
        for rank, (_, _, adid, n) in enumerate(sorted(items)[:3], start=1):
            expected.append((dt, area, rank, adid, n))
    got = _rows(ads.top_ads_per_area_day(spark, table_dir), "dt", "area", "rank", "adid", "cnt")
    assert got == sorted(expected)


def test_late_clicks_and_percentiles(spark, table_dir, inputs):
    per_day = {}
    for c in inputs["clicks"]:
        msg_us = model.micros(c["msg_ts"])
        delta_us = msg_us - c["ts_ms"] * 1000
        delay = int(delta_us / 1000) if delta_us < 0 else delta_us // 1000
        late = msg_us // 86_400_000_000 > c["ts_ms"] // 86_400_000
        d = per_day.setdefault(c["dt"], [0, 0, None])
        d[0] += 1
        d[1] += int(late)
        d[2] = delay if d[2] is None else max(d[2], delay)
    got = _rows(ads.late_clicks_by_day(spark, table_dir), "dt", "clicks", "late", "max_delay_ms")
    assert got == sorted((k, *v) for k, v in per_day.items())

    user = Counter((c["dt"], c["userid"], c["adid"]) for c in inputs["clicks"])
    by_day = {}
    for (dt, _, _), n in user.items():
        by_day.setdefault(dt, []).append(n)
    expected = sorted(
        (dt, len(v), model.nearest_rank(v, 0.5), model.nearest_rank(v, 0.9), model.nearest_rank(v, 0.99))
        for dt, v in by_day.items()
    )
    got = _rows(ads.approx_daily_click_percentiles(spark, table_dir), "dt", "keys", "p50", "p90", "p99")
    assert got == expected


def test_approx_distinct_users_within_bounds(spark, table_dir, inputs):
    exact = {}
    for c in inputs["clicks"]:
        exact.setdefault((c["dt"], c["adid"]), set()).add(c["userid"])
    got = {(r.dt, r.adid): r.users_est for r in ads.approx_distinct_users_per_ad_day(spark, table_dir).collect()}
    assert set(got) == set(exact)
    for k, users in exact.items():
        n = len(users)
        assert abs(got[k] - n) <= (0.05 * n if n >= 100 else 5)


def test_windowed_ad_clicks_sum_twice_clicks(spark, table_dir, inputs):
    df = ads.windowed_ad_clicks(spark, table_dir)
    total = sum(r.cnt for r in df.collect())
    assert total == 2 * len(inputs["clicks"])


def test_unknown_places(spark, table_dir, inputs):
    known = {(r["area"], r["city"]) for r in inputs["cities"] if r["area"] is not None}
    expected = Counter((c["area"], c["city"]) for c in inputs["clicks"] if (c["area"], c["city"]) not in known)
    got = _rows(ads.unknown_places_report(spark, table_dir), "area", "city", "cnt")
    assert got == sorted((*k, v) for k, v in expected.items())


def test_batch_preview(spark, table_dir, inputs):
    groups = {}
    for c in inputs["clicks"]:
        groups.setdefault(c["batch_id"], []).append((c["ts_ms"], c["kafka_partition"], c["msg_offset"], c["userid"], c["adid"]))
    expected = []
    for b, items in groups.items():
        for pos, it in enumerate(sorted(items)[:10], start=1):
            expected.append((b, pos, it[1], it[2], it[0], it[3], it[4]))
    got = _rows(ads.batch_preview(spark, table_dir), "batch_id", "pos", "kafka_partition", "msg_offset", "ts_ms", "userid", "adid")
    assert got == sorted(expected)


def test_counter_lookup_merge_and_insert(spark, table_dir, inputs):
    snap = {(r["dt"], r["userid"], r["adid"]): r["cnt"] for r in inputs["snapshot"]}
    delta = Counter((c["dt"], c["userid"], c["adid"]) for c in inputs["clicks"])
    got = _rows(ads.counter_lookup(spark, table_dir), "dt", "userid", "adid", "prior", "added", "total")
    assert got == sorted((*k, snap.get(k, 0), n, snap.get(k, 0) + n) for k, n in delta.items())
    merged = dict(snap)
    for k, n in delta.items():
        merged[k] = merged.get(k, 0) + n
    got = _rows(ads.counter_upsert_merge(spark, table_dir), "dt", "userid", "adid", "cnt")
    assert got == sorted((*k, v) for k, v in merged.items())
    crossing = {k[1] for k, n in delta.items() if snap.get(k, 0) + n >= 30}
    seed = set(inputs["seed"])
    got = _rows(ads.blacklist_insert_if_absent(spark, table_dir), "userid", "newly_added")
    assert got == sorted([(u, False) for u in seed] + [(u, True) for u in crossing - seed])


def test_threshold_offenders_and_scan(spark, table_dir, inputs):
    got = _rows(ads.threshold_offenders(spark, table_dir), "userid")
    assert got == sorted({(r["userid"],) for r in inputs["snapshot"] if r["cnt"] >= 30})
    got = _rows(ads.counter_scan_by_days(spark, table_dir), "dt", "userid", "adid", "cnt")
    expected = sorted({
        (r["dt"], r["userid"], r["adid"], r["cnt"]) for r in inputs["snapshot"]
        if r["dt"] in ("2026-03-01", "2026-03-02") and r["cnt"] >= 25
    })
    assert got == expected


def test_blacklist_anti_join_exact_text(spark, table_dir, inputs):
    seed = set(inputs["seed"])
    expected = sorted((c["kafka_partition"], c["msg_offset"]) for c in inputs["clicks"] if c["userid"] not in seed)
    assert _rows(ads.blacklist_anti_join(spark, table_dir), "kafka_partition", "msg_offset") == expected
