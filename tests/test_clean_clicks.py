"""Cleaned clicks and the reports on them against brute force, on the small and the dirty tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from math import sqrt

import pytest

from clickflow.operators.audience import audience_overlap, click_spikes
from clickflow.operators.blacklist import evaluate_blacklist
from clickflow.operators.cleaning import ban_corrections, read_clicks
from clickflow.plans import ads
from clickflow.sources.tables import AD_MESSAGES, CITY_WEIGHTS, read_table
from clickflow.streaming import jobs
from tests import model
from tests.conftest import load_rows, shuffle_keys

FIELDS = ("ts_ms", "area", "city", "userid", "adid")
TIME = datetime(2026, 3, 2, 9, tzinfo=timezone.utc)


def plain_number(text):
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", text, re.A) and -(2**63) <= int(text) < 2**63 else None


def plain_clean(messages, cities):
    """Readable clicks by (partition, offset), each with its batch, day and change."""
    first = {}
    for m in model.distinct_messages(messages):
        key = m["kafka_partition"], m["value"]
        if m["value"] is not None and (key not in first or m["msg_offset"] < first[key]["msg_offset"]):
            first[key] = m
    names = {c["city"] for c in cities}
    out = {}
    for m in first.values():
        words = re.split("[ \t\r\n]+", bytes(m["value"]).decode("utf-8", "ignore").replace("�", "").strip(" \t\r\n"))
        ts = plain_number(words[0])
        n = max((k for k in range(1, len(words) - 3) if " ".join(words[2 : 2 + k]) in names), default=1)
        if ts is None or len(words) < n + 4:
            continue
        ts = ts * 1000 if 10**9 <= ts < 10**10 else ts
        click = dict(zip(FIELDS, (ts, words[1], " ".join(words[2 : 2 + n]), words[2 + n], words[3 + n])))
        strict, _ = model.parse(m)
        change = "recovered" if strict is None else "same" if all(strict[f] == click[f] for f in FIELDS) else "corrected"
        out[m["kafka_partition"], m["msg_offset"]] = click | {
            "kafka_partition": m["kafka_partition"], "msg_offset": m["msg_offset"], "change": change,
            "dt": model.day_of_ms(ts), "batch_id": model.batch_of(m["msg_ts"], model.AD_ORIGIN_US, 3_000_000),
        }
    return out


@pytest.fixture(scope="module")
def clean(table_dir):
    return plain_clean(load_rows(table_dir, "ad_messages"), load_rows(table_dir, "city_weights"))


@pytest.fixture(scope="module")
def runs(table_dir, clean):
    """Bans before and after cleaning, and the valid clicks."""
    snapshot, seed = load_rows(table_dir, "counter_snapshot"), {r["userid"] for r in load_rows(table_dir, "black_list_initial")}
    before = model.simulate_blacklist(model.clicks_of(load_rows(table_dir, "ad_messages")), snapshot, seed)[1]
    _, after, _, admitted = model.simulate_blacklist(list(clean.values()), snapshot, seed)
    return before, after, [clean[k] for k in admitted]


def test_clean_clicks(spark, table_dir, clean, tmp_path):
    found = jobs.clean_clicks(spark, table_dir, str(tmp_path)).collect()
    expected = [(*k, *(c[f] for f in FIELDS), c["change"]) for k, c in clean.items()]
    assert sorted(map(tuple, found)) == sorted(expected)
    aside = spark.read.parquet(f"{tmp_path}/messages").where("not readable").select("kafka_partition", "msg_offset").collect()
    assert len(aside) == len(set(aside)) and not set(map(tuple, aside)) & set(clean)


def test_lines_that_strict_parsing_misreads(spark):
    # Deliberately damaged lines, made up for the test.
    lines = [
        b"1772409645197 North Port 7 1", b"1772409645197 North Port 7 1", b"1772409645 North Port 7 1", b"1772409645197\tNorth  Port 7 1\r",
        b"1772409645197 North New Port 7 1", b"1772409645197 North New Port East 7 1", b"1772409645197 North New Port 7", b"+1772409645198 No\xffrth Port 07 1 x",
        b"1.5 North Port 7 1", b"", None, None, b"  \t", b"99999999999999999999 North Port 7 1", "1 North �Port 7 1".encode(),
    ]
    rows = [("ad_log", 0, i, TIME, None, line) for i, line in enumerate(lines)] + [("other", 0, 99, TIME, None, lines[0])]
    names = ["Port", "New Port", "New Port East", "New"]
    cities = spark.createDataFrame([(i, name, "North", 1) for i, name in enumerate(names)], CITY_WEIGHTS)
    messages = spark.createDataFrame(rows, AD_MESSAGES)
    found = {r.msg_offset: (*(r[f] for f in FIELDS), r.change) for r in read_clicks(messages, cities).collect()}
    plain = plain_clean([dict(zip(AD_MESSAGES.names, r)) for r in rows], [{"city": n} for n in names])
    assert {k: v for k, v in found.items() if v[-1]} == {i: (*(c[f] for f in FIELDS), c["change"]) for (_, i), c in plain.items()}
    assert found[5][2] == "New Port East" and found[6][2:5] == ("New", "Port", "7") and 1 not in found
    assert {k for k, v in found.items() if not v[-1]} == {8, 9, 10, 11, 12, 13}
    assert {r.change for r in read_clicks(messages, cities.limit(0)).collect()} == {"same", "corrected", "recovered", None}
    assert read_clicks(messages.limit(0), cities).count() == 0


def test_ban_corrections(spark, table_dir, runs):
    before, after, valid = runs
    lost = Counter(c["userid"] for c in valid if c["batch_id"] > before.get(c["userid"], 2**62))
    expected = {u: (before.get(u), after.get(u), lost[u]) for u in before | after if before.get(u) != after.get(u)}
    assert {r.userid: tuple(r)[1:] for r in ads.ban_corrections(spark, table_dir).collect()} == expected


def test_ban_corrections_share_the_clean_run(spark):
    # "a" and null are banned later on cleaned clicks, "b" never, "c" only then, and "d" without any clean click.
    clean = [("d", user, "1", batch) for user in ("a", None) for batch in (1, 2, 3, 4)] + [("d", "b", ad, 5) for ad in "1122"] + [("d", "c", "1", 1)] * 3
    clicks = spark.createDataFrame(clean, "dt string, userid string, adid string, batch_id long")
    counters = spark.createDataFrame([], "dt string, userid string, adid string, cnt long")
    res = evaluate_blacklist(clicks, counters, spark.createDataFrame([], "userid string"), 3)
    before = spark.createDataFrame([("a", 1), (None, 1), ("b", 4), ("d", 7)], "userid string, ban_batch long")
    found = {tuple(r) for r in ban_corrections(before, res.bans, res.per_batch).collect()}
    assert found == {("a", 1, 3, 2), (None, 1, None, 0), (None, None, 3, 0), ("b", 4, None, 4), ("c", None, 1, 0), ("d", 7, None, 0)}
    assert shuffle_keys(ban_corrections(before, res.bans, res.per_batch)).count("dt, userid, adid, batch_id") == 1


def plain_spikes(clicks, history=24, factor=4):
    hours, users = Counter(), defaultdict(set)
    for c in clicks:
        key = c["adid"], c["ts_ms"] // 3_600_000
        hours[key] += 1
        users[key].add(c["userid"])
    first = {}
    for ad, hour in hours:
        first[ad] = min(hour, first.get(ad, hour))
    out = {}
    for (ad, hour), n in hours.items():
        past = [hours.get((ad, h), 0) for h in range(hour - history, hour)]
        spread = history * sum(x * x for x in past) - sum(past) ** 2
        excess = n * history - sum(past)
        if hour - first[ad] >= history and excess > 0 and excess**2 > factor**2 * max(spread, history**2):
            out[ad, hour * 3_600_000] = (n, len(users[ad, hour]), pytest.approx(sum(past) / history), pytest.approx(sqrt(spread) / history))
    return out


def test_click_spikes(spark, table_dir, clean):
    found = ads.ad_click_spikes(spark, table_dir).collect()
    assert {(r.adid, r.hour_ms): tuple(r)[2:] for r in found} == plain_spikes(clean.values())


def test_spikes_at_the_limit_and_decades_away(spark):
    # Ad "a" has one click an hour, then exactly one more than allowed or not; some times lie at the ends of the range.
    times = [h * 3_600_000 for h in range(30)] + [30 * 3_600_000] * 5 + [40 * 3_600_000 + i for i in range(6)] + [2**63 - 1] * 9 + [-1]
    rows = [{"adid": ad, "userid": str(i % 3), "ts_ms": t} for i, t in enumerate(times) for ad in "ab"] + [{"adid": "c", "userid": "1", "ts_ms": -(2**63)}]
    found = click_spikes(spark.createDataFrame(rows, "adid string, userid string, ts_ms long")).collect()
    assert {(r.adid, r.hour_ms): tuple(r)[2:] for r in found} == plain_spikes(rows)


def test_audience_overlap(spark, table_dir, runs):
    audience = defaultdict(set)
    for c in runs[2]:
        audience[c["adid"]].add(c["userid"])
    expected = {}
    for a, users_a in audience.items():
        for b, users_b in audience.items():
            if a < b and users_a & users_b:
                expected[a, b] = (len(users_a), len(users_b), len(users_a & users_b), pytest.approx(len(users_a & users_b) / len(users_a | users_b)))
    assert {(r.adid_a, r.adid_b): tuple(r)[2:] for r in ads.ad_audience_overlap(spark, table_dir).collect()} == expected
    assert audience_overlap(spark.createDataFrame([], "userid string, adid string")).count() == 0


def plain_places(clicks):
    groups = defaultdict(list)
    for c in clicks:
        for place in ((None, None), (c["area"], None), (c["area"], c["city"])):
            groups[c["dt"], *place].append(c)
    out = {}
    for key, rows in groups.items():
        ads_ = Counter(c["adid"] for c in rows)
        out[key] = (len(rows), len({c["userid"] for c in rows}), min(ads_, key=lambda a: (-ads_[a], a)))
    return out


def test_daily_place_report(spark, table_dir, runs):
    found = jobs.daily_place_report(spark, table_dir).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == plain_places(runs[2]) and len(found) == len({tuple(r)[:3] for r in found})


def test_place_report_does_not_depend_on_deliveries(spark, tmp_path):
    draw = random.Random(4)
    schema = "dt string, area string, city string, userid string, adid string"
    rows = [{"dt": draw.choice(["2026-03-02", "2026-03-03", None]), "area": draw.choice("AB"), "city": draw.choice("xy"), "userid": str(draw.randrange(9)), "adid": str(draw.randrange(12))} for _ in range(200)]
    report = jobs.PlaceReport(spark, str(tmp_path))
    for delivery, part in enumerate((rows[:90], [r for r in rows[90:] if r["dt"]], [], [r for r in rows[90:] if not r["dt"]])):
        for _ in range(2):  # a repeated delivery changes nothing
            report.deliver(spark.createDataFrame(part, schema), delivery)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in report.result().collect()} == plain_places(rows)


def test_trending_words(spark, table_dir, tmp_path):
    step, origin = timedelta(minutes=10), datetime(2026, 3, 2, 8, tzinfo=timezone.utc)
    panes = defaultdict(Counter)
    for line in load_rows(table_dir, "text_lines"):
        if line["value"] is not None:
            at = line["arrival_ts"] if line["arrival_ts"].tzinfo else line["arrival_ts"].replace(tzinfo=timezone.utc)
            panes[(at - origin) // step].update(model.java_split(line["value"], " "))
    expected = {}
    for pane, counts in panes.items():
        base = sum((panes.get(p, Counter()) for p in range(pane - 6, pane)), Counter())
        total, base_total = counts.total(), base.total()
        if total and base_total:
            rises = sorted((base[w] * total - n * base_total, w.encode(), w) for w, n in counts.items())
            for rank, (rise, _, w) in enumerate(rises[:10], 1):
                if rise < 0:
                    end = int((origin + (pane + 1) * step).timestamp())
                    expected[end, rank] = (w, counts[w], pytest.approx(counts[w] / total), pytest.approx(base[w] / base_total))
    # Three files in an order of their own, one for each micro-batch.
    read_table(spark, table_dir, "text_lines").repartition(3).write.parquet(f"{tmp_path}/text_lines.parquet")
    found = jobs.trending_words(spark, str(tmp_path), max_files_per_trigger=1)
    rows = found.selectExpr("unix_seconds(window_end) as end", "rank", "word", "cnt", "share", "base_share").collect()
    assert {(r.end, r["rank"]): tuple(r)[2:] for r in rows} == expected
