"""Brute-force Python models of the jobs, used as test oracles.

They follow the job definitions literally, row by row and batch by batch, with
no Spark involved, so agreement with the DataFrame plans is meaningful.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timezone

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
AD_ORIGIN_US = int((datetime(2026, 3, 2, tzinfo=timezone.utc) - EPOCH).total_seconds()) * 1_000_000
TEXT_ORIGIN_US = AD_ORIGIN_US + 8 * 3600 * 1_000_000
_SIGNED = re.compile(r"[+-]?[0-9]+")


def java_split(s: str, d: str) -> list[str]:
    """String.split with a literal delimiter: trailing empty tokens dropped."""
    if s == "":
        return [""]
    parts = s.split(d)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def micros(ts) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    d = ts - EPOCH
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def batch_of(ts, origin_us: int, interval_us: int) -> int:
    return (micros(ts) - origin_us) // interval_us


def day_of_ms(ms: int) -> str:
    days = ms // 86_400_000
    return datetime.fromordinal(datetime(1970, 1, 1).toordinal() + days).strftime("%Y-%m-%d")


def distinct_messages(rows, topic="ad_log"):
    """Rows are dicts of ad_messages; one per (partition, offset) of the topic."""
    seen = {}
    for r in rows:
        if r["topic"] != topic:
            continue
        seen.setdefault((r["kafka_partition"], r["msg_offset"]), r)
    return list(seen.values())


def parse(msg):
    """(click dict, None) or (None, reason)."""
    v = msg["value"]
    if v is None:
        return None, "null_value"
    fields = java_split(v.decode("utf-8", "replace"), " ")
    if len(fields) < 5:
        return None, "too_few_fields"
    f = fields[0]
    if not _SIGNED.fullmatch(f) or not (-(2**63) <= int(f) < 2**63):
        return None, "bad_timestamp"
    return {
        "kafka_partition": msg["kafka_partition"],
        "msg_offset": msg["msg_offset"],
        "msg_ts": msg["msg_ts"],
        "ts_ms": int(f),
        "area": fields[1],
        "city": fields[2],
        "userid": fields[3],
        "adid": fields[4],
    }, None


def clicks_of(rows):
    out = []
    for m in distinct_messages(rows):
        c, _ = parse(m)
        if c is not None:
            c["dt"] = day_of_ms(c["ts_ms"])
            c["batch_id"] = batch_of(c["msg_ts"], AD_ORIGIN_US, 3_000_000)
            out.append(c)
    return out


def simulate_blacklist(clicks, snapshot, seed_users, threshold=30):
    """Run the stream loop batch by batch, in batch order.

    Returns (counters dict, bans dict userid -> ban_batch, admitted per batch Counter,
    admitted click keys set).
    """
    counters = {}
    for r in snapshot:
        counters[(r["dt"], r["userid"], r["adid"])] = r["cnt"]
    listed = set(seed_users)
    bans = {}
    by_batch = defaultdict(list)
    for c in clicks:
        by_batch[c["batch_id"]].append(c)
    admitted_per_batch = Counter()
    admitted_keys = set()
    for b in sorted(by_batch):
        ok = [c for c in by_batch[b] if c["userid"] not in listed]
        admitted_per_batch[b] = len(ok)
        delta = Counter((c["dt"], c["userid"], c["adid"]) for c in ok)
        for k, n in delta.items():
            counters[k] = counters.get(k, 0) + n
        for k in delta:
            if counters[k] >= threshold and k[1] not in listed:
                bans.setdefault(k[1], b)
        listed |= set(bans)
        admitted_keys |= {(c["kafka_partition"], c["msg_offset"]) for c in ok}
    return counters, bans, admitted_per_batch, admitted_keys


def word_batches(lines, delimiter, origin_us, interval_us):
    """Counter of (batch_id, word) for text rows (dicts with arrival_ts, value)."""
    out = Counter()
    for r in lines:
        if r["value"] is None:
            continue
        b = batch_of(r["arrival_ts"], origin_us, interval_us)
        for w in java_split(r["value"], delimiter):
            out[(b, w)] += 1
    return out


def window_counts(lines, length_us, step_us, origin_us):
    """Counter of (window_end_us, word) over sliding windows [end - L, end)."""
    out = Counter()
    n = length_us // step_us
    for r in lines:
        if r["value"] is None:
            continue
        pane = (micros(r["arrival_ts"]) - origin_us) // step_us
        for w in java_split(r["value"], " "):
            for e in range(pane, pane + n):
                out[(origin_us + (e + 1) * step_us, w)] += 1
    return out


def nearest_rank(values, q):
    s = sorted(values)
    return s[max(1, math.ceil(q * len(s))) - 1]
