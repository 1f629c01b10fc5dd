"""Click generator shares and repeatability; strict parsing; format/parse round trip."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from clickflow.operators.clicks import format_lines, parse_clicks
from clickflow.operators.generate import generate_clicks
from clickflow.plans import ads
from clickflow.sources.tables import read_table


def test_generator_shares_and_repeatability(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    cities = read_table(spark, base, "city_weights")
    df = generate_clicks(spark, cities, 1_000_000, "2026-03-02T00:00:00Z", seed=11)
    rows = df.select("ts_ms", "city", "userid", "adid").collect()
    n = len(rows)
    assert n == 1_000_000
    assert len({r.ts_ms for r in rows}) == n
    weights = {r.city: r.weight for r in cities.collect()}
    total = sum(weights.values())
    by_city = Counter(r.city for r in rows)
    for city, w in weights.items():
        assert abs(by_city[city] / n - w / total) <= 0.005
        if w == 0:
            assert by_city[city] == 0
    for col in ("userid", "adid"):
        shares = Counter(getattr(r, col) for r in rows)
        assert set(shares) == {str(i) for i in range(1, 7)}
        assert all(abs(c / n - 1 / 6) <= 0.005 for c in shares.values())
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    try:
        again = generate_clicks(spark, cities, 1_000_000, "2026-03-02T00:00:00Z", seed=11)
        assert sorted(tuple(r) for r in again.select("ts_ms", "city", "userid", "adid").collect()) == sorted(
            tuple(r) for r in rows
        )
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def test_generated_values_parse_back(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    gen = generate_clicks(spark, read_table(spark, base, "city_weights"), 5_000, "2026-03-02T00:00:00Z", seed=3)
    msgs = gen.selectExpr(
        "'ad_log' AS topic", "0 AS kafka_partition", "ts_ms AS msg_offset",
        "timestamp_millis(ts_ms) AS msg_ts", "key", "value",
    )
    parsed = {(r.msg_offset, r.area, r.city, r.userid, r.adid) for r in parse_clicks(msgs).collect()}
    expected = {(r.ts_ms, r.area, r.city, r.userid, r.adid) for r in gen.collect() if " " not in r.city and r.area}
    assert expected <= parsed


def test_format_then_parse_is_identity(spark, table_dir):
    clicks = ads.ad_log_parse(spark, table_dir)
    lines = format_lines(clicks).selectExpr(
        "'ad_log' AS topic", "kafka_partition", "msg_offset", "current_timestamp() AS msg_ts",
        "CAST(NULL AS BINARY) AS key", "encode(line, 'UTF-8') AS value",
    )
    back = parse_clicks(lines)
    cols = ["kafka_partition", "msg_offset", "ts_ms", "area", "city", "userid", "adid"]
    got = {tuple(r) for r in back.select(*cols).collect()}
    original = {tuple(r) for r in clicks.select(*cols).collect()}
    # Only a click whose ad field is empty cannot survive: the trailing empty field is dropped.
    assert got == {t for t in original if t[-1] != ""}


def test_strict_mode_fails_on_malformed_and_passes_clean(spark):
    good = [("ad_log", 0, 1, b"1772409600000 a c 7 1"), ("ad_log", 0, 2, b"1772409600001 a c 8 2 extra")]
    bad = good + [("ad_log", 0, 3, b"12L a c 9 3")]
    schema = "topic string, kafka_partition int, msg_offset bigint, value binary"

    def msgs(rows):
        return spark.createDataFrame(rows, schema).selectExpr("*", "current_timestamp() AS msg_ts", "CAST(NULL AS BINARY) AS key")

    assert parse_clicks(msgs(good), mode="strict").count() == 2
    with pytest.raises(Exception, match="malformed click message"):
        parse_clicks(msgs(bad), mode="strict").collect()
