"""Streams lose nothing when files arrive late, out of order, twice or by URI."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickflow.plans import ads
from clickflow.sources.tables import read_table
from clickflow.streaming import jobs


@pytest.fixture(scope="module")
def late_dir(spark, data_root, tmp_path_factory):
    """The messages as three part files, the newest first, then a copy of some of the first ones."""
    base = str(tmp_path_factory.mktemp("late"))
    source = os.path.join(data_root, "sf0.001")
    messages = read_table(spark, source, "ad_messages").cache()
    low, high = messages.select(F.col("msg_ts").cast("double").alias("t")).approxQuantile("t", [0.33, 0.66], 0.01)
    time = F.col("msg_ts").cast("double")
    parts = [messages.where(time >= high), messages.where((time >= low) & (time < high)), messages.where(time < low)]
    for part in [*parts, parts[0].limit(200)]:
        part.coalesce(1).write.mode("append").parquet(f"{base}/ad_messages.parquet")
    read_table(spark, source, "text_lines").repartition(3).write.parquet(f"{base}/text_lines.parquet")
    return base


def test_late_messages_and_far_copies_count_once(spark, late_dir):
    streamed = jobs.windowed_ad_clicks(spark, late_dir, max_files_per_trigger=1)
    seen = set()
    clicks = 0
    for r in ads.ad_log_parse(spark, late_dir).select("kafka_partition", "msg_offset").collect():
        clicks += (r.kafka_partition, r.msg_offset) not in seen
        seen.add((r.kafka_partition, r.msg_offset))
    assert streamed.agg(F.sum("cnt")).first()[0] == 2 * clicks
    assert streamed.exceptAll(ads.windowed_ad_clicks(spark, late_dir)).isEmpty()


@pytest.mark.parametrize("query", [jobs.transform_word_count, jobs.transform_batches, jobs.windowed_ad_clicks])
def test_folder_tables_stream_by_uri(spark, late_dir, query):
    by_path, by_uri = query(spark, late_dir), query(spark, f"file://{late_dir}")
    assert by_path.count() > 0
    assert by_path.exceptAll(by_uri).isEmpty() and by_uri.exceptAll(by_path).isEmpty()


def test_changed_input_is_run_again(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for name in ("counter_snapshot", "black_list_initial"):
        read_table(spark, source, name).write.parquet(f"{tmp_path}/{name}.parquet")
    messages = read_table(spark, source, "ad_messages").limit(400)
    messages.write.parquet(f"{tmp_path}/ad_messages.parquet")
    before = jobs.run_ad_blacklist(spark, str(tmp_path))
    assert jobs.run_ad_blacklist(spark, str(tmp_path)) is before
    messages.write.mode("append").parquet(f"{tmp_path}/ad_messages.parquet")
    assert jobs.run_ad_blacklist(spark, str(tmp_path)) is not before


def test_blacklist_does_not_depend_on_file_order(spark, data_root, late_dir, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for name in ("counter_snapshot", "black_list_initial"):
        read_table(spark, source, name).write.parquet(f"{tmp_path}/{name}.parquet")
    read_table(spark, late_dir, "ad_messages").write.parquet(f"{tmp_path}/ad_messages.parquet")
    job = jobs.run_ad_blacklist(spark, str(tmp_path), max_files_per_trigger=1)
    assert job.counter_table().exceptAll(ads.ad_blacklist_counters(spark, source)).isEmpty()
    assert ads.ad_blacklist_counters(spark, source).exceptAll(job.counter_table()).isEmpty()
    assert sorted(job.ban_table().collect(), key=str) == sorted(ads.ad_blacklist_bans(spark, source).collect(), key=str)
