"""Recover clicks that strict parsing loses or misreads, and count retried messages once.

Strict parsing splits on single spaces, so a tab, a doubled space or a city of two
words shifts the fields, and a time in seconds lands in 1970. Cleaning reads the
same lines by what they mean, and tells for each click whether that changed it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.clicks import click_fields, parsed_timestamp, reject_reason
from clickflow.functions.text import decode_utf8
from clickflow.operators.messages import CLICK_TOPIC

SPACES = " \t\r\n"
SECONDS = (1_000_000_000, 9_999_999_999)  # a time in this range is meant in seconds
CLICK_FIELDS = ("ts_ms", "area", "city", "userid", "adid")


def first_of_retries(messages: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    """One message for each value in a partition, that of the smallest offset. Messages without a value all stay."""
    alone = F.when(F.col("value").isNull(), F.col("msg_offset"))
    return (
        messages.where(F.col("topic") == topic)
        .groupBy("kafka_partition", "value", alone.alias("_alone"))
        .agg(F.min("msg_offset").alias("msg_offset"), F.min_by("msg_ts", "msg_offset").alias("msg_ts"))
        .drop("_alone")
    )


def words_of(value: Column | str) -> Column:
    """The fields between white space, without bytes that are no UTF-8."""
    return F.split(F.btrim(F.replace(decode_utf8(value), F.lit("\ufffd"), F.lit("")), F.lit(SPACES)), f"[{SPACES}]+")


def _city_words(fields: Column, names: Column) -> Column:
    """How many fields the longest of the names takes from the third on; 1 if none matches."""

    def longer(most: Column, name: Column) -> Column:
        n = F.size(F.split(name, " "))
        fits = (F.size(fields) >= n + 4) & (F.array_join(F.slice(fields, 3, n), " ") == name)
        return F.when(fits, F.greatest(most, n)).otherwise(most)

    return F.aggregate(F.coalesce(names, F.array().cast("array<string>")), F.lit(1), longer)


def read_clicks(messages: DataFrame, cities: DataFrame, topic: str = CLICK_TOPIC) -> DataFrame:
    """Every message once with its five click fields and ``change``, which is null if it stays unreadable.

    ``change`` is 'same' if strict parsing reads the same click, 'corrected' if it
    reads another, and 'recovered' if it reads none. City names of several words are
    looked up by their first word.
    """
    names = cities.where(F.col("city").contains(" ")).groupBy(F.split("city", " ")[0].alias("_first")).agg(F.collect_set("city").alias("_names"))
    # The fields come out of a generator, so each line is split once, after the exchange.
    parts = F.struct(words_of("value").alias("_words"), click_fields("value").alias("_strict"))
    read = first_of_retries(messages, topic).select("*", F.inline(F.array(parts)))
    words = F.col("_words")
    read = read.withColumn("_third", F.get(words, 2)).join(names, F.col("_third") == F.col("_first"), "left")
    read = read.withColumn("_n", _city_words(words, F.col("_names")))

    number = parsed_timestamp(words)
    ts_ms = F.when(number.between(*SECONDS), number * 1000).otherwise(number)
    area, city = F.get(words, 1), F.array_join(F.slice(words, 3, F.col("_n")), " ")
    userid, adid = F.get(words, F.col("_n") + 2), F.get(words, F.col("_n") + 3)
    clean = dict(zip(CLICK_FIELDS, (ts_ms, area, city, userid, adid)))

    strict_ts = parsed_timestamp(F.col("_strict"))
    strict = (strict_ts, *(F.get("_strict", i) for i in range(1, 5)))
    same = F.lit(True)
    for name, value in zip(CLICK_FIELDS, strict):
        same = same & F.col(name).eqNullSafe(value)
    readable = F.col("ts_ms").isNotNull() & F.col("adid").isNotNull()
    change = F.when(reject_reason(F.col("value"), F.col("_strict"), strict_ts).isNotNull(), "recovered").when(same, "same").otherwise("corrected")
    return read.withColumns(clean).select("kafka_partition", "msg_offset", "msg_ts", "value", *CLICK_FIELDS, F.when(readable, change).alias("change"))


def ban_corrections(before: DataFrame, after: DataFrame, clean_per_batch: DataFrame) -> DataFrame:
    """Users whose ban differs between two runs of the blacklist, with the valid clicks that the first run lost.

    ``clean_per_batch`` has the second run's clicks ``n`` by user and batch. They meet the users by a
    null-safe join, as a plain one would filter null users below the shuffles that they share with ``after``.
    """
    both = before.join(after.withColumnRenamed("ban_batch", "clean_ban_batch"), "userid", "full_outer")
    changed = both.where(~F.col("ban_batch").eqNullSafe(F.col("clean_ban_batch")))
    sizes = clean_per_batch.select(F.col("userid").alias("_uid"), "batch_id", "n")
    valid = F.col("clean_ban_batch").isNull() | (F.col("batch_id") <= F.col("clean_ban_batch"))
    lost = F.col("_uid").isNotNull() & valid & (F.col("batch_id") > F.col("ban_batch"))
    clicks = changed.join(sizes, F.col("userid").eqNullSafe(F.col("_uid"))).select(*changed.columns, F.when(lost, F.col("n")).otherwise(0).alias("n"))
    # Users without a clean click stay, with none lost.
    rows = changed.withColumn("n", F.lit(0).cast("long")).unionByName(clicks)
    return rows.groupBy("userid", "ban_batch", "clean_ban_batch").agg(F.sum("n").cast("long").alias("lost"))
