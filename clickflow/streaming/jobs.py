"""Stream jobs run over the stored tables: functions of (spark, base_dir).

Each function replays its input table as a stream (a file source over the
table, or the user-defined ``linefeed`` source), runs the job until the input
is drained, and returns the job's stored output. Checkpoints and stored tables
go to a fresh run folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.operators import blacklist as bl
from clickflow.operators import audience, cleaning, sessions
from clickflow.operators import words as wd
from clickflow.operators.clicks import AD_BATCH_ORIGIN, with_parse
from clickflow.operators.messages import CLICK_TOPIC, as_source_records
from clickflow.functions.time import click_day, interval_index
from clickflow.plans import ads
from clickflow.session import new_run_dir, stream_state_partitions
from clickflow.sinks.store import CommitLog, DeltaTable, FileSystem
from clickflow.sources.linefeed import linefeed_stream
from clickflow.sources.tables import read_table, read_table_stream, table_path
from clickflow.streaming.ad_blacklist import COUNTER_SCHEMA, AdBlacklistJob
from clickflow.streaming.batch_jobs import SnapshotJob, TransformJob, run_to_end
from clickflow.streaming import state
from clickflow.streaming.windows import IncrementalWindowJob, WindowJob

WORD_BATCH_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("word", T.StringType()),
    T.StructField("cnt", T.LongType()),
])
PAIR_SCHEMA = T.StructType([*WORD_BATCH_SCHEMA.fields[:2], T.StructField("one", T.IntegerType())])
WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("cnt", T.LongType())])
LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])
QUEUE_SUM_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("total", T.LongType())])


def _sum_words(df: DataFrame) -> DataFrame:
    return df.groupBy("batch_id", "word").agg(F.sum("cnt").cast("long").alias("cnt"))


# --- the ad-click job ----------------------------------------------------------------

_AD_RUNS: dict[tuple, AdBlacklistJob] = {}


def run_ad_blacklist(
    spark: SparkSession, base_dir: str, threshold: int = bl.DEFAULT_THRESHOLD, reuse: bool = True,
    max_files_per_trigger: int | None = None,
) -> AdBlacklistJob:
    """Run the ad-click stream job over the captured messages.

    With ``reuse`` the run happens once per session and state of the input
    files, and the views of its stored tables share it.
    """
    files = FileSystem(spark)
    inputs = ("ad_messages", "counter_snapshot", "black_list_initial")
    versions = tuple(files.version(table_path(base_dir, name)) for name in inputs)
    key = (spark.sparkContext.applicationId, base_dir, threshold, versions)
    if key not in _AD_RUNS or not reuse:
        run = new_run_dir(spark, "ad-blacklist")
        # A stored table's files come in any order, so all wait until the replay has read them.
        job = AdBlacklistJob(spark, f"{run}/state", f"{run}/checkpoint", threshold=threshold, hold=None)
        job.seed(read_table(spark, base_dir, "counter_snapshot"), read_table(spark, base_dir, "black_list_initial"))
        # The stream itself keeps no state. So the session's shuffle partitions hold, which are sized for the data.
        run_to_end(job.start(read_table_stream(spark, base_dir, "ad_messages", max_files_per_trigger)))
        _AD_RUNS[key] = job.finish()
    return _AD_RUNS[key]


def realtime_ad_blacklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final stored counters of the ad-click stream job."""
    return run_ad_blacklist(spark, base_dir).counter_table()


def realtime_ad_bans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final stored blacklist of the stream job: seeded users (null batch) and its bans."""
    return run_ad_blacklist(spark, base_dir).ban_table()


def realtime_admitted_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admitted clicks per 3-second batch of the stream job, zeros included."""
    return run_ad_blacklist(spark, base_dir).admitted_per_batch()


def realtime_area_city_ad_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admitted clicks per day, area, city and ad, as stored by the stream job."""
    return run_ad_blacklist(spark, base_dir).place_table()


def realtime_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed click-topic messages the stream job set aside, with the reason."""
    return run_ad_blacklist(spark, base_dir).quarantine_table()


AD_KEY = T.StructType([T.StructField("adid", T.StringType())])


def ad_window_job(spark: SparkSession, run: str, length: str = "12 seconds", step: str = "6 seconds", delay: str = "1 minute") -> WindowJob:
    """Clicks per ad over sliding windows of arrival time, each message counted once however late it comes."""

    def clicks(messages: DataFrame) -> DataFrame:
        valid = with_parse(messages).where(F.col("reason").isNull())
        return valid.select("msg_ts", F.get("_fields", 4).alias("adid"), F.lit(1).alias("value"))

    return WindowJob(
        spark, f"{run}/state", f"{run}/checkpoint", clicks, "msg_ts", AD_KEY, length, step, AD_BATCH_ORIGIN, delay, messages_once=True
    )


def windowed_ad_clicks(
    spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Clicks per ad over 12-second windows every 6 seconds, as a stream that emits each window once complete."""
    job = ad_window_job(spark, new_run_dir(spark, "ad-windows"))
    with stream_state_partitions(spark):
        run_to_end(job.start(_click_stream(spark, base_dir, max_files_per_trigger)))
    return job.result()


SESSION_SCHEMA = T.StructType([
    T.StructField("userid", T.StringType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("ad_ids", T.ArrayType(T.StringType())),
])


def click_session_job(spark: SparkSession, run: str, gap_ms: int = sessions.SESSION_GAP_MS) -> TransformJob:
    """Visits of each user, stored per micro-batch and joined when read; late clicks correct earlier visits."""

    def visits(messages: DataFrame) -> DataFrame:
        fields = {"userid": 3, "adid": 4}
        clicks = with_parse(messages).where(F.col("reason").isNull())
        return sessions.click_sessions(clicks.select("ts_ms", *(F.get("_fields", i).alias(n) for n, i in fields.items())), gap_ms)

    return TransformJob(
        spark, f"{run}/state", f"{run}/checkpoint", visits, SESSION_SCHEMA, lambda df: sessions.joined_sessions(df, gap_ms), messages_once=True
    )


def _click_stream(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None, topic: str = CLICK_TOPIC) -> DataFrame:
    return read_table_stream(spark, base_dir, "ad_messages", max_files_per_trigger).where(F.col("topic") == topic)


def click_sessions(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user's visits, 30 minutes without a click apart, from a stream that may deliver clicks in any order."""
    job = click_session_job(spark, new_run_dir(spark, "click-sessions"))
    with stream_state_partitions(spark):
        run_to_end(job.start(_click_stream(spark, base_dir, max_files_per_trigger)))
    return job.result().select("userid", "start_ms", "end_ms", "clicks", F.size("ad_ids").cast("long").alias("ads"))


RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])


def source_kafka_read(
    spark: SparkSession, base_dir: str, topic: str = CLICK_TOPIC, run: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A topic's records in the message source's fixed schema, each offset once.

    The captured table stands for the broker. Consumed offsets are stored beside
    the stream's checkpoint; ``run`` names the folder of an earlier read, which then goes on from there.
    """
    run = run or new_run_dir(spark, "topic-read")
    job = TransformJob(spark, f"{run}/state", f"{run}/checkpoint", lambda df: as_source_records(df, topic), RECORD_SCHEMA, messages_once=True)
    with stream_state_partitions(spark):
        run_to_end(job.start(_click_stream(spark, base_dir, max_files_per_trigger, topic)))
    return job.result()


# --- cleaned clicks ---------------------------------------------------------------------

def clean_clicks(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """Every readable click, told apart by what cleaning changed.

    All messages are stored under ``run`` by whether they are readable, in one pass, so those that
    stay unreadable are set aside in a folder of their own.
    """
    path = f"{run or new_run_dir(spark, 'clean-clicks')}/messages"
    read = cleaning.read_clicks(ads.messages(spark, base_dir), read_table(spark, base_dir, "city_weights"))
    value = F.when(F.col("change").isNull(), F.col("value")).alias("value")
    stored = read.select("kafka_partition", "msg_offset", value, *cleaning.CLICK_FIELDS, "change", F.col("change").isNotNull().alias("readable"))
    stored.write.partitionBy("readable").parquet(path)
    return spark.read.schema(stored.schema).parquet(path).where("readable").select("kafka_partition", "msg_offset", *cleaning.CLICK_FIELDS, "change")


PLACE_COUNT_SCHEMA = T.StructType([*(T.StructField(c, T.StringType()) for c in (*audience.PLACE, "userid", "adid")), T.StructField("n", T.LongType())])
PLACE_REPORT_SCHEMA = T.StructType([
    *(T.StructField(c, T.StringType()) for c in audience.PLACE),
    T.StructField("clicks", T.LongType()),
    T.StructField("users", T.LongType()),
    T.StructField("top_adid", T.StringType()),
    T.StructField("revision", T.LongType()),
])


class PlaceReport:
    """A stored report of clicks, users and leading ads by day and place.

    Each delivery of clicks revises the days it touches, totals included, and
    leaves the rows of other days as they are. A delivery that is repeated changes nothing.
    """

    def __init__(self, spark: SparkSession, run: str):
        self.log = CommitLog(spark, f"{run}/state")
        self.counts = DeltaTable(spark, self.log, "place_counts", PLACE_COUNT_SCHEMA, partition_by=["dt"])
        self.report = DeltaTable(spark, self.log, "place_report", PLACE_REPORT_SCHEMA)

    def deliver(self, clicks: DataFrame, delivery: int) -> None:
        """Add clicks with ``dt``; deliveries are numbered in order."""
        if self.log.is_committed(delivery):
            return
        keys = [f.name for f in PLACE_COUNT_SCHEMA.fields[:-1]]
        self.counts.write(delivery, clicks.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))
        new = self.counts.read_epochs(delivery)
        touched = F.broadcast(new.select(F.col("dt").alias("_dt")).distinct())  # one row for each day
        counts = self.counts.read(before=delivery).union(new).join(touched, F.col("dt").eqNullSafe(F.col("_dt")), "left_semi")
        self.report.write(delivery, audience.place_report(counts).withColumn("revision", F.lit(delivery).cast("long")))
        self.log.commit(delivery)

    def result(self) -> DataFrame:
        """The newest rows of every day."""
        rows = self.report.read()
        newest = rows.groupBy(F.col("dt").alias("_dt")).agg(F.max("revision").alias("_newest"))
        current = F.col("dt").eqNullSafe(F.col("_dt")) & (F.col("revision") == F.col("_newest"))
        return rows.join(newest, current, "left_semi").drop("revision")


def daily_place_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid clicks, users and the leading ad of every day, area and city.

    Clicks that arrive on their own day are delivered first; late ones then revise the report.
    """
    report = PlaceReport(spark, new_run_dir(spark, "place-report"))
    clicks = ads.valid_clicks(spark, base_dir).select(*audience.PLACE, "userid", "adid", (F.col("dt") < click_day(F.unix_millis("msg_ts"))).alias("late")).persist()
    for delivery, late in enumerate((False, True)):
        report.deliver(clicks.where(F.coalesce("late", F.lit(True)) == late), delivery)
    clicks.unpersist()
    return report.result()


# --- stored counter and list updates ---------------------------------------------------

def counter_upsert_merge(spark: SparkSession, base_dir: str, batch_id: int = 0) -> DataFrame:
    """Merge all clicks' counts into a stored copy of the counter snapshot, as batch ``batch_id``.

    The store records applied batch ids; applying a batch id again is skipped.
    """
    log = CommitLog(spark, f"{new_run_dir(spark, 'counter-merge')}/state")
    table = DeltaTable(spark, log, "user_ad_count", COUNTER_SCHEMA,
                       lambda df: df.groupBy(*bl.COUNTER_KEY).agg(F.sum("cnt").cast("long").alias("cnt")))
    apply_batch(log, table, -1, bl.stored_counters(read_table(spark, base_dir, "counter_snapshot")))
    apply_batch(log, table, batch_id, ads.daily_user_ad_count(spark, base_dir))
    return table.read()


def apply_batch(log: CommitLog, table: DeltaTable, batch_id: int, delta: DataFrame) -> bool:
    """Write ``delta`` as batch ``batch_id`` and commit it; False if it was applied before."""
    if log.is_committed(batch_id):
        return False
    table.write(batch_id, delta)
    log.commit(batch_id)
    return True


def blacklist_insert_if_absent(spark: SparkSession, base_dir: str, batch_id: int = 0) -> DataFrame:
    """Append users whose new counter total reaches 30 to a stored copy of the list.

    Only absent users are written; a repeated batch id adds nothing.
    """
    schema = T.StructType([T.StructField("userid", T.StringType()), T.StructField("newly_added", T.BooleanType())])
    log = CommitLog(spark, f"{new_run_dir(spark, 'blacklist-insert')}/state")
    table = DeltaTable(spark, log, "black_list", schema)
    seed = bl.listed_users(read_table(spark, base_dir, "black_list_initial"))
    apply_batch(log, table, -1, seed.withColumn("newly_added", F.lit(False)))
    if not log.is_committed(batch_id):
        current = table.read().select("userid")
        crossing = ads.counter_lookup(spark, base_dir).where(F.col("total") >= bl.DEFAULT_THRESHOLD)
        new = bl.listed_users(crossing).join(current, "userid", "left_anti")
        apply_batch(log, table, batch_id, new.withColumn("newly_added", F.lit(True)))
    return table.read()


# --- word counts ----------------------------------------------------------------------

def _line_stream(spark: SparkSession, base_dir: str, channel: str) -> DataFrame:
    return read_table_stream(spark, base_dir, "text_lines").where(F.col("channel") == channel)


def per_batch_word_count_stream(
    spark: SparkSession, stream: DataFrame, delimiter: str, interval: str, name: str
) -> TransformJob:
    """Per-arrival-batch word counts of a line stream, each micro-batch counted by a table function."""
    run = new_run_dir(spark, name)
    job = TransformJob(
        spark, f"{run}/state", f"{run}/checkpoint",
        lambda df: wd.batch_word_count(df, delimiter, interval),
        WORD_BATCH_SCHEMA, _sum_words,
    )
    with stream_state_partitions(spark):
        run_to_end(job.start(stream))
    return job


def socket_word_count_underscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per 2-second batch of the socket feed, lines split on underscores."""
    return per_batch_word_count_stream(spark, _line_stream(spark, base_dir, "socket"), "_", "2 seconds",
                                       "socket-underscore").result()


def kafka_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per 3-second batch of the message feed."""
    return per_batch_word_count_stream(spark, _line_stream(spark, base_dir, "kafka"), " ", "3 seconds",
                                       "kafka-words").result()


def transform_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per 3-second batch of the socket feed, via a per-batch table function."""
    return per_batch_word_count_stream(spark, _line_stream(spark, base_dir, "socket"), " ", "3 seconds",
                                       "transform-words").result()


def receiver_stream(spark: SparkSession, base_dir: str, channel: str = "receiver") -> DataFrame:
    """The receiver feed through the partitioned, replayable ``linefeed`` source."""
    return linefeed_stream(spark, table_path(base_dir, "text_lines"), channel)


def drain(job: TransformJob, stream: DataFrame) -> DataFrame:
    """Run a job on a Python-source stream until its input is drained, then stop it."""
    job.check_pairing()
    with stream_state_partitions(job.spark):
        query = stream.writeStream.foreachBatch(job.process_batch).option(
            "checkpointLocation", job.checkpoint_dir).start()
        job.claim(query)
        query.processAllAvailable()
        query.stop()
    return job.result()


def receiver_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts per 5-second batch of the receiver feed, read through the custom source."""
    run = new_run_dir(spark, "receiver-words")
    job = TransformJob(spark, f"{run}/state", f"{run}/checkpoint",
                       lambda df: wd.batch_word_count(df, " ", "5 seconds"), WORD_BATCH_SCHEMA, _sum_words)
    return drain(job, receiver_stream(spark, base_dir))


def custom_source_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every receiver line exactly once, read through the custom source."""
    run = new_run_dir(spark, "custom-source")
    job = TransformJob(spark, f"{run}/state", f"{run}/checkpoint", lambda df: df, LINE_SCHEMA)
    return drain(job, receiver_stream(spark, base_dir))


FEED_STATS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("lines", T.LongType()),
    T.StructField("tokens", T.LongType()),
    T.StructField("distinct_words", T.LongType()),
])


def feed_stats(batch: DataFrame, interval: str = "3 seconds") -> DataFrame:
    """Per arrival batch and feed: lines, tokens and distinct words of one micro-batch."""
    keys = ["batch_id", "channel"]
    timed = batch.withColumn("batch_id", interval_index("arrival_ts", wd.TEXT_ORIGIN, interval))
    lines = timed.groupBy(*keys).agg(F.count("value").alias("lines"))
    words = wd.words(timed, " ", keep=("batch_id", "channel")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tokens"), F.countDistinct("word").alias("distinct_words")
    )
    # Lines without any token count as lines.
    return lines.join(words, keys, "left").fillna(0, ["tokens", "distinct_words"])


def transform_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """A user table function (per-feed line, token and distinct-word counts) applied to every micro-batch.

    The function's output is stored per micro-batch exactly once; rows of an
    arrival batch split over two micro-batches stay separate rows, as each
    micro-batch's function output is kept as it was produced.
    """
    run = new_run_dir(spark, "transform-batches")
    job = TransformJob(spark, f"{run}/state", f"{run}/checkpoint", feed_stats, FEED_STATS_SCHEMA)
    with stream_state_partitions(spark):
        run_to_end(job.start(read_table_stream(spark, base_dir, "text_lines")))
    return job.result()


def running_word_count(spark: SparkSession, base_dir: str, run: str | None = None) -> DataFrame:
    """All-time word counts of the socket feed, kept in checkpointed streaming state.

    ``run`` names the folder of an earlier run over the same table; the count
    then goes on from its checkpoint and reads only what has arrived since.
    """
    run = run or new_run_dir(spark, "running-words")
    counts = wd.running_word_count(_line_stream(spark, base_dir, "socket"))
    job = SnapshotJob(spark, f"{run}/state", f"{run}/checkpoint", WORD_COUNT_SCHEMA)
    with stream_state_partitions(spark):
        run_to_end(job.start(counts))
    return job.result()


def word_pairs_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """(batch_id, word, 1) for every socket token; Spark's writer takes each partition of each micro-batch."""
    run = new_run_dir(spark, "word-pairs")
    job = TransformJob(spark, f"{run}/state", f"{run}/checkpoint", wd.word_pairs, PAIR_SCHEMA)
    with stream_state_partitions(spark):
        run_to_end(job.start(_line_stream(spark, base_dir, "socket")))
    return job.result()


def update_state_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time word counts of the socket feed, folded per word by a user update function in keyed state."""
    run = new_run_dir(spark, "state-by-key")
    tokens = wd.words(_line_stream(spark, base_dir, "socket"), " ", keep=()).withColumn("one", F.lit(1))
    counts = state.update_state_by_key(tokens, ["word"], "one", state.sum_update, T.LongType(), "cnt", combine="sum")
    job = state.LatestPerKeyJob(spark, f"{run}/state", f"{run}/checkpoint", WORD_COUNT_SCHEMA, ["word"])
    with stream_state_partitions(spark):
        run_to_end(job.start(counts))
    return job.result()


WORD_KEY = T.StructType([T.StructField("word", T.StringType())])


def window_word_count_job(
    spark: SparkSession, run: str, length: str, step: str, delay: str = "1 minute", job: type[WindowJob] = WindowJob
) -> WindowJob:
    """Windowed word counts of a line stream; ``run`` is the folder of its checkpoint and stored windows."""

    def ones(lines: DataFrame) -> DataFrame:
        return wd.words(lines).withColumn("value", F.lit(1))

    return job(spark, f"{run}/state", f"{run}/checkpoint", ones, "arrival_ts", WORD_KEY, length, step, wd.TEXT_ORIGIN, delay)


def _socket_windows(spark: SparkSession, base_dir: str, name: str, length: str, kind: type[WindowJob] = WindowJob) -> DataFrame:
    job = window_word_count_job(spark, new_run_dir(spark, name), length, "6 seconds", job=kind)
    with stream_state_partitions(spark):
        run_to_end(job.start(_line_stream(spark, base_dir, "socket")))
    return job.result()


def tumbling_window_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of the socket feed in disjoint 6-second windows, each emitted once complete."""
    return _socket_windows(spark, base_dir, "tumbling-words", "6 seconds")


def sliding_window_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of the socket feed over 12-second windows every 6 seconds, each emitted once complete."""
    return _socket_windows(spark, base_dir, "sliding-words", "12 seconds")


def window_reduce_word_count(spark: SparkSession, base_dir: str, reduce: Callable[[str], Column] = F.sum) -> DataFrame:
    """One (word, 1) pair for each word of the socket feed, reduced by word over 12-second windows every 6 seconds.

    ``reduce`` may be any aggregate whose results can be reduced again.
    """
    run = new_run_dir(spark, "reduced-words")

    def pairs(lines: DataFrame) -> DataFrame:
        return wd.words(lines).withColumn("value", F.lit(1))

    job = WindowJob(spark, f"{run}/state", f"{run}/checkpoint", pairs, "arrival_ts", WORD_KEY, "12 seconds", "6 seconds", wd.TEXT_ORIGIN, reduce=reduce)
    with stream_state_partitions(spark):
        run_to_end(job.start(_line_stream(spark, base_dir, "socket")))
    return job.result()


def incremental_window_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """As :func:`sliding_window_word_count`, each window made from the one before by what enters and leaves."""
    return _socket_windows(spark, base_dir, "incremental-words", "12 seconds", IncrementalWindowJob)


# --- integer queue --------------------------------------------------------------------

def trending_words(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ten words of all feeds whose share rose most in each ten minutes, compared with the hour before.

    The stream keeps word counts of ten minutes each, which late lines correct.
    """
    job = window_word_count_job(spark, new_run_dir(spark, "trending-words"), "10 minutes", "10 minutes")
    with stream_state_partitions(spark):
        run_to_end(job.start(read_table_stream(spark, base_dir, "text_lines", max_files_per_trigger)))
    return wd.trending_words(job.result())


def queue_stream_sum(spark: SparkSession, base_dir: str, interval: str = "4 seconds") -> DataFrame:
    """Sum of the values queued in each 4-second batch, replaying the queue as a stream."""
    run = new_run_dir(spark, "queue-sum")

    def per_batch(df: DataFrame) -> DataFrame:
        return (df.withColumn("batch_id", interval_index("queued_ts", wd.TEXT_ORIGIN, interval))
                .groupBy("batch_id").agg(F.sum(F.col("value").cast("long")).alias("total")))

    job = TransformJob(spark, f"{run}/state", f"{run}/checkpoint", per_batch, QUEUE_SUM_SCHEMA,
                       lambda df: df.groupBy("batch_id").agg(F.sum("total").cast("long").alias("total")))
    with stream_state_partitions(spark):
        run_to_end(job.start(read_table_stream(spark, base_dir, "number_queue")))
    return job.result()
