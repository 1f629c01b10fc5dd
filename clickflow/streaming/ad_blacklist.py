"""The ad-click stream job: blacklist filter, daily counters, bans that feed back.

Structure
---------
``readStream`` of click-topic messages -> ``foreachBatch`` handler. Messages that
no earlier micro-batch had, by the offsets consumed so far, are stored first, by
day of arrival, and wait there until their 3-second arrival batch is complete.
A ban depends on the batches before it, so batches are then taken in order of
arrival, whatever the order of the files or topic partitions they came from, and
no more messages at once than ``max_messages``. Each such step

1. parses the messages (malformed ones go to the quarantine table);
2. reads the stored list and the stored counters of the days in the step, as
   of the step before;
3. runs the closed-form blacklist over the step's arrival batches;
4. writes the deltas of every stored table for this step, then commits
   the step in the store's log.

A step already in the log is skipped, so a retried or replayed micro-batch
changes no stored table; a step that failed half-written is redone in full
because its uncommitted deltas are invisible and get overwritten.

The stored state is tied to one checkpoint: starting with a checkpoint the
state was not built by (for example a fresh checkpoint beside old tables)
raises instead of recounting.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions.time import click_day, interval_index, parse_duration_micros, to_micros
from clickflow.operators import blacklist as bl
from clickflow.operators.clicks import AD_BATCH_INTERVAL, AD_BATCH_ORIGIN, with_parse
from clickflow.operators.messages import CLICK_TOPIC
from clickflow.sinks.store import DeltaTable, skip_committed
from clickflow.streaming.batch_jobs import StoredStream
from clickflow.streaming.ledger import MessageLedger
from clickflow.streaming.ranges import dense_range

COUNTER_SCHEMA = T.StructType([
    T.StructField("dt", T.StringType()),
    T.StructField("userid", T.StringType()),
    T.StructField("adid", T.StringType()),
    T.StructField("cnt", T.LongType()),
])
BLACKLIST_SCHEMA = T.StructType([
    T.StructField("userid", T.StringType()),
    T.StructField("ban_batch", T.LongType()),
    T.StructField("listed_epoch", T.LongType()),
])
EDIT_SCHEMA = T.StructType([
    T.StructField("userid", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("edited_at", T.TimestampType()),
])
APPLIED_EDIT_SCHEMA = T.StructType(list(EDIT_SCHEMA.fields) + [T.StructField("epoch", T.LongType())])
PLACE_SCHEMA = T.StructType([
    T.StructField("dt", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("adid", T.StringType()),
    T.StructField("cnt", T.LongType()),
])
ADMITTED_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("admitted", T.LongType()),
])
SPAN_SCHEMA = T.StructType([
    T.StructField("lo", T.LongType()),
    T.StructField("hi", T.LongType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])

INBOX_SCHEMA = T.StructType([
    T.StructField("arrival_day", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

SEED_EPOCH = -1
# Steps are numbered from here on for each micro-batch of the stream.
STEPS = 1_000_000


def _sum_by(keys: list[str], measure: str):
    return lambda df: df.groupBy(*keys).agg(F.sum(measure).cast("long").alias(measure))


class AdBlacklistJob(StoredStream):
    """The blacklist stream job over stored tables in ``state_dir``.

    Tables: ``user_ad_count`` (dt, userid, adid, cnt; stored by day),
    ``black_list`` (userid, ban_batch, listed_epoch; ban_batch is null for
    users listed before the stream, and a user unlisted by an outside edit can
    be banned again), ``list_edits`` (outside edits with the micro-batch that
    applied them), ``area_city_ad_count``, ``admitted_per_batch`` (batch_id,
    admitted), ``batch_span`` (lowest and highest arrival batch seen) and
    ``quarantine``.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        checkpoint_dir: str,
        threshold: int = bl.DEFAULT_THRESHOLD,
        interval: str = AD_BATCH_INTERVAL,
        origin: str = AD_BATCH_ORIGIN,
        tz: str = "UTC",
        sum_up_every: int = 100,
        fail_at: tuple[int, str] | None = None,
        edits_dir: str | None = None,
        hold: str | None = "1 minute",
        max_messages: int = 20_000_000,
    ):
        super().__init__(spark, state_dir, checkpoint_dir)
        self.threshold = threshold
        self.interval = interval
        self.origin = origin
        self.tz = tz
        self.sum_up_every = sum_up_every
        # (epoch, step): raise after that step of that epoch, to exercise recovery.
        self.fail_at = fail_at
        # Operators add or remove list entries by dropping (userid, action, edited_at)
        # Parquet files here; each micro-batch applies the edits it has not seen yet.
        self.edits_dir = edits_dir
        self.counters = DeltaTable(spark, self.log, "user_ad_count", COUNTER_SCHEMA,
                                   _sum_by(list(bl.COUNTER_KEY), "cnt"), partition_by=["dt"])
        self.blacklist = DeltaTable(spark, self.log, "black_list", BLACKLIST_SCHEMA)
        self.places = DeltaTable(spark, self.log, "area_city_ad_count", PLACE_SCHEMA,
                                 _sum_by(list(bl.PLACE_KEY), "cnt"), partition_by=["dt"])
        self.admitted = DeltaTable(spark, self.log, "admitted_per_batch", ADMITTED_SCHEMA,
                                   _sum_by(["batch_id"], "admitted"))
        self.spans = DeltaTable(spark, self.log, "batch_span", SPAN_SCHEMA,
                                lambda df: df.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))
        self.quarantine = DeltaTable(spark, self.log, "quarantine", QUARANTINE_SCHEMA)
        self.edits = DeltaTable(spark, self.log, "list_edits", APPLIED_EDIT_SCHEMA)
        # An arrival batch is complete once a message has arrived that is later by this much;
        # without it, batches wait for ``finish``, as a replay of files in any order needs.
        self.hold = None if hold is None else -(-parse_duration_micros(hold) // parse_duration_micros(interval))
        self.max_messages = max_messages
        self.seen = MessageLedger(spark, self.log)
        self.inbox = DeltaTable(spark, self.log, "inbox", INBOX_SCHEMA, partition_by=["arrival_day"])

    # --- lifecycle -------------------------------------------------------------

    def seed(self, counter_snapshot: DataFrame, black_list_initial: DataFrame) -> None:
        """Load the starting counters and list once; later calls change nothing."""
        if self.log.is_committed(SEED_EPOCH):
            return
        self.counters.write(SEED_EPOCH, bl.stored_counters(counter_snapshot))
        self.blacklist.write(
            SEED_EPOCH,
            bl.listed_users(black_list_initial)
            .withColumn("ban_batch", F.lit(None).cast("long"))
            .withColumn("listed_epoch", F.lit(SEED_EPOCH).cast("long")),
        )
        self.log.commit(SEED_EPOCH, {"seed": True})

    def prepare_stream(self, messages: DataFrame) -> DataFrame:
        """Click-topic messages with the fields the job needs."""
        return messages.where(F.col("topic") == F.lit(CLICK_TOPIC)).select(
            "kafka_partition", "msg_offset", "msg_ts", "value"
        )

    def start(self, messages: DataFrame, available_now: bool = True, trigger: str | None = None) -> StreamingQuery:
        """Start the job on a streaming DataFrame of messages (Kafka source schema or the captured table)."""
        return self._start(
            self.prepare_stream(messages), self.process_batch, "append", available_now, trigger or self.interval
        )

    def _maybe_fail(self, step: int, name: str) -> None:
        if self.fail_at == (step // STEPS, name):
            raise RuntimeError(f"injected failure in epoch {step // STEPS} after {name}")

    def process_batch(self, batch: DataFrame, epoch: int) -> None:
        first = epoch * STEPS
        if self.log.is_committed(first):
            skip_committed(batch)
        else:
            progress = self._progress()[1]
            new = self.seen.unseen(batch, first).persist()
            try:
                self.seen.record(first, new)
                self.inbox.write(first, new.withColumn("arrival_day", F.date_format("msg_ts", "yyyy-MM-dd")))
                latest = new.agg(F.max(self._batch_id())).first()[0]
            finally:
                new.unpersist()
            if latest is not None:
                progress = {"unread": first} | progress | {"latest": max(latest, progress.get("latest", latest))}
            self.log.commit(first, progress)
        if self.hold is not None:
            self._catch_up(self.hold)
        if self.sum_up_every and epoch > 0 and epoch % self.sum_up_every == 0:
            self._sum_up()

    def _sum_up(self) -> None:
        """Write all counters as they stand, as a step of its own from which later ones read on."""
        step, progress = self._progress()
        for table in (self.counters, self.places, self.admitted, self.spans):
            table.write(step + 1, table.read())
        self.log.commit(step + 1, progress | {"whole": step + 1})

    def finish(self) -> AdBlacklistJob:
        """Process the batches still held back, once the feed has ended or for a look at all that has arrived."""
        self._catch_up(0)
        return self

    def _progress(self) -> tuple[int, dict]:
        """The last step and what it recorded.

        ``latest`` is the latest arrival batch seen, ``closed`` the last one
        processed, ``unread`` the first micro-batch stored since then.
        """
        step = self.log.committed()[-1]
        return step, self.log.info(step)

    def _batch_id(self) -> Column:
        return interval_index("msg_ts", self.origin, self.interval)

    def _waiting(self, progress: dict, until: int) -> DataFrame:
        """Stored messages of batches up to ``until`` that no step has processed.

        They are the later ones of the days since the last processed batch, and
        those that were stored only after their batch had been processed.
        """
        batch, closed = F.col("batch_id"), progress.get("closed")
        if closed is None:
            return self.inbox.read().withColumn("batch_id", self._batch_id()).where(batch <= until)
        ended = to_micros(self.origin) + (closed + 1) * parse_duration_micros(self.interval)
        day = datetime.fromtimestamp(ended // 1_000_000, UTC).strftime("%Y-%m-%d")
        later = self.inbox.read(where=F.col("arrival_day") >= day).withColumn("batch_id", self._batch_id())
        unread = [step for step in self.log.committed() if step >= progress.get("unread", step + 1)]
        late = self.inbox.read_epochs(*unread).withColumn("batch_id", self._batch_id())
        return later.where((batch > closed) & (batch <= until)).unionByName(late.where(batch <= closed))

    def _catch_up(self, hold: int) -> None:
        """Process all complete batches in order, in steps of at most ``max_messages`` or one hour."""
        step, progress = self._progress()
        if "latest" not in progress:
            return
        waiting = self._waiting(progress, progress["latest"] - hold)
        hour = F.floor(F.unix_micros("msg_ts") / F.lit(3_600_000_000))
        ends, size = [], 0
        for _, n, last in sorted(waiting.groupBy(hour).agg(F.count("*"), F.max("batch_id")).collect()):
            if ends and size + n <= self.max_messages:
                ends[-1], size = last, size + n
            else:
                ends.append(last)
                size = n
        batch = F.col("batch_id")
        for start, end in zip([None, *ends], ends):
            step += 1
            msgs = waiting.where((batch <= end) if start is None else (batch > start) & (batch <= end)).persist()
            closed = max(end, progress.get("closed", end))
            try:
                self._process(msgs, step, {k: v for k, v in progress.items() if k != "unread"} | {"closed": closed})
            finally:
                msgs.unpersist()

    def _process(self, msgs: DataFrame, epoch: int, progress: dict) -> None:
        # One parse per micro-batch feeds both the clicks and the quarantine; the
        # raw value is kept only for rejected messages.
        parsed = with_parse(msgs).select(
            "kafka_partition", "msg_offset", "msg_ts", "batch_id", "ts_ms", "reason",
            F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
            F.get("_fields", 1).alias("area"), F.get("_fields", 2).alias("city"),
            F.get("_fields", 3).alias("userid"), F.get("_fields", 4).alias("adid"),
        ).withColumn("dt", click_day("ts_ms", self.tz)).persist()
        clicks = parsed.where(F.col("reason").isNull()).drop("reason", "value")
        cached = [parsed]
        try:
            new_edits = self._new_edits(epoch)
            if new_edits is not None:
                cached.append(new_edits)
            listed = self._effective_list(epoch, new_edits)
            # The days of one micro-batch are few (a click is at most days late), so
            # they are fetched as literals and prune the day folders of the store.
            days = [r.dt for r in clicks.select("dt").distinct().collect()]
            counters = self.counters.read(before=epoch, where=F.col("dt").isin(days))
            res = bl.evaluate_blacklist(clicks, counters, listed, self.threshold)
            per_batch = res.per_batch.persist()
            bans = res.bans.persist()
            cached += [per_batch, bans]
            admitted_counts = bl.admitted_counts_of(per_batch, bans)
            cut = bl.cutoffs(bans, listed).withColumnRenamed("userid", "_uid")
            # Counted before the join, so that a busy user is one row a batch, place and ad.
            placed = clicks.groupBy("userid", "batch_id", *bl.PLACE_KEY).agg(F.count(F.lit(1)).alias("cnt"))
            admitted = placed.join(
                cut, (placed["userid"] == cut["_uid"]) & (placed["batch_id"] > cut["ban_batch"]), "left_anti"
            ).persist()
            cached.append(admitted)

            self.quarantine.write(epoch, parsed.where(F.col("reason").isNotNull()))
            self.spans.write(epoch, msgs.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")))
            self.counters.write(epoch, admitted_counts)
            self._maybe_fail(epoch, "counters")
            self.blacklist.write(epoch, bans.withColumn("listed_epoch", F.lit(epoch).cast("long")))
            if new_edits is not None:
                self.edits.write(epoch, new_edits)
            self._maybe_fail(epoch, "black_list")
            self.places.write(epoch, admitted.groupBy(*bl.PLACE_KEY).agg(F.sum("cnt").alias("cnt")))
            self.admitted.write(epoch, admitted.groupBy("batch_id").agg(F.sum("cnt").alias("admitted")))
            self.log.commit(epoch, progress)
            self._maybe_fail(epoch, "commit")
        finally:
            for df in cached:
                df.unpersist()

    # --- results -------------------------------------------------------------------

    def counter_table(self) -> DataFrame:
        return self.counters.read()

    def ban_table(self) -> DataFrame:
        """Every user the job ever listed: seeded (null batch) or banned, first listing only."""
        first = Window.partitionBy("userid").orderBy(F.col("listed_epoch").asc())
        return (
            self.blacklist.read()
            .withColumn("_r", F.row_number().over(first))
            .where(F.col("_r") == 1)
            .select("userid", "ban_batch")
        )

    def list_table(self, before: int | None = None) -> DataFrame:
        """Users listed now, after outside edits: (userid, ban_batch; null if not banned by the job)."""
        listed = self._effective_list(before, None)
        return listed.select("userid", F.when(F.col("ban_batch") > F.lit(bl.SEEDED), F.col("ban_batch")).alias("ban_batch"))

    # --- outside edits ---------------------------------------------------------------

    def _new_edits(self, epoch: int) -> DataFrame | None:
        """Edits in the edits folder not applied by an earlier micro-batch, stamped with ``epoch``."""
        if not self.edits_dir or not self.fs.exists(self.edits_dir):
            return None
        found = self.spark.read.schema(EDIT_SCHEMA).parquet(self.edits_dir).distinct()
        seen = self.edits.read(before=epoch).select("userid", "action", "edited_at")
        return found.join(seen, ["userid", "action", "edited_at"], "left_anti").withColumn(
            "epoch", F.lit(epoch).cast("long")
        ).persist()

    def _effective_list(self, epoch: int | None, new_edits: DataFrame | None) -> DataFrame:
        """(userid, ban_batch) of users listed at the start of ``epoch``.

        A user's latest event decides: being seeded or banned lists the user
        (clicks after the ban batch are dropped), an outside 'add' lists the
        user for all later clicks, a 'remove' unlists the user. Edits seen by a
        micro-batch apply before the bans that micro-batch makes.
        """
        bans = self.blacklist.read(before=epoch).select(
            "userid",
            F.coalesce("ban_batch", F.lit(bl.SEEDED).cast("long")).alias("ban_batch"),
            F.col("listed_epoch").alias("_e"),
            F.lit(1).alias("_o"),
            F.lit(True).alias("_listed"),
        )
        edits = self.edits.read(before=epoch)
        if new_edits is not None:
            edits = edits.unionByName(new_edits)
        edit_events = edits.select(
            "userid",
            F.lit(bl.SEEDED).cast("long").alias("ban_batch"),
            F.col("epoch").alias("_e"),
            F.lit(0).alias("_o"),
            (F.lower("action") == F.lit("add")).alias("_listed"),
            F.col("edited_at").alias("_t"),
        )
        events = bans.withColumn("_t", F.lit(None).cast("timestamp")).unionByName(edit_events)
        latest = Window.partitionBy("userid").orderBy(
            F.col("_e").desc(), F.col("_o").desc(), F.col("_t").desc_nulls_last()
        )
        return (
            events.withColumn("_r", F.row_number().over(latest))
            .where((F.col("_r") == 1) & F.col("_listed"))
            .select("userid", "ban_batch")
        )

    def place_table(self) -> DataFrame:
        return self.places.read().where(F.col("cnt") > 0)

    def quarantine_table(self) -> DataFrame:
        return self.quarantine.read()

    def admitted_per_batch(self) -> DataFrame:
        """Admitted clicks for every batch between the lowest and highest seen, zeros included."""
        span = self.spans.read()
        every = dense_range(span, "lo", "hi", "batch_id")
        return every.join(self.admitted.read(), "batch_id", "left").select(
            "batch_id", F.coalesce("admitted", F.lit(0)).cast("long").alias("admitted")
        )
