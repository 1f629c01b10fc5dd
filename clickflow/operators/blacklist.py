"""The click-fraud blacklist as DataFrame operators.

The stream job does, per arrival batch: drop clicks of listed users; add the
rest, counted per (dt, userid, adid), to stored counters; ban every user with a
touched counter now at or above the threshold. A ban applies from the next
batch on, to every day and ad, forever.

Users are independent, and all of a user's clicks are admitted until the batch
of their ban. So over stored data the loop has a closed form with no recursion:
take running totals per key over batches, let ``ban_batch`` be the first batch
where any of a user's keys reaches the threshold, and admit the user's clicks of
batches up to and including it. The same function serves a whole table at once
and each micro-batch of the stream, with stored counters and list as its start.

Scale notes: clicks are pre-aggregated per (dt, userid, adid, batch_id) before
the running-sum window, so a window partition holds at most one row per batch of
a day (28,800 at 3 s) however hot the user; joins against the ban list are
equi-joins on userid that adaptive execution may broadcast when the list is
small, or split by its skew-join handling when a hot user dominates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 30
COUNTER_KEY = ("dt", "userid", "adid")
PLACE_KEY = ("dt", "area", "city", "adid")
# ban_batch given to users listed before the stream: earlier than every batch.
SEEDED = -(2**63)


def listed_users(blacklist: DataFrame) -> DataFrame:
    """Distinct user ids of a stored list, as exact text."""
    return blacklist.select("userid").where(F.col("userid").isNotNull()).distinct()


def stored_counters(counters: DataFrame) -> DataFrame:
    """Counter rows with replayed copies collapsed (copies are identical rows)."""
    return counters.select(*COUNTER_KEY, "cnt").distinct()


def drop_listed(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks whose user is not on the list; repeats of unlisted users all stay."""
    return clicks.join(listed_users(blacklist), "userid", "left_anti").select(*clicks.columns)


def count_by(df: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Number of rows per distinct key (partial count before the shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("cnt"))


def daily_user_ad_count(clicks_with_dt: DataFrame) -> DataFrame:
    """Clicks per (dt, userid, adid)."""
    return count_by(clicks_with_dt, COUNTER_KEY)


def daily_area_city_ad_count(clicks_with_dt: DataFrame) -> DataFrame:
    """Clicks per (dt, area, city, adid)."""
    return count_by(clicks_with_dt, PLACE_KEY)


def threshold_offenders(counters: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Users with at least one stored counter at or above the threshold."""
    return counters.where(F.col("cnt") >= threshold).select("userid").distinct()


def counter_lookup(delta: DataFrame, counters: DataFrame) -> DataFrame:
    """For each key of ``delta``: its stored count (0 if absent), the delta and the total."""
    prior = stored_counters(counters).withColumnRenamed("cnt", "prior")
    return (
        delta.select(*COUNTER_KEY, F.col("cnt").alias("added"))
        .join(prior, list(COUNTER_KEY), "left")
        .select(
            *COUNTER_KEY,
            F.coalesce("prior", F.lit(0)).cast("long").alias("prior"),
            F.col("added").cast("long").alias("added"),
            (F.coalesce("prior", F.lit(0)) + F.col("added")).cast("long").alias("total"),
        )
    )


def merge_counts(stored: DataFrame, delta: DataFrame, keys=COUNTER_KEY) -> DataFrame:
    """Stored counts plus delta counts per key: new keys inserted, others added to.

    Both inputs hold at most one row per key, so a union and a sum equal a full
    outer join, with a single shuffle of partially summed rows.
    """
    keys = list(keys)
    return (
        stored.select(*keys, "cnt")
        .unionByName(delta.select(*keys, "cnt"))
        .groupBy(*keys)
        .agg(F.sum("cnt").cast("long").alias("cnt"))
    )


def insert_if_absent(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """The list after adding candidate users; ``newly_added`` marks the additions."""
    current = listed_users(existing)
    new = listed_users(candidates).join(current, "userid", "left_anti")
    return current.withColumn("newly_added", F.lit(False)).unionByName(
        new.withColumn("newly_added", F.lit(True))
    )


@dataclass
class BlacklistResult:
    """Outputs of one blacklist evaluation over clicks with ``dt`` and ``batch_id``.

    ``per_batch``: non-listed clicks per (dt, userid, adid, batch_id) as ``n``.
    ``running``: ``per_batch`` plus ``running``, the stored count plus clicks so far.
    ``bans``: (userid, ban_batch) of users newly banned.
    ``admitted_counts``: admitted clicks per (dt, userid, adid) as ``cnt``.
    """

    per_batch: DataFrame
    running: DataFrame
    bans: DataFrame
    admitted_counts: DataFrame


def evaluate_blacklist(
    clicks: DataFrame,
    counters: DataFrame,
    blacklist: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
) -> BlacklistResult:
    """Closed-form blacklist over clicks spanning any number of batches.

    ``clicks`` need dt, userid, adid and batch_id; ``counters`` is the stored
    counter table at the start; ``blacklist`` holds the users listed at the
    start, optionally with the ``ban_batch`` from which their clicks are
    dropped (null: listed before the stream). A listed user's clicks up to that
    batch still count, which matters when one arrival batch reaches the job in
    two micro-batches. Returned bans are new users only.
    """
    cut = _cutoffs_of(blacklist).withColumnRenamed("userid", "_uid")
    # Count first, then filter: the anti-join sees one row per key and batch,
    # however many clicks a single user sends.
    counted = clicks.groupBy(*COUNTER_KEY, "batch_id").agg(F.count(F.lit(1)).alias("n"))
    per_batch = counted.join(
        cut, (counted["userid"] == cut["_uid"]) & (counted["batch_id"] > cut["ban_batch"]), "left_anti"
    )
    prior = stored_counters(counters).withColumnRenamed("cnt", "prior")
    key_window = (
        Window.partitionBy(*COUNTER_KEY)
        .orderBy("batch_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = per_batch.join(prior, list(COUNTER_KEY), "left").withColumn(
        "running", F.coalesce("prior", F.lit(0)) + F.sum("n").over(key_window)
    )
    bans = (
        running.where(F.col("running") >= threshold)
        .groupBy("userid")
        .agg(F.min("batch_id").alias("ban_batch"))
        .join(listed_users(blacklist), "userid", "left_anti")
    )
    return BlacklistResult(
        per_batch=per_batch, running=running, bans=bans, admitted_counts=admitted_counts_of(per_batch, bans)
    )


def admitted_counts_of(per_batch: DataFrame, bans: DataFrame) -> DataFrame:
    """Admitted clicks per (dt, userid, adid): batches up to each new ban, all of the rest."""
    return (
        per_batch.join(bans, "userid", "left")
        .where(F.col("ban_batch").isNull() | (F.col("batch_id") <= F.col("ban_batch")))
        .groupBy(*COUNTER_KEY)
        .agg(F.sum("n").cast("long").alias("cnt"))
    )


def _cutoffs_of(blacklist: DataFrame) -> DataFrame:
    """(userid, ban_batch) of a list; users without a ban batch are cut from the start."""
    if "ban_batch" in blacklist.columns:
        return blacklist.where(F.col("userid").isNotNull()).groupBy("userid").agg(
            F.min(F.coalesce(F.col("ban_batch"), F.lit(SEEDED).cast("long"))).alias("ban_batch")
        )
    return listed_users(blacklist).withColumn("ban_batch", F.lit(SEEDED).cast("long"))


def cutoffs(bans: DataFrame, blacklist: DataFrame) -> DataFrame:
    """(userid, ban_batch) for every listed user: the start list's users, then new bans."""
    return _cutoffs_of(blacklist).unionByName(bans.select("userid", "ban_batch"))


def admitted(clicks: DataFrame, bans: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks of users never listed, or of batches up to their ban batch.

    One anti-join against the seeded users and the bans together, on userid with
    the batch condition, instead of two joins.
    """
    cut = cutoffs(bans, blacklist).withColumnRenamed("userid", "_uid")
    return clicks.join(
        cut,
        (clicks["userid"] == cut["_uid"]) & (clicks["batch_id"] > cut["ban_batch"]),
        "left_anti",
    )


def final_counters(counters: DataFrame, admitted_counts: DataFrame) -> DataFrame:
    """The stored counter table after adding every admitted click."""
    return merge_counts(stored_counters(counters), admitted_counts)


def ban_table(bans: DataFrame, blacklist: DataFrame) -> DataFrame:
    """The final list: seeded users with a null ban_batch, then the stream's bans."""
    seeded = listed_users(blacklist).withColumn("ban_batch", F.lit(None).cast("long"))
    return seeded.unionByName(bans.select("userid", F.col("ban_batch").cast("long")))


def compare_thresholds(clicks: DataFrame, counters: DataFrame, blacklist: DataFrame, thresholds: list[int]) -> DataFrame:
    """What the blacklist would have done at each threshold: users banned, clicks admitted and dropped.

    A user's running totals do not depend on the threshold, as clicks count until
    the ban. So one pass finds each user's ban batch at every threshold.

    Clicks meet the bans by a null-safe join. A plain one would filter null users below
    the shuffles on its own side only, and the bans that are counted could not share them.
    """
    thresholds = sorted(set(thresholds))
    res = evaluate_blacklist(clicks, counters, blacklist, thresholds[0])
    crossed = [F.min(F.when(F.col("running") >= t, F.col("batch_id"))) for t in thresholds]
    bans = res.running.where(F.col("running") >= thresholds[0]).groupBy("userid").agg(F.array(*crossed).alias("bans"))
    sizes = res.per_batch.select(F.col("userid").alias("_uid"), "batch_id", "n")
    judged = sizes.join(bans, F.col("_uid").eqNullSafe(F.col("userid")), "left")
    before = [F.col("_uid").isNotNull() & F.coalesce(F.col("batch_id") <= F.col("bans")[i], F.lit(True)) for i in range(len(thresholds))]
    sums = {
        "admitted": judged.agg(F.array(*(F.sum(F.when(b, F.col("n"))) for b in before)).alias("admitted")),
        "banned": bans.agg(F.array(*(F.count(F.col("bans")[i]) for i in range(len(thresholds)))).alias("banned")),
        "clicks": clicks.agg(F.array(*[F.count(F.lit(1))] * len(thresholds)).alias("clicks")),
    }
    rows = [
        df.select(F.posexplode(name).alias("i", "n")).select("i", F.lit(name).alias("measure"), F.coalesce("n", F.lit(0)).alias("n"))
        for name, df in sums.items()
    ]
    n = {name: F.sum(F.when(F.col("measure") == name, F.col("n")).otherwise(0)).cast("long") for name in sums}
    threshold = F.element_at(F.array(*(F.lit(t).cast("long") for t in thresholds)), F.col("i") + 1)
    return rows[0].union(rows[1]).union(rows[2]).groupBy(threshold.alias("threshold")).agg(
        n["banned"].alias("banned"), n["admitted"].alias("admitted"), (n["clicks"] - n["admitted"]).alias("dropped")
    )
