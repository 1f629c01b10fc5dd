"""Reports on clean clicks: unusual hours of an ad, shared audiences, and places by day."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
PLACE = ("dt", "area", "city")


def _exact(value: Column) -> Column:
    return value.cast("decimal(19,0)")


def click_spikes(clicks: DataFrame, history: int = 24, factor: int | str = 4) -> DataFrame:
    """Hours in which an ad got more clicks than the mean of the hours before plus ``factor`` standard deviations.

    ``history`` hours count, those without clicks as zero; a deviation under 1 counts as 1. An ad's
    first hours, which have no full history, are not judged. The comparison is made in whole numbers.
    """
    hour = F.floor(_exact(F.col("ts_ms")) / MS_PER_HOUR).cast("long")
    # Clicks of a user are counted first, so a busy ad's rows are dealt by user.
    per_user = clicks.groupBy("adid", hour.alias("hour"), "userid").agg(F.count(F.lit(1)).alias("n"))
    hours = per_user.groupBy("adid", "hour").agg(F.sum("n").alias("clicks"), F.count(F.lit(1)).alias("users"))
    ad = Window.partitionBy("adid")
    before = ad.orderBy("hour").rangeBetween(-history, -1)
    n = _exact(F.col("clicks"))
    seen = hours.select(
        "*",
        _exact(F.coalesce(F.sum("clicks").over(before), F.lit(0))).alias("total"),
        F.coalesce(F.sum(n * n).over(before), F.lit(0)).cast("decimal(30,0)").alias("squares"),
        F.min("hour").over(ad).alias("first"),
    )
    # Both sides of the comparison are multiplied by the number of hours.
    spread = F.col("squares") * history - F.col("total") * F.col("total")
    excess = n * history - F.col("total")
    high = (excess > 0) & (excess * excess > F.greatest(spread, F.lit(history**2)) * F.lit(Decimal(factor) ** 2))
    return seen.where((F.col("first") <= F.col("hour") - history) & high).select(
        "adid",
        (F.col("hour") * MS_PER_HOUR).alias("hour_ms"),
        "clicks",
        "users",
        (F.col("total").cast("double") / history).alias("mean"),
        (F.sqrt(spread.cast("double")) / history).alias("sd"),
    )


def audience_overlap(clicks: DataFrame) -> DataFrame:
    """For every pair of ads, how many users clicked both.

    Users who clicked the same ads are counted together before pairs are made, so
    pairs grow with the different sets of ads, not with the users.
    """
    sets = clicks.select("userid", "adid").distinct().groupBy("userid").agg(F.array_sort(F.collect_list("adid")).alias("ads"))
    sets = sets.groupBy("ads").agg(F.count(F.lit(1)).alias("n"))
    # Each ad with itself and the later ones; with itself it gives the size of its audience.
    pairs = sets.select("n", "ads", F.posexplode("ads").alias("i", "adid_a")).select(
        "n", "adid_a", F.explode(F.expr("slice(ads, i + 1, size(ads))")).alias("adid_b")
    )
    common = pairs.groupBy("adid_a", "adid_b").agg(F.sum("n").alias("common"))
    users = {x: common.where("adid_a = adid_b").select(F.col("adid_a").alias(f"adid_{x}"), F.col("common").alias(f"users_{x}")) for x in "ab"}
    either = F.col("users_a") + F.col("users_b") - F.col("common")
    return common.where("adid_a < adid_b").join(users["a"], "adid_a").join(users["b"], "adid_b").select(
        "adid_a", "adid_b", "users_a", "users_b", "common", (F.col("common") / either).alias("jaccard")
    )


def place_report(counts: DataFrame) -> DataFrame:
    """Clicks, users and the leading ad of every day, area and city, from clicks ``n`` by place, user and ad.

    A day's own row has no area and no city, an area's row no city. Of ads with equally many clicks the smallest leads.
    """
    levels = F.array(*(F.struct(*(F.col(c) if i < depth else F.lit(None).cast("string").alias(c) for i, c in enumerate(PLACE[1:]))) for depth in range(3)))
    rows = counts.select("dt", "userid", "adid", "n", F.explode(levels).alias("_level")).select("dt", "_level.*", "userid", "adid", "n")
    by_ad = rows.groupBy(*PLACE, "adid").agg(F.sum("n").alias("clicks")).withColumn("users", F.lit(0).cast("long"))
    by_user = rows.select(*PLACE, "userid").distinct().groupBy(*PLACE).agg(F.count(F.lit(1)).alias("users"))
    by_user = by_user.select(*PLACE, F.lit(None).cast("string").alias("adid"), F.lit(0).cast("long").alias("clicks"), "users")
    lead = F.min(F.when(F.col("adid").isNotNull(), F.struct(-F.col("clicks"), "adid")))
    return by_ad.unionByName(by_user).groupBy(*PLACE).agg(
        F.sum("clicks").alias("clicks"), F.sum("users").alias("users"), lead["adid"].alias("top_adid")
    )
