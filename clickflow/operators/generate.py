"""Weighted assignment and the synthetic click generator.

Draws come from a hash of (seed, purpose, row id), so the same seed and rows
give the same result whatever the partitioning, and a retried task repeats
exactly what it produced before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.clicks import format_click_line
from clickflow.functions.draws import uniform_int, uniform_unit
from clickflow.functions.time import to_micros

# Resolution of the lookup from a uniform draw to an option range.
_BUCKETS = 4096


def option_ranges(options: DataFrame, order_col: str, weight_col: str = "weight") -> DataFrame:
    """Each drawable option with its probability range [p_lo, p_hi) and the buckets it spans.

    Options with weight 0 (or null) are never drawn. The cumulative sum runs in
    one partition, which suits a small option table such as a list of cities.
    """
    w_cum = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy()
    weighted = options.where(F.col(weight_col) > 0)
    ranged = (
        weighted.withColumn("_hi", F.sum(F.col(weight_col).cast("long")).over(w_cum))
        .withColumn("_total", F.sum(F.col(weight_col).cast("long")).over(w_all))
        .withColumn("_p_lo", (F.col("_hi") - F.col(weight_col)) / F.col("_total"))
        .withColumn("_p_hi", F.col("_hi") / F.col("_total"))
    )
    first = F.floor(F.col("_p_lo") * _BUCKETS).cast("long")
    last = F.least(F.ceil(F.col("_p_hi") * _BUCKETS).cast("long") - 1, F.lit(_BUCKETS - 1).cast("long"))
    return ranged.withColumn("_bucket", F.explode(F.sequence(first, F.greatest(first, last)))).drop("_hi", "_total")


def weighted_assign(
    rows: DataFrame,
    id_col: str,
    options: DataFrame,
    order_col: str,
    seed: int,
    salt: str = "option",
    weight_col: str = "weight",
) -> DataFrame:
    """Attach to every row one option drawn with probability weight / total weight.

    The draw u in [0, 1) selects the option whose range holds it. An equi-join
    on u's bucket (at most a few thousand option-bucket rows, which adaptive
    execution broadcasts after checking their size) replaces a range join.
    """
    ranges = option_ranges(options, order_col, weight_col).drop(weight_col)
    drawn = rows.withColumn("_u", uniform_unit(seed, salt, id_col)).withColumn(
        "_bucket", F.floor(F.col("_u") * _BUCKETS).cast("long")
    )
    return (
        drawn.join(ranges, "_bucket")
        .where((F.col("_u") >= F.col("_p_lo")) & (F.col("_u") < F.col("_p_hi")))
        .drop("_bucket", "_u", "_p_lo", "_p_hi")
    )


def generate_clicks(
    spark: SparkSession,
    cities: DataFrame,
    n: int,
    t0: str,
    seed: int,
    users: int = 6,
    ads: int = 6,
) -> DataFrame:
    """``n`` synthetic clicks: weighted city, uniform user and ad ids, one per millisecond.

    Returns the click fields plus the keyless record (key null, value the UTF-8 line).
    """
    t0_ms = to_micros(t0) // 1000
    base = spark.range(n).withColumnRenamed("id", "_row")
    placed = weighted_assign(
        base, "_row", cities.select("city_id", "city", "area", "weight"), "city_id", seed, "city"
    )
    clicks = placed.select(
        (F.lit(t0_ms) + F.col("_row")).alias("ts_ms"),
        F.coalesce("area", F.lit("")).alias("area"),
        "city",
        (uniform_int(seed, "userid", "_row", users) + 1).cast("string").alias("userid"),
        (uniform_int(seed, "adid", "_row", ads) + 1).cast("string").alias("adid"),
    )
    return clicks.withColumn("key", F.lit(None).cast("binary")).withColumn(
        "value", F.encode(format_click_line(), "UTF-8")
    )
