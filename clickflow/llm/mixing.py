"""Mix sources to target weights by pivotal dependent rounding.

Every document should be copied target / size of its source times, which is
seldom a whole number. The whole part is certain. The fractional parts are
settled in pairs: some copy probability moves from one document to the other,
in proportion to their sizes, until one of the two is 0 or 1. Which way it moves
is drawn so that each document keeps its expected copies, while the words taken
from the source stay the same. Each block of documents leaves one open
fraction, and the blocks' open fractions meet in blocks again, level by level,
until each source has one, which a last draw settles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.storage import stored

BLOCK = 128
_FRACTION = "struct<place:bigint,id:bigint,size:bigint,share:double>"
_SETTLED = "struct<id:bigint,size:bigint,extra:int>"


def _draw(*parts: Column | int) -> Column:
    """A number from 0 up to 1 that depends on nothing but the parts."""
    digest = F.xxhash64(*(F.lit(p) if isinstance(p, int) else p for p in parts))
    return F.shiftrightunsigned(digest, 11) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """``source, source_size, target``: what each source gives to the mix.

    Sources in order of their names, null last, weigh ``weights``, repeating.
    Targets share the size of all sources; none is above ``most`` times its
    source, and what a source cannot give goes to the others by weight. The
    input has one row per source, with its ``source_size``.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(names) - 1) % len(weights) + 1))
    weighed = sizes.withColumn("weight", weight.cast("double"))
    # Sources fill up in order of how little they can give for their weight. A source is full if, with all before
    # it full, its share of the rest would be more than its limit.
    room = F.when(F.col("source_size") > 0, F.col("source_size") * most).otherwise(0.0)
    order = Window.orderBy((F.col("room") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rated = (
        weighed.withColumn("room", room)
        .withColumn("rest", F.sum("source_size").over(whole) - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
        .withColumn("rate", F.col("rest") / F.sum("weight").over(onwards))
        .withColumn("open", F.col("rate") * F.col("weight") < F.col("room"))
    )
    # Rates fall from the first open source on; its rate holds for all that are open.
    final_rate = F.max(F.when(F.col("open"), F.col("rate"))).over(whole)
    target = F.when(F.col("open"), final_rate * F.col("weight")).otherwise(F.col("room"))
    return rated.select("source", "source_size", target.alias("target"))


def _settle(fractions: Column, seed: int) -> Column:
    """Settle all fractions of a block but one: ``(open, settled array)``."""

    def pair(state: Column, x: Column) -> Column:
        a = state["open"]
        mass, size_a, size_b = F.lit(1.0), a["size"].cast("double"), x["size"].cast("double")
        # Words that can move to a from x, and to x from a, before one of them is 0 or 1.
        to_a = F.least((mass - a["share"]) * size_a, x["share"] * size_b)
        to_x = F.least(a["share"] * size_a, (mass - x["share"]) * size_b)
        gain = _draw(a["id"], x["id"], a["size"], x["size"], seed) * (to_a + to_x) < to_x
        moved = F.when(gain, to_a).otherwise(-to_x)
        fills_a = (mass - a["share"]) * size_a <= x["share"] * size_b
        fills_x = (mass - x["share"]) * size_b <= a["share"] * size_a
        share_a = a["share"] + moved / size_a
        share_x = x["share"] - moved / size_b
        settles_a = F.when(gain, fills_a).otherwise(~fills_x)
        done = F.when(
            settles_a, F.struct(a["id"].alias("id"), a["size"].alias("size"), gain.cast("int").alias("extra"))
        ).otherwise(F.struct(x["id"].alias("id"), x["size"].alias("size"), (~gain).cast("int").alias("extra")))
        left = F.when(settles_a, x.withField("share", share_x)).otherwise(a.withField("share", share_a))
        return F.struct(left.alias("open"), F.concat(state["settled"], F.array(done.cast(_SETTLED))).alias("settled"))

    start = F.struct(
        F.element_at(fractions, 1).alias("open"), F.array().cast(f"array<{_SETTLED}>").alias("settled")
    )
    return F.aggregate(F.slice(fractions, 2, F.size(fractions)), start, pair)


def mix(
    documents: DataFrame,
    id_col: str,
    source_col: str,
    size: Column,
    weights: tuple[int, ...] = (1, 2, 3),
    most: int = 3,
    seed: int = 0,
) -> DataFrame:
    """How many copies of each document the mix takes: id, source, ``size, source_size, target, copies``.

    Ids are integers. Rows that share id and source are one document: their
    sizes add up, and the copies hold for each of them. Null ids, sources and
    sizes are values like any other, the size counting as 0. Documents of size
    0 get the whole part of their source's factor. The same rows and seed give
    the same copies. Other columns are left out.
    """
    sized = documents.select(
        F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size")
    )
    sized = stored(sized.groupBy("id", "source").agg(F.sum("size").alias("size")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = stored(source_targets(totals.drop("n"), weights, float(most)), "mix-targets")
    largest = totals.agg(F.max("n")).first()[0] or 0

    same = sized["source"].eqNullSafe(targets["source"])
    factor = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = sized.join(targets, same).select("id", sized["source"], "size", "source_size", "target", factor.alias("f"))
    whole = F.floor("f")
    keep = ("source", "source_size", "target")
    sure = rated.filter((F.col("size") == 0) | (F.col("f") == whole)).select(
        "id", *keep, "size", whole.cast("int").alias("copies")
    )

    place = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 1)
    fractions = rated.filter((F.col("size") > 0) & (F.col("f") != whole)).select(
        *keep, F.struct(place.alias("place"), "id", "size", (F.col("f") - whole).alias("share")).cast(_FRACTION).alias("x")
    )
    settled = []
    blocks = -(-largest // BLOCK)
    level = 0
    while True:
        block = F.col("x.place") % max(blocks, 1)
        merged = fractions.groupBy(*keep, block.alias("block")).agg(F.array_sort(F.collect_list("x")).alias("xs"))
        merged = stored(merged.select(*keep, _settle(F.col("xs"), seed + level).alias("s")), "mix-level")
        settled.append(merged.select(*keep, F.explode("s.settled").alias("x")))
        fractions = merged.select(*keep, F.col("s.open").alias("x"))
        if blocks <= 1:
            break
        blocks, level = -(-blocks // BLOCK), level + 1
    last = (_draw(F.col("x.id"), F.col("x.size"), seed + level + 1) < F.col("x.share")).cast("int")
    settled.append(
        fractions.select(*keep, F.struct(F.col("x.id"), F.col("x.size"), last.alias("extra")).cast(_SETTLED).alias("x"))
    )
    copies = (F.floor(F.col("target") / F.col("source_size")) + F.col("x.extra")).cast("int")
    drawn = reduce(DataFrame.union, settled).select("x.id", *keep, "x.size", copies.alias("copies"))
    return drawn.union(sure).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", "copies"
    )
