"""Shards of nearly equal size by histogram sort.

Rows are ordered by a key made of their text's and their id's hashes, so equal
texts lie together and yet a group of any size can be cut. The boundaries
between shards are found by counting: each pass counts the exact bytes below
evenly spaced candidate keys around every boundary still sought, and the next
pass looks only between the two candidates that enclose it. When all boundaries
are close enough to their share of the bytes, the rows are exchanged once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.storage import stored

KEY_BITS = 62
PROBE_BITS = 8  # each pass tries 256 candidates a boundary
PARTS = 8  # each shard is numbered in so many parts side by side


def sort_key(text: Column, row_id: Column) -> Column:
    """31 bits of the text's hash, then 31 bits of the id's."""
    upper, lower = F.shiftrightunsigned(F.xxhash64(text), 33), F.shiftrightunsigned(F.xxhash64(row_id), 33)
    return F.shiftleft(upper, 31).bitwiseOR(lower)


def _count_between(rows: DataFrame, intervals: dict[int, int]) -> dict[int, dict[int, tuple[int, int]]]:
    """Exact bytes and rows of each of the 256 slices of each interval, given as first key: bits of its width."""
    start = reduce(
        lambda case, i: case.when((F.col("key") >= i[0]) & (F.col("key") < i[0] + (1 << i[1])), F.struct(F.lit(i[0]).cast("long").alias("low"), F.lit(i[1]).alias("bits"))),
        sorted(intervals.items()),
        F,
    )
    found = rows.select("key", "size", start.alias("i")).filter("i is not null")
    part = F.expr(f"shiftright(key - i.low, greatest(i.bits - {PROBE_BITS}, 0))")
    counts: dict[int, dict[int, tuple[int, int]]] = {low: {} for low in intervals}
    for r in found.groupBy("i.low", part.alias("part")).agg(F.sum("size").alias("b"), F.count("*").alias("n")).collect():
        counts[r.low][r.part] = (r.b, r.n)
    return counts


def splitters(rows: DataFrame, shares: int, tolerance: float) -> list[int]:
    """Keys that cut ``rows`` (``key, size``) into so many shares of nearly equal bytes.

    A boundary is off by at most ``tolerance`` of a share, or by less than one
    row if a row is larger than that. Each pass brings at most 256 counts per
    boundary to the driver, whatever the number of rows.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    sought = {i: (0, KEY_BITS, 0) for i in range(1, shares)}  # boundary: first key, bits of width, bytes below it
    found: dict[int, int] = {}
    while sought:
        counts = _count_between(rows, {low: bits for low, bits, _ in sought.values()})
        for i, (low, bits, below) in list(sought.items()):
            goal, step = total * i / shares, max(bits - PROBE_BITS, 0)
            at, inside, n = 0, 0, 0
            for part, (size, n) in sorted(counts[low].items()):
                at, inside = part, size
                if below + size > goal:
                    break
                below += size
            else:  # nothing is left above the goal
                found[i] = low + (1 << bits)
                del sought[i]
                continue
            nearest = at + (below + inside - goal < goal - below)
            if min(goal - below, below + inside - goal) <= tolerance * total / shares or n == 1 or step == 0:
                found[i] = low + (nearest << step)
                del sought[i]
            else:
                sought[i] = (low + (at << step), step, below)
    return [found[i] for i in sorted(found)]


def interval_of(key: Column, bounds: list[int], first: int = 0) -> Column:
    """How many sorted bounds are at or below the key, by halving."""
    if not bounds:
        return F.lit(first)
    middle = len(bounds) // 2
    return F.when(key < bounds[middle], interval_of(key, bounds[:middle], first)).otherwise(
        interval_of(key, bounds[middle + 1 :], first + middle + 1)
    )


def shard(
    documents: DataFrame, id_col: str, text_col: str, shards: int = 16, tolerance: float = 0.001
) -> DataFrame:
    """Put every row into a shard, and number each shard's rows from 0 without gaps.

    Returns the id, ``size`` (UTF-8 bytes of the text plus 1; null: 1),
    ``text_crc32``, ``shard`` and ``slot``. Shards follow the sort order, and so
    do slots. Copies of a text lie side by side, in two shards only where a
    boundary cuts them. Rows equal in id and text cannot be told apart and stay
    in one shard. Other columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        documents.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            sort_key(text, F.col(id_col)).alias("key"),
        ),
        "shard-keys",
    )
    bounds = splitters(rows, shards * PARTS, tolerance * PARTS)
    placed = rows.withColumn("part", interval_of(F.col("key"), bounds))
    # One count for each of a fixed number of parts: the slots before it in its shard.
    sizes = {r.part: r["count"] for r in placed.groupBy("part").count().collect()}
    before, offsets = 0, []
    for part in range(shards * PARTS):
        before = 0 if part % PARTS == 0 else before
        offsets.append(before)
        before += sizes.get(part, 0)
    order = Window.partitionBy("part").orderBy("key", "id")
    offset = F.element_at(F.array(*(F.lit(o).cast("long") for o in offsets)), F.col("part") + 1)
    return placed.select(
        F.col("id").alias(id_col),
        "size",
        "text_crc32",
        (F.col("part") / PARTS).cast("int").alias("shard"),
        (offset + F.row_number().over(order) - 1).alias("slot"),
    )
