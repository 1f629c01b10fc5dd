"""Near-duplicates by SimHash, found through an inverted index on fingerprint bytes.

Two 64-bit fingerprints that differ in at most 3 bits share at least 5 of their
8 bytes at the same positions. The index therefore has the 14 sets of four
positions of which one lies within any five: fingerprints that are near each
other meet under the bytes of at least one set. For each pair that meets, the
shared positional bytes are counted, pairs with fewer than the guaranteed
minimum go, and the differing bits decide about the rest.

A posting list can hold very many fingerprints that are all near each other.
Lists beyond a set length are not compared in pairs. Their fingerprints are
linked through the patterns around them: a fingerprint reaches every pattern
within 2 flipped bits, and all that reach a pattern which one of them is within
1 bit of are within 3 bits of that one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.components import connected_components
from clickflow.llm.storage import stored

MAX_BITS = 3
MIN_BYTES = 8 - MAX_BITS
LONGEST_LIST = 2_000

# A Steiner system of the 8 byte positions: every three lie in exactly one of these fours, so every five hold one.
POSITION_SETS = [four for four in combinations(range(8), 4) if four[0] ^ four[1] ^ four[2] ^ four[3] == 0]


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, of which repeats count again. No words: zero."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change case, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends, strict=False)), "<u8", len(ends))
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].view("u1").reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash of each text, as a long with the same bits. A null text has no words."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([text_fingerprint(t, shingle) for t in texts], dtype="u8")
            yield pd.Series(found.view("i8"))

    return simhash(text)


def _bytes_at(fingerprint: Column, positions: tuple[int, ...]) -> Column:
    mask = sum(0xFF << 8 * p for p in positions)
    return fingerprint.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def _shared_bytes(difference: Column) -> Column:
    return sum(
        (_bytes_at(difference, (p,)) == 0).cast("int") for p in range(8)
    )  # a byte of zeros is a byte that both have


def near_links(prints: DataFrame, longest_list: int = LONGEST_LIST) -> DataFrame:
    """Links ``a, b`` that connect all of the distinct fingerprints ``f`` at most 3 bits apart, and no others."""
    keys = F.array(
        *(F.struct(F.lit(i).alias("set"), _bytes_at(F.col("f"), s).alias("bytes")) for i, s in enumerate(POSITION_SETS))
    )
    postings = prints.select("f", F.explode(keys).alias("k")).select("f", "k.*")
    lists = postings.groupBy("set", "bytes").agg(F.count("*").alias("n")).filter("n > 1")
    listed = stored(postings.join(lists, ["set", "bytes"]), "simhash-lists")

    short = listed.filter(F.col("n") <= longest_list)
    difference = F.col("a").bitwiseXOR(F.col("b"))
    pairs = short.withColumnRenamed("f", "a").join(short.select("set", "bytes", F.col("f").alias("b")), ["set", "bytes"])
    verified = (F.col("a") < F.col("b")) & (_shared_bytes(difference) >= MIN_BYTES) & (F.bit_count(difference) <= MAX_BITS)
    links = pairs.filter(verified).select("a", "b")

    crowded = listed.filter(F.col("n") > longest_list).select("f").distinct()
    flips = [0, *(1 << i for i in range(64)), *((1 << i) | (1 << j) for i, j in combinations(range(64), 2))]
    signed = [x - (1 << 64) if x >> 63 else x for x in flips]
    patterns = crowded.select("f", F.explode(F.lit(signed)).alias("flip"))
    around = patterns.groupBy(F.col("f").bitwiseXOR(F.col("flip")).alias("pattern")).agg(
        F.min(F.when(F.bit_count("flip") <= 1, F.col("f"))).alias("centre"), F.count("*").alias("n")
    )
    centres = around.filter("centre is not null and n > 1").select("pattern", "centre")
    reached = patterns.select("f", F.col("f").bitwiseXOR(F.col("flip")).alias("pattern")).join(centres, "pattern")
    through = reached.filter("f != centre").select(F.col("centre").alias("a"), F.col("f").alias("b"))
    return links.union(through).distinct()


def near_duplicate_groups(documents: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """Per row: the id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable by links.

    Documents link if their fingerprints differ in at most 3 bits. Texts without
    words, null ones included, have fingerprint zero and link like any other. A
    null id is never the smallest, unless its group has no other. Other columns
    are left out.
    """
    printed = documents.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle).alias("f"))
    printed = stored(printed, "simhash-prints")
    prints = stored(printed.groupBy("f").agg(F.min("id").alias("first_id")), "simhash-distinct")
    groups = connected_components(near_links(prints.select("f")))
    linked = prints.join(groups, prints["f"] == groups["node"], "left").select(
        "f", "first_id", F.coalesce("component", "f").alias("component")
    )
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "component").select("f", "component_id")
    return printed.join(named, "f").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id"
    )
