"""Show what each document filter removes beside the others, in every order of the filters.

A filter's worth depends on those before it: it may remove what another would
have removed anyway. The audit reads every text once, notes which filters it
fails, and works out all orders from the counts of each set of failures.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.storage import stored

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#$%&*|"
FACTS_TYPE = "words long, distinct_words long, capitals long, characters long, symbols long"

# What reading a byte puts out.
STARTS, ENDS, CAPITAL, SYMBOL, INNER = 1, 2, 4, 8, 16


def _output_table() -> np.ndarray:
    """The outputs for each state (0 between words, 1 inside one) and byte.

    A white-space byte leads to state 0 and every other byte to state 1. The
    bytes 0x80 to 0xBF continue a character that has been counted.
    """
    table = np.zeros((2, 256), dtype=np.uint8)
    table[0] |= STARTS
    table[0, list(SPACES)] = 0
    table[1, list(SPACES)] = ENDS
    table[:, ord("A") : ord("Z") + 1] |= CAPITAL
    table[:, list(SYMBOLS)] |= SYMBOL
    table[:, 0x80:0xC0] |= INNER
    return table.ravel()


OUTPUTS = _output_table()
INSIDE = np.full(256, 256, dtype=np.uint16)  # where the outputs of the state after a byte begin
INSIDE[list(SPACES)] = 0


def _facts(texts: list[str | None]) -> pd.DataFrame:
    encoded = [(text or "").encode() for text in texts]
    data = b"\n".join([*encoded, b""])  # every text starts between words
    sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
    bounds = np.concatenate(([0], np.cumsum(sizes + 1)))
    symbols = np.frombuffer(data, dtype=np.uint8)
    place = symbols.astype(np.uint16)
    place[1:] += INSIDE[symbols[:-1]]
    put_out = OUTPUTS[place]

    def per_text(places: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, bounds))

    starts, ends = (np.flatnonzero(put_out & mark) for mark in (STARTS, ENDS))
    spans = list(map(slice, starts.tolist(), ends.tolist()))
    counts = per_text(starts)
    distinct, at = [], 0
    for n in counts.tolist():
        # A set compares the bytes of words whose hashes meet, so no two words count as one.
        distinct.append(len(set(map(data.__getitem__, spans[at : at + n]))))
        at += n
    capitals, marks, inner = (per_text(np.flatnonzero(put_out & mark)) for mark in (CAPITAL, SYMBOL, INNER))
    return pd.DataFrame({"words": counts, "distinct_words": distinct, "capitals": capitals, "characters": sizes - inner, "symbols": marks})


def text_facts(text: Column) -> Column:
    """A struct (``FACTS_TYPE``): words, distinct words, A to Z, code points, and ``#$%&*|`` of each text.

    Words stand between ASCII white space and are told apart by case. A null text counts as empty.
    """

    @F.pandas_udf(FACTS_TYPE)
    def facts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield _facts(texts.tolist())

    # Not deterministic for the planner only: the texts must not be read once for each count.
    return facts.asNondeterministic()(text)


def document_failures(documents: DataFrame, doc_id: str, text: str, part: str, rules: dict[str, Column]) -> DataFrame:
    """``id, part, failed, digest``: one row for each document, with a bit set for each rule that it fails.

    Rules are conditions on the fields of ``text_facts``; bits follow their order.
    A null part is the empty string.
    """
    source = documents.select(
        F.col(doc_id).alias("id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.sha2(F.coalesce(text, F.lit("")), 256).alias("digest"),
        text_facts(F.col(text)).alias("facts"),
    )
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(rules.values())]
    return source.select("id", "part", "digest", "facts.*").select("id", "part", "digest", sum(bits, F.lit(0)).alias("failed"))


def with_copies(failures: DataFrame, bit: int, keys: list[str]) -> DataFrame:
    """``keys, failed, n``: how many documents fail which rules, once copies fail one more rule.

    Of documents with equal texts the one with the smallest id is the original.
    Instead of telling every copy so, originals are counted apart, so the exchange
    carries one row for each text and task, and no text's copies meet in one place.
    Of rows that share id and text one is the original.
    """
    counted = failures.groupBy("digest", "failed", *keys).agg(F.count("*").alias("n"), F.min("id").alias("id"))
    counted = stored(counted, "failures")
    every = counted.groupBy("failed", *keys).agg(F.sum("n").alias("n"))
    # The id comes after whether it is null: any number is before none.
    first = F.min(F.struct(F.col("id").isNull(), "id", "failed", *keys)).alias("first")
    originals = counted.groupBy("digest").agg(first).select("first.*").groupBy("failed", *keys).agg(F.count("*").alias("n"))
    copies = every.select((F.col("failed") + bit).alias("failed"), *keys, "n").union(
        originals.select((F.col("failed") + bit).alias("failed"), *keys, -F.col("n"))
    )
    return copies.union(originals.select("failed", *keys, "n"))


def audit_orders(counts: DataFrame, part: str, names: str) -> DataFrame:
    """One row for each part, order of the filters and step in it.

    ``counts`` has ``part, failed, n, good, toxic``: how many documents fail exactly
    the filters of a set, and how many of these are good or toxic. ``names`` has one
    letter for each filter, in the order of the set's bits. For each part, what is
    left after each set of filters is summed once; every order then reads it off.
    ``shapley`` adds up what a filter removes over all orders: a document that
    fails k filters is removed by each of them in one k-th of the orders.
    """
    size = len(names)
    orders = list(permutations(range(size)))
    steps = [("".join(names[i] for i in order), k + 1, order[k], sum(1 << i for i in order[:k])) for order in orders for k in range(size)]
    columns = [F.lit(list(values)).alias(name) for name, values in zip(("filter_order", "step", "filter", "before"), zip(*steps, strict=True), strict=True)]

    def total(measure: str | Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, measure if isinstance(measure, Column) else F.col(measure))), F.lit(0))

    failed = F.col("failed")
    passing = [F.array(*(total(m, failed.bitwiseAND(F.lit(s)) == 0) for s in range(1 << size))).alias(m) for m in ("n", "good", "toxic")]
    alone = F.array(*(total("n", failed == 1 << i) for i in range(size)))
    share = F.floor(F.lit(len(orders)) / F.greatest(F.bit_count(failed), F.lit(1))) * F.col("n")
    worth = F.array(*(total(share, failed.bitwiseAND(F.lit(1 << i)) != 0) for i in range(size)))
    sums = counts.groupBy(part).agg(*passing, alone.alias("alone"), worth.alias("worth"))
    each = sums.select("*", F.explode(F.arrays_zip(*columns)).alias("s")).select("*", "s.*")
    each = each.withColumn("own", F.get(F.lit([1 << i for i in range(size)]), F.col("filter")))

    def left(measure: str, after: Column) -> Column:
        return F.get(F.col(measure), after)

    def lost(measure: str) -> Column:
        return left(measure, F.col("before")) - left(measure, F.col("before") + F.col("own"))

    return each.select(
        part,
        "filter_order",
        F.col("step").cast("int").alias("step"),
        left("n", F.col("before") + F.col("own")).alias("kept"),
        lost("n").alias("removed"),
        (left("n", F.lit(0)) - left("n", F.col("own")) - lost("n")).alias("redundant"),
        F.get("alone", F.col("filter")).alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        F.get("worth", F.col("filter")).alias("shapley"),
    )
