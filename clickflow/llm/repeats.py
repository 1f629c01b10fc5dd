"""Find passages that texts share, whatever their units.

A *run* is a row of windows of one text, each ``length`` units long, that share
an anchor. The anchor of a window is the place in it whose next units have the
lowest hash, so equal windows have their anchors at the same place. Runs are
matched by their anchors, then by all that surrounds them. Where the
surroundings differ, blocks of the run's windows are matched by the bytes they
share, and single windows where blocks differ too. So each window is judged
exactly, but few are ever looked at one by one.

A passage can stand in very many texts. Equal runs that are found one after
another are therefore labelled before any exchange: one of them stands for all
of them where runs are matched, and the others are spread evenly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.storage import stored

BLOCK = 8  # windows that are compared at once where runs differ
PIECE = 1 << 20  # units of a text that are searched for anchors at once
NAMES = ["key", "context", "id", "start", "n", "anchor"]
LABELLED = [*NAMES, "label"]
RUN = ", ".join(f"{name} long" for name in LABELLED)
SAME, OTHER, FIRST, LATER, SETTLED = 1, 2, 4, 8, 16


class Units(NamedTuple):
    """A text as units that can be hashed and cut out."""

    values: np.ndarray  # a number for each unit
    cut: Callable[[int, int], bytes]  # the bytes of the units from a place up to another


def gram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` units from each place on, put together from lengths that are powers of two."""
    factor, part, n = np.uint64(0x100000001B3), values.astype("u8") + np.uint64(1), 1
    hashes, done, places = np.zeros(len(values) - size + 1, "u8"), 0, len(values) - size + 1
    with np.errstate(over="ignore"):
        while True:
            if size & n:
                hashes = hashes * factor + part[done : done + places]
                done += n
            if done == size:
                break
            part, factor, n = part[:-n] * factor + part[n:], factor * factor, 2 * n
        for shift in (29, 32):
            hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(0x9E3779B97F4A7C15)
    return hashes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    n = 1
    while 2 * n <= width:
        values, n = np.minimum(values[:-n], values[n:]), 2 * n
    rest = width - n
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def runs(units: Units, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The runs of a text as columns, all of ``NAMES`` but the id."""
    for at in range(0, len(units.values) - length + 1, PIECE):
        hashes = gram_hashes(units.values[at : at + PIECE + length - 1], gram)
        # 40 bits of hash, then the place: of equal grams, the first is the lowest.
        places = np.uint64(16 * PIECE - 1)
        ranked = (hashes & ~places) | np.arange(len(hashes), dtype="u8")
        lowest = sliding_min(ranked, length - gram + 1)
        starts = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
        n = np.diff(np.append(starts, len(lowest)))
        anchors = (lowest[starts] & places).astype("i8")
        ends = (starts + n + length - 1 + at).tolist()
        around = [xxhash.xxh64_intdigest(units.cut(a, b)) for a, b in zip((starts + at).tolist(), ends, strict=True)]
        yield hashes[anchors], np.array(around, "u8"), starts + at, n, anchors + at


def gathered(parts: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Record batches of a fair size from many short tuples of integer columns."""

    def batch() -> pa.RecordBatch:
        columns = [np.concatenate([np.asarray(c) for c in column]) for column in zip(*held, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c.view("i8") if c.dtype == np.uint64 else c.astype("i8")) for c in columns], names)

    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > 50_000:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def copies_settled(batches: Iterator[pa.RecordBatch], by_id: bool) -> Iterator[pa.RecordBatch]:
    """The runs of each batch (``NAMES``) with labels: copies of a run in the same batch are ``SETTLED``.

    One run stands for its copies and is still to be matched, with ``by_id`` the one with the smallest id.
    Copies with that same id stay open too, as only texts of smaller ids decide about them.
    """
    for batch in batches:
        key, context, ids = (batch.column(c).to_numpy() for c in range(3))
        order = np.lexsort((ids, context, key))
        key, context, ids = key[order], context[order], ids[order]
        copy = np.append(False, (key[1:] == key[:-1]) & (context[1:] == context[:-1]))
        heads = np.flatnonzero(~copy)
        head = np.repeat(heads, np.diff(np.append(heads, len(copy))))
        found = np.zeros(len(copy), "i8")
        if by_id:
            found[ids > ids[head]] = SETTLED | SAME | LATER
        else:
            found[copy] = SETTLED | SAME
            found[head[copy]] = SAME
        labels = np.empty_like(found)
        labels[order] = found
        yield batch.append_column("label", pa.array(labels))


def text_runs(texts: DataFrame, read: Callable[[str], Units], length: int, gram: int, by_id: bool) -> DataFrame:
    """All runs (``RUN``) of all texts (``id, name, text``)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                for keys, around, *places in runs(read(text.as_py()), length, gram):
                    yield keys, around, np.full(len(keys), row), *places

    return texts.mapInArrow(lambda batches: copies_settled(gathered(find(batches), NAMES), by_id), RUN)


class SuffixFamily:
    """Suffix arrays of geometrically growing size, with the first suffix of each key.

    A suffix is a column of a 2-d array whose rows are the run's fields and a label. Labels tell how
    suffixes compare with the first of their key, whose own label adds up the others'.
    """

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> np.ndarray:
        """Take a batch in and return its suffixes that were known, labelled."""
        batch = batch[:, np.argsort(batch[0], kind="stable")]
        new = np.ones(batch.shape[1], bool)
        known = [self._scan(level, batch, new) for level in self.levels]
        rest = batch[:, new]
        first = np.append(True, rest[0, 1:] != rest[0, :-1])[: rest.shape[1]]
        level, again = rest[:, first], np.zeros(rest.shape[1], bool)
        known.append(self._scan(level, rest[:, ~first], again[~first]))
        self.levels.append(level)
        while len(self.levels) > 1 and self.levels[-2].shape[1] <= 2 * self.levels[-1].shape[1]:
            merged = np.concatenate([self.levels.pop(-2), self.levels.pop()], axis=1)
            self.levels.append(merged[:, np.argsort(merged[0], kind="stable")])
        return np.concatenate(known, axis=1)

    @staticmethod
    def _scan(level: np.ndarray, batch: np.ndarray, new: np.ndarray) -> np.ndarray:
        """The batch's suffixes that the level has, labelled; they are no longer new."""
        at = np.searchsorted(level[0], batch[0])
        hit = at < level.shape[1]
        hit[hit] = level[0, at[hit]] == batch[0, hit]
        found, at = batch[:, hit], at[hit]
        new[hit] = False
        compared = np.where(found[1] == level[1, at], SAME, OTHER) | np.where(found[2] > level[2, at], LATER, 0)
        found[-1] |= compared
        np.bitwise_or.at(level[-1], at, compared)
        return found


def recurring(rows: DataFrame, keep_single: bool = False, by_id: bool = False) -> DataFrame:
    """The rows (``RUN``) whose key occurs more than once, with their labels completed.

    One row of each key is marked ``FIRST``. The others are ``SAME`` or
    ``OTHER`` by whether they have its context, and ``LATER`` if their id is
    larger. ``by_id`` makes the first the one with the smallest id. Rows that
    are ``SETTLED`` pass as they are, in any task.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = SuffixFamily()

        def out(found: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=LABELLED)

        for batch in batches:
            if batch.num_rows:
                suffixes = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                settled = suffixes[-1] & SETTLED > 0
                yield out(suffixes[:, settled])
                yield out(family.add(suffixes[:, ~settled]))
        for level in family.levels:
            level = level if keep_single else level[:, level[-1] > 0]
            level[-1] |= FIRST
            for start in range(0, level.shape[1], 50_000):
                yield out(level[:, start : start + 50_000])

    dealt = rows.repartition(F.when(_has(SETTLED), F.xxhash64("id", "start")).otherwise(F.col("key")))
    return (dealt.sortWithinPartitions("id") if by_id else dealt).mapInArrow(scan, RUN)


def blocks(units: Units, start: int, n: int, anchor: int, length: int, size: int) -> Iterator[tuple[int, int, int, int]]:
    """A run's windows in blocks that lie alike around every such anchor.

    Per block: a digest of the bytes that all its possible windows share, a
    digest of all bytes of the windows it has, the first window and their number.
    """
    digest, end = xxhash.xxh64_intdigest, start + n
    while start < end:
        last = anchor - (anchor - start) // size * size
        after = min(last + 1, end)
        yield digest(units.cut(last, last - size + 1 + length)), digest(units.cut(start, after + length - 1)), start, after - start
        start = after


def split_runs(texts: DataFrame, found: DataFrame, read: Callable[[str], Units], length: int, size: int, by_id: bool) -> DataFrame:
    """The found runs as runs of at most ``size`` windows."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row, text, spans in zip(*(batch.column(c) for c in ("id", "text", "spans")), strict=True):
                units, row = read(text.as_py()), row.as_py()
                parts = [(*b, s["anchor"]) for s in spans.as_py() for b in blocks(units, **s, length=length, size=size)]
                keys, around, *places = zip(*parts, strict=True)
                yield np.array(keys, "u8"), np.array(around, "u8"), np.full(len(keys), row), *places

    listed = found.groupBy("id").agg(F.collect_set(F.struct("start", "n", "anchor")).alias("spans"))
    return texts.join(listed, "id").mapInArrow(lambda batches: copies_settled(gathered(split(batches), NAMES), by_id), RUN)


def _has(flags: int) -> Column:
    return F.col("label").bitwiseAND(flags) == flags


def _repeats(by_id: bool) -> Column:
    """Whether a labelled run recurs as a whole, with ``by_id`` in a text of smaller id."""
    return ~_has(FIRST) & _has(SAME | LATER) if by_id else _has(SAME)


def _compare(found: DataFrame, by_id: bool) -> tuple[DataFrame, DataFrame]:
    """Runs that repeat as a whole, and those that may repeat in part, with what they may repeat."""
    # Which of the runs with a key comes first can depend on the order of arrival, so the answer is written down.
    known = stored(recurring(found, by_id=by_id), "runs")
    unlike = known.filter(~_has(FIRST) & _has(OTHER)).withColumn("key", F.col("context")).select(*NAMES, F.lit(0).cast("long").alias("label"))
    alike = stored(recurring(unlike, keep_single=True, by_id=by_id), "runs")
    whole = known.filter(_repeats(by_id)).union(alike.filter(_repeats(by_id)))
    partly = known.filter(_has(FIRST | OTHER)).union(alike.filter(_has(FIRST) | ~_repeats(by_id)))
    return whole.select(*NAMES), partly.select(*NAMES)


def repeated_spans(texts: DataFrame, found: DataFrame, read: Callable[[str], Units], length: int, by_id: bool) -> DataFrame:
    """``id, start, end`` of spans that together cover all repeated windows of the texts' runs.

    A window is repeated if it also starts anywhere else, or with ``by_id`` in a text of smaller id.
    """
    whole, partly = _compare(found, by_id)
    whole_blocks, partly = _compare(split_runs(texts, partly, read, length, BLOCK, by_id), by_id)
    windows = recurring(split_runs(texts, partly, read, length, 1, by_id), by_id=by_id).filter(_repeats(by_id)).select(*NAMES)
    spans = whole.union(whole_blocks).union(windows)
    return spans.select("id", "start", (F.col("start") + F.col("n") + length - 1).alias("end"))


def numbered(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, name, text``: the name is the id as given, and a row without one gets an id from its text, after all others."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(1 << 62)
    return documents.select(F.coalesce(F.col(id_col).cast("long"), own).alias("id"), F.col(id_col).alias("name"), text.alias("text"))


def merged(spans: np.ndarray | None) -> list[dict[str, int]]:
    """Spans in order, joined where they touch."""
    out: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda s: s["start"]) if spans is not None else ():
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append({"start": span["start"], "end": span["end"]})
    return out


def outside(spans: list[dict[str, int]], n: int) -> list[tuple[int, int]]:
    """What merged spans leave of ``n`` units, as first and last places."""
    edges = [0, *(e for s in spans for e in (s["start"], s["end"])), n]
    return list(zip(edges[::2], edges[1::2], strict=True))
