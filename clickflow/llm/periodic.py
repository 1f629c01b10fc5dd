"""Find stretches of words that repeat with a fixed period, and keep only their first period.

A run is a stretch with smallest period q (words q apart are the same) that no
neighbouring word extends. Every run is made of copies of a Lyndon word, one
that is smaller than all its proper suffixes, under the order of the words or
under the reverse order. The grouping phase of a linear-time suffix sorter gives
the longest Lyndon word at each position; comparing the text with itself from
there, forwards and backwards, gives the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

RUNS_TYPE = "starts array<long>, lengths array<long>, periods array<long>, collapsed string"


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each position.

    Positions are grouped by the Lyndon word known to start there, at first one
    symbol. Groups are finished from the greatest down. The word of a finished
    group is appended to that of the unfinished position before it, once for
    each member that follows, which splits that position's group. Each position
    is finished once, so the time is linear but for sorting the symbols.
    """
    n = len(symbols)
    length = [1] * n
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))  # the nearest unfinished positions
    first: dict[int, list[int]] = {}
    for position, symbol in enumerate(symbols):
        first.setdefault(symbol, []).append(position)
    members = [first[symbol] for symbol in sorted(first)]
    group = [0] * n
    for number, positions in enumerate(members):
        for position in positions:
            group[position] = number
    lower, upper = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    current = len(members) - 1
    while current >= 0:
        grown: dict[tuple[int, int], list[int]] = {}
        positions = [p for p in members[current] if group[p] == current]
        i = 0
        while i < len(positions):
            start = i
            i += 1
            # Members without an unfinished position between them follow each other directly.
            while i < len(positions) and before[positions[i]] == positions[i - 1]:
                i += 1
            owner, rest = before[positions[start]], after[positions[i - 1]]
            if rest < n:
                before[rest] = owner
            if owner >= 0:
                after[owner] = rest
                length[owner] += (i - start) * length[positions[start]]
                grown.setdefault((i - start, group[owner]), []).append(owner)
        # More copies of the greater word make a greater one: its group comes right above the old one first.
        for _, old in sorted(grown, reverse=True):
            owners = grown[_, old]
            new, above = len(members), upper[old]
            members.append(owners)
            lower.append(old)
            upper.append(above)
            lower[above] = upper[old] = new
            for owner in owners:
                group[owner] = new
        current = lower[current]
    return length


def _common(data: bytes, i: int, j: int) -> int:
    """How many 32-bit items from ``i`` and from ``j > i`` on are the same."""
    limit, found, step = len(data) // 4 - j, 0, 4
    while found < limit:
        ahead = min(step, limit - found)
        a, b = 4 * (i + found), 4 * (j + found)
        if data[a : a + 4 * ahead] == data[b : b + 4 * ahead]:
            found += ahead
            step = 2 * ahead
        elif ahead == 1:
            break
        else:
            step = ahead // 2
            limit = found + ahead
    return found


def find_runs(symbols: np.ndarray, least_periods: int = 4, least_length: int = 6) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs of at least that many periods (2 or more) and symbols, in order."""
    symbols = np.ascontiguousarray(symbols, dtype=np.int32)
    n = len(symbols)
    if n < max(least_periods, least_length):
        return []
    ahead, back = symbols.tobytes(), symbols[::-1].tobytes()
    found = set()
    for order in (symbols, symbols.max() - symbols):
        roots = np.array(lyndon_lengths(order.tolist()))
        # The first root of a run starts in its first period, so the other periods follow it.
        at = np.flatnonzero(np.arange(n) + (least_periods - 1) * roots < n)
        at = at[symbols[at] == symbols[at + roots[at]]]
        reached: dict[int, int] = {}
        for i, period in zip(at.tolist(), roots[at].tolist(), strict=True):
            if i + period <= reached.get(period, 0):
                continue  # another root of the run found last
            end = i + period + _common(ahead, i, i + period)
            start = i - _common(back, n - i - period, n - i)
            if end - start >= 2 * period:
                reached[period] = end
                if end - start >= max(least_periods * period, least_length):
                    found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _crowded(texts: np.ndarray, symbols: np.ndarray, least_count: int, least_length: int) -> Iterator[np.ndarray]:
    """Positions of stretches that may hold runs.

    Each word of a run occurs there once a period. Words that are rarer in their
    stretch are in no run and cut it in two; no run that counts is cut or touches a cut.
    """
    at, part = np.arange(len(symbols)), texts
    while len(at):
        keys = part * (int(symbols.max()) + 1) + symbols[at]
        _, kind, counts = np.unique(keys, return_inverse=True, return_counts=True)
        often = counts[kind] >= least_count
        cut = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(part, prepend=-1) != 0) | ~often)
        part = np.searchsorted(cut, np.arange(len(at)), side="right")
        kept = often & (np.bincount(part, often)[part] >= least_length)
        few = kept.sum() > 0.9 * len(at)
        at, part = at[kept], part[kept]
        if few:
            break
    yield from np.split(at, np.flatnonzero(np.diff(part)) + 1) if len(at) else ()


def _judge(texts: pd.Series, least_periods: int, least_length: int) -> pd.DataFrame:
    words = [(text or "").encode().split() for text in texts]  # bytes split at ASCII white space only
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    offsets = np.cumsum(sizes) - sizes
    every = np.empty(int(sizes.sum()), dtype=object)
    every[:] = [word for w in words for word in w]
    symbols, _ = pd.factorize(every)
    text_of = np.repeat(np.arange(len(words)), sizes)
    runs: list[list[tuple]] = [[] for _ in words]
    for at in _crowded(text_of, symbols, least_periods, max(least_periods, least_length)):
        text = text_of[at[0]]
        shift = int(at[0] - offsets[text])
        runs[text] += [(start + shift, length, period) for start, length, period in find_runs(symbols[at], least_periods, least_length)]
    rows = []
    for w, found in zip(words, runs, strict=True):
        kept = np.ones(len(w), dtype=bool)
        for start, length, period in found:
            kept[start + period : start + length] = False
        left = b" ".join(w if kept.all() else [w[i] for i in np.flatnonzero(kept)]).decode()
        rows.append((*([run[k] for run in found] for k in range(3)), left))
    return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])


def periodic_runs(text: Column, least_periods: int = 4, least_length: int = 6) -> Column:
    """A struct with the runs of each text, in words, and the text without their repeats.

    ``runs`` lists ``start, length, period`` of every run of at least so many
    periods and words, by start, then period. ``collapsed`` has the words that are
    in the first period of a run or in none, joined by one space. A null or empty
    text has no runs and collapses to an empty one.
    """

    @F.pandas_udf(RUNS_TYPE)
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield _judge(texts, least_periods, least_length)

    # Not deterministic for the planner only: the search must not run once for each field.
    return judged.asNondeterministic()(text)
