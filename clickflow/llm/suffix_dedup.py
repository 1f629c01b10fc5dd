"""Remove long passages that occur more than once, with a family of suffix arrays.

Only suffixes at anchors are indexed: one in about 85 is enough to find every
repeated window of 200 bytes. Suffixes are dealt to tasks by the digest of
their first bytes. In each task they arrive in batches. A batch is sorted into
a suffix array and scanned against the arrays of the levels so far. Suffixes
found there are passed on at once, new ones become a level, and levels of equal
size merge, so a suffix is moved only a logarithmic number of times. A level
keeps one suffix of each kind, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.repeats import Units, merged, numbered, outside, repeated_spans, text_runs

GRAM = 32  # bytes that an anchor is chosen and found by


def byte_units(text: str) -> Units:
    data = text.encode()
    return Units(np.frombuffer(data, "u1"), lambda a, b: data[a:b])


def remove_repeats(documents: DataFrame, id_col: str, text_col: str, length: int = 200, as_text: bool = False) -> DataFrame:
    """Cut every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Returns the id, ``n_bytes``, the removed ``spans`` (start and end, in order,
    not touching) and ``kept``, the other bytes, or with ``as_text`` the text that
    they spell without characters that were cut through. Matches stay within one
    text, and all are judged on the input. A null text is empty. Rows that share an id
    must be copies; a null id is no id, so such rows are told apart by their texts.
    Other columns are left out.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    texts = numbered(documents, id_col, text_col)
    found = text_runs(texts, byte_units, length, GRAM, by_id=False)
    spans = repeated_spans(texts, found, byte_units, length, by_id=False).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("found"))

    @F.pandas_udf(f"spans array<struct<start: long, end: long>>, kept {'string' if as_text else 'binary'}")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            rows = pd.DataFrame([_cut(t.encode(), f) for t, f in zip(texts, found, strict=True)], columns=["spans", "kept"])
            yield rows.assign(kept=[k.decode(errors="ignore") for k in rows["kept"]]) if as_text else rows

    joined = texts.join(spans, "id", "left").select("name", "text", cut.asNondeterministic()("text", "found").alias("cut"))
    return joined.select(F.col("name").alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"), "cut.*")


def _cut(data: bytes, found: np.ndarray | None) -> tuple[list[dict[str, int]], bytes]:
    spans = merged(found)
    return spans, b"".join(data[a:b] for a, b in outside(spans, len(data)))
