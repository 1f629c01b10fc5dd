"""Remove passages that an earlier document has, found through fixed blocks.

Every text is laid out in reference blocks of 25 words that do not overlap. 50
words in a row hold at least one whole block, so whatever two texts share can be
found from there. Every window of 25 words, wherever it starts, is looked up
among the blocks. Hits are extended to both sides as far as the texts agree:
first by all that surrounds them at once, which settles copies, then by each
passage of 50 words around the rest.

Texts are never compared in pairs. What surrounds a block stands as a digest
beside the smallest id that has it, so a passage in very many texts is one row to
look up, and its hits can be spread over any number of tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.repeats import gathered, gram_hashes, merged, outside
from clickflow.llm.storage import shared_folder, stored, write_bytes

# A filter has 16 to 32 bits for each key, up to 2^31 in all. With more than some 100 million keys it
# lets more rows pass, which only costs time.
FILTER_BITS = (20, 31)
HIT = "key long, around long, id long, row long, place long, n long"


class _Words:
    """A text's words as numbers, and digests of several of them in a row."""

    def __init__(self, text: str):
        words = text.encode().split()  # at ASCII white space only
        self.joined = b" ".join(words)
        self.starts = np.cumsum([0, *(len(w) + 1 for w in words)]).tolist()
        self.values = np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", len(words))

    def digest(self, start: int, end: int) -> int:
        return xxhash.xxh64_intdigest(self.joined[self.starts[start] : self.starts[end] - 1])


def _rows_of(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``name, id, row, text``: the id as given, its place in the order, and a key of the row's own.

    Equal rows share a key. A null id comes after all others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    order = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1))
    return documents.select(F.col(id_col).alias("name"), order.alias("id"), F.xxhash64(id_col, text).alias("row"), text.alias("text"))


def _cells(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of each key in a filter of 2^bits bits."""
    return keys >> np.uint64(64 - bits), (keys << np.uint64(32)) >> np.uint64(64 - bits)


class _Filter:
    """Tells keys that are surely not in a table: a bit array that executors get as a file."""

    def __init__(self, keys: DataFrame):
        """``keys`` has one column, ``key``."""
        spark = keys.sparkSession
        self.bits = min(max((16 * keys.count()).bit_length(), FILTER_BITS[0]), FILTER_BITS[1])
        cell = F.explode(F.array(F.shiftrightunsigned("key", 64 - self.bits), F.shiftrightunsigned(F.shiftleft("key", 32), 64 - self.bits)))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("cell").bitwiseAND(63).cast("int"))
        words = keys.select(cell.alias("cell")).groupBy(F.shiftright("cell", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        index = np.zeros(1 << (self.bits - 6), "i8")
        index[words.column("word").to_numpy()] = words.column("bits").to_numpy()
        self.name = f"{uuid.uuid4().hex}.filter"
        path = f"{shared_folder(spark, 'filters')}/{self.name}"
        write_bytes(spark, path, index.astype("<i8").tobytes())
        spark.sparkContext.addFile(path)

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        index = np.memmap(SparkFiles.get(self.name), dtype="<u8", mode="r")
        found = np.arange(len(keys))
        for cells in _cells(keys, self.bits):
            cells = cells[found]  # the second place is looked at only where the first is set
            found = found[(index[cells >> np.uint64(6)] >> (cells & np.uint64(63))) & np.uint64(1) > 0]
        held = np.zeros(len(keys), bool)
        held[found] = True
        return held


def _blocks(texts: DataFrame, length: int, block: int) -> DataFrame:
    """The keys of all reference blocks."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for text in batch.column("text"):
                values = _Words(text.as_py()).values
                if len(values) >= length:
                    yield (gram_hashes(values, block)[::block],)

    return stored(texts.select("text").mapInArrow(lambda batches: gathered(find(batches), ["key"]), "key long"), "blocks")


def _hits(texts: DataFrame, length: int, block: int) -> DataFrame:
    """Windows of ``block`` words that may be somebody's reference block (``HIT``), all reference blocks among them.

    ``around`` is a digest of all passages of ``length`` words in which this window is
    among the first ``block`` places, ``n`` the number of words of the text. Windows in no such passage are left out.
    """
    blocks = _Filter(_blocks(texts, length, block))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for number, row, text in zip(*(batch.column(c) for c in ("id", "row", "text")), strict=True):
                words = _Words(text.as_py())
                n = len(words.values)
                if n < length:
                    continue
                keys = gram_hashes(words.values, block)
                places = np.flatnonzero(blocks.may_have(keys))
                starts, ends = np.maximum(places - block + 1, 0), np.minimum(places + length, n)
                whole = ends - starts >= length
                places, starts, ends = places[whole], starts[whole], ends[whole]
                around = [words.digest(a, b) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                same = np.ones(len(places), "i8")
                yield keys[places], np.array(around, "u8"), same * number.as_py(), same * row.as_py(), places, same * n

    names = [field.split()[0] for field in HIT.split(", ")]
    return stored(texts.mapInArrow(lambda batches: gathered(find(batches), names), HIT), "hits")


def _passages(texts: DataFrame, places: DataFrame, length: int, block: int) -> DataFrame:
    """``passage, id, row, start``: a digest of each ``length`` words around windows at ``places`` (``row, place``)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for number, row, text, at in zip(*(batch.column(c) for c in ("id", "row", "text", "places")), strict=True):
                words = _Words(text.as_py())
                starts = np.unique(np.array(at.as_py())[:, None] - np.arange(block))
                starts = starts[(starts >= 0) & (starts <= len(words.values) - length)]
                found = np.array([words.digest(s, s + length) for s in starts.tolist()], "u8")
                same = np.ones(len(starts), "i8")
                yield found, same * number.as_py(), same * row.as_py(), starts

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(rows.may_have(batch.column("row").to_numpy().view("u8"))))

    listed = stored(places.groupBy("row").agg(F.collect_set("place").alias("places")), "places")
    rows = _Filter(listed.select(F.col("row").alias("key")))
    # Most texts are in no such list and need not be exchanged.
    few = texts.select("id", "row", "text").mapInArrow(asked, "id long, row long, text string")
    wanted = few.join(listed, "row").select("id", "row", "text", "places")
    names = ["passage", "id", "row", "start"]
    return stored(wanted.mapInArrow(lambda batches: gathered(find(batches), names), ", ".join(f"{c} long" for c in names)), "passages")


def earlier_spans(texts: DataFrame, length: int) -> DataFrame:
    """``row, start, end`` of spans that cover all passages of ``length`` words that a smaller id also has."""
    block = length // 2
    hits, aligned = _hits(texts, length, block), F.col("place") % block == 0
    # Keys that a later text has, too. What is looked up is stored first, so that hot keys can be split over tasks.
    shared = hits.groupBy("key").agg(F.min(F.when(aligned, F.col("id"))).alias("earliest"), F.max("id").alias("latest"))
    near = stored(hits.join(stored(shared.where("earliest < latest").drop("latest"), "shared"), "key"), "near")
    # Whoever has a block first with the same words around it.
    known = near.where(aligned).groupBy("key", "around").agg(F.min(F.struct("id", "row", "place")).alias("first"))
    known = stored(known.select("key", "around", F.col("first.id").alias("first"), "first.row", "first.place"), "references")
    late = near.where("id > earliest").select("key", "around", "id", "row", "place", "n")
    judged = late.join(known.select("key", "around", "first"), ["key", "around"], "left")
    copies = F.coalesce(F.col("first") < F.col("id"), F.lit(False))
    judged = stored(judged.select("key", "row", "place", "n", copies.alias("copied")), "judged")
    whole = judged.where("copied").select(
        "row", F.greatest(F.col("place") - (block - 1), F.lit(0)).alias("start"), F.least(F.col("place") + length, "n").alias("end")
    )
    # Where the surroundings differ, each passage is looked up by itself.
    open_hits = judged.where("not copied")
    asked = known.join(open_hits.select("key").distinct(), "key", "left_semi").select("row", "place")
    passages = _passages(texts, open_hits.select("row", "place").union(asked), length, block)
    owners = passages.groupBy("passage").agg(F.min("id").alias("owner"), F.max("id").alias("last"))
    owners = stored(owners.where("owner < last").drop("last"), "owners")
    again = passages.join(owners, "passage").where("id > owner").select("row", "start", (F.col("start") + length).alias("end"))
    return whole.union(again)


def remove_earlier_passages(documents: DataFrame, id_col: str, text_col: str, length: int = 50) -> DataFrame:
    """Cut every word covered by ``length`` words in a row that also start in a document with a smaller id.

    Returns the id, ``n_words``, the removed ``spans`` (first word and the one
    after the last, in order, not touching) and ``kept``, the other words joined
    by single spaces. All is judged on the input. A null text has no words. Rows
    that share an id do not count as earlier than each other; rows with a null id
    come after all others. Other columns are left out.
    """
    texts = _rows_of(documents, id_col, text_col)
    spans = earlier_spans(texts, length).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("found"))

    @F.pandas_udf("n_words long, spans array<struct<start: long, end: long>>, kept string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_cut(t.encode().split(), f) for t, f in zip(*batch, strict=True)]
            yield pd.DataFrame(rows, columns=["n_words", "spans", "kept"])

    joined = texts.join(spans, "row", "left").select("name", cut.asNondeterministic()("text", "found").alias("cut"))
    return joined.select(F.col("name").alias(id_col), "cut.*")


def _cut(words: list[bytes], found: np.ndarray | None) -> tuple[int, list[dict[str, int]], str]:
    spans = merged(found)
    return len(words), spans, b" ".join(w for a, b in outside(spans, len(words)) for w in words[a:b]).decode()
