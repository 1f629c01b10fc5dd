"""From raw documents to a tokenised training mix, in five stages.

Each stage takes the documents that the one before it kept, as Parquet, and all
but the last return rows with the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import bpe, mixing, quality, simhash, suffix_dedup
from clickflow.llm.queries import word_count
from clickflow.llm.storage import in_small_batches, stored


def _packed(docs: DataFrame) -> DataFrame:
    """The rows as one column, so that no name of theirs can clash with a stage's own."""
    return in_small_batches(docs).select(F.struct("*").alias("doc"))


def _unpacked(rows: DataFrame, columns: list[str], text: Column | None = None) -> DataFrame:
    """The documents' columns again, if given with a new text and its length."""
    new = {} if text is None else {"text": text, "n_chars": F.char_length(text).cast("long")}
    return rows.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in columns))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop menus, boilerplate and broken lines, and documents that are little else."""
    judged = _packed(docs).withColumn("verdict", quality.quality_verdict(F.col("doc.text"))).filter("verdict.kept")
    return _unpacked(judged, docs.columns, F.col("verdict.clean_text"))


def _keyed(docs: DataFrame) -> DataFrame:
    """The packed rows with a ``key`` of their own, in order of their ids, those without one last.

    Ids can be null or repeated, so the key also has a digest of the row. Only equal rows share a key.
    """
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), F.xxhash64("doc").alias("row"))
    return _packed(docs).withColumn("key", key)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id, a null id being the largest."""
    rows = _keyed(docs)
    groups = simhash.near_duplicate_groups(rows.select("key", F.col("doc.text").alias("text")), "key", "text")
    first = groups.filter(F.col("key") == F.col("component_id")).select("key").distinct()
    return _unpacked(rows.join(first, "key", "left_semi").dropDuplicates(["key"]), docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes that occur more than once, and drop documents of which nothing is left.

    Copies of a document repeat each other, whatever their ids.
    """
    rows = _packed(docs).withColumn("key", F.xxhash64("doc.doc_id", "doc.text"))
    cut = suffix_dedup.remove_repeats(rows.select("key", F.col("doc.text").alias("text")), "key", "text", as_text=True)
    left = cut.select("key", F.col("kept").alias("left")).dropDuplicates(["key"])
    return _unpacked(rows.join(left, "key").filter(F.trim("left") != ""), docs.columns, F.col("left"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    # Documents without an id are told apart by their texts.
    rows = _packed(docs).withColumn("key", F.coalesce(F.col("doc.doc_id"), F.xxhash64("doc.text")))
    sized = rows.select("key", F.col("doc.source").alias("source"), word_count(F.col("doc.text")).alias("n_words"))
    copies = mixing.mix(sized, "key", "source", F.col("n_words")).filter("copies > 0").select("key", "source", "copies")
    same = (rows["key"] == copies["key"]) & rows["doc.source"].eqNullSafe(copies["source"])
    taken = rows.join(copies, same)
    return _unpacked(taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))), docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, by the vocabulary for many languages in ``$TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = in_small_batches(docs).select("doc_id", "source", bpe.encode(F.col("text"), ranks).alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (name, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, sf_dir)
        if i < len(STAGES):
            docs = stored(docs, name.replace(" ", "-"))
    return docs
