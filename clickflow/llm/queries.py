"""Queries that run the corpus operators over the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import block_dedup, bpe, filter_audit, licenses, mixing, periodic, personal_data, quality, sharding, simhash, suffix_dedup, url_filter
from clickflow.llm.storage import in_small_batches

# Allowed and blocked parts of the web: action, host, path prefix.
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return in_small_batches(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which crawled pages may be used, by the longest fitting rule for their site and path."""
    rules = url_filter.build_digest_array(spark, SITE_RULES)
    return url_filter.judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), rules, "page_id", "url")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text counts of every document, and whether it is good enough to train on."""
    verdict = quality.quality_verdict(F.col("text"), with_text=False)
    judged = _documents(spark, sf_dir).select("doc_id", verdict.alias("verdict"))
    return judged.select("doc_id", "verdict.*").drop("clean_text")


def token_digests(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the text they decode to.

    The vocabulary is a ``.tiktoken`` file, by default the one for many languages in ``$TOKENIZER_DIR``.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    checked = _documents(spark, sf_dir).select("doc_id", bpe.round_trip(F.col("text"), path).alias("digests"))
    return checked.select("doc_id", "digests.*")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are nearly the same, by SimHash over three-word shingles."""
    return simhash.near_duplicate_groups(_documents(spark, sf_dir), "doc_id", "text")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, copies side by side.

    ``law`` names what is even about the shards. Shards follow from the whole
    table's sizes, so there is no shard that a document would keep if one were added.
    """
    placed = sharding.shard(_documents(spark, sf_dir), "doc_id", "text")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at their target weights takes."""
    mixed = mixing.mix(_documents(spark, sf_dir), "doc_id", "source", word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def _removed(spans: str) -> Column:
    """How much merged spans take out."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def earlier_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that documents before it have."""
    cut = block_dedup.remove_earlier_passages(_documents(spark, sf_dir), "doc_id", "text")
    return cut.select("doc_id", "n_words", _removed("spans").alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once."""
    cut = suffix_dedup.remove_repeats(_documents(spark, sf_dir), "doc_id", "text")
    return cut.select(
        "doc_id",
        "n_bytes",
        _removed("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licence notices of every document: the longest one, and all with their places.

    "All rights reserved" often stands beside a licence and counts only where nothing else does.
    """
    found = _documents(spark, sf_dir).select("doc_id", licenses.license_notices(F.col("text")).alias("notices"))
    named = F.transform("notices", lambda n: F.struct(n["license"] != "LicenseRef-reserved", n["end"] - n["start"], n["coverage"], n["license"]))
    best = F.array_max(named)
    return found.select("doc_id", best["license"].alias("license"), best["coverage"].alias("coverage"), "notices")


def periodic_report(documents: DataFrame) -> DataFrame:
    """The runs of periodic words in each text: how many, the one with most periods, and digests of all and of what is left.

    Of runs with equally many periods the first counts, then the one with the shortest period.
    """
    found = in_small_batches(documents).select("doc_id", periodic.periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    runs = found.select("doc_id", "collapsed", F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"), F.col("periods").alias("period")).alias("runs"))

    def longer(best: Column, run: Column) -> Column:
        return F.when(best["length"] * run["period"] >= run["length"] * best["period"], best).otherwise(run)

    best = F.aggregate("runs", F.get("runs", F.lit(0)), longer)
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return runs.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"), "collapsed").select(
        "doc_id",
        "n_runs",
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def audited_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five document filters remove from each source, in every order of the filters.

    A: under 200 words. B: fewer distinct words than half the words. C: over 2% of
    characters are capitals. D: has one of ``#$%&*|``. E: the text of a document with a smaller id.
    """
    words, characters = F.col("words"), F.col("characters")
    rules = {
        "A": words < 200,
        "B": 100 * F.col("distinct_words") < 50 * words,
        "C": 100 * F.col("capitals") > 2 * characters,
        "D": F.col("symbols") > 0,
    }
    failures = filter_audit.document_failures(_documents(spark, sf_dir), "doc_id", "text", "source", rules)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").groupBy(F.col("doc_id").alias("id"))
    labels = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    labelled = failures.join(labels, "id", "left").fillna(False, ["good", "toxic"])
    counts = filter_audit.with_copies(labelled, 1 << len(rules), ["part", "good", "toxic"])
    n = F.col("n")
    counts = counts.select("part", "failed", "n", F.when(F.col("good"), n).otherwise(0).alias("good"), F.when(F.col("toxic"), n).otherwise(0).alias("toxic"))
    return filter_audit.audit_orders(counts, "part", "".join(rules) + "E")


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count_of(kind: str, spans: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document names e-mail and IP addresses, payment cards and phone numbers.

    The counts and ``base_sha256`` cover what plain patterns find, ``spans`` all that is found.
    """
    found = personal_data.find_personal_data(_documents(spark, sf_dir).select("doc_id", "text"), "text")
    counts = [_count_of(kind, "plain_spans") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("plain_spans"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
