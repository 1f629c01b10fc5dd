"""Removal of repeated passages against plain definitions, on small inputs with odd rows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from clickflow.llm import block_dedup, suffix_dedup
from clickflow.llm.repeats import SETTLED, text_runs
from tests.llm.brute import ODD_TEXTS, WORD


def passage_texts(seed):
    """Made-up texts that share passages, copies and edited copies with each other."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeéß", k=draw.randrange(2, 8))) for _ in range(300)]
    prose = lambda n: draw.choices(words, k=n)
    shared = [prose(n) for n in (30, 49, 50, 51, 60, 75, 140)]
    texts = []
    for _ in range(60):
        text = []
        for _ in range(draw.randrange(1, 5)):
            text += draw.choice([prose(draw.randrange(0, 90)), draw.choice(shared), draw.choice(shared)[3:-2]])
        texts.append(text)
    for _ in range(25):
        copy = list(draw.choice(texts))
        for _ in range(draw.randrange(3)):
            if copy:
                copy[draw.randrange(len(copy))] = draw.choice(words)
        texts.append(copy)
    joined = [" ".join(t) for t in texts]
    return [*joined, "z" * 900, "ab" * 400, ("tick tock " * 90).strip(), "z" * 199, *ODD_TEXTS]


def cut_bytes(texts, length):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        out.append((len(d), sum(gone), bytes(b for b, g in zip(d, gone, strict=True) if not g)))
    return out


def test_repeated_bytes(spark):
    for seed, parts in ((1, 5), (2, 1)):
        texts = passage_texts(seed)
        rows = [(i, t, "clash") for i, t in enumerate(texts)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(parts)
        found = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs, "doc_id", "text").collect()}
        for i, (n, removed, kept) in enumerate(cut_bytes(texts, 200)):
            r = found[i]
            assert (r.n_bytes, sum(s.end - s.start for s in r.spans), bytes(r.kept)) == (n, removed, kept), texts[i]
            assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:], strict=False))
    empty = spark.createDataFrame([], docs.schema)
    assert suffix_dedup.remove_repeats(empty, "doc_id", "text").count() == 0


def test_rows_without_ids_are_told_apart(spark):
    rows = [(None, "x y " * 80), (None, "other"), (3, "x y " * 80)]
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert sorted(len(r.kept) for r in found) == [0, 0, 5]


def cut_words(texts, length):
    words = [WORD.findall(t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - length + 1):
            first.setdefault(tuple(w[k : k + length]), i)
    out = []
    for i, w in enumerate(words):
        gone = [False] * len(w)
        for k in range(len(w) - length + 1):
            if first[tuple(w[k : k + length])] < i:
                gone[k : k + length] = [True] * length
        out.append((len(w), sum(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g)))
    return out


def test_passages_of_earlier_documents(spark):
    for seed, parts in ((3, 5), (4, 1)):
        texts = passage_texts(seed)
        rows = [(i, t, "clash") for i, t in enumerate(texts)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(parts)
        found = {r.doc_id: r for r in block_dedup.remove_earlier_passages(docs, "doc_id", "text").collect()}
        for i, (n, removed, kept) in enumerate(cut_words(texts, 50)):
            r = found[i]
            assert (r.n_words, sum(s.end - s.start for s in r.spans), r.kept) == (n, removed, kept), texts[i]
    empty = spark.createDataFrame([], docs.schema)
    assert block_dedup.remove_earlier_passages(empty, "doc_id", "text").count() == 0


def test_one_run_stands_for_its_copies(spark):
    """Of a passage that many texts share, few runs may meet in the task of its key."""
    texts = spark.range(400).select("id", F.col("id").alias("name"), F.lit(passage_texts(5)[0] + "one two three " * 20).alias("text"))
    for by_id in (False, True):
        found = text_runs(texts.coalesce(1), suffix_dedup.byte_units, 200, suffix_dedup.GRAM, by_id)
        is_open = F.col("label").bitwiseAND(SETTLED) == 0
        kinds = found.groupBy("key", "context").agg(F.count("*").alias("n"), F.count_if(is_open).alias("open"), F.min_by("id", ~is_open).alias("first"))
        for row in kinds.collect():
            assert row.n >= 400 and row.first == 0
            assert row.open == (row.n // 400 if by_id else 1)


def test_rows_that_share_an_id_keep_their_own_texts(spark):
    draw = random.Random(9)
    a, b = (" ".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=120)) for _ in range(2))
    rows = [(1, a), (2, b), (2, "short"), (2, f"{a} {b}"), (None, b), (None, "c " * 70), (None, "c " * 70)]
    found = block_dedup.remove_earlier_passages(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert sorted((r.doc_id or 0, r.n_words, len(r.kept.split())) for r in found) == [
        (0, 70, 70), (0, 70, 70), (0, 120, 0), (1, 120, 120), (2, 1, 1), (2, 120, 120), (2, 240, 120),
    ]


def test_a_passage_in_very_many_texts_is_looked_up_once(spark):
    draw = random.Random(10)
    words = [f"w{i}" for i in range(5000)]
    shared = " ".join(words[:70])
    rows = [(i, " ".join([*draw.choices(words, k=draw.randrange(30)), shared, *draw.choices(words, k=30)])) for i in range(600)]
    texts = block_dedup._rows_of(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    spans = block_dedup.earlier_spans(texts, 50)
    assert spans.count() < 600 * 120  # in proportion to the texts, not to their pairs
    assert spans.select("row").distinct().count() == 599
