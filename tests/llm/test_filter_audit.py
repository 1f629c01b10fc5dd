"""The filter audit against applying the filters one after the other."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from clickflow.llm.filter_audit import text_facts
from clickflow.llm.queries import audited_filters
from tests.llm.brute import ODD_TEXTS, WORD


def test_counts_of_texts(spark):
    texts = [*ODD_TEXTS, "A#b $ %É", "\n", "end", "x " * 3000 + "Ünï"]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, words string").repartition(2)
    for r in df.select("doc_id", text_facts(F.col("text")).alias("f")).select("doc_id", "f.*").collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        plain = (len(words), len(set(words)), sum("A" <= c <= "Z" for c in text), len(text), sum(c in "#$%&*|" for c in text))
        assert tuple(r)[1:] == plain, text
    assert df.limit(0).select(text_facts(F.col("text"))).count() == 0


def failures(text):
    words = WORD.findall(text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
        "D": any(c in "#$%&*|" for c in text),
    }


def test_every_order_of_the_filters(spark, tmp_path):
    draw = random.Random(4)
    vocabulary = [f"word{i}" for i in range(900)] + ["BIG"] * 60
    texts = [None, "", *(" ".join(draw.choices(vocabulary[: draw.choice([60, 960])], k=draw.choice([5, 250]))) + draw.choice(["", " #1"]) for _ in range(80))]
    docs = [(i, t, draw.choice(["a", "b", None, ""])) for i, t in enumerate(texts + draw.choices(texts, k=60))]
    draw.shuffle(docs)
    labels = [(i, draw.randrange(2), draw.randrange(2)) for i in range(0, 150, 2)]
    folder = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audited_filters(spark, folder).collect()}

    judged = {i: (t or "", s or "", failures(t or "")) for i, t, s in docs}
    first = {}
    for i in sorted(judged):
        first.setdefault(judged[i][0], i)
    marks = {i: (q == 1, x == 1) for i, q, x in labels}
    rows = [(s, {k for k, v in f.items() if v} | ({"E"} if first[t] < i else set()), *marks.get(i, (False, False))) for i, (t, s, f) in judged.items()]
    expected, worth = {}, Counter()
    for order in permutations("ABCDE"):
        for part in ("a", "b", ""):
            left = [r for r in rows if r[0] == part]
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                fails = [r[1] for r in rows if r[0] == part and name in r[1]]
                expected[part, "".join(order), step] = (
                    len(left), len(gone), len(fails) - len(gone), fails.count({name}), sum(r[2] for r in gone), sum(r[3] for r in gone)
                )
                worth[part, name] += len(gone)
    assert found == {key: (*row, worth[key[0], key[1][key[2] - 1]]) for key, row in expected.items()}

    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{folder}/none/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/none/labels.parquet")
    assert audited_filters(spark, f"{folder}/none").count() == 0
