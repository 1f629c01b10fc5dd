"""Licence alignment, and the pipeline's stages on documents made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from clickflow.llm import licenses
from clickflow.llm.queries import license_scan
from pyspark.sql import functions as F


def test_license_notices(spark):
    mit, gpl = licenses.NOTICES["MIT"][1], licenses.NOTICES["GPL-3.0"][0]
    texts = {
        1: f"Some words first. {gpl} And some after.",
        2: "Released under the MIT License.\nText between.\nReleased under the MIT License.",
        3: mit.replace("free of charge, ", "").replace("merge", "join"),
        4: "The public has a general version of the work, licensed or not, in this country of three rivers.",
        5: None,
        6: "",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = docs.select("doc_id", licenses.license_notices(F.col("text")).alias("found")).collect()
    found = {r.doc_id: [(n.license, n.start, n.end) for n in r.found] for r in rows}
    assert found[1] == [("GPL-3.0", 3, 15)]
    assert found[2] == [("MIT", 0, 5), ("MIT", 7, 12)]
    assert [n[0] for n in found[3]] == ["MIT"]
    assert found[4] == found[5] == found[6] == []


def notices_in(text: str) -> list[tuple[str, float, int, int]]:
    worded = [(name, licenses.notice_words(t)) for name, texts in licenses.NOTICES.items() for t in texts]
    return licenses.scan(licenses.notice_words(text), [(n, w, licenses.telling_words(n, w)) for n, w in worded], 0.8)


def test_words_that_name_a_license_must_match():
    gpl = licenses.NOTICES["GPL-3.0"][1]
    others = {
        "Released under the BSD License.": "MIT",
        "Licensed under CC BY-ND 4.0.": "CC-BY-4.0",
        "Licensed under the Apache License, Version 1.1.": "Apache-2.0",
        gpl.replace("version 3", "version 2"): "GPL-3.0",
        gpl.replace("GNU General", "GNU Lesser General"): "GPL-3.0",
        gpl.replace("GNU General", "GNU Affero General"): "GPL-3.0",
    }
    for text, wrong in others.items():
        assert wrong not in [n[0] for n in notices_in(text)], text
    assert [n[0] for n in notices_in("Licensed under the MIT licence")] == ["MIT"]
    assert [n[0] for n in notices_in(gpl.replace("redistribute it and/or ", ""))] == ["GPL-3.0"]


def test_common_licenses_are_known():
    lines = {
        "Distributed under the BSD 3-Clause License, see LICENSE.": "BSD-3-Clause",
        "This code is released under the BSD license.": "LicenseRef-BSD",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License, or (at your option) any later version.": "GPL-2.0",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
        "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.": "LGPL-2.1",
        "The server is licensed under the GNU Affero General Public License v3.0.": "AGPL-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL": "MPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is at": "EPL-2.0",
        "// SPDX-License-Identifier: EPL-2.0": "EPL-2.0",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0",
        "To the extent possible under law, Ann Example has waived all copyright and related or neighboring rights to this work.": "CC0-1.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        "Photo licensed under CC BY-NC-ND 2.0": "CC-BY-NC-ND-2.0",
        "This article is licensed under a Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
        "Licensed under the Mozilla Public License, version 2.0": "MPL-2.0",
    }
    for line, name in lines.items():
        assert [n[0] for n in notices_in(f"Some text before. {line}")] == [name], line
    for name in ("BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause"):
        assert [n[0] for n in notices_in(max(licenses.NOTICES[name], key=len))] == [name]
    for name, texts in licenses.NOTICES.items():
        assert all([n[:2] for n in notices_in(t)] == [(name, 1.0)] for t in texts), name


def test_stray_words_before_a_notice_do_not_cut_it():
    assert notices_in("the x y z Released under the MIT License") == [("MIT", 1.0, 4, 9)]
    assert notices_in("released x y Released under the MIT License") == [("MIT", 1.0, 3, 8)]
    assert notices_in("under a b c Licensed under CC BY-NC 4.0") == [("CC-BY-NC-4.0", 1.0, 4, 9)]
    assert notices_in("under the MIT License released. Released under the MIT License")[-1] == ("MIT", 1.0, 5, 10)
    for name, texts in licenses.NOTICES.items():
        for text in texts:
            words = text.split()
            for stray in range(0, len(words), 3):
                before = f"{words[stray]} some more words"
                assert (name, 1.0, 4, 4 + len(words)) in notices_in(f"{before} {text} and others"), (before, text)


def test_patience_keeps_order():
    assert licenses.patience("a x b y c".split(), "a b c".split()) == [(0, 0), (2, 1), (4, 2)]
    assert len(licenses.patience("c b a".split(), "a b c".split())) == 1


def test_stages_take_effect(spark):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghé", k=draw.randrange(2, 9))) for _ in range(2000)]
    prose = lambda n: " ".join(draw.choices(words, k=n)).capitalize() + "."
    passage = prose(60)
    texts = [f"{prose(80)}\n{prose(70)}" for _ in range(40)]
    texts += [texts[0], texts[1].replace("a", "a", 1), "Home | About | Contact | Login | Help | Search | Terms | Jobs | Press | Shop", None]
    texts += [f"{prose(90)}\n{passage}\n{prose(90)}" for _ in range(2)]
    rows = [(i, t, "xx", [None, "a", "b"][i % 3], len(t or ""), i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept int")
    stage = dict(corpus_pipeline.STAGES)

    clean = stage["quality rules"](spark, docs, "")
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == set(range(46)) - {42, 43}
    single = stage["near-duplicates"](spark, clean, "")
    assert {r.doc_id for r in single.collect()} == set(range(46)) - {40, 41, 42, 43}
    cut = stage["repeated passages"](spark, single, "")
    after = {r.doc_id: r for r in cut.collect()}
    assert all(passage not in after[i].text and len(after[i].text) == after[i].n_chars for i in (44, 45))
    assert all(after[i].text == texts[i] for i in range(40))
    mixed = stage["source mix"](spark, cut, "")
    assert mixed.columns == docs.columns and 0 < mixed.count() <= 3 * len(after)
    assert stage["tokens"](spark, mixed, "").filter("n_tokens = 0").count() == 0
    empty = docs.limit(0)
    for _, function in corpus_pipeline.STAGES:
        empty = function(spark, empty, "")
    assert empty.count() == 0


def test_stages_bear_null_and_repeated_ids(spark):
    draw = random.Random(4)
    prose = lambda n: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n)) + "."
    texts, passage = [prose(80) for _ in range(9)], prose(60)
    ids = [None, None, None, 5, 5, 5, 6, None, 7]
    rows = [(i, t, "xx", "a", len(t)) for i, t in zip(ids, texts, strict=True)]
    docs = spark.createDataFrame([*rows, rows[0], rows[3], (9, texts[1], "xx", "a", len(texts[1]))], "doc_id long, text string, lang string, source string, n_chars long")
    stage = dict(corpus_pipeline.STAGES)
    single = stage["near-duplicates"](spark, docs, "").collect()
    # The copy with an id stands for the one without.
    assert sorted((r.text, r.doc_id) for r in single) == sorted((t, 9 if t == texts[1] else i) for i, t in zip(ids, texts, strict=True))

    shared = [(i, f"{t}\n{passage}\n{t[::-1]}", "xx", "a", 0) for i, t in zip(ids, texts, strict=True)]
    short = [(i, f"Note {i}.", "xx", "a", 0) for i in (None, None, None, 5, 5)]
    cut = stage["repeated passages"](spark, spark.createDataFrame([*shared, *short], docs.schema), "").collect()
    assert sorted((r.text[:50], str(r.doc_id)) for r in cut) == sorted((t[:50], str(i)) for i, t, *_ in [*rows, *short])
    assert all(passage not in r.text and (r.text.startswith("Note") or r.text.endswith(r.text[:50][::-1])) for r in cut)

    unnamed = [(None, f"{i} {prose(9)}", "xx", "ab"[i % 2], 0) for i in range(120)]
    mixed = stage["source mix"](spark, spark.createDataFrame(unnamed, docs.schema), "").collect()
    # Two sources of 60 equal documents, of weights 1 and 2.
    assert abs(sum(r.source == "a" for r in mixed) - 40) <= 1 and abs(len(mixed) - 120) <= 2


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ("Licensed under the GPLv3", "GPL-3.0"), ("Licensed under the Apache 2.0 license", "Apache-2.0"), ("License: MIT", "MIT"),
        ("GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007", "LGPL-3.0"), ("GNU GENERAL PUBLIC LICENSE Version 2, June 1991", "GPL-2.0"),
        ("Creative Commons Legal Code CC0 1.0 Universal", "CC0-1.0"), ("GNU Free Documentation License Version 1.3, 3 November 2008", "GFDL-1.3"),
    ],
)
def test_common_phrasings_and_headings_of_full_texts(text, name):
    assert [m[0] for m in notices_in(text)] == [name]


def test_the_longest_notice_names_the_license(spark, tmp_path):
    bsd = licenses.NOTICES["BSD-3-Clause"][2]
    rows = [(1, f"All rights reserved. {bsd.replace('source code', 'the source')}"), (2, "All rights reserved."), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r.license for r in license_scan(spark, str(tmp_path)).collect()}
    assert found == {1: "BSD-3-Clause", 2: "LicenseRef-reserved", 3: None}
