"""Personal data: plain patterns by definition, and what the trained classifier adds. All data are made up."""

from __future__ import annotations

import random
import re

import numpy as np

from clickflow.llm.personal_data import KINDS, find_personal_data, label_model, passes_luhn, plain_spans
from tests.llm.brute import ODD_TEXTS

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, span):
    digits = re.sub("[^0-9]", "", span)
    if kind == "ip":
        return all(int(p) <= 255 for p in span.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def by_definition(text):
    return sorted(
        (m.start(), KINDS.index(kind), m.end()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if holds(kind, m.group())
    )


def with_check_digit(digits):
    return next(digits + c for c in "0123456789" if passes_luhn(digits + c))


def test_plain_patterns():
    draw = random.Random(2)
    bits = ["a", "b.c", "@", ".", "d-e", "%", "+", "+1", "1", "25", "256", "0255", "4111 1111 1111 1111", "4111111111111111", "-", " ", "(555)", "123-4567", "\n", "é", ".com", "1.2.3.4"]
    for _ in range(6000):
        text = "".join(draw.choices(bits, k=draw.randrange(14)))
        assert plain_spans(text) == by_definition(text), text
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_long_texts_without_spans_take_linear_time():
    for unit in ("x", "1", "1.", "a@", "+", "1 ", "(", "@", ":a", "+1("):
        assert len(plain_spans(unit * 300_000)) < 100_000


def test_labelers_that_agree_are_trusted():
    draw = np.random.default_rng(1)
    truth = draw.random(4000) < 0.3
    right = np.array([0.95, 0.9, 0.55, 0.85])
    votes = np.where((draw.random((4000, 4)) < right) == truth[:, None], 1, -1)
    patterns, kind, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    judged = label_model(patterns, counts.astype(float))[kind.ravel()] > 0.5
    assert (judged == truth).mean() > 0.95


def labelled_texts(draw, n):
    """Texts with spans that plain patterns miss, numbers that are no personal data, and the spans' places."""

    def number(size):
        return "".join(draw.choices("0123456789", k=size))

    for i in range(n):
        text, spans = "", []
        for _ in range(draw.randrange(1, 5)):
            text += draw.choice(["They met again. ", "Der Zug kam an, ", "Nadie lo sabe y "])
            kind, lead, span = draw.choice([
                ("phone", draw.choice(["Phone: ", "call ", "Tel. ", ""]), f"({number(3)}) {number(3)}-{number(4)}"),
                ("phone", "", f"+49 (30) {number(3)} {number(4)}"),
                ("card", draw.choice(["card ", ""]), with_check_digit("4" + number(14))),
                ("email", draw.choice(["mail ", ""]), f"{draw.choice(['jörg', 'ana', 'li'])}{i} (at) example (dot) com"),
                ("ip", draw.choice(["host ", ""]), f"10.{draw.randrange(256)}.{draw.randrange(256)}.7"),
                (None, "order ", f"{number(3)}-{number(3)}-{number(4)}"),
                (None, "version ", f"{number(3)}.{number(3)}.{number(4)}"),
                (None, "ISBN ", f"978-{number(1)}-{number(4)}-{number(4)}-{number(1)}"),
                (None, "in ", f"{draw.randrange(1900, 2100)} of {number(5)}"),
            ])
            text += lead
            if kind:
                spans.append((kind, len(text), len(text) + len(span)))
            text += span + ". "
        yield text, spans


def test_what_the_classifier_adds(spark):
    rows = list(labelled_texts(random.Random(8), 1500))
    df = spark.createDataFrame([(i, t, "clash") for i, (t, _) in enumerate(rows)], "doc_id long, text string, spans2 string").repartition(4)
    right = found = planted = 0
    for r in find_personal_data(df, "text").collect():
        spans, truth = {tuple(s) for s in r.spans}, set(rows[r.doc_id][1])
        assert {tuple(s) for s in r.plain_spans} <= spans
        right, found, planted = right + len(spans & truth), found + len(spans), planted + len(truth)
    assert right / planted > 0.9 and right / found > 0.9, (right, found, planted)


def test_odd_texts_have_no_personal_data(spark):
    df = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    found = find_personal_data(df, "text").collect()
    assert sorted(r.doc_id for r in found) == list(range(len(ODD_TEXTS)))
    assert not any(r.spans or r.plain_spans for r in found)
    assert find_personal_data(df.limit(0), "text").count() == 0
