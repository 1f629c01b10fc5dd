"""Find personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Plain patterns find the spans that are always reported. Looser patterns propose
more: numbers written together, national phone numbers, addresses in disguise or
with letters beyond ASCII. No one has labelled those, so five simple labelers vote on every span,
plain ones included: its format, its digits, word lists, the words before it and
what it touches. Expectation-maximisation works out from their agreement over the
whole corpus how far each can be trusted, and a classifier trained on the outcome
decides on each proposed span.
"""

from __future__ import annotations

import ipaddress
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("format", "digits", "lists", "context", "touching")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
FOUR_PARTS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGIT_CHAIN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PLUS_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")

LOOSE_PHONE = re.compile(
    r"(?<![\w+.-])(?:"
    r"(?:\+|00)[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-][0-9]{2,4}){2,4}"  # +1 (555) 123-4567
    r"|\([0-9]{2,5}\)[ -]?[0-9]{3,4}[ -]?[0-9]{3,5}"  # (555) 123-4567
    r"|[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}"  # 555-123-4567
    r"|0[0-9]{1,4}[ /-][0-9]{3,4}[ -]?[0-9]{3,5}"  # 030/1234 5678
    r")(?![0-9]|[.-][0-9])"
)
LOOSE_DOMAIN = re.compile(r"[\w-]++(?:\.[\w-]++)++")
SPELT_AT = re.compile(r"\(at\)|\[at\]|\{at\}| at ", re.IGNORECASE)
SPELT_NAME = re.compile(r"[\w.%+-]{1,64} ?$")
SPELT_DOMAIN = re.compile(r" ?[\w-]{1,63}(?: ?(?:\(dot\)|\[dot\]|\{dot\}| dot ) ?[\w-]{1,63}){1,4}", re.IGNORECASE)
COLON_GROUPS = re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])")

# Country calling codes of one and two digits; those of three start with the other pairs of digits.
CALLING_CODES = frozenset(
    "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()
)
UNUSED_CODES = frozenset("28 83 89".split())
# Ends of host names beside the two-letter countries, and file name endings that look like them.
COMMON_ENDS = frozenset("com org net edu gov mil int info biz name pro app dev online site shop cloud".split())
FILE_ENDS = frozenset("png jpg jpeg gif svg webp css js ts py md txt pdf html htm json xml csv zip gz so".split())
CONTEXT = {
    "email": re.compile(r"mail|correo|courriel|contact|write to|schreib|escrib", re.IGNORECASE),
    "ip": re.compile(r"\bip\b|address|server|host|adresse|dirección|client|login", re.IGNORECASE),
    "card": re.compile(r"card|visa|master|amex|tarjeta|carte|karte|credit|debit|kredit|crédit", re.IGNORECASE),
    "phone": re.compile(r"phone|\btel|call|fax|mobil|cell|handy|telefon|teléfono|téléphone|llam|appel|\bruf|sms|whatsapp", re.IGNORECASE),
}
OTHER_NUMBERS = re.compile(
    r"version|release|build|isbn|issn|doi|order|invoice|item|serial|model|section|chapter|page|total|token|sha|md5|hash"
    r"|pedido|factura|commande|facture|bestell|rechnung|artikel|seite|página",
    re.IGNORECASE,
)
CONTEXT_CHARS = 30

SPAN_TYPE = "array<struct<kind:int,start:int,end:int,base:boolean,votes:int,shape:int>>"


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is right for the others, as on payment cards."""
    doubled = sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_card(span: str) -> bool:
    digits = re.sub("[ -]", "", span)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _emails(text: str, local: str, domain: re.Pattern) -> Iterator[tuple[int, int]]:
    """Spans around each ``@``; looking back from it keeps long texts without one cheap."""
    done, at = 0, text.find("@")
    while at >= 0:
        head = text[done:at]
        name = len(head) - len(head.rstrip(local))
        found = domain.match(text, at + 1) if name else None
        if found:
            yield at - name, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the plain patterns find; ends are exclusive, kinds index ``KINDS``."""
    spans = [(start, 0, end) for start, end in _emails(text, LOCAL, DOMAIN)]
    for m in FOUR_PARTS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.group().split(".")):
            spans.append((m.start(), 1, m.end()))
    spans += [(m.start(), 2, m.end()) for m in DIGIT_CHAIN.finditer(text) if m.end() - m.start() >= 12 and _is_card(m.group())]
    for m in PLUS_NUMBER.finditer(text):
        if 9 <= sum(map(len, DIGITS.findall(m.group()))) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def loose_spans(text: str) -> set[tuple[int, int, int]]:
    """Spans that may be personal data, some of them overlapping, in the form of ``plain_spans``."""
    spans = {(m.start(), 3, m.end()) for m in LOOSE_PHONE.finditer(text)}
    for chain in DIGIT_CHAIN.finditer(text):
        if chain.end() - chain.start() < 13:
            continue
        groups = [(m.start() + chain.start(), m.end() + chain.start()) for m in DIGITS.finditer(chain.group())]
        for i, (start, end) in enumerate(groups):
            sizes = [b - a for a, b in groups[i : i + 4]]
            if sizes == [4, 4, 4, 4]:
                end = groups[i + 3][1]
            elif sizes[:3] == [4, 6, 5]:
                end = groups[i + 2][1]
            if end - start >= 13 and _is_card(text[start:end]):  # no issuer gives out numbers that fail the check digit
                spans.add((start, 2, end))
    if "@" in text and not text.isascii():
        at = text.find("@")
        while at >= 0:
            name = re.search(r"[\w.%+-]{1,64}$", text[max(0, at - 64) : at])
            found = LOOSE_DOMAIN.match(text, at + 1)
            if name and found:
                spans.add((at - len(name.group()), 0, found.end()))
            at = text.find("@", at + 1)
    for m in SPELT_AT.finditer(text):
        domain = SPELT_DOMAIN.match(text, m.end())
        name = SPELT_NAME.search(text[max(0, m.start() - 65) : m.start()]) if domain else None
        if name:
            spans.add((m.start() - len(name.group()), 0, domain.end()))
    if text.count(":") > 1:
        spans |= {(m.start(), 1, m.end()) for m in COLON_GROUPS.finditer(text)}
    return spans


# --- labelers: 1 for personal data of that kind, -1 against it, 0 for no opinion -----------------


def _format(kind: str, span: str) -> int:
    if kind == "email":
        return 1 if re.search(r"[^\W\d_]{2,}$", span) and ".." not in span and span[0] not in ".-" else -1
    if kind == "ip":
        return 1 if "." in span and not re.search(r"(?:^|\.)0[0-9]", span) or "::" in span or span.count(":") == 7 else -1
    if kind == "card":
        return 1 if re.fullmatch(r"[0-9]{4}(?:([ -]?)[0-9]{4}(?:\1[0-9]{4}){2}|[ -]?[0-9]{6}[ -]?[0-9]{5})", span) else -1
    return 1 if span[0] in "+(" or span.startswith("00") else 0


def _digits(kind: str, span: str) -> int:
    digits = re.sub("[^0-9]", "", span)
    if kind == "card":
        return 1 if _is_card(span) else -1
    if kind == "phone":
        return 1 if 9 <= len(digits) <= 15 and len(set(digits)) > 2 else -1
    if kind == "ip":
        try:
            ipaddress.ip_address(".".join(str(int(p)) for p in span.split(".")) if "." in span else span)
        except ValueError:
            return -1
        return 1
    return 0


def _lists(kind: str, span: str) -> int:
    digits = re.sub("[^0-9]", "", span)
    if kind == "email":
        end = re.split(r"[\W_]+", span.lower())[-1]
        return -1 if end in FILE_ENDS else 1 if end in COMMON_ENDS or len(end) == 2 and end.isalpha() else 0
    if kind == "ip":
        return -1 if re.match(r"(?:0|127|255)\.|[0-9]\.[0-9]\.[0-9]\.[0-9]$", span) else 0
    if kind == "card":
        four = int(digits[:4])
        issued = digits[0] == "4" or 5100 <= four < 5600 or 2221 <= four <= 2720 or digits[:2] in {"34", "37", "36", "38", "62", "65"}
        return 1 if issued or 3000 <= four < 3060 or 3528 <= four < 3590 or four == 6011 or 6440 <= four < 6500 else -1
    if span[0] != "+":
        return 0
    return 1 if digits[0] in "17" or digits[:2] in CALLING_CODES or digits[:2] not in UNUSED_CODES else -1


def _context(kind: str, before: str) -> int:
    if CONTEXT[kind].search(before):
        return 1
    return -1 if OTHER_NUMBERS.search(before) else 0


def _touching(before: str, after: str) -> int:
    return -1 if before[-1:].isalnum() or before[-1:] in tuple("=/#_$€£") or after[:1].isalnum() or after[:1] in tuple("/_%€£") else 1


def _signals(text: str, start: int, kind: int, end: int) -> tuple[int, int]:
    """The labelers' votes as one number of base 3, and the span's shape as bits."""
    name, span = KINDS[kind], text[start:end]
    before, after = text[max(0, start - CONTEXT_CHARS) : start], text[end : end + 2]
    votes = 0
    for vote in (_format(name, span), _digits(name, span), _lists(name, span), _context(name, before), _touching(before, after)):
        votes = 3 * votes + vote + 1
    marks = (span[0] == "+", "(" in span, " " in span, "-" in span, not span.isascii(), len(span) > 16)
    return votes, sum(bool(mark) << i for i, mark in enumerate(marks))


def _found(text: str | None) -> list[dict]:
    if not text or not re.search("[0-9@]| dot |[dD][oO][tT][)\\]}]", text):
        return []
    plain = plain_spans(text)
    taken = _Taken(plain)
    spans = [(span, True) for span in plain] + [(span, False) for span in sorted(loose_spans(text)) if taken.free(span[0], span[2])]
    out = []
    for (start, kind, end), base in spans:
        votes, shape = _signals(text, start, kind, end)
        out.append({"kind": kind, "start": start, "end": end, "base": base, "votes": votes, "shape": shape})
    return out


class _Taken:
    """Spans that others may not overlap. Plain spans may overlap each other."""

    def __init__(self, spans: list[tuple[int, int, int]]):
        self.edges: list[tuple[int, int]] = []
        for start, _, end in sorted(spans):
            if self.edges and start < self.edges[-1][1]:
                self.edges[-1] = (self.edges[-1][0], max(end, self.edges[-1][1]))
            else:
                self.edges.append((start, end))

    def free(self, start: int, end: int) -> bool:
        i = bisect_left(self.edges, (end, 0))  # the first span that starts at the end or later
        return i == 0 or self.edges[i - 1][1] <= start


# --- what the votes are worth -----------------------------------------------------------------------


def label_model(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability of each vote pattern to be personal data, from how labelers agree.

    ``votes`` has one row for each pattern, of -1, 0 and 1. Labelers count as
    independent for spans of the same truth. Each starts as right in four of five
    votes; that belief weighs as much as ten spans.
    """
    right = np.array([[1.0, 5.0, 4.0], [4.0, 5.0, 1.0]])  # of votes -1, 0 and 1: if true, if not
    start = np.repeat(right[:, None, :], votes.shape[1], axis=1)
    chances, share = start / 10, 0.5
    for _ in range(rounds):
        evidence = [np.log(s) + sum(np.log(c[j, votes[:, j] + 1]) for j in range(votes.shape[1])) for c, s in zip(chances, (share, 1 - share), strict=True)]
        true = 1 / (1 + np.exp(np.clip(evidence[1] - evidence[0], -500, 500)))
        share = (true @ counts + 5) / (counts.sum() + 10)
        for k, weight in enumerate((true * counts, (1 - true) * counts)):
            for vote in (-1, 0, 1):
                chances[k, :, vote + 1] = start[k, :, vote + 1] + weight @ (votes == vote)
        chances /= chances.sum(axis=2, keepdims=True)
    return true


def train_classifier(features: np.ndarray, truth: np.ndarray, counts: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression on probable labels, the first one for the constant."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (truth - p)) - penalty * weights
        step = np.linalg.solve((x.T * (counts * p * (1 - p))) @ x + penalty * np.eye(len(weights)), slope)
        weights += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def accepted_patterns(patterns: pd.DataFrame) -> dict[tuple[int, int, int], float]:
    """``{(kind, votes, shape): probability}`` of the patterns that the classifier takes for personal data."""
    accepted = {}
    for kind, rows in patterns.groupby("kind"):
        codes, counts = rows.votes.to_numpy(), rows["n"].to_numpy(dtype=float)
        votes = np.column_stack([codes // 3**j % 3 - 1 for j in reversed(range(len(LABELERS)))])
        shapes = np.column_stack([rows["shape"].to_numpy() >> i & 1 for i in range(6)])
        features = np.column_stack([votes == 1, votes == -1, shapes]).astype(float)
        weights = train_classifier(features, label_model(votes, counts), counts)
        chance = 1 / (1 + np.exp(-np.clip(weights[0] + features @ weights[1:], -30, 30)))
        accepted |= {(kind, v, s): p for v, s, p in zip(codes.tolist(), rows["shape"].tolist(), chance.tolist(), strict=True) if p > 0.5}
    return accepted


def _chosen(spans: list, accepted: dict[tuple[int, int, int], float]) -> list[dict]:
    """Plain spans, and the likeliest of the proposed ones that overlap each other."""
    plain = [(s["start"], s["kind"], s["end"]) for s in spans if s["base"]]
    more = []
    for s in spans:
        chance = accepted.get((s["kind"], s["votes"], s["shape"]))
        if chance and not s["base"]:
            more.append((s["start"], s["kind"], s["end"], chance))
    # Left to right, a span replaces the one before it only if it is likelier, or as likely and longer.
    kept: list[tuple] = []
    for span in sorted(more):
        if not kept or kept[-1][2] <= span[0]:
            kept.append(span)
        elif (span[3], span[2] - span[0]) > (kept[-1][3], kept[-1][2] - kept[-1][0]):
            kept[-1] = span
    return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(plain + [s[:3] for s in kept])]


def find_personal_data(documents: DataFrame, text: str) -> DataFrame:
    """The documents' other columns, with ``plain_spans`` and ``spans``: arrays of kind, start and end.

    ``spans`` has the plain ones and those that the classifier adds. Places are in
    code points, ends exclusive; spans are in order of start, then kind. A null or
    empty text has none. Labelers and classifier learn from all documents: their
    votes and shapes form at most 4 * 3^5 * 2^6 patterns, whose counts are all that
    leaves the cluster.
    """

    @F.pandas_udf(SPAN_TYPE)
    def candidates(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(_found, na_action=None)

    others = [c for c in documents.columns if c != text]
    found = stored(documents.select(*others, candidates(F.col(text)).alias("_found")), "personal-data")
    each = found.select(F.explode("_found").alias("s")).select("s.*")
    accepted = accepted_patterns(each.groupBy("kind", "votes", "shape").agg(F.count("*").alias("n")).toPandas())

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def chosen(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for spans in batches:
            yield spans.map(lambda s: _chosen(s, accepted))

    def named(span: Column) -> Column:
        return F.struct(F.get(F.array(*map(F.lit, KINDS)), span["kind"]).alias("kind"), span["start"].alias("start"), span["end"].alias("end"))

    plain = F.transform(F.filter("_found", lambda s: s["base"]), named)
    return found.select(*others, plain.alias("plain_spans"), chosen(F.col("_found")).alias("spans"))
