"""Line-first quality rules: clean a text line by line, then judge what is left.

Each line is tested by itself for punctuation, navigation and boilerplate.
Failing lines are removed. A text that loses too much of itself is rejected
whole. Counts that describe the original text are returned beside the verdict.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

# What a finished sentence, heading or quotation ends with.
TERMINAL = re.compile(r"[.!?…:;。！？؟।][\"'”’»)\]]*$")
# A word that carries two or more marks in a row, as in "NOW!!" or "price.***".
STUFFED = re.compile(r"[!?#*$%&]{2,}")
# Marks that stand between the entries of a menu or a breadcrumb trail.
SEPARATORS = frozenset("| > » › • · /".split())
BOILERPLATE = re.compile(
    r"all rights reserved|cookie (?:policy|settings)|accept (?:all )?cookies|privacy policy|terms of (?:use|service)"
    r"|enable javascript|read more|click here|sign up|log in|subscribe to|share this|powered by|skip to content",
    re.IGNORECASE,
)

VERDICT_TYPE = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, lost double, kept boolean, clean_text string"
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; the defaults suit running prose in any language that marks its sentences."""

    min_words: int = 10  # shorter texts are rejected
    max_repeated: float = 0.2  # share of words inside repeated five-word windows
    max_stuffed: float = 0.3  # share of a line's words with doubled marks
    min_separators: int = 3  # menu separators in a line, and
    max_separated: float = 0.2  # their share of its words
    boilerplate_words: int = 20  # boilerplate phrases count in lines up to this long
    unfinished_words: int = 8  # lines shorter than this must end in punctuation
    max_lost: float = 0.5  # share of the text's word characters in removed lines


def line_passes(line: str, rules: LineRules) -> bool:
    """Whether one line that holds a word passes the three line rules."""
    words = line.split() or [line]
    if not SEPARATORS.isdisjoint(words):
        separators = sum(w in SEPARATORS for w in words)
        if separators >= rules.min_separators and separators > rules.max_separated * len(words):
            return False
    if len(words) < rules.unfinished_words and not TERMINAL.search(words[-1]):
        return False
    if STUFFED.search(line) and sum(bool(STUFFED.search(w)) for w in words) > rules.max_stuffed * len(words):
        return False
    return not (len(words) <= rules.boilerplate_words and BOILERPLATE.search(line))


def repeated_words(words: list, window: int = 5) -> int:
    """Words covered by windows of ``window`` words that occur twice or more, the first occurrence included."""
    windows = list(zip(*(words[i:] for i in range(window)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for start, w in enumerate(windows):
        if counts[w] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def judge(text: str | None, rules: LineRules) -> tuple:
    """The counts, the verdict and the cleaned text of one text, in the order of ``VERDICT_TYPE``."""
    text = text or ""
    words = text.encode().split()  # bytes split at ASCII white space only
    word_chars = len(text) - sum(map(text.count, SPACES))
    seen: set[str] = set()
    duplicates = lost = 0
    kept_lines = []
    for line in text.split("\n"):
        if line.strip(SPACES):
            duplicates += line in seen
            seen.add(line)
            if not line_passes(line, rules):
                lost += len(line) - sum(map(line.count, SPACES))
                continue
        kept_lines.append(line)
    n_repeated = repeated_words(words)
    failed = len(words) < rules.min_words or n_repeated > rules.max_repeated * len(words)
    share = lost / word_chars if word_chars else 0.0
    kept = not failed and share <= rules.max_lost
    return (
        len(words), word_chars, sum(map(text.count, SYMBOLS)), duplicates, n_repeated,
        failed, share, kept, "\n".join(kept_lines),
    )


def quality_verdict(text: Column, rules: LineRules | None = None, with_text: bool = True) -> Column:
    """A struct (``VERDICT_TYPE``) that judges each text as a whole.

    A null text counts as empty: no words, rejected, with an empty cleaned
    text. ``clean_text`` is null if ``with_text`` is off, which spares its transfer.
    """
    rules = rules or LineRules()
    names = [field.split()[0] for field in VERDICT_TYPE.split(", ")]

    @F.pandas_udf(VERDICT_TYPE)
    def verdicts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame([judge(t, rules) for t in texts], columns=names)
            yield out if with_text else out.assign(clean_text=None)

    # Not deterministic for the planner only: a filter on the verdict must not run the rules a second time.
    return verdicts.asNondeterministic()(text)
