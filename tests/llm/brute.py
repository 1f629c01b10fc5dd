"""Plain definitions of the corpus operators' results, for small inputs."""

from __future__ import annotations

import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Texts made up for the tests: null, empty, white space only, repeats, ties, several scripts, one long word.
ODD_TEXTS = [
    None, "", "   \n\t ", "one", "one", "one two", "ONE two", "a b c d e f g h i j k l m n o p",
    "a b c d e f g h i j k l m n o q", "same " * 60, "same " * 60, "x" * 5000, "é漢字 😀 ß\u00a0nbsp\u2003em",
    "first line here.\nfirst line here.\n\nlast line here.", "Home | About | Contact | Login | Help", "tab\tand\vvertical\fform\r\nfeed",
]


def base_counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def simhash(text, shingle=3):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    parts = [words[i : i + shingle] for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(" ".join(p).encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, most=3):
    """{id: smallest id reachable} from {id: fingerprint}."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= most:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in prints}
