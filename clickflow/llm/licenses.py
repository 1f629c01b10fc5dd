"""Find licence notices in texts by patience alignment with templates.

Text and template are matched at words that each of them has once. The longest
series of such words that is in the same order in both is kept, and the gaps
between them are aligned the same way. The share of the template's words that
is matched, its coverage, bears small edits, missing phrases and filled-in names.
Words that tell licences apart bear none: all of a template's must be matched.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The conditions that all BSD licences share; further clauses follow them.
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the organization."
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)


def _gnu(kind: str, version: str) -> tuple[str, ...]:
    """The notices of a GNU licence: in one line, and as the head of a source file."""
    program = "library" if kind.startswith("Lesser") else "program"
    short = {"L": "LGPL", "A": "AGPL", "G": "GPL"}[kind[0]]
    return (
        f"This work is licensed under the GNU {kind}, version {version}.",
        f"This {program} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} "
        f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
        f"Licensed under the GNU {kind} {version}.",
        f"Licensed under the {short}v{version}.",
    )


def _creative_commons() -> dict[str, tuple[str, ...]]:
    """The notices of all six licences in all their versions."""
    rights = {
        "BY": "Attribution",
        "BY-SA": "Attribution-ShareAlike",
        "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }
    return {
        f"CC-{code}-{version}": (
            f"Licensed under CC {code} {version}.",
            f"Licensed under a Creative Commons {title} {version} International License.",
            f"Licensed under a Creative Commons {title} {version} License.",
        )
        for code, title in rights.items()
        for version in ("4.0", "3.0", "2.5", "2.0", "1.0")
    }


# Notices by which works are put under common licences, by SPDX identifier; the texts are the licences' own.
NOTICES = {
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache 2.0 license.",
        "Apache License Version 2.0, January 2004",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at",
    ),
    "GPL-3.0": _gnu("General Public License", "3"),
    "GPL-2.0": _gnu("General Public License", "2"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1"),
    "AGPL-3.0": _gnu("Affero General Public License", "3"),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License.", "Released under the Simplified BSD License.", _BSD),
    "BSD-3-Clause": ("Licensed under the BSD 3-Clause License.", "Released under the New BSD License.", f"{_BSD} {_BSD_NAMES}"),
    "BSD-4-Clause": ("Licensed under the BSD 4-Clause License.", f"{_BSD} {_BSD_ADVERTISING} {_BSD_NAMES}"),
    "LicenseRef-BSD": ("Released under the BSD License.",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ),
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "Licensed under the Eclipse Public License, version 2.0.",
    ),
    "EPL-1.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
        "Licensed under the Eclipse Public License, version 1.0.",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "Zlib": (
        "Released under the zlib License.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
        "and redistribute it freely, subject to the following restrictions:",
    ),
    "Unlicense": (
        "Released under the Unlicense.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "CC0-1.0": (
        "Licensed under CC0 1.0.",
        "Released under the Creative Commons CC0 1.0 Universal License.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "GFDL-1.3": ("Licensed under the GNU Free Documentation License, Version 1.3",),
    "GFDL-1.2": ("Licensed under the GNU Free Documentation License, Version 1.2",),
    **_creative_commons(),
    "LicenseRef-reserved": ("All rights reserved.",),
}
# The headings that the full texts of licences begin with.
for _name, _heading in {
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "MPL-2.0": "Mozilla Public License Version 2.0 Definitions",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
}.items():
    NOTICES[_name] += (_heading,)
# Any licence can also be named by its identifier, the GNU ones with what holds for later versions.
for _name in [n for n in NOTICES if not n.startswith("LicenseRef-")]:
    _ids = [_name, *(f"{_name}{end}" for end in ("-only", "-or-later", "+") if "GPL" in _name)]
    NOTICES[_name] += tuple(f"{lead} {i}" for i in _ids for lead in ("SPDX-License-Identifier:", "License:", "Licensed under"))

# Words that tell a licence from others with nearly the same notice, besides the parts of its identifier and numbers.
NAMING = frozenset("gnu mozilla eclipse boost simplified new creative commons documentation".split())
# Words that make another licence of the one they are added to, so they may not stand in a gap either.
LIMITS = frozenset(
    "lesser library affero attribution noncommercial non-commercial sharealike share-alike noderivatives noderivs no-derivatives "
    "attribution-sharealike attribution-noderivatives attribution-noncommercial attribution-noncommercial-sharealike "
    "attribution-noncommercial-noderivatives nc nd sa by-nc by-nd by-sa by-nc-nd by-nc-sa".split()
)
# Spellings of the same word.
SAME = {f"{v}{n}{zero}": n for n in "1234" for v in ("", "v") for zero in ("", ".0")} | {"v2.1": "2.1", "licence": "license", "licenced": "licensed"}

MARKS = ".,;:!?\"'()[]{}<>*#/|“”‘’«»"
FOUND = "array<struct<license: string, coverage: double, start: int, end: int>>"


def notice_words(text: str) -> list[str]:
    """The words of a text in lower case and one spelling, without the marks around them."""
    return [SAME.get(w, w) for w in (w.strip(MARKS) for w in text.lower().split())]


def telling_words(name: str, template: list[str]) -> set[str]:
    """The words of a template without which a text is not under this licence."""
    own = NAMING | LIMITS | set(notice_words(name.replace("-", " ")))
    return {w for w in template if w in own or any(c.isdigit() for c in w)}


def _names_it(words: list[str], matched: list[tuple[int, int]], template: list[str], telling: set[str]) -> bool:
    """Whether all telling words are matched, and no word between the matched ones makes it another licence."""
    ours = {i for i, _ in matched}
    between = (words[i] for i in range(matched[0][0], matched[-1][0]) if i not in ours)
    return telling <= {template[j] for _, j in matched} and LIMITS.isdisjoint(between)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest series of pairs, in order of their first numbers, in which the second ones rise too."""
    tops: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        tops[pile : pile + 1] = [b]
        before.append(last[pile - 1] if pile else -1)
        last[pile : pile + 1] = [i]
    series, i = [], last[-1] if last else -1
    while i >= 0:
        series.append(pairs[i])
        i = before[i]
    return series[::-1]


def patience(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Matched places ``(in text, in template)``, in order."""
    matched: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        ours, theirs = Counter(text[a:b]), Counter(template[c:d])
        place = {w: i for i, w in enumerate(template[c:d], c) if theirs[w] == 1 and ours[w] == 1}
        anchors = _longest_rising([(i, place[w]) for i, w in enumerate(text[a:b], a) if w in place])
        matched += anchors
        edges = [(a - 1, c - 1), *anchors, (b, d)] if anchors else []
        gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False)]
    return sorted(matched)


def _aligned(
    words: list[str], first: int, reach: int, template: list[str], telling: set[str], need: int
) -> list[tuple[int, int]]:
    """Matched places from this word on, or none if too few match or they do not name the licence."""
    window = words[first : first + reach]
    matched = patience(window, template)
    if len(matched) < need or not _names_it(window, matched, template, telling):
        return []
    return [(first + i, j) for i, j in matched]


def scan(words: list[str], templates: list[tuple[str, list[str], set[str]]], least: float) -> list[tuple[str, float, int, int]]:
    """All places of a text that name a template's licence and cover at least this share of it; of those that overlap, the longest."""
    have, found = set(words), []
    for name, template, telling in templates:
        if not telling <= have:
            continue
        need = math.ceil(least * len(template))
        if sum(w in have for w in template) < need:
            continue
        own = set(template)
        places = [i for i, w in enumerate(words) if w in own]
        reach, free = math.ceil(1.5 * len(template)), 0
        for at, (first, last) in enumerate(zip(places, places[need - 1 :], strict=False)):
            if first < free or last - first >= reach:
                continue
            best = _aligned(words, first, reach, template, telling, need)
            if not best:
                continue
            # A stray word of the template before the notice begins the reach too early, so that the notice's end
            # can lie outside. Later beginnings that match as much in less space, or more, are better.
            end = best[-1][0]
            for later in range(at + 1, bisect_right(places, end)):
                size, space = len(best), best[-1][0] - best[0][0]
                if size == len(template) and space < size:
                    break
                if bisect_left(places, places[later] + reach) - later < size:
                    continue
                other = _aligned(words, places[later], reach, template, telling, need)
                if other and other[0][0] <= end and (len(other), space) > (size, other[-1][0] - other[0][0]):
                    best = other
            free = best[-1][0] + 1
            found.append((name, len(best) / len(template), best[0][0], free, len(best)))
    kept: list[tuple[str, float, int, int]] = []
    for name, coverage, start, end, _ in sorted(found, key=lambda m: (-m[4], -m[1], m[2], m[0])):
        if all(end <= k[2] or k[3] <= start for k in kept):
            kept.append((name, coverage, start, end))
    return sorted(kept, key=lambda m: m[2])


def license_notices(text: Column, notices: dict[str, tuple[str, ...]] | None = None, least: float = 0.8) -> Column:
    """The notices in each text (``FOUND``), with their first word and the one after their last.

    A null text has none, and neither has one without words.
    """
    worded = [(name, notice_words(t)) for name, texts in (notices or NOTICES).items() for t in texts]
    templates = [(name, words, telling_words(name, words)) for name, words in worded]

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ["license", "coverage", "start", "end"]
        for texts in batches:
            found = (scan(notice_words(t or ""), templates, least) for t in texts)
            yield pd.Series([[dict(zip(names, m, strict=True)) for m in ms] for ms in found], dtype=object)

    return find(text)
