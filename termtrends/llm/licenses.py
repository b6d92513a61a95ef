"""License notices in texts, found by patience alignment with templates.

A template and a stretch of text are aligned on the words that occur once in each: the
longest run of them in the same order are fixed, and the gaps between are aligned in the
same way, where more words have become unique. The share of template words that find their
place is the coverage. Words that tell a license from its neighbours, such as its version,
must agree whatever the coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from termtrends.llm import wordscan
from termtrends.llm.frames import map_texts

#: Words that must stand in a notice if they stand in the template; so must all numbers but 0.
NAMES = ("apache", "boost", "bsd", "cc0", "eclipse", "isc", "mit", "mozilla", "unlicense", "zlib")
#: Words that must stand in both or in neither.
VARIANTS = ("affero", "lesser", "nc", "noncommercial", "nd", "noderivatives", "sa", "sharealike")


def _gnu(name: str, version: str, dated: str, work: str = "program") -> tuple[str, ...]:
    return (
        f"licensed under the GNU {name}, version {version}",
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
        f" as published by the Free Software Foundation, either version {version} of the License",
        f"GNU {name} Version {version}, {dated} Copyright (C)",
    )


def _creative_commons(short: str, name: str) -> dict[str, tuple[str, ...]]:
    """Both versions in use of one license, by identifier."""
    return {
        f"CC-{short}-3.0": (
            f"CC {short} 3.0",
            f"Licensed under CC {short} 3.0",
            f"licensed under a Creative Commons {name} 3.0 Unported License",
            f"Creative Commons Legal Code {name} 3.0 Unported",
        ),
        f"CC-{short}-4.0": (
            f"CC {short} 4.0",
            f"Licensed under CC {short} 4.0",
            f"licensed under a Creative Commons {name} 4.0 International License",
            f"the terms and conditions of this Creative Commons {name} 4.0 International Public License",
        ),
    }


_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met: Redistributions of source code must retain the above copyright notice, this list of"
    " conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,"
    " this list of conditions and the following disclaimer in the documentation and/or other materials provided with the"
    " distribution."
)

#: Common notices by SPDX identifier, and the passage by which the full text of each license is known.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004",
    ),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License", "Released under the BSD 2-Clause License", _BSD),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License",
        "Released under the BSD 3-Clause License",
        _BSD + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission.",
    ),
    "BSL-1.0": (
        "Distributed under the Boost Software License, Version 1.0",
        "Boost Software License Version 1.0 August 17th, 2003 Permission is hereby granted, free of charge",
    ),
    **_creative_commons("BY", "Attribution"),
    **_creative_commons("BY-NC", "Attribution-NonCommercial"),
    **_creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    **_creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    **_creative_commons("BY-ND", "Attribution-NoDerivatives"),
    **_creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC0-1.0": ("Released under CC0 1.0", "Creative Commons CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication"),
    "EPL-2.0": ("under the terms of the Eclipse Public License 2.0", "Licensed under the Eclipse Public License, version 2.0"),
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "ISC": (
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007", "library"),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0 1. Definitions",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish,"
        " use, compile, sell, or distribute this software",
    ),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to"
        " alter it and redistribute it freely, subject to the following restrictions",
    ),
}


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by the first value, in which the second rises too."""
    ends: list[int] = []
    last: list[int] = []
    before = []
    for i, (_, value) in enumerate(pairs):
        at = bisect_left(ends, value)
        before.append(last[at - 1] if at else -1)
        ends[at : at + 1], last[at : at + 1] = [value], [i]
    found, i = [], last[-1] if last else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


def align(template: list, text: list) -> list[tuple[int, int]]:
    """Places ``(in template, in text)`` of the words that patience alignment joins, in order."""
    matched, gaps = [], [(0, len(template), 0, len(text))]
    while gaps:
        a, b, c, d = gaps.pop()
        left, right = Counter(template[a:b]), Counter(text[c:d])
        place = {w: j for j, w in enumerate(text[c:d], c) if right[w] == 1}
        anchors = _increasing([(i, place[w]) for i, w in enumerate(template[a:b], a) if left[w] == 1 and w in place])
        if anchors:
            matched += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(matched)


def _words(texts: list[str] | pa.Array) -> wordscan.Words:
    data, offsets = wordscan.buffers(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))
    return wordscan.find_words(wordscan.lower_ascii(data), offsets, wordscan.NOT_ALPHANUMERIC)


def _distinct(found: dict[str, tuple]) -> dict[str, tuple]:
    """Without licenses whose place overlaps that of one with more aligned words."""

    def covers(x: tuple, y: tuple) -> bool:
        return x[0] * x[1] > y[0] * y[1] and -x[2] < -y[2] + y[3] and -y[2] < -x[2] + x[3]

    return {name: best for name, best in found.items() if not any(covers(x, best) for x in found.values())}


def _telling(text: str) -> set[int]:
    """Hashes of the words of a template that a notice must have."""
    found = [w for w in re.findall("[a-z0-9]+", text.lower()) if w in NAMES or w in VARIANTS or w.strip("0").isdigit()]
    return set(_words([" ".join(found)]).hash.tolist())


def _scan(templates: list[tuple[str, list[int], set[int]]], min_coverage: float):
    """Align only stretches that hold enough words of a template to reach the coverage."""
    table = np.unique(np.array([w for _, template, _ in templates for w in template], np.uint64))
    member = [np.isin(table, np.array(template, np.uint64)) for _, template, _ in templates]
    variants = set(_words([" ".join(VARIANTS)]).hash.tolist())

    def best_in(words: wordscan.Words, first: np.ndarray, at: np.ndarray, template: list[int], telling: set[int]):
        size = len(template)
        enough = int(np.ceil(min_coverage * size))
        stop = np.minimum(at + 2 * size, first[words.text[at] + 1])
        some = np.flatnonzero(at[enough - 1 :] < stop[: max(len(at) - enough + 1, 0)])
        for start, end in zip(at[some].tolist(), stop[some].tolist()):
            stretch = words.hash[start:end].tolist()
            if not telling.issubset(stretch):
                continue
            joined = align(template, stretch)
            if len(joined) >= min_coverage * size:
                (before, low), (last, high) = joined[0], joined[-1]
                place = stretch[max(low - before, 0) : high + size - last]
                if telling.issubset(place) and variants.intersection(stretch[low : high + 1]) == variants & telling:
                    yield int(words.text[start]), len(joined) / size, start + low, high - low + 1

    def work(rows: pa.RecordBatch, texts: pa.Array) -> list:
        words = _words(texts)
        first = np.searchsorted(words.text, np.arange(len(texts) + 1))
        found: list[dict] = [{} for _ in range(len(texts))]
        if len(words.hash) and len(table):
            code = np.minimum(np.searchsorted(table, words.hash), len(table) - 1)
            known = np.flatnonzero(table[code] == words.hash)
            code = code[known]
            for (name, template, telling), inside in zip(templates, member):
                for text, coverage, start, size in best_in(words, first, known[inside[code]], template, telling):
                    best = (coverage, len(template), -start, size)
                    found[text][name] = max(found[text].get(name, best), best)
        kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("words", pa.int32())]))
        rows_of = [
            [{"license": n, "coverage": c, "start": int(-s - first[i]), "words": w} for n, (c, _, s, w) in sorted(_distinct(f).items())]
            for i, f in enumerate(found)
        ]
        return [pa.array(rows_of, kind)]

    return work


def scan_licenses(
    docs: DataFrame, text_col: str = "text", templates: dict[str, tuple[str, ...]] = TEMPLATES, min_coverage: float = 0.85
) -> DataFrame:
    """``docs`` with ``licenses``: the license notices that each whole text contains.

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower case (A-Z).
    An ``SPDX-License-Identifier`` line with the license's name is one of its templates too.
    A license is listed once, in order of its name, if at least ``min_coverage`` of the
    words of one of its templates align with a stretch at most twice as long, that stretch
    has the template's ``NAMES`` and numbers and just its ``VARIANTS``, and no license with
    more aligned words overlaps that place. A full license text is known by one passage,
    and the place is that of the passage. ``coverage``,
    ``start`` (first word) and ``words`` are those of its best place: highest coverage,
    then longest template, then first. A text without notices, or null, has an empty list.
    """
    listed = [(name, text) for name, texts in templates.items() for text in (f"SPDX-License-Identifier: {name}", *texts)]
    words = _words([text for _, text in listed])
    prepared = [(name, words.hash[words.text == i].tolist(), _telling(text)) for i, (name, text) in enumerate(listed)]
    return map_texts(
        docs,
        text_col,
        lambda: _scan([p for p in prepared if p[1]], min_coverage),
        "licenses array<struct<license: string, coverage: double, start: int, words: int>>",
    )
