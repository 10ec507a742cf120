"""Licence notices in texts, found by patience alignment.

A template and a stretch of text are anchored on the words that occur once in both.  The
longest run of anchors in the same order is kept, and the gaps between them are aligned
in the same way.  The share of the template's words that find a partner is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Notices by SPDX identifier, without version numbers where several are in use.
NOTICES = {
    "MIT": ("Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without "
            "restriction"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0",),
    "GPL": ("licensed under the GNU General Public License",
            "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    "CC-BY-NC": ("Licensed under CC BY-NC",),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License, v. 2.0",),
}
#: One word in so many may be missing or replaced.
WORDS_PER_EDIT = 8
LOOSENESS = 1.5

FOUND = "array<struct<license: string, start: int, length: int, coverage: double>>"
_FOUND = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("length", pa.int32()),
                             ("coverage", pa.float64())]))
_WORD = re.compile(r"\w+")


def split(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by the first number, in which the second one grows too."""
    tops: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        before[i] = last[pile - 1] if pile else -1
        tops[pile:pile + 1], last[pile:pile + 1] = [value], [i]
    found, i = [], last[-1] if last else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of equal words of two texts in the same order, by patience alignment."""
    found, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        places = {word: i for i, word in enumerate(b[b0:b1], b0) if in_b[word] == 1}
        anchors = longest_increasing([(i, places[word]) for i, word in enumerate(a[a0:a1], a0)
                                      if in_a[word] == 1 and word in places])
        if anchors:
            found += anchors
            ends = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(x + 1, y, p + 1, q) for (x, p), (y, q) in zip(ends, ends[1:])]
    return sorted(found)


class NoticeScanner:
    """Looks for every template around the words that a match cannot do without."""

    def __init__(self, notices: dict[str, tuple[str, ...]]):
        self.templates = [(name, split(text)) for name, texts in notices.items() for text in texts]
        self.keys: dict[str, set[int]] = {}
        for i, (_, template) in enumerate(self.templates):
            # More words than may be missing: at least one of them is in any match.
            for word in sorted(template, key=len, reverse=True)[:len(template) // WORDS_PER_EDIT + 1]:
                self.keys.setdefault(word, set()).add(i)

    def scan(self, text: str | None) -> list[dict]:
        words = split(text)
        near: dict[int, list[int]] = {}
        for at, word in enumerate(words):
            if word in self.keys:
                for i in self.keys[word]:
                    near.setdefault(i, []).append(at)
        found = {}
        for i, positions in near.items():
            name, template = self.templates[i]
            room = int(LOOSENESS * len(template))
            for at in positions:
                first = max(0, at - room)
                pairs = align(words[first:at + room + 1], template)
                needed = len(template) - len(template) // WORDS_PER_EDIT
                if len(pairs) < needed:
                    continue
                start, length = first + pairs[0][0], pairs[-1][0] - pairs[0][0] + 1
                if length <= LOOSENESS * len(template):
                    coverage = len(pairs) / len(template)
                    found[name, start] = {"license": name, "start": start, "length": length,
                                          "coverage": coverage}
        return [found[key] for key in sorted(found, key=lambda key: (key[1], key[0]))]


def license_notices(text: Column, notices: dict[str, tuple[str, ...]] | None = None) -> Column:
    """For each whole text an array of ``license, start, length, coverage``, counted in words.

    Every notice of a text is reported, repeated ones too.  A null or empty text has none.
    """
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = NoticeScanner(notices or NOTICES)
        for texts in batches:
            yield pa.array([scanner.scan(text.as_py()) for text in texts], _FOUND)
    return F.arrow_udf(scan, FOUND)(text)
