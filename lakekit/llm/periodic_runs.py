"""Runs of repeated word sequences inside a text, found with string synchronising sets.

A run is a stretch of words that repeats with a smallest period ``q`` at least four times,
is six or more words long, and cannot grow at either end without losing the period.

* Periods below ``SMALL`` words are read off directly: the text is compared with itself,
  shifted by each of them.
* Longer periods are searched at dyadic scales.  At scale ``t`` a hash of every ``t`` words
  selects positions by the ``2 t`` words that follow them alone, so equal passages select
  equal positions, at least one in each ``t`` words.  Two neighbouring selected positions
  with equal contexts propose their distance as a period between ``t`` and ``2 t``.
  Stretches of a small period select nothing there, since they are known already.
* Every proposed run is compared word by word, out to both ends.

A run with a period between ``t`` and ``2 t`` has at least ``4 t`` words, so it holds a
selected position and the one a period later: none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakekit.llm.text import mix, odd_multipliers

REPEATS = 4
LEAST_WORDS = 6
SMALL = 8
_NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)
_LEFT = odd_multipliers(1, seed=12)[0]

Run = tuple[int, int, int]


def stretches(flags: np.ndarray, least: int) -> np.ndarray:
    """Start and end of each unbroken stretch of at least ``least`` true flags."""
    if np.count_nonzero(flags) < least:
        return np.zeros((0, 2), np.int64)
    edges = np.flatnonzero(np.diff(flags.view(np.int8), prepend=0, append=0)).reshape(-1, 2)
    return edges[edges[:, 1] - edges[:, 0] >= least]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each window, by doubling the window."""
    least, size = values, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    rest = width - size
    return np.minimum(least[:-rest], least[rest:]) if rest else least


def extent(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` whose words equal those one period later."""
    here, later = words[:-period], words[period:]
    start, end, block = at, at, 64
    while end < len(here):
        differ = np.flatnonzero(here[end:end + block] != later[end:end + block])
        if len(differ):
            end += int(differ[0])
            break
        end, block = min(end + block, len(here)), 2 * block
    block = 64
    while start:
        first = max(0, start - block)
        differ = np.flatnonzero(here[first:start] != later[first:start])
        if len(differ):
            start = first + int(differ[-1]) + 1
            break
        start, block = first, 2 * block
    return start, end


def proposed(hashes: np.ndarray, contexts: np.ndarray, scale: int, known: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """Positions and periods from ``scale`` to twice that, sorted by period and position.

    ``hashes`` are those of each ``scale`` words, ``contexts`` those of twice as many.
    """
    periodic = [(start, end - (scale - period) + 1) for period, found in known if 3 * period <= scale
                for start, end in found.tolist() if end - start >= scale - period]
    if periodic:
        hashes = hashes.copy()
        for start, end in periodic:
            hashes[start:end] = _NEVER
    least = sliding_least(hashes, scale + 1)
    chosen = np.flatnonzero(((hashes[:len(least)] == least) | (hashes[scale:] == least)) & (least != _NEVER))
    order = chosen[np.argsort(contexts[chosen], kind="stable")]
    equal = contexts[order[1:]] == contexts[order[:-1]]
    if not equal.any():
        return np.zeros((0, 2), np.int64)
    at, gap = order[:-1][equal], np.diff(order)[equal]
    pairs = np.stack([gap, at], axis=1)[(gap >= scale) & (gap < 2 * scale)]
    return pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]


def find_runs(words: np.ndarray) -> list[Run]:
    """Start, length and smallest period of every run among word numbers, by start, then period."""
    n, runs, known = len(words), {}, []
    for period in range(1, min(SMALL, n // REPEATS + 1)):
        found = stretches(words[period:] == words[:-period], max(LEAST_WORDS, 3 * period) - period)
        if len(found):
            known.append((period, found))
        for start, end in found.tolist():
            if end - start + period >= max(LEAST_WORDS, REPEATS * period):
                runs.setdefault((start, end + period), period)  # a multiple of the period fills the same place
    hashes, scale = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while REPEATS * max(scale, SMALL) <= n:
        doubled = mix(hashes[:-scale] * _LEFT + hashes[scale:])
        if scale >= SMALL:
            last = (0, 0, 0)
            for period, at in proposed(hashes, doubled, scale, known).tolist():
                if period == last[0] and last[1] <= at < last[2]:
                    continue
                start, end = extent(words, at, period)
                last = period, start, end
                if end - start + period >= REPEATS * period:
                    runs.setdefault((start, end + period), period)
        hashes, scale = doubled, 2 * scale
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def repeated(runs: list[Run], n: int) -> np.ndarray:
    """Which of ``n`` words lie in a run after its first period."""
    edges = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return np.cumsum(edges[:-1]) > 0


def collapse(text: bytes | None) -> tuple[list[Run], bytes]:
    """The runs of a text, and its words without the repeats, joined by one space."""
    found = (text or b"").split()
    numbers = {word: i for i, word in enumerate(dict.fromkeys(found))}
    runs = find_runs(np.fromiter(map(numbers.__getitem__, found), np.int64, len(found)))
    if runs:
        found = [word for word, drop in zip(found, repeated(runs, len(found)).tolist()) if not drop]
    return runs, b" ".join(found)


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(text: Column) -> Column:
    """``runs`` (start, length and period in words) and ``collapsed``, the text without their repeats.

    Words are parted by spaces and the control characters 9 to 13 and compared exactly.  Of each
    run, ``collapsed`` keeps the first period.  A null or blank text has no runs and an empty
    ``collapsed``.  Texts of any length are searched whole; each row counts for itself.
    """
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [collapse(text.as_py()) for text in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([[dict(zip(("start", "length", "period"), run)) for run in runs] for runs, _ in found],
                          RUNS), pa.array([kept for _, kept in found], pa.binary()).cast(pa.string())],
                ["runs", "collapsed"])

    return F.arrow_udf(find, "runs array<struct<start long, length long, period long>>, collapsed string")(
        text.cast("binary"))
