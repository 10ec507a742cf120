"""Finds benchmark passages in documents by spaced seeds, changed words included.

A seed hashes a few of the words under a fixed mask and ignores the others, so that it
still matches when an ignored word was replaced.  The seeds of the benchmark are sent
to every worker; each document's seeds are looked up there, and around every hit the
two word sequences are laid side by side and compared with room for substitutions.
Documents are neither shuffled nor joined.

The benchmark is handled in blocks of bounded size, each of which scans the documents,
so that no broadcast grows with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from lakekit.llm.text import windows

#: Positions that count within eight words; the others may differ.
MASKS = ((0, 1, 2, 4, 7), (0, 1, 3, 6, 7), (0, 2, 3, 5, 6), (0, 3, 4, 5, 7))
LEAST_WORDS = 8
PASSAGE_WORDS = 13
#: Up to this length an item is compared as a whole: a changed word near an end would leave too short a run.
WHOLE_WORDS = 16
LEAST_EQUAL = 0.75
MISMATCH = 2
BLOCK_CHARS = 16_000_000
_TABLE_BITS = 22

MATCHES = "array<struct<item_id: long, start: int, length: int, equal: int>>"
_MATCH = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()),
                             ("length", pa.int32()), ("equal", pa.int32())]))
_WORD = re.compile(r"\w+")


def passage_words(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, without case and punctuation."""
    found = _WORD.findall((text or "").lower())
    return np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))


def _seeds(hashes: np.ndarray, mask: int) -> np.ndarray:
    return windows(hashes, MASKS[mask]) ^ np.uint64(mask)


class SeedIndex:
    """All seeds of a block of benchmark items, sorted, with the places they come from."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [item_id for item_id, _ in items]
        self.words = [passage_words(text) for _, text in items]
        seeds, places = [], []
        for item, hashes in enumerate(self.words):
            for mask in range(len(MASKS) if len(hashes) >= LEAST_WORDS else 0):
                found = _seeds(hashes, mask)
                seeds.append(found)
                places.append(np.stack([np.full(len(found), item), np.arange(len(found))], axis=1))
        self.seeds = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
        order = np.argsort(self.seeds, kind="stable")
        self.seeds = self.seeds[order]
        self.places = np.concatenate(places)[order] if places else np.zeros((0, 2), np.int64)
        # A small table answers most lookups: has any seed these low bits?
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self._slots(self.seeds)] = True

    @staticmethod
    def _slots(seeds: np.ndarray) -> np.ndarray:
        return (seeds & np.uint64((1 << _TABLE_BITS) - 1)).astype(np.int64)

    def matches(self, text: str | None) -> list[dict]:
        """The longest matching passage of every item that the text contains."""
        hashes = passage_words(text)
        diagonals = set()
        for mask in range(len(MASKS)):
            seeds = _seeds(hashes, mask)
            for at in np.flatnonzero(self.table[self._slots(seeds)]):
                low, high = np.searchsorted(self.seeds, seeds[at]), np.searchsorted(
                    self.seeds, seeds[at], side="right")
                diagonals.update((item, int(at) - place) for item, place in self.places[low:high].tolist())
        best: dict[int, tuple[int, int, int]] = {}
        for item, shift in sorted(diagonals):
            words = self.words[item]
            if len(words) <= WHOLE_WORDS:
                first, last = max(0, shift), min(len(hashes), shift + len(words))
                equal = int(np.count_nonzero(hashes[first:last] == words[first - shift:last - shift]))
                start, length, found = first, last - first, equal >= LEAST_EQUAL * len(words)
            else:
                equal, start, length = overlap(hashes, words, shift)
                found = length >= PASSAGE_WORDS and equal >= LEAST_EQUAL * length
            if found and equal > best.get(item, (0,))[0]:
                best[item] = equal, start, length
        return [{"item_id": self.ids[item], "start": start, "length": length, "equal": equal}
                for item, (equal, start, length) in sorted(best.items())]


def overlap(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """The best run of an item laid at word ``shift`` of a text.

    A replaced word counts against a run twice as much as an equal one counts for
    it.  Returns the number of equal words, the run's start in the text, its length.
    """
    first, last = max(0, shift), min(len(text), shift + len(item))
    same = text[first:last] == item[first - shift:last - shift]
    totals = np.concatenate([[0], np.cumsum(np.where(same, 1, -MISMATCH))])
    gains = totals - np.minimum.accumulate(totals)
    end = int(np.argmax(gains))
    start = int(np.argmin(totals[:end + 1]))
    return int(same[start:end].sum()), first + start, end - start


def benchmark_matches(spark: SparkSession, text: Column, benchmark: DataFrame,
                      block_chars: int = BLOCK_CHARS) -> Column:
    """For each whole text an array of ``item_id, start, length, equal``, counted in words.

    ``benchmark`` has ``item_id`` and ``text``.  An item is reported when at least 13 of
    its words follow each other in the text and three quarters or more of these are equal;
    an item of up to 16 words, when three quarters of all its words are.  Items of fewer than eight words, which occur by
    chance, and null ones match nothing, and so do null and empty texts.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_chars))
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast([tuple(row) for row in own.collect()])
        found.append(_lookup(shared)(text))
    return found[0] if blocks == 1 else reduce(F.concat, found)


def _lookup(shared):
    def lookup(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = SeedIndex(shared.value)
        for texts in batches:
            yield pa.array([index.matches(text.as_py()) for text in texts], _MATCH)
    return F.arrow_udf(lookup, MATCHES)


def without_benchmark(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
                      text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark passage; all columns stay."""
    return docs.where(F.size(benchmark_matches(spark, F.col(text), benchmark)) == 0)
