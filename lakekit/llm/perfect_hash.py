"""Minimal perfect hashes of words, with the words stored to tell strangers apart.

Each level deals the words that are left over to twice as many bits.  A word that is alone on
its bit stays there, the others go on to the next level.  The number of set bits before its own
is the slot of a word: a hash of n words has the slots 0 to n - 1 and takes about four bits a word.
The words themselves lie in the order of their slots, so a word that is not in the hash is noticed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from lakekit.llm.text import mix

_ONE = np.uint64(1)
_REST = np.uint64(63)


def digests(words: Sequence[bytes]) -> np.ndarray:
    """Two 64-bit hashes for each word."""
    return np.frombuffer(b"".join(map(xxh3_128_digest, words)), np.uint64).reshape(-1, 2)


def _places(hashes: np.ndarray, level: int, bits: int) -> np.ndarray:
    return mix(hashes[:, 0] + np.uint64(level) * (hashes[:, 1] | _ONE)) % np.uint64(bits)


@dataclass
class PerfectHash:
    levels: list[tuple[np.ndarray, np.ndarray]]  #: for each level its bits, and the slots used before each 64 of them
    words: pa.Array

    @classmethod
    def of(cls, words: Sequence[bytes]) -> PerfectHash:
        """The hash of distinct words."""
        levels, before, left = [], 0, np.arange(len(words))
        slots, hashes = np.zeros(len(words), np.int64), digests(words)
        while len(left):
            size = (2 * len(left) + 63) // 64 * 64
            places = _places(hashes[left], len(levels), size)
            alone = np.bincount(places.astype(np.int64), minlength=size) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            used = before + np.cumsum(np.bitwise_count(bits), dtype=np.int64) - np.bitwise_count(bits)
            levels.append((bits, used))
            settled = alone[places]
            slots[left[settled]] = cls._rank(levels[-1], places[settled])
            before, left = before + int(np.count_nonzero(settled)), left[~settled]
        return cls(levels, pa.array(words, pa.binary()).take(pa.array(np.argsort(slots))))

    @staticmethod
    def _rank(level: tuple[np.ndarray, np.ndarray], places: np.ndarray) -> np.ndarray:
        bits, used = level
        block = (places >> np.uint64(6)).astype(np.int64)
        lower = (_ONE << (places & _REST)) - _ONE
        return used[block] + np.bitwise_count(bits[block] & lower)

    def find(self, words: Sequence[bytes]) -> np.ndarray:
        """The slot of each word, or -1 for one that the hash does not have."""
        slots, left, hashes = np.full(len(words), -1), np.arange(len(words)), digests(words)
        for number, level in enumerate(self.levels):
            places = _places(hashes[left], number, 64 * len(level[0]))
            hit = (level[0][(places >> np.uint64(6)).astype(np.int64)] >> (places & _REST)) & _ONE > 0
            slots[left[hit]] = self._rank(level, places[hit])
            left = left[~hit]
        found = np.flatnonzero(slots >= 0)
        same = pc.equal(self.words.take(pa.array(slots[found])), pa.array([words[i] for i in found], pa.binary()))
        slots[found[~same.to_numpy(zero_copy_only=False)]] = -1
        return slots
