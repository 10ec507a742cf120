"""Shared text primitives: ASCII-lowered words, their 64-bit hashes, and word shingles.

A word is a run of bytes other than space and the control characters 9 to 13,
with A-Z lowered; everything else in a text, including other scripts, is kept as
it is.  Hashes depend only on the words, never on the process that computes them.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_EMPTY = np.zeros(0, np.uint64)


def words(text: str | bytes | None) -> list[bytes]:
    """The lowered words of a text; none for a null or blank one."""
    if not text:
        return []
    data = text if isinstance(text, bytes) else text.encode("utf-8")
    return data.translate(_LOWER).split()


def word_hashes(text: str | bytes | None) -> np.ndarray:
    """One unsigned 64-bit hash per word, in text order."""
    found = words(text)
    return np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Fixed pseudo-random odd 64-bit multipliers."""
    return np.random.Generator(np.random.PCG64(seed)).integers(
        0, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1)


_PLACES = odd_multipliers(64, seed=5)


def windows(hashes: np.ndarray, offsets: range | tuple[int, ...] | list[int]) -> np.ndarray:
    """A hash for each start position over the elements at ``start + offset``."""
    count = len(hashes) - offsets[-1]
    if count <= 0:
        return _EMPTY
    total = np.zeros(count, np.uint64)
    for place, offset in enumerate(offsets):
        total += hashes[offset:offset + count] * _PLACES[place]
    return mix(total)


def shingle_set(text: str | bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct shingle hashes of a text.

    A text with fewer than ``width`` words has one shingle, its whole word
    sequence; a text without words has none.
    """
    hashes = word_hashes(text)
    if 0 < len(hashes) < width:
        whole = np.uint64(xxh3_64_intdigest(hashes.tobytes(), len(hashes)))
        return np.array([whole])
    return np.unique(windows(hashes, range(width)))
