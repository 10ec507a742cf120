"""Strictly increasing integers in about two bits each plus the logarithm of their spacing.

The low bits of every value are packed side by side.  The high bits only ever grow, so
they are kept as monotone pointers: a one for each value and a zero for each step of the
high part.  All lookups work on whole arrays of queries.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64


def _pack(bits: np.ndarray) -> np.ndarray:
    """Little-endian bits as 64-bit words, with a spare word for reads across the end."""
    packed = np.packbits(bits, bitorder="little")
    return np.concatenate([packed, np.zeros(-len(packed) % 8 + 16, np.uint8)]).view(_U)


def _read(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The 64 bits from any bit position on."""
    word, shift = at >> 6, (at & 63).astype(_U)
    return (words[word] >> shift) | ((words[word + 1] << _U(1)) << (_U(63) - shift))


def _select(x: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The position of the set bit number ``rank`` in each word."""
    place = np.zeros(len(x), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        below = np.bitwise_count(x & _U((1 << width) - 1)).astype(np.int64)
        beyond = rank >= below
        rank = np.where(beyond, rank - below, rank)
        x = np.where(beyond, x >> _U(width), x)
        place += np.where(beyond, width, 0)
    return place


def encode(values: np.ndarray, universe: int) -> dict[str, np.ndarray]:
    """The arrays of a sequence of values below ``universe``."""
    width = max(0, int(universe // max(1, len(values))).bit_length() - 1)
    high = (values >> width).astype(np.int64)
    upper = np.zeros(len(values) + (universe >> width) + 2, bool)
    upper[high + np.arange(len(values))] = True
    low = [np.zeros(0, bool)]
    for start in range(0, len(values), 1 << 20):
        block = values[start:start + (1 << 20), None].astype(_U)
        low.append(((block >> np.arange(width, dtype=_U)) & _U(1)).astype(bool).ravel())
    packed = _pack(upper)
    zeros = 64 - np.bitwise_count(packed).astype(np.int64)
    return {"width": np.array([width]), "upper": packed, "low": _pack(np.concatenate(low)),
            "zeros": np.cumsum(zeros) - zeros}


def _zero(code: dict[str, np.ndarray], number: np.ndarray) -> np.ndarray:
    """The position of each numbered zero among the high bits."""
    word = np.searchsorted(code["zeros"], number, side="right") - 1
    return word * 64 + _select(~code["upper"][word], number - code["zeros"][word])


def find(code: dict[str, np.ndarray], values: np.ndarray) -> np.ndarray:
    """The index of each value, or -1: its successor is searched among those with its high part."""
    width = int(code["width"][0])
    mask = _U((1 << width) - 1)
    high, low = values >> width, values.astype(_U) & mask
    first = np.zeros(len(values), np.int64)
    later = high > 0
    first[later] = _zero(code, high[later] - 1) + 1 - high[later]
    last = end = _zero(code, high) - high
    open_ones = np.flatnonzero(first < last)
    last = last.copy()
    while len(open_ones):
        middle = (first[open_ones] + last[open_ones]) >> 1
        below = (_read(code["low"], middle * width) & mask) < low[open_ones]
        first[open_ones[below]] = middle[below] + 1
        last[open_ones[~below]] = middle[~below]
        open_ones = open_ones[first[open_ones] < last[open_ones]]
    found = np.full(len(values), -1)
    inside = np.flatnonzero(first < end)
    hit = inside[(_read(code["low"], first[inside] * width) & mask) == low[inside]]
    found[hit] = first[hit]
    return found
