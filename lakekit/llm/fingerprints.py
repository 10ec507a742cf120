"""Bottom-k document fingerprints.

A fingerprint is the ``k`` smallest distinct hashes of all character shingles of a
text.  Fingerprints of parts merge into the fingerprint of the whole, and two of
them estimate how alike two texts are, how much of one lies in the other, and how
many distinct shingles a text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakekit.llm.text import mix, odd_multipliers

SKETCH_SIZE = 128
SHINGLE_CHARS = 8  # a power of two
BLOCK_CHARS = 1 << 20
_SCALE = float(2 ** 64)
_FACTORS = odd_multipliers(SHINGLE_CHARS, seed=17)


def shingle_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of every ``SHINGLE_CHARS`` characters in a row, from hashes of half as many."""
    hashes, width = codes.astype(np.uint64), 1
    while width < SHINGLE_CHARS:
        hashes = hashes[:-width] * _FACTORS[width] + hashes[width:]
        width *= 2
    return mix(hashes)


def smallest(hashes: np.ndarray, size: int) -> np.ndarray:
    """The least distinct hashes, sorted; only about as many as needed are compared."""
    share = 4 * size / max(1, len(hashes))
    while share < 1:
        kept = np.unique(hashes[hashes < np.uint64(share * _SCALE)])
        if len(kept) >= size:
            return kept[:size]
        share *= 8
    return np.unique(hashes)[:size]


def sketch_text(text: str | None, size: int = SKETCH_SIZE) -> np.ndarray:
    """The sorted bottom-k hashes of a text; one shorter than a shingle counts as one.

    Very long texts are sketched in overlapping blocks that are merged, so memory
    stays bounded by the text itself.
    """
    if not text:
        return np.zeros(0, np.uint64)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if len(codes) < SHINGLE_CHARS:
        codes = np.concatenate([codes, np.full(SHINGLE_CHARS - len(codes), 0x110000, np.uint32)])
    kept = [smallest(shingle_hashes(codes[start:start + BLOCK_CHARS + SHINGLE_CHARS - 1]), size)
            for start in range(0, len(codes) - SHINGLE_CHARS + 1, BLOCK_CHARS)]
    return kept[0] if len(kept) == 1 else smallest(np.concatenate(kept), size)


def merge(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> np.ndarray:
    """The fingerprint of two parts together."""
    return np.unique(np.concatenate([a, b]))[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated Jaccard similarity; two texts without shingles are alike."""
    union = merge(a, b, size)
    if not len(union):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, True), union, True)) / len(union)


def distinct_shingles(sketch: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(sketch)) if len(sketch) < size else (size - 1) * _SCALE / float(sketch[-1])


def containment(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of the first text's shingles that the second one has."""
    if not len(a):
        return 1.0
    both = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return min(1.0, both / distinct_shingles(a, size))


def to_bytes(sketch: np.ndarray) -> bytes:
    return sketch.astype("<u8").tobytes()


def from_bytes(data: bytes | None) -> np.ndarray:
    return np.frombuffer(data or b"", "<u8")


def _fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([to_bytes(sketch_text(text.as_py())) for text in texts], pa.binary())


def _pairwise(estimate):
    def column(a: Column, b: Column) -> Column:
        def values(left: pa.Array, right: pa.Array) -> pa.Array:
            return pa.array([estimate(from_bytes(x.as_py()), from_bytes(y.as_py()))
                             for x, y in zip(left, right)], pa.float64())
        return F.arrow_udf(values, "double")(a, b)
    return column


def fingerprint(text: Column) -> Column:
    """The fingerprint of each whole text as binary; empty for a null or empty one."""
    return F.arrow_udf(_fingerprints, "binary")(text)


#: Columns that estimate the likeness of two fingerprint columns, and the share of
#: the first one's text that the second one's has.
fingerprint_resemblance = _pairwise(resemblance)
fingerprint_containment = _pairwise(containment)


def fingerprint_distinct(sketch: Column) -> Column:
    """Estimated number of distinct shingles behind a fingerprint column."""
    def values(sketches: pa.Array) -> pa.Array:
        return pa.array([distinct_shingles(from_bytes(x.as_py())) for x in sketches], pa.float64())
    return F.arrow_udf(values, "double")(sketch)


def merged_fingerprint(sketch: Column, size: int = SKETCH_SIZE) -> Column:
    """Aggregate: the fingerprint of all texts of a group together.

    Fingerprints are bounded, but their number in a group is not; for very large
    groups merge by a salted key first and then once more by the group.
    """
    def values(sketches: pa.Array) -> bytes:
        merged = np.zeros(0, np.uint64)
        for one in sketches:
            merged = merge(merged, from_bytes(one.as_py()), size)
        return to_bytes(merged)
    values.__annotations__ = {"sketches": pa.Array, "return": bytes}
    return F.arrow_udf(values, "binary")(sketch)
