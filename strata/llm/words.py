"""Hashes of words and of byte ranges, computed for whole Arrow batches at once.

Words are maximal runs of characters other than space and the control characters 9 to 13,
with A-Z lower-cased. Hashes are polynomials in 64-bit arithmetic over a random value per
byte, read from prefix sums, so the hash of any byte range costs one subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BATCH_BYTES = 1 << 18
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SPACE = np.array([c == 32 or 9 <= c <= 13 for c in range(256)])
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: tuple[np.ndarray, np.ndarray] | None = None


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = max(n, BATCH_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = tables[0], tables[1]
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of each 64-bit value over all of its bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class RangeHashes:
    """Hashes of any byte ranges of one buffer: equal ranges have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.powers, inverse = _power_tables(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_VALUES[data] * inverse[:n], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.powers[start]


def text_slices(texts: pa.Array, most: int = BATCH_BYTES) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Cuts an array of texts into (first row, end row, UTF-8 bytes, row offsets).

    A slice holds about ``most`` bytes, or one longer text. NULL counts as empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        end = min(end, len(texts))
        lo, hi = int(offsets[row]), int(offsets[end])
        yield row, end, data[lo:hi].to_pybytes() if hi > lo else b"", offsets[row : end + 1] - lo
        row = end


@dataclass
class Words:
    """The words of some rows: their hashes, byte ranges, and where each row's words begin."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    rows: np.ndarray  # the words of row i are rows[i] to rows[i + 1]


def words_of(data: bytes, offsets: np.ndarray) -> Words:
    a = np.frombuffer(data.translate(LOWER), np.uint8)
    inside = ~SPACE[a]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    # Rows follow each other without a space between them.
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(a))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(mix(RangeHashes(a)(start, end)), start, end, np.searchsorted(start, offsets))
