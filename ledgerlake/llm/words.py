"""Words of many texts at once: bounds and 64-bit hashes from one pass over an Arrow batch.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Hashes come from prefix sums of a polynomial in the bytes, so any stretch of
text (a word, or the first bytes of one) is hashed without a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed together.  A longer text takes little more than its bytes and some numbers for each word.
SLICE_BYTES = 2_000_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, so that sums of them do not cancel."""
    x = values ^ (values >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a number, modulo 2 ** 64."""
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]), dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, SLICE_BYTES), _powers(_BASE_INVERSE, SLICE_BYTES)


class Words:
    """The words of consecutive texts: ``starts``/``ends`` in bytes, ``first[i]:first[i + 1]`` of text i."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = _LOWER[data]
        n = len(data)
        inside = np.concatenate([[False], ~_SPACE[data], [False]])
        edge = np.zeros(n + 1, dtype=bool)
        edge[offsets] = True
        self.starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        self.ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self._sums: np.ndarray | None = None

    def _sums_at(self, places: np.ndarray) -> np.ndarray:
        """The polynomial's sum over all bytes before each place; places ascend.  One slice is summed at a time."""
        if len(self.data) < SLICE_BYTES and self._sums is not None:
            return self._sums[places]
        found, before = np.empty(len(places), np.uint64), np.uint64(0)
        for i, begin in enumerate(range(0, len(self.data) + 1, SLICE_BYTES)):
            part = self.data[begin:begin + SLICE_BYTES]
            sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUES[part] * _UP[:len(part)], dtype=np.uint64)])
            sums = sums * np.uint64(pow(_BASE, begin, 1 << 64)) + before
            first, last = np.searchsorted(places, [begin, begin + SLICE_BYTES])
            found[first:last] = sums[places[first:last] - begin]
            before = sums[-1]
            self._sums = sums if len(self.data) < SLICE_BYTES else None
        return found

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A hash of each word, or of its first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        sums = self._sums_at(ends) - self._sums_at(self.starts)
        slices = np.array([pow(_BASE_INVERSE, i * SLICE_BYTES, 1 << 64)
                           for i in range(len(self.data) // SLICE_BYTES + 1)], np.uint64)
        return mixed(sums * _DOWN[self.starts % SLICE_BYTES] * slices[self.starts // SLICE_BYTES])


def word_slices(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    """``(index of the first text, Words)`` for slices of a string column; NULL counts as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield at, Words(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to
