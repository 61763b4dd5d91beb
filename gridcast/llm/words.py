"""Words of many texts at once, on Arrow's byte buffers.

A word is a run of bytes other than space and the control characters from tab
to carriage return. Each is known by a 64-bit hash of its bytes, so that texts
of any length become plain numpy arrays without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_BYTE_CODES = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
# An odd factor of the form 8k + 3: high powers of two never divide its powers' differences.
_FACTOR = 0x9E3779B97F4A7C13
_INVERSE = pow(_FACTOR, -1, 2**64)
#: Longer words don't rely on the factor's powers: patterns such as abba baab, doubled
#: until they have a thousand letters, would share a hash with their opposite.
LONG_WORD = 128


def mix64(x: np.ndarray) -> np.ndarray:
    """Spreads each number's bits over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(factor: int, n: int, known: dict = {}) -> np.ndarray:
    if len(known.get(factor, ())) < n:
        steps = np.full(max(n, BLOCK + 1), factor, np.uint64)
        steps[0] = 1
        known[factor] = np.cumprod(steps)
    return known[factor][:n]


def _long_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Sums in which each place in a word has an unrelated factor of its own."""
    out, k, sizes = np.empty(len(starts), np.uint64), 0, ends - starts
    total = np.cumsum(sizes)
    while k < len(starts):
        last = max(k + 1, int(np.searchsorted(total, total[k] - sizes[k] + BLOCK, "right")))
        heads = total[k:last] - sizes[k:last] - (total[k] - sizes[k])
        place = np.arange(total[last - 1] - total[k] + sizes[k]) - np.repeat(heads, sizes[k:last])
        letters = codes[data[place + np.repeat(starts[k:last], sizes[k:last])]]
        out[k:last] = np.add.reduceat(letters * mix64(mix64(place.astype(np.uint64) + np.uint64(1))), heads)
        k = last
    return out


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors such that (sums[b] - sums[a]) * factors[a] is a hash of data[a:b]."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_FACTOR, len(data)), out=sums[1:])
    return sums, _powers(_INVERSE, len(data) + 1)


@dataclass
class Texts:
    """Some documents' bytes: document i has data[bounds[i]:bounds[i + 1]]."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Words:
    """Word k covers bytes starts[k]:ends[k]; document i has words of[i]:of[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    of: np.ndarray
    hashes: np.ndarray

    @property
    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.of) - 1), np.diff(self.of))


def texts(column: pa.Array, size: int = 2 * BLOCK) -> Iterator[Texts]:
    """The column's texts in groups of about ``size`` bytes, at least one each; NULL is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        yield Texts(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    out, k = np.empty(len(starts), np.uint64), 0
    while k < len(starts):
        last = max(k + 1, int(np.searchsorted(ends, starts[k] + BLOCK, "right")))
        low, n = starts[k], int(ends[last - 1] - starts[k])
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[data[low:low + n]] * _powers(_FACTOR, n), out=sums[1:])
        begin = starts[k:last] - low
        out[k:last] = (sums[ends[k:last] - low] - sums[begin]) * _powers(_INVERSE, n)[begin]
        k = last
    long = np.flatnonzero(ends - starts > LONG_WORD)
    if len(long):
        out[long] = _long_hashes(data, starts[long], ends[long], codes)
    return mix64(out)


def words(t: Texts, lower: bool = False, between: np.ndarray = SPACE) -> Words:
    """All words of the texts; ``lower`` folds A-Z first. ``between`` tells of every byte
    whether it separates words."""
    inside = ~between[t.data]
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    full = np.diff(t.bounds) > 0
    heads, tails = t.bounds[:-1][full], t.bounds[1:][full] - 1
    begin[heads], end[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
    codes = _BYTE_CODES[LOWER] if lower else _BYTE_CODES
    return Words(starts, ends, np.searchsorted(starts, t.bounds), _hashes(t.data, starts, ends, codes))
