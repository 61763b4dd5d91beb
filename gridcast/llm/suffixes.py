"""Suffix sorting by induction, with queues that move to disk when they grow.

Only suffixes that start at a local minimum are sorted by comparison. The order of
all others follows: if two suffixes start alike, they are ordered as the suffixes
one symbol on. So sorted suffixes wait in a queue by their first symbol, and each
that leaves it adds the suffix before it."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from tempfile import TemporaryFile

import numpy as np

from gridcast.llm.words import prefix_sums

PIECE = 1 << 20


class SymbolQueue:
    """A priority queue of places in a text, by the symbol there; equal ones leave in
    the order they came. Beyond ``memory`` bytes, all that wait go to a temporary file."""

    def __init__(self, memory: int) -> None:
        self.memory, self.held, self.file = memory, 0, None
        self.waiting: dict[int, deque] = defaultdict(deque)

    def push(self, symbols: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(symbols, kind="stable")
        symbols, places = symbols[order], places[order]
        cuts = [0, *(np.flatnonzero(symbols[1:] != symbols[:-1]) + 1).tolist(), len(places)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                self.waiting[int(symbols[a])].append(places[a:b])
        self.held += places.nbytes
        if self.held > self.memory:
            self.spill()

    def spill(self) -> None:
        self.file = self.file or TemporaryFile()
        self.file.seek(0, 2)
        for parts in self.waiting.values():
            for k, part in enumerate(parts):
                if isinstance(part, np.ndarray):
                    parts[k] = (self.file.tell(), len(part))
                    self.file.write(part.tobytes())
        self.held = 0

    def load(self, part: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(part, np.ndarray):
            self.held -= part.nbytes
            return part
        self.file.seek(part[0])
        return np.frombuffer(self.file.read(8 * part[1]), np.int64)

    def take(self, symbol: int, last_first: bool = False) -> Iterator[np.ndarray]:
        """Everything under a symbol in pieces, with what is pushed there meanwhile."""
        parts = self.waiting[symbol]
        while parts:
            piece, n = [], 0
            while parts and n < PIECE:
                piece.append(self.load(parts.pop())[::-1] if last_first else self.load(parts.popleft()))
                n += len(piece[-1])
            yield np.concatenate(piece)


def falling(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is greater than the next one."""
    ends = np.flatnonzero(text[1:] != text[:-1])
    return np.append(np.repeat(text[ends] > text[ends + 1], np.diff(ends, prepend=-1)), False)


def induced(text: np.ndarray, falls: np.ndarray, minima: np.ndarray, memory: int) -> Iterator[np.ndarray]:
    """All suffixes but the last, greatest first, from the sorted ones at local minima."""
    queue, fallen = SymbolQueue(memory), SymbolQueue(memory)
    symbols = np.flatnonzero(np.bincount(text)).tolist()
    cuts = np.searchsorted(text[minima], np.arange(257))

    def push_before(places: np.ndarray, fall: bool) -> None:
        places = places[places > 0] - 1
        places = places[falls[places] == fall]
        queue.push(text[places], places)

    for symbol in symbols:
        for some in queue.take(symbol):
            fallen.push(text[some], some)
            push_before(some, True)
        push_before(minima[cuts[symbol]:cuts[symbol + 1]], True)
    for symbol in reversed(symbols):
        for some in queue.take(symbol):
            yield some
            push_before(some, False)
        for some in fallen.take(symbol, last_first=True):
            yield some
            push_before(some, False)


def sorted_suffixes(text: np.ndarray, depth: int, memory: int = 1 << 27) -> Iterator[np.ndarray]:
    """Where the suffixes of ``text`` start, greatest first, in pieces, sorted by at
    least their first ``depth`` symbols.

    ``text`` holds bytes, of which the last is smaller than all others. A first
    induction sorts the stretches between local minima. Their ranks form a shorter
    text, whose suffixes are sorted by doubling and start the second induction."""
    falls = falling(text)
    minima = np.flatnonzero(falls[:-1] & ~falls[1:]) + 1
    if not len(minima):
        return
    at_minimum = np.zeros(len(text), bool)
    at_minimum[minima] = True
    rough = minima[np.argsort(text[minima], kind="stable")]
    order = np.concatenate([*(x[at_minimum[x]] for x in induced(text, falls, rough, memory)), minima[-1:]])[::-1]
    total, inverse = prefix_sums(text)
    codes = (total[np.append(minima[1:], minima[-1]) + 1] - total[minima]) * inverse[minima]
    at = np.searchsorted(minima, order)
    ranks = np.empty(len(minima), np.int64)
    ranks[at] = np.cumsum(np.diff(codes[at], prepend=codes[at[:1]]) != 0)
    del total, inverse, codes, at, order
    known = 1
    while 2 * known < depth and ranks.max() < len(ranks) - 1:
        after = np.zeros_like(ranks)
        after[:-known] = ranks[known:]
        ranks = np.unique(ranks * len(ranks) + after, return_inverse=True)[1]
        known *= 2
    yield from induced(text, falls, minima[np.argsort(ranks, kind="stable")], memory)
