"""Suffix arrays by induced sorting, with suffixes waiting in queues that spill to disk.

Suffixes that start at a local minimum are named by the text up to the next one, and their
order follows from the much shorter string of names. All others are induced: whenever a
suffix is taken in order, the suffix one symbol longer joins the queue of its first symbol.
Pushes arrive in order, so the queues together are a priority queue that only appends.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict

import numpy as np

#: Waiting suffixes held in memory before they go to disk.
IN_MEMORY = 1 << 23


class SuffixQueues:
    """First-in, first-out queues of suffix starts, one per first symbol."""

    def __init__(self, in_memory: int = IN_MEMORY):
        self._limit, self._held, self._file = in_memory, 0, None
        self._parts: dict[int, list] = defaultdict(list)

    def push(self, starts: np.ndarray, symbols: np.ndarray) -> None:
        """Append starts, in order, to the queues of their symbols."""
        order = np.argsort(symbols, kind="stable")
        starts, symbols = starts[order], symbols[order]
        cuts = np.flatnonzero(np.diff(symbols)) + 1
        for part, first in zip(np.split(starts, cuts), symbols[np.append(0, cuts)] if len(symbols) else (), strict=False):
            self._parts[int(first)].append(part)
        self._held += len(starts)
        if self._held > self._limit:
            self._spill()

    def _spill(self) -> None:
        self._file = self._file or tempfile.TemporaryFile()
        self._file.seek(0, 2)
        for parts in self._parts.values():
            for i, part in enumerate(parts):
                if isinstance(part, np.ndarray):
                    parts[i] = (self._file.tell(), len(part), part.dtype)
                    self._file.write(part.tobytes())
        self._held = 0

    def pop(self, symbol: int) -> np.ndarray:
        """All starts that wait for a symbol."""
        found = [np.empty(0, np.int64)]
        for part in self._parts.pop(symbol, []):
            if isinstance(part, tuple):
                self._file.seek(part[0])
                part = np.frombuffer(self._file.read(part[1] * part[2].itemsize), part[2])
            else:
                self._held -= len(part)
            found.append(part)
        return np.concatenate(found)


def _names(text: np.ndarray, rising: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Numbers for the text from each start to the next, in lexicographic order."""
    symbols = text.astype(np.uint64) * np.uint64(2) + rising + np.uint64(1)
    ends = np.append(starts[1:], starts[-1]) + 1
    names, open_, at = np.zeros(len(starts), np.int64), np.arange(len(starts)), 0
    while len(open_):
        key = np.zeros(len(open_), np.uint64)
        for i in range(at, at + 6):
            place = starts[open_] + i
            inside = place < ends[open_]
            key = key << np.uint64(10) | np.where(inside, symbols[np.minimum(place, len(text) - 1)], np.uint64(0))
        at += 6
        # Only names that are still shared by a longer part can change; room is left between names.
        order = np.lexsort((key, names[open_]))
        old, new = names[open_][order], key[order]
        fresh = np.append(True, (old[1:] != old[:-1]) | (new[1:] != new[:-1]))
        group = np.append(True, old[1:] != old[:-1])
        nth = np.arange(len(old)) - np.maximum.accumulate(np.where(fresh, np.arange(len(old)), 0))
        rank = np.arange(len(old)) - nth - np.maximum.accumulate(np.where(group, np.arange(len(old)), 0))
        names[open_[order]] = old + rank
        longer = starts[open_] + at < ends[open_]
        open_ = open_[longer]
        if len(open_):
            shared = np.bincount(names, minlength=len(names) + 1)[names[open_]] > 1
            whole = np.isin(names, names[open_[shared]])
            open_ = np.flatnonzero(whole)
    return names


def _order_of_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of the names, by at least ``depth`` names."""
    _, rank = np.unique(names, return_inverse=True)
    width = 1
    while width < depth and rank.max() < len(rank) - 1:
        after = np.zeros(len(rank), np.int64)
        after[:-width] = rank[width:] + 1
        _, rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)
        width *= 2
    return np.argsort(rank, kind="stable")


def suffix_array(text: np.ndarray, depth: int, in_memory: int = IN_MEMORY) -> np.ndarray:
    """Starts of all suffixes in order; suffixes equal over ``depth`` symbols may stand in any order.

    ``text`` holds numbers from 0 to 500 and ends with its only 0.
    """
    n = len(text)
    if n == 1:
        return np.zeros(1, np.int64)
    # A suffix rises if it is smaller than the next one; equal neighbours are of the same kind.
    differs = np.flatnonzero(text[:-1] != text[1:])
    rising = np.ones(n, bool)
    following = differs[np.searchsorted(differs, np.arange(n - 1))]
    rising[:-1] = text[following] < text[following + 1]
    minima = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    minima = minima[_order_of_names(_names(text, rising, minima), depth)]
    symbols = np.unique(text).tolist()
    own = SuffixQueues(in_memory)
    own.push(minima, text[minima])

    def induced(order: list[int], kind: bool, then: dict[int, np.ndarray] | SuffixQueues) -> dict[int, np.ndarray]:
        queues, taken = SuffixQueues(in_memory), {}
        for symbol in order:
            waves = [queues.pop(symbol)]
            while len(waves[-1]):
                longer = waves[-1][waves[-1] > 0] - 1
                waves.append(longer[(text[longer] == symbol) & (rising[longer] == kind)])
            taken[symbol] = np.concatenate(waves)
            others = then.pop(symbol) if isinstance(then, SuffixQueues) else then[symbol][::-1]
            longer = np.concatenate([taken[symbol], others])
            longer = longer[longer > 0] - 1
            longer = longer[(rising[longer] == kind) & (text[longer] != symbol)]
            queues.push(longer, text[longer])
        return taken

    falling = induced(symbols, False, own)
    risen = induced(symbols[::-1], True, falling)
    risen[0] = np.array([n - 1])
    return np.concatenate([part for symbol in symbols for part in (falling[symbol], risen[symbol][::-1])])


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix in ``order`` shares ``depth`` symbols with the one before it."""
    same = np.zeros(len(order), bool)
    windows = np.lib.stride_tricks.sliding_window_view(text, depth)
    maybe = np.flatnonzero(text[order[1:] + depth - 1] == text[order[:-1] + depth - 1]) + 1
    for first in range(0, len(maybe), 1 << 15):
        part = maybe[first : first + (1 << 15)]
        same[part] = (windows[order[part]] == windows[order[part - 1]]).all(axis=1)
    return same
