"""Fill bins of one size with items of few sizes: cutting stock by column generation.

The linear program over filling patterns starts with one pattern per size. A knapsack
problem, solved by dynamic programming on the sizes' current prices, finds the pattern
that saves most; the program ends once it is proven within a bin, or a thousandth, of the
optimum.
Whole parts of the solution are kept, and the few items left over are packed largest first.
All work depends on the number of sizes, not on the number of items.
"""

from __future__ import annotations

import numpy as np


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fits = int(np.searchsorted(sizes, room, side="right"))
        gains = prices[:fits] + value[room - sizes[:fits]]
        item = int(gains.argmax())
        if gains[item] > value[room - 1]:
            value[room], last[room] = gains[item], item
        else:
            value[room] = value[room - 1]
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
            continue
        pattern[last[room]] += 1
        room -= int(sizes[last[room]])
    return float(value[capacity]), pattern


def _relaxed(sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) of the linear program's solution and how often each is used."""
    patterns = np.diag((capacity // sizes).astype(float))
    costs = np.ones(len(sizes))
    inverse = np.diag(1 / np.diag(patterns))
    for _ in range(20 * len(sizes)):  # any turn's patterns are a valid plan
        # Plain sums: threads of a linear algebra library cost more than they save at this size.
        used, prices = np.einsum("ij,j->i", inverse, demand), np.einsum("i,ij->j", costs, inverse)
        if prices.min() < -1e-9:  # more of a size than needed is allowed: a column of its own
            column, cost = np.zeros(len(sizes)), 0.0
            column[int(prices.argmin())] = -1
        else:
            value, column = _best_pattern(sizes, prices, capacity)
            cost = 1.0
            bins = float((prices * demand).sum())
            if bins - bins / value <= max(1, tolerance * bins):  # no solution is below bins / value
                break
        entering = np.einsum("ij,j->i", inverse, column)
        ratios = np.where(entering > 1e-9, np.maximum(used, 0) / np.where(entering > 1e-9, entering, 1), np.inf)
        out = int(ratios.argmin())
        patterns[:, out], costs[out] = column, cost
        row = inverse[out] / entering[out]
        inverse -= np.outer(entering, row)
        inverse[out] = row
    real = costs > 0
    return patterns[:, real], np.maximum(np.einsum("ij,j->i", inverse, demand), 0)[real]


def fill_bins(demand: dict[int, int], capacity: int, tolerance: float = 1e-3) -> list[tuple[int, dict[int, int]]]:
    """(times, {size: items of it in a bin}) for bins that hold exactly all items.

    ``demand`` maps sizes from 1 to ``capacity`` to numbers of items; none gives no bins.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n > 0), dtype=np.int64)
    if not len(sizes):
        return []
    left = np.array([demand[int(s)] for s in sizes], dtype=np.int64)
    bins = []
    patterns, used = _relaxed(sizes, left.astype(float), capacity, tolerance)
    for column, times in sorted(zip(patterns.T.round().astype(np.int64), used, strict=True), key=lambda p: -p[1]):
        here = column > 0
        whole = min(int(times + 1e-6), int((left[here] // column[here]).min()))
        if whole > 0:
            bins.append((whole, {int(s): int(n) for s, n in zip(sizes[here], column[here], strict=True)}))
            left -= whole * column
    open_: list[list] = []  # [room, pattern]
    for i in range(len(sizes) - 1, -1, -1):
        size, n = int(sizes[i]), int(left[i])
        for bin_ in open_:
            take = min(n, bin_[0] // size)
            if take:
                bin_[0] -= take * size
                bin_[1][size] = take
                n -= take
        while n:
            take = min(n, capacity // size)
            open_.append([capacity - take * size, {size: take}])
            n -= take
    return bins + [(1, pattern) for _, pattern in open_]
