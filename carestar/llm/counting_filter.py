"""Counting quotient filters: compact, lossless counters that merge by sorting.

A key of a given number of bits is permuted by an invertible mix, which spreads any set of
keys evenly. The upper bits of the permuted key, the quotient, are stored as run lengths;
the lower bits, the remainder, are stored in full. So a filter gives back each key and its exact
count. Permuted keys are in ascending order, and filters of different shards merge like sorted
runs.
"""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15  # odd, so multiplying by it modulo a power of two can be undone
#: Counts from here on are kept in a list of exceptions.
_LARGE = 255


def _mixed(keys: np.ndarray, bits: int, factor: int) -> np.ndarray:
    half, mask = np.uint64((bits + 1) // 2), np.uint64((1 << bits) - 1)
    with np.errstate(over="ignore"):
        keys = (keys ^ (keys >> half)) * np.uint64(factor) & mask
        return keys ^ (keys >> half)


def permute(keys: np.ndarray, bits: int) -> np.ndarray:
    """Spread unsigned keys below 2**``bits`` evenly over this range, each to a place of its own."""
    return _mixed(keys, bits, _FACTOR)


def restore(permuted: np.ndarray, bits: int) -> np.ndarray:
    """The keys that ``permute`` turned into these values."""
    return _mixed(permuted, bits, pow(_FACTOR, -1, 1 << 64))


def count_sorted(permuted: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order and the sum of their counts (1 each by default)."""
    if not len(permuted):
        return permuted, np.zeros(0, np.int64)
    order = np.argsort(permuted, kind="stable") if counts is not None else None
    ordered = np.sort(permuted) if order is None else permuted[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return ordered[first], np.diff(np.append(first, len(ordered))) if order is None else np.add.reduceat(counts[order], first)


def encode(permuted: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """A filter of distinct ascending permuted keys below 2**``bits`` with their counts.

    Layout: number of keys and of large counts, bits of quotient and remainder, run lengths in
    unary, remainders byte by byte, counts of one byte, then the large counts.
    """
    total = len(permuted)
    upper = min(max(total.bit_length() - 1, 1), bits)
    quotients = (permuted >> np.uint64(bits - upper)).astype(np.int64)
    runs = np.zeros(total + (1 << upper), np.uint8)
    runs[quotients + np.arange(total)] = 1  # a one for each key, a zero after each quotient
    remainders = permuted & np.uint64((1 << (bits - upper)) - 1)
    planes = remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : (bits - upper + 7) // 8]
    large = np.flatnonzero(counts >= _LARGE)
    return b"".join((
        np.array([total, len(large), upper, bits - upper], "<u4").tobytes(), np.packbits(runs).tobytes(), planes.T.tobytes(),
        np.minimum(counts, _LARGE).astype(np.uint8).tobytes(), counts[large].astype("<i8").tobytes(),
    ))


def decode(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The distinct permuted keys of a filter in ascending order, and their counts."""
    total, exceptions, upper, lower = np.frombuffer(data, "<u4", 4).tolist()
    at, length = 16, total + (1 << upper)
    runs = np.unpackbits(np.frombuffer(data, np.uint8, (length + 7) // 8, at), count=length)
    at += (length + 7) // 8
    quotients = (np.flatnonzero(runs) - np.arange(total)).astype(np.uint64)
    width = (lower + 7) // 8
    planes = np.zeros((total, 8), np.uint8)
    planes[:, :width] = np.frombuffer(data, np.uint8, width * total, at).reshape(width, total).T
    at += width * total
    counts = np.frombuffer(data, np.uint8, total, at).astype(np.int64)
    counts[counts == _LARGE] = np.frombuffer(data, "<i8", exceptions, at + total)
    return (quotients << np.uint64(lower)) | planes.view("<u8").ravel(), counts


def merge(filters: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of several filters."""
    parts = [decode(f) for f in filters]
    return count_sorted(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))
