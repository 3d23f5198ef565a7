"""Token ids in patched frame-of-reference blocks.

A file holds blocks of 128 ids. Each block stores its minimum, and the distances from it
packed at the width that nine tenths of them need; larger distances keep their low bits
there and put the rest in the block's exception list. After the blocks come the starts of
all blocks, the documents' keys and lengths, and a footer with the sizes of these lists.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np

BLOCK = 128
#: Share of a block's distances that fit the packed width.
FITTING = 0.9
_MAGIC = b"PFORIDS1"
_FOOTER = struct.Struct("<qqqq8s")  # where the lists begin, blocks, documents, ids
_HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "u1")])


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 128 values below 2**width as bytes, lowest bits first."""
    words = np.zeros((len(values), 2 * width), dtype="<u8")
    for lane in range(BLOCK if width else 0):
        word, shift = divmod(lane * width, 64)
        words[:, word] |= values[:, lane] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= values[:, lane] >> np.uint64(64 - shift)
    return words.view(np.uint8)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed).view("<u8")
    values = np.zeros((len(packed), BLOCK), dtype=np.uint64)
    for lane in range(BLOCK if width else 0):
        word, shift = divmod(lane * width, 64)
        values[:, lane] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            values[:, lane] |= words[:, word + 1] << np.uint64(64 - shift)
    return values & np.uint64((1 << width) - 1)


def encode_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The blocks of ``ids`` and each block's start. A short last block is filled up with its last id."""
    if not len(ids):
        return b"", np.empty(0, np.int64)
    blocks = np.pad(ids.astype(np.uint64), (0, -len(ids) % BLOCK), mode="edge").reshape(-1, BLOCK)
    least = blocks.min(axis=1)
    over = blocks - least[:, None]
    fitting = np.partition(over, int(BLOCK * FITTING), axis=1)[:, int(BLOCK * FITTING)]
    widths = np.frexp(fitting.astype(np.float64))[1].astype(np.int64)  # bits of the percentile
    high = over >> widths.astype(np.uint64)[:, None]
    rows, places = np.nonzero(high)
    counts = np.bincount(rows, minlength=len(blocks))
    sizes = _HEAD.itemsize + widths * (BLOCK // 8) + 5 * counts
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), dtype=np.uint8)
    heads = np.empty(len(blocks), dtype=_HEAD)
    heads["least"], heads["width"], heads["exceptions"] = least, widths, counts
    out[starts[:, None] + np.arange(_HEAD.itemsize)] = heads.view(np.uint8).reshape(len(blocks), -1)
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        low = over[own] & np.uint64((1 << width) - 1)
        out[starts[own, None] + _HEAD.itemsize + np.arange(width * (BLOCK // 8))] = _pack(low, width)
    nth = np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]
    lists = (starts + _HEAD.itemsize + widths * (BLOCK // 8))[rows]
    out[lists + nth] = places
    out[(lists + counts[rows] + 4 * nth)[:, None] + np.arange(4)] = high[rows, places].astype("<u4").view(np.uint8).reshape(-1, 4)
    return out.tobytes(), starts


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """Ids of whole blocks; ``starts`` are relative to ``data``."""
    raw = np.frombuffer(data, dtype=np.uint8)
    heads = raw[starts[:, None] + np.arange(_HEAD.itemsize)].copy().view(_HEAD).ravel()
    widths, counts = heads["width"].astype(np.int64), heads["exceptions"].astype(np.int64)
    values = np.empty((len(starts), BLOCK), dtype=np.uint64)
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        values[own] = _unpack(raw[starts[own, None] + _HEAD.itemsize + np.arange(width * (BLOCK // 8))], width)
    rows = np.repeat(np.arange(len(starts)), counts)
    nth = np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]
    lists = (starts + _HEAD.itemsize + widths * (BLOCK // 8))[rows]
    high = raw[(lists + counts[rows] + 4 * nth)[:, None] + np.arange(4)].copy().view("<u4").ravel()
    values[rows, raw[lists + nth]] |= high.astype(np.uint64) << widths[rows].astype(np.uint64)
    return (values + heads["least"].astype(np.uint64)[:, None]).astype("<u4").ravel()


class BlockWriter:
    """Writes documents' ids to a binary stream, a bounded number of blocks at a time."""

    def __init__(self, stream, ids_at_once: int = 1 << 20):
        self._stream, self._at_once = stream, ids_at_once // BLOCK * BLOCK
        self._waiting, self._count, self._position = [], 0, 0
        self._starts, self._keys, self._lengths = [], [], []

    def add(self, key: int | None, ids: np.ndarray) -> None:
        self._keys.append(key)
        self._lengths.append(len(ids))
        self._waiting.append(ids)
        self._count += len(ids)
        if self._count >= self._at_once:
            ready = np.concatenate(self._waiting)
            whole = len(ready) // BLOCK * BLOCK
            self._write(ready[:whole])
            self._waiting, self._count = [ready[whole:]], len(ready) - whole

    def _write(self, ids: np.ndarray) -> None:
        data, starts = encode_blocks(ids)
        self._stream.write(data)
        self._starts.append(starts + self._position)
        self._position += len(data)

    def close(self) -> int:
        """Write the last ids and the lists; returns the number of ids in the file."""
        self._write(np.concatenate([np.empty(0, "<u4"), *self._waiting]))
        starts = np.concatenate(self._starts)
        keys = np.array([k or 0 for k in self._keys], dtype="<i8")
        known = np.array([k is not None for k in self._keys], dtype=np.uint8)
        for part in (starts.astype("<i8"), keys, np.array(self._lengths, dtype="<i8"), known):
            self._stream.write(part.tobytes())
        total = sum(self._lengths)
        self._stream.write(_FOOTER.pack(self._position, len(starts), len(keys), total, _MAGIC))
        self._stream.close()
        return total


def read_documents(file, blocks_at_once: int = 1 << 13) -> Iterator[tuple[int | None, np.ndarray]]:
    """(key, ids) of each document of a seekable binary file, in the order written."""
    size = file.seek(0, 2) or file.tell()
    file.seek(size - _FOOTER.size)
    lists, blocks, documents, total, magic = _FOOTER.unpack(file.read(_FOOTER.size))
    if magic != _MAGIC:
        raise ValueError("not a file of token blocks")
    file.seek(lists)
    starts = np.append(np.frombuffer(file.read(8 * blocks), "<i8"), lists)
    keys, lengths = (np.frombuffer(file.read(8 * documents), "<i8") for _ in range(2))
    known = np.frombuffer(file.read(documents), np.uint8)
    ready, block, left = np.empty(0, "<u4"), 0, total
    for key, length, there in zip(keys.tolist(), lengths.tolist(), known.tolist(), strict=True):
        parts, have = [ready], len(ready)
        while have < length:
            upto = min(block + blocks_at_once, blocks)
            file.seek(int(starts[block]))
            more = decode_blocks(file.read(int(starts[upto] - starts[block])), starts[block:upto] - starts[block])[:left]
            block, left, have = upto, left - len(more), have + len(more)
            parts.append(more)
        ready = np.concatenate(parts) if len(parts) > 1 else ready
        yield (key if there else None), ready[:length]
        ready = ready[length:]
