"""Byte-level BPE encoding and decoding on numpy matrices.

Words of similar length lie in the rows of one padded matrix. In each round every row
merges its leftmost pair of the lowest rank; rows without a pair left leave the matrix.
Ranks of pairs come from a hash table that is probed for all pairs at once.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.vocabularies import WordCache

#: How a text is cut before merging: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.int32(2**31 - 1)  # the rank of a pair that is no token
#: Pieces over this many bytes are merged alone.
LONG_PIECE = 256


class PairRanks:
    """Hash table with open addressing from pairs of token ids to the id of their merger."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            ranks[token[:i]] << 32 | ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self._bits = max(4, (2 * len(pairs)).bit_length())
        self._keys = np.full(1 << self._bits, -1, dtype=np.int64)
        self._ranks = np.full(1 << self._bits, _NONE, dtype=np.int32)
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        values = np.fromiter(pairs.values(), np.int32, len(pairs))
        slots = self._slots(keys)
        while len(keys):
            free = self._keys[slots] == -1
            self._keys[slots[free]] = keys[free]  # of several for one slot, the last stays
            placed = self._keys[slots] == keys
            self._ranks[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], self._next(slots[~placed])

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self._bits)).astype(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self._bits) - 1)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged id of each pair, or the largest int32 if it has none. Ids below 0 are padding."""
        keys = (left.astype(np.int64) << 32 | right.astype(np.int64)).ravel()
        found = np.full(len(keys), _NONE, dtype=np.int32)
        open_ = np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0))
        slots = self._slots(keys[open_])
        while len(open_):
            there = self._keys[slots]
            hit = there == keys[open_]
            found[open_[hit]] = self._ranks[slots[hit]]
            on = ~hit & (there != -1)
            open_, slots = open_[on], self._next(slots[on])
        return found.reshape(left.shape)


class ByteBpe:
    """Encoder and decoder of one rank table; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks, self._pairs = ranks, PairRanks(ranks)
        self._split = regex.compile(pattern)
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._words = WordCache(self._encode_words)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Read a file of lines ``base64(token) rank``."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}, pattern)

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each whole text (uint32); an empty text has none."""
        return (np.frombuffer(ids, dtype="<u4") for ids in self._words.encode_all(texts))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self._tokens.__getitem__, ids))

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        pieces = [[p.encode() for p in self._split.findall(word)] for word in words]
        ids = self.encode_pieces({p for word in pieces for p in word})
        for word in pieces:
            yield b"".join(map(ids.__getitem__, word))

    def encode_pieces(self, pieces: Iterable[bytes]) -> dict[bytes, bytes]:
        """Ids of each piece, as bytes of uint32. A piece that is a token is that token."""
        found, buckets = {}, {}
        for piece in pieces:
            if piece in self._ranks:
                found[piece] = np.uint32(self._ranks[piece]).tobytes()
            elif len(piece) > LONG_PIECE:
                found[piece] = self._merge_long(piece).astype("<u4").tobytes()
            else:
                buckets.setdefault((len(piece) - 1).bit_length(), []).append(piece)
        for bucket in buckets.values():
            width = max(map(len, bucket))
            rows = max(1, (1 << 20) // width)
            for first in range(0, len(bucket), rows):
                part = bucket[first : first + rows]
                found.update(zip(part, self._merge_rows(part, width), strict=True))
        return found

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        filled = np.arange(width) < lengths[:, None]
        ids = np.full((len(pieces), width), -1, dtype=np.int32)
        ids[filled] = self._byte_ids[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        ranks = self._pairs.lookup(ids[:, :-1], ids[:, 1:])
        rows, out = np.arange(len(pieces)), [b""] * len(pieces)
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), dtype=np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), _NONE)
            done = best == _NONE
            if done.any():
                for row, left in zip(rows[done].tolist(), ids[done], strict=True):
                    out[row] = left[left >= 0].astype("<u4").tobytes()
                rows, ids, ranks, at, best = (x[~done] for x in (rows, ids, ranks, at, best))
                if not len(rows):
                    break
            every = np.arange(len(rows))
            ids[every, at] = best
            kept = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, kept + (kept > at[:, None]), axis=1)
            kept = kept[:-1]
            ranks = np.take_along_axis(ranks, kept + (kept >= at[:, None]), axis=1)
            for shift in (-1, 0):  # the merged token's pairs with both neighbours
                left = at + shift
                inside = (left >= 0) & (left < ranks.shape[1])
                r, c = every[inside], left[inside]
                ranks[r, c] = self._pairs.lookup(ids[r, c], ids[r, c + 1])
        return out

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Merge one long piece, all copies of the lowest pair at once where order can't matter."""
        ids = self._byte_ids[np.frombuffer(piece, dtype=np.uint8)]
        ranks = self._pairs.lookup(ids[:-1], ids[1:])
        while len(ranks) and (best := ranks.min()) != _NONE:
            at = np.flatnonzero(ranks == best)
            start = np.flatnonzero(np.diff(at, prepend=-2) != 1)  # overlapping pairs: every second one
            at = at[(np.arange(len(at)) - np.repeat(start, np.diff(start, append=len(at)))) % 2 == 0]
            merged, new = self._merged(ids, at, best)
            if len(at) > 1 and len(new) and new.min() <= best:
                merged, new = self._merged(ids, at[:1], best)
            ids = merged
            ranks = self._pairs.lookup(ids[:-1], ids[1:])
        return ids

    def _merged(self, ids: np.ndarray, at: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
        """``ids`` after merging the pairs at ``at``, and the ranks of the pairs that arise."""
        out = ids.copy()
        out[at] = best
        out = np.delete(out, at + 1)
        place = at - np.arange(len(at))
        left = np.unique(np.concatenate([place - 1, place]))
        left = left[(left >= 0) & (left < len(out) - 1)]
        return out, self._pairs.lookup(out[left], out[left + 1])


@functools.cache
def _coder(path: str, pattern: str) -> ByteBpe:
    return ByteBpe.from_file(path, pattern)


def encode_texts(texts: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """The table with a new column ``ids`` (array of int) of each whole text's token ids.

    A NULL or empty text has no ids. An existing column named ``ids`` is replaced.
    """
    kept = texts.drop(ids).withColumn(ids, F.lit(None).cast("array<int>"))
    position = kept.columns.index(text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks_path, pattern)
        for batch in batches:
            found = [i.astype(np.int32) for i in coder.encode_all(t or "" for t in batch.column(position).to_pylist())]
            starts = np.concatenate([[0], np.cumsum([len(f) for f in found])]).astype(np.int32)
            values = np.concatenate(found) if found else np.empty(0, np.int32)
            column = pa.ListArray.from_arrays(pa.array(starts), pa.array(values))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], column], names=batch.schema.names)

    return kept.mapInArrow(encode, kept.schema)


def encoding_digests(texts: DataFrame, ranks_path: str, key: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every whole text, decode the ids again and return digests of both.

    One row per input row: ``key``, n_tokens, ids_sha256 (of the decimal ids joined by
    blanks) and decoded_sha256 (of the decoded bytes). A NULL text counts as empty.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(ranks_path, pattern)
        names = {}
        for batch in batches:
            rows = []
            for ids in coder.encode_all(t or "" for t in batch.column(1).to_pylist()):
                found = ids.tolist()
                names.update((i, str(i)) for i in set(found).difference(names))
                as_text = " ".join(map(names.__getitem__, found)).encode()
                rows.append((len(found), hashlib.sha256(as_text).hexdigest(), hashlib.sha256(coder.decode(found)).hexdigest()))
            counts, ids, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = f"`{key}` {dict(texts.dtypes)[key]}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return texts.select(key, text).mapInArrow(digest, schema)
