"""Remove long strings that a corpus holds more than once, by sorting its suffixes.

Sorting the suffixes of the whole corpus would repeat work on text that occurs once. So
each string of the wanted length first gets an anchor, the least hash of the short strings
in it: equal strings have equal anchors, and their starts lie equally far before them.
Text whose anchor occurs nowhere else needs no sorting. What remains is dealt out by
anchor in shards, and each shard is sorted by external induced sorting. Where so many texts
share an anchor that they would overfill a shard, their runs of starts are first cut in
parts, and each part gets a longer anchor: all the text that its strings have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.grouped import groups
from carestar.llm.storage import stored
from carestar.llm.suffix_sort import common_prefixes, suffix_array

#: Bytes of the short strings whose hashes are anchors.
ANCHOR = 64
#: Bytes of text in a shard, on average.
SHARD_BYTES = 1 << 21
#: Parts that a run of starts is cut in when its anchor is too common.
PARTS = 7
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PART = 1 << 22
#: Fills up short words; UTF-8 never has this byte.
_FILL = b"\xff"


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base)]))


_UP, _DOWN = _powers(_BASE, 1 << 16), _powers(_INVERSE, 1 << 16)


def filled(text: str, word_bytes: int) -> bytes:
    """The text in UTF-8, with words under ``word_bytes`` bytes filled up to that."""
    data = np.frombuffer(text.encode(), np.uint8)
    if word_bytes < 2:
        return data.tobytes()
    space = np.concatenate([[True], (data == 32) | ((data >= 9) & (data <= 13)), [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    missing = np.maximum(word_bytes - (edges[1::2] - edges[::2]), 0)
    return np.insert(data, np.repeat(edges[1::2], missing), _FILL[0]).tobytes()


def _short_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each string of ``ANCHOR`` bytes."""
    up, down = (_UP, _DOWN) if len(data) < len(_UP) else (_powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)])])
    hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * down[: len(data) - ANCHOR + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Place of the first least hash (by its upper half) of each ``width`` in a row."""
    n = len(hashes)
    keys = (hashes >> np.uint64(32)) << np.uint64(32) | np.arange(n, dtype=np.uint64)
    blocks = np.concatenate([keys, np.full(-n % width, np.uint64(2**64 - 1))]).reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    least = np.minimum(after[: n - width + 1], before[width - 1 : n])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def anchored(text: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(anchor, surroundings, first, last) for runs of starts of ``length`` bytes with one anchor.

    ``surroundings`` is a hash of all text in the strings that start in the run and of
    their place before the anchor.
    """
    width = length - ANCHOR + 1
    for begin in range(0, len(text) - length + 1, _PART):  # parts overlap so that each start is in one
        data = np.frombuffer(text, np.uint8)[begin : begin + _PART + length - 1]
        hashes = _short_hashes(data)
        places = _least_places(hashes, width)
        firsts = np.append(0, np.flatnonzero(np.diff(places)) + 1)
        lasts = np.append(firsts[1:], len(places)) - 1
        at = places[firsts]
        for anchor, place, first, last in zip(hashes[at].view(np.int64).tolist(), at.tolist(), (firsts + begin).tolist(), (lasts + begin).tolist(), strict=True):
            around = xxhash.xxh3_64_intdigest(text[first : last + length], seed=place + begin - first)
            yield anchor, around - (1 << 63), first, last


def divided(data: bytes, length: int, width: int) -> Iterator[tuple[int, int, int, int]]:
    """Like ``anchored`` for the text of one run, in parts of up to ``width`` starts.

    Parts begin at fixed distances before the run's anchor, and a part's own anchor is a hash
    of the text that any string starting in it holds. So equal strings still have equal
    anchors; with a width of one, only equal strings do.
    """
    place = int((_short_hashes(np.frombuffer(data, np.uint8)[:length]) >> np.uint64(32)).argmin())
    last = len(data) - length
    for near in range((place - last) // width * width, place + 1, width):  # distances near to far before the anchor
        far = min(near + width - 1, length - ANCHOR)
        a, b = max(place - far, 0), min(place - near, last)
        common = xxhash.xxh3_64_intdigest(data[place - near : place - far + length], seed=near)
        yield common - (1 << 63), xxhash.xxh3_64_intdigest(data[a : b + length], seed=place - a) - (1 << 63), a, b


def repeated_starts(texts: list[bytes], sizes: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text, which of its first ``sizes`` starts begin a string that starts elsewhere too."""
    symbols = np.frombuffer(b"".join(texts), np.uint8).astype(np.int16) + 2
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    symbols = np.append(np.insert(symbols, ends[:-1], 1), 0).astype(np.int16)  # 1 between texts, 0 at the end
    begins = ends - lengths + np.arange(len(texts))
    wanted = np.zeros(len(symbols), bool)
    for begin, size in zip(begins.tolist(), sizes.tolist(), strict=True):
        wanted[begin : begin + size] = True
    order = suffix_array(symbols, length)
    order = order[wanted[order]]
    same = common_prefixes(symbols, order, length)
    found = np.zeros(len(symbols), bool)
    found[order[same]] = True
    found[order[np.flatnonzero(same) - 1]] = True
    return [found[b : b + s] for b, s in zip(begins.tolist(), sizes.tolist(), strict=True)]


def _runs(found: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], found.view(np.int8), [0]])))
    yield from zip(edges[::2].tolist(), (edges[1::2] - 1).tolist(), strict=True)


def _frame(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def _anchors(batches: Iterator[pa.RecordBatch], length: int, word_bytes: int) -> Iterator[pa.RecordBatch]:
    names, types = ["_anchor", "_around", "_text", "_first", "_last"], [pa.int64()] * 5
    for batch in batches:
        rows, size = [], 0
        for number, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            data = filled(text, word_bytes)
            rows += [(anchor, around, number, first, last) for anchor, around, first, last in anchored(data, length)]
            size += len(data)
            if size > 1 << 23:
                yield _frame(rows, names, types)
                rows, size = [], 0
        yield _frame(rows, names, types)


def repeated_runs(texts: DataFrame, copies: DataFrame, length: int, shard_bytes: int = SHARD_BYTES, word_bytes: int = 1) -> DataFrame:
    """(_text, _runs): where repeated strings start, for texts with any, as (_first, _last) pairs.

    ``texts`` has the columns _text (a hash of the text), _row (equal for one copy of the
    text only, as far as keys tell rows apart) and _body, the text itself; ``copies`` has
    _text and _kept, its least _row. Copies of a text count as one. No anchor brings more than
    ``shard_bytes`` to a shard. Places are those in the ``filled`` text.
    """
    run = "struct<_first: long, _last: long>"

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, text, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = filled(text, word_bytes)
                rows += [(r["_shard"], number, r["_first"], data[r["_first"] : r["_last"] + length]) for r in runs]
            yield _frame(rows, ["_shard", "_text", "_first", "_window"], [pa.int64(), pa.int64(), pa.int64(), pa.binary()])

    def divide(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True)
            rows = [(anchor, around, number, first + a, first + b) for number, first, data in found for anchor, around, a, b in divided(data, length, width)]
            yield _frame(rows, ["_anchor", "_around", "_text", "_first", "_last"], [pa.int64()] * 5)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, 1):
            held = group["_window"].to_pylist()
            found = repeated_starts(held, np.array([len(w) - length + 1 for w in held]), length)
            starts = zip(group["_text"].to_pylist(), group["_first"].to_pylist(), found, strict=True)
            rows = [(number, first + a, first + b) for number, first, own in starts for a, b in _runs(own)]
            yield _frame(rows, ["_text", "_first", "_last"], [pa.int64()] * 3)

    def cut_out(wanted: DataFrame) -> DataFrame:
        """The text around runs of starts (_shard, _text, _first, _last)."""
        wanted = wanted.groupBy("_text").agg(F.collect_list(F.struct("_shard", "_first", "_last")).alias("_wanted"))
        # Joined by row as well, so that the many copies of a common text are spread over tasks.
        one_copy = stored(wanted.join(copies, "_text"), "unsure-runs").withColumnRenamed("_text", "_same")
        found = texts.join(one_copy, (F.col("_text") == F.col("_same")) & F.col("_row").eqNullSafe(F.col("_kept")))
        return found.select("_text", "_body", "_wanted").mapInArrow(windows, "_shard long, _text long, _first long, _window binary")

    fields = "_anchor long, _around long, _text long, _first long, _last long"
    bodies = texts.select("_text", "_body").where((F.octet_length("_body") + 1) * (word_bytes + 1) >= 2 * (length + 1))
    found = stored(bodies.mapInArrow(lambda batches: _anchors(batches, length, word_bytes), fields).dropDuplicates(), "anchors")
    one = F.min(F.struct("_text", "_first", "_last")).alias("_one")
    size = F.col("_one._last") - F.col("_one._first") + length
    whole, unsure, total, width = [], [], 0, length - ANCHOR + 1
    while True:
        around = found.groupBy("_anchor", "_around").agg(F.count("*").alias("_times"), one)
        kinds = around.groupBy("_anchor").agg(
            F.count("*").alias("_kinds"), F.min("_times").alias("_least"), F.max("_times").alias("_most"), F.sum(size).alias("_bytes")
        )
        shared = stored(around.join(kinds.where("_kinds > 1 or _most > 1"), "_anchor"), "shared-anchors")
        # Surroundings that occur twice are repeated as a whole.
        whole.append(found.join(shared.where("_times > 1").select("_anchor", "_around"), ["_anchor", "_around"]).select("_text", "_first", "_last"))
        # Others may share a part: one copy of each goes to the shard of its anchor, if they fit.
        others, fits = shared.where("_kinds > 1 and _least = 1"), F.col("_bytes") <= shard_bytes
        unsure.append(others.where(fits).select("_anchor", "_one.*"))
        fitting, rest = others.agg(F.sum(F.when(fits, size)), F.count(F.when(~fits, 1))).first()
        total += fitting or 0
        if not rest:
            break
        width = -(-width // PARTS)
        common = cut_out(others.where(~fits).select(F.lit(0).cast("long").alias("_shard"), "_one.*"))
        found = stored(common.mapInArrow(lambda batches, width=width: divide(batches, width), fields), "divided-runs")
    shard = F.pmod(F.xxhash64("_anchor"), F.lit(total // shard_bytes + 1)).alias("_shard")
    dealt = cut_out(reduce(DataFrame.union, unsure).select(shard, "_text", "_first", "_last")).repartition("_shard").sortWithinPartitions("_shard")
    runs = reduce(DataFrame.union, whole).union(dealt.mapInArrow(sort, "_text long, _first long, _last long"))
    return runs.groupBy("_text").agg(F.collect_list(F.struct("_first", "_last")).cast(f"array<{run}>").alias("_runs"))


def _spans(size: int, copies: int, runs: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Removed stretches of a text, in order, none touching another."""
    if size < length:
        return []
    if copies > 1:
        return [(0, size)]
    spans: list[tuple[int, int]] = []
    for begin, end in sorted((r["_first"], r["_last"] + length) for r in runs or ()):
        if spans and begin <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((begin, end))
    return spans


def _remaining(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def _with_runs(documents: DataFrame, length: int, key: str, text: str, word_bytes: int = 1) -> DataFrame:
    """The rows with _body, and _copies and _runs of texts that repeat anything."""
    body = F.coalesce(F.col(text), F.lit(""))
    texts = documents.select("*", body.alias("_body"), F.xxhash64(body).alias("_text"), F.col(key).alias("_row"))
    copies = stored(texts.groupBy("_text").agg(F.count("*").alias("_copies"), F.min("_row").alias("_kept")), "text-copies")
    runs = repeated_runs(texts.select("_text", "_row", "_body"), copies.select("_text", "_kept"), length, word_bytes=word_bytes)
    repeats = copies.join(runs, "_text", "left").where("_copies > 1 or _runs is not null").select("_text", "_copies", "_runs")
    return texts.join(stored(repeats, "repeated-runs"), "_text", "left").drop("_text", "_row")


def repeat_digests(documents: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What removal leaves of each text: ``key``, n_bytes, n_removed, n_spans and kept_sha256.

    Every byte inside a string of ``length`` bytes that also starts anywhere else in the
    table is removed, all copies alike. Matches never cross texts. A NULL text is empty.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, body, copies, runs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = body.encode()
                spans = _spans(len(data), copies or 1, runs, length)
                rows.append((number, len(data), sum(b - a for a, b in spans), len(spans), hashlib.sha256(_remaining(data, spans)).hexdigest()))
            yield _frame(rows, [key, "n_bytes", "n_removed", "n_spans", "kept_sha256"], [batch.schema.field(0).type, *[pa.int64()] * 3, pa.string()])

    found = _with_runs(documents.select(key, text), length, key, text).select(key, "_body", "_copies", "_runs")
    return found.mapInArrow(digest, f"`{key}` {dict(documents.dtypes)[key]}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(documents: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text", word_bytes: int = 1) -> DataFrame:
    """All rows and columns, with repeated strings of ``length`` bytes cut out of the text.

    Words under ``word_bytes`` bytes count as that many, so that a passage of many short
    words is as long as one of longer words: with 7, any 51 words have over 400 bytes. A character that a cut would split goes with it. A NULL text stays NULL.
    """
    own_names = documents.columns
    names = [f"c{i}" for i in range(len(own_names))]  # own names can't clash with those used here
    place = own_names.index(text)
    documents = documents.toDF(*names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            needed = (batch.column(i).to_pylist() for i in (place, len(names), len(names) + 1))
            for body, copies, runs in zip(*needed, strict=True):
                data = filled(body or "", word_bytes)
                spans = _spans(len(data), copies or 1, runs, length)
                texts.append(_remaining(data, spans).replace(_FILL, b"").decode(errors="ignore") if spans else body)
            columns = list(batch.columns[: len(names)])
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    found = _with_runs(documents, length, names[own_names.index(key)], names[place], word_bytes).select(*names, "_copies", "_runs")
    return found.mapInArrow(cut, documents.schema).toDF(*own_names)
