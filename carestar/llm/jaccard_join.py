"""Documents whose word shingles overlap almost fully, joined exactly in Jaccard space.

Most documents are far from all others, and then no choice of pivots tells them apart.
So the space is first cut where no link can cross. Every task orders shingles alike, rare
ones first. Linked sets lack so few of each other's shingles that two neighbours in this
order stay neighbours near the front of both, and their sizes are close. Sets that share
such a pair and are of close size, directly or through others, form a cell; passages that
many documents quote come last in the order and bring no cells together. Each cell is then joined as a
metric space: pivots divide it into Voronoi regions, sets near a boundary are copied to
every region that the triangle inequality allows, and regions are divided again until they
are small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.operators.components import connected_components
from carestar.llm.grouped import dealt_in_pairs, groups, with_blocks
from carestar.llm.storage import stored

_UPPER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Sets compared directly, without pivots.
LEAF = 64
PIVOTS = 8
#: Size of the bitmap that tells tasks which keys may lie in a cell; a full one only filters less.
BITMAP_BITS = 1 << 26
#: Counters of shingles, one for all that share their highest bits. Shared counters only blur the order.
COUNTERS = 1 << 22
COUNTER_SHIFT = np.uint64(64 - 22)
#: Counters are summed up in slices of this many.
SLICE = 1 << 14
#: Words and sets that a worker remembers; workers keep this memory between jobs.
REMEMBERED = 200_000


class WordHashes(dict):
    """64-bit hashes of words, kept for the words met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words, A-Z in lower case.

    Words are runs of anything but ASCII white space. Fewer words are one run; a text
    without words has none.
    """
    words = (text or "").encode().translate(_UPPER).split()
    if not words:
        return np.empty(0, np.uint64)
    names = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    width = min(width, len(words))
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        mixed = (mixed ^ names[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed)


def front_pairs(shingles: np.ndarray, percent: int, commonness: np.ndarray) -> np.ndarray:
    """Keys for the first neighbours in a set's rare-first order; linked sets share at least one.

    The start of the order counts as a neighbour of the first shingle. A shingle that only
    one of two sets has parts at most two pairs of its own set and one of the other. Where
    ``percent`` of the union is common, that leaves a pair whole among the first
    2 * (100 - percent) % and one more, in any order that all sets follow.
    """
    rank = commonness[(shingles >> COUNTER_SHIFT).astype(np.int64)].astype(np.uint64) << np.uint64(56)
    rank |= (shingles * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(8)
    front = 2 * (100 - percent) * len(shingles) // 100 + 1
    first = shingles[np.argsort(rank, kind="stable")[:front]]
    mixed = (np.append(np.uint64(0), first[:-1]) ^ np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> np.uint64(31))) + first


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _distances(one: np.ndarray, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, mark: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared and united shingles of one set with each of several; sets hold dense numbers."""
    mark[one] = True
    shared = np.add.reduceat(mark[values], starts, dtype=np.int64)
    mark[one] = False
    return shared, len(one) + sizes - shared


def _region_links(sets: list[np.ndarray], members: np.ndarray, percent: int, mark: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect all linked sets of a region: each set found is a start for the others."""
    left = members
    while len(left):
        waiting, left = [int(left[0])], left[1:]
        while waiting and len(left):
            here = waiting.pop()
            lengths = np.array([len(sets[m]) for m in left])
            values = np.concatenate([sets[m] for m in left])
            shared, united = _distances(sets[here], values, np.cumsum(lengths) - lengths, lengths, mark)
            linked = 100 * shared >= percent * united
            for other in left[linked].tolist():
                yield here, other
                waiting.append(other)
            left = left[~linked]


def metric_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between non-empty sets (by place in the list) that connect exactly the linked ones."""
    _, dense = np.unique(np.concatenate(sets), return_inverse=True)
    numbered = np.split(dense, np.cumsum([len(s) for s in sets])[:-1])
    mark = np.zeros(int(dense.max()) + 1, bool)
    reach = 1 - percent / 100
    links, regions = [], [np.arange(len(sets))]
    while regions:
        members = regions.pop()
        if len(members) <= LEAF:
            links += _region_links(numbered, members, percent, mark)
            continue
        lengths = np.array([len(numbered[m]) for m in members])
        values = np.concatenate([numbered[m] for m in members])
        pivots = members[:: -(-len(members) // PIVOTS)]
        to_pivots = np.empty((len(members), len(pivots)))
        for i, pivot in enumerate(pivots):
            shared, united = _distances(numbered[pivot], values, np.cumsum(lengths) - lengths, lengths, mark)
            to_pivots[:, i] = 1 - shared / united
        # A set linked to one whose nearest pivot is i is at most 2 * reach farther from i than from its own.
        near = to_pivots <= to_pivots.min(axis=1)[:, None] + 2 * reach + 1e-9
        core = to_pivots.argmin(axis=1)
        for i in np.unique(core):
            region = members[near[:, i]]
            if len(region) > 0.8 * len(members):
                links += _region_links(numbered, region, percent, mark)
            else:
                regions.append(region)
    return links


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bit for the hash of each _key, as 64-bit words: 8 MB, whatever the number of keys."""
    bit = F.pmod(F.xxhash64("_key"), F.lit(BITMAP_BITS))
    words = keys.groupBy(F.floor(bit / 64).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits"))
    found, bitmap = words.toArrow(), np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[np.asarray(found["word"])] = np.asarray(found["bits"])
    return bitmap.view(np.uint64)


def _commonness(counts: DataFrame) -> np.ndarray:
    """Logarithms of the summed counters, a byte each: 4 MB, whatever the number of texts."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = np.frombuffer(pa.decompress(packed, 4 * SLICE, "zstd"), np.uint32)
                sums[number] = sums.get(number, 0) + part.astype(np.int64)
        logs = [np.minimum(255, 8 * np.log2(s + 1.0)).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(logs, pa.binary())], names=["_slice", "logs"])

    found, logs = counts.repartition("_slice").mapInArrow(summed, "_slice int, logs binary").toArrow(), np.zeros(COUNTERS, np.uint8)
    for number, part in zip(found["_slice"].to_pylist(), found["logs"].to_pylist()):
        logs[number * SLICE : (number + 1) * SLICE] = np.frombuffer(part, np.uint8)
    return logs


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_shingles, component_id) of every row: the smallest key that links lead to.

    Two texts link when ``percent`` (over 50) of their united shingles are common. A text without
    words, or NULL, links with nothing. Rows with a NULL key get a NULL component and
    don't name one. Rows that share a key share its links. Result columns are long.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    source = documents.select(F.col(key).cast("long").alias("_key"), F.col(text).alias("_text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, then the task's counters in slices."""
        names, counters = ["_key", "n_shingles", "_set", "_slice", "_counts"], np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sets = [shingle_set(t, width) for t in part.column(1).to_pylist()]
                for s in sets:
                    np.add.at(counters, (s >> COUNTER_SHIFT).astype(np.int64), 1)
                ids = [_set_id(s) if len(s) else None for s in sets]
                none = [pa.nulls(len(part), pa.int32()), pa.nulls(len(part), pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(map(len, sets), pa.int64()), pa.array(ids, pa.int64()), *none], names=names)
        slices = counters.reshape(-1, SLICE)
        used = np.flatnonzero(slices.any(axis=1))
        packed = [pa.compress(slices[i].tobytes(), "zstd", asbytes=True) for i in used]
        none = [pa.nulls(len(used), pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([*none, pa.array(used, pa.int32()), pa.array(packed, pa.binary())], names=names)

    def fronts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for start in range(0, len(batch), 500):
                found, ids, sizes = [np.empty(0, np.uint64)], [], []
                for text in batch.column(1).slice(start, 500).to_pylist():
                    shingles = shingle_set(text, width)
                    if not len(shingles) or (name := _set_id(shingles)) in met:
                        continue
                    if len(met) > REMEMBERED:
                        met.clear()
                    met.add(name)
                    found.append(front_pairs(shingles, percent, commonness.value))
                    ids.append(name)
                    sizes.append(len(shingles))
                each = [len(f) for f in found[1:]]
                columns = [np.concatenate(found).view(np.int64), np.repeat(np.array(sizes, np.int32), each), np.repeat(np.array(ids, np.int64), each)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["_pair", "_size", "_set"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links between rows next to each other; a gap in size that no link spans ends a chain."""
        last = [np.empty(0, np.int64)] * 3
        for batch in batches:
            pair, size, ids = last = [np.append(before[-1:], np.asarray(c).astype(np.int64)) for before, c in zip(last, batch.columns)]
            near = (pair[1:] == pair[:-1]) & (100 * size[:-1] >= percent * size[1:]) & (ids[1:] != ids[:-1])
            pairs = np.unique(np.stack([ids[:-1][near], ids[1:][near]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, 3):
            ids = np.asarray(group["_set"])
            sets = [np.frombuffer(s, np.uint64) for s in group["_shingles"].to_pylist()]
            pairs = np.array(metric_links(sets, percent), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], names=["a", "b"])

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.asarray(batch.column(2)).astype(np.uint64)
            maybe = batch.filter(pa.array((in_cells.value[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)))
            for start in range(0, len(maybe), 500):
                part = maybe.slice(start, 500)
                sets = [shingle_set(t, width) for t in part.column(1).to_pylist()]
                ids = pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), ids, pa.array([s.tobytes() for s in sets], pa.binary())], names=["_key", "_set", "_shingles"])

    rows = stored(source.mapInArrow(describe, "_key long, n_shingles long, _set long, _slice int, _counts binary"), "shingle-counts")
    described = rows.where("_slice is null").select("_key", "n_shingles", "_set")
    commonness = documents.sparkSession.sparkContext.broadcast(_commonness(rows.where("_slice is not null").select("_slice", "_counts")))
    sharing = source.mapInArrow(fronts, "_pair long, _size int, _set long").repartition("_pair").sortWithinPartitions("_pair", "_size", "_set")
    cells = connected_components(sharing.mapInArrow(neighbours, "a long, b long")).toDF("_set", "_cell")
    # One row of each set stands for its copies.
    chosen = described.where("_key is not null").groupBy("_set").agg(F.min("_key").alias("_key"))
    chosen = stored(with_blocks(chosen.join(cells, "_set"), ["_cell"], "_set"), "cells")
    in_cells = documents.sparkSession.sparkContext.broadcast(_bitmap(chosen))
    hashed = source.where("_key is not null").withColumn("_bit", F.pmod(F.xxhash64("_key"), F.lit(BITMAP_BITS)))
    sets = hashed.mapInArrow(with_shingles, "_key long, _set long, _shingles binary").join(chosen, ["_key", "_set"])
    links = dealt_in_pairs(sets.select("_cell", "_set", "_shingles", "_blocks", "_block"), ["_cell"]).mapInArrow(joined, "a long, b long")
    named = connected_components(links).toDF("_set", "_linked")
    grouped = described.join(named, "_set", "left").withColumn("_linked", F.coalesce("_linked", "_set"))
    smallest = grouped.where("_linked is not null").groupBy("_linked").agg(F.min("_key").alias("_smallest"))
    result = grouped.join(smallest, "_linked", "left")
    return result.select(F.col("_key").alias(key), "n_shingles", F.when(F.col("_key").isNotNull(), F.coalesce("_smallest", "_key")).alias("component_id"))


def one_of_each(documents: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near copies, with all columns.

    It is the one with the smallest key, NULL after all others. Different texts may share a
    key, and of rows with equal key and text one stays. Texts without words all stay.
    """
    names = documents.columns
    key, text = (f"c{names.index(c)}" for c in (key, text))
    documents = documents.toDF(*(f"c{i}" for i in range(len(names))))  # own names can't clash with those used here
    named = documents.withColumn("_row", F.xxhash64(key, text))
    found = near_duplicates(named, width, percent, "_row", text).where("n_shingles > 0")
    found = found.groupBy("_row").agg(F.min("component_id").alias("_group"), F.count("*").alias("_times"))
    rows = stored(found.join(named.select("_row", F.col(key).alias("_key")).distinct(), "_row"), "near-copies")
    best = rows.groupBy("_group").agg(F.min(F.struct(F.col("_key").isNull(), "_key", "_row"))["_row"].alias("_best"))
    dropped = rows.join(best, "_group").where("_row <> _best").select("_row")
    kept = named.join(dropped, "_row", "left_anti")
    repeated = rows.where("_times > 1").select("_row")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "_row", "left_anti").unionByName(kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.select(*documents.columns).toDF(*names)
