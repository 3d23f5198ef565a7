"""Phrases whose words occur together more often than their parts would by chance.

Texts become blocks of word numbers. Phrases are counted one length after another: two
frequent phrases of n-1 words that overlap in all but one word make a phrase of n words,
so the packed pair of their numbers is the phrase. Each block counts its pairs in counting
quotient filters, one for each range of permuted keys; the filters of a range are merged over
all blocks, and the phrases that are frequent get numbers, which go back to the blocks that
hold them. No table is broadcast, and each task holds one block or range at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm import counting_filter
from carestar.llm.grouped import groups
from carestar.llm.storage import stored

#: Words in one block.
BLOCK_WORDS = 4_000_000
#: Words of the corpus for each range of keys; a range's filters hold at most as many counters.
RANGE_WORDS = 4_000_000
#: A phrase doesn't reach over these.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_NAMES = bytes.maketrans(BREAKS + b"\t" + bytes(range(65, 91)), b"\n" * len(BREAKS) + b" " + bytes(range(97, 123)))
_NONE, _BREAK, _WORDS = 0, 1, 2
_FOUND = "range int, block long, places binary, ranks binary"


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers, all lowest bytes first: the upper bytes are nearly all zero."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _row(schema: str, *values) -> pa.RecordBatch:
    """A batch of one row; columns are named as in ``schema``."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([v], kinds[kind]) for v, (_, kind) in zip(values, fields, strict=True)], names=[name for name, _ in fields])


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Block:
    """Numbers of the words in texts of one group, in order, with a break after each piece."""

    SCHEMA = "block long, group string, places binary, words binary, counts binary, size long"

    def __init__(self):
        self.numbers, self.parts, self.size = _Numbers({b"": _NONE, b"\n": _BREAK}), [], 0

    def add(self, text: bytes) -> None:
        words = text.translate(_NAMES).replace(b"\n", b" \n ").split(b" ")
        found = np.fromiter(map(self.numbers.__getitem__, words), np.uint32, len(words))
        self.parts += [found[found != _NONE], np.array([_BREAK], np.uint32)]
        self.size += len(words)

    def row(self, block: int, group: str) -> pa.RecordBatch:
        """Words are numbered anew in the order of their checksums, so that a range of these is a slice."""
        words = list(self.numbers)[_WORDS:]
        order = np.argsort(np.fromiter(map(crc32, words), np.uint32, len(words)), kind="stable")
        new = np.arange(len(words) + _WORDS, dtype=np.uint32)
        new[order + _WORDS] = np.arange(len(words), dtype=np.uint32) + _WORDS
        places = new[np.concatenate(self.parts)]
        counts = np.bincount(places, minlength=len(new))[_WORDS:]
        joined = zstandard.compress(b" ".join([words[i] for i in order.tolist()]), 1)
        return _row(self.SCHEMA, block, group, _packed(places), joined, _packed(counts), int(counts.sum()))


def word_blocks(texts: DataFrame, text: str, group: str) -> DataFrame:
    """Cut texts into blocks of numbered words, each of one group (NULL: ``und``).

    ``places`` holds a number for each word in order (2 for the first of ``words``) and 1
    between pieces; ``words`` and their counts are in the order of the words' checksums.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = TaskContext.get().partitionId() << 32, {}
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held.setdefault(name, _Block()).add(content)
                if held[name].size >= BLOCK_WORDS:
                    yield held.pop(name).row(block, name)
                    block += 1
        for name, rest in held.items():
            yield rest.row(block, name)
            block += 1

    named = texts.select(F.coalesce(F.col(group).cast("string"), F.lit("und")), F.encode(F.coalesce(text, F.lit("")), "UTF-8"))
    return named.mapInArrow(cut, _Block.SCHEMA)


def _frequent_words(blocks: DataFrame, ranges: int, least: int) -> DataFrame:
    """Add up the words' counts over all blocks and keep words that occur ``least`` times.

    One row per range of checksums and block, with the places of its frequent words in the
    block's list and their ranks in the range; and one row per range and group without a
    block, with these words and their counts. The most frequent word has the lowest rank.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts = zstandard.decompress(row["words"]).split(b" "), _unpacked(row["counts"])
                if not len(counts):
                    continue
                cuts = [bisect_left(words, (r << 32) // ranges, key=crc32) for r in range(ranges)] + [len(words)]
                for r, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    if start < end:
                        yield _row(sent, r, row["group"], row["block"], start, zstandard.compress(b" ".join(words[start:end]), 1), _packed(counts[start:end]))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rank = None, 0
        for table in groups(batches, 2):
            number, group = table.column(0)[0].as_py(), table.column(1)[0].as_py()
            rank, last = rank if number == last else 0, number
            words = [pa.array(zstandard.decompress(w).split(b" "), pa.binary()) for w in table.column(4).to_pylist()]
            counts = np.concatenate([_unpacked(c) for c in table.column(5).to_pylist()]).astype(np.int64)
            summed = pa.table([pa.chunked_array(words), counts], ["word", "a"]).group_by("word").aggregate([("a", "sum")])
            summed = summed.filter(pc.greater_equal(summed["a_sum"], least)).sort_by([("a_sum", "descending"), ("word", "ascending")])
            if not len(summed):
                continue
            yield _row(kept, number, None, None, None, group, b" ".join(summed["word"].to_pylist()), np.asarray(summed["a_sum"]).tobytes(), rank)
            for block, start, own in zip(table.column(2).to_pylist(), table.column(3).to_pylist(), words, strict=True):
                found = pc.index_in(own, summed["word"].combine_chunks())
                at = np.flatnonzero(np.asarray(found.is_valid()))
                if len(at):
                    yield _row(kept, number, block, _packed(at + start), _packed(np.asarray(found.drop_null()) + rank), None, None, None, None)
            rank += len(summed)

    sent = "range int, group string, block long, start int, words binary, counts binary"
    kept = _FOUND + ", group string, words binary, counts binary, first long"
    dealt = blocks.select("block", "group", "words", "counts").mapInArrow(split, sent)
    return dealt.repartition(ranges, "range").sortWithinPartitions("range", "group").mapInArrow(merge, kept)


def _numbered_words(found: DataFrame, ranges: int) -> DataFrame:
    """The frequent words as rows: id, group, word and a."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = row["words"].decode().split(" ")
                ids = (row["first"] + np.arange(len(words))) * ranges + row["range"] + 1
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array([row["group"]] * len(words)), pa.array(words), pa.array(np.frombuffer(row["counts"], "<i8"))], names=["id", "group", "word", "a"])

    return found.where("block is null").select("range", "first", "group", "words", "counts").mapInArrow(rows, "id long, group string, word string, a long")


def _with_found(places: DataFrame, found: DataFrame) -> DataFrame:
    """Each block's places with all that was found for it, in the order of the ranges.

    Both sides grow with the corpus, so the join never broadcasts one.
    """
    held = found.where("block is not null").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("range", "places", "ranks"))).alias("found"))
    return places.select("block", "places").join(held.hint("merge"), "block").select("block", "places", "found")


def _found_numbers(parts: list[dict], ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """What was found, and its number: ranks of all ranges take turns, so frequent ones stay small."""
    ids = [_unpacked(p["ranks"]).astype(np.int64) * ranges + p["range"] + 1 for p in parts]
    return [p["places"] for p in parts], np.concatenate(ids)


def _compact(block: int, numbers: np.ndarray) -> pa.RecordBatch:
    """One block's numbers, with a single 0 for each run of them."""
    kept = np.append(True, (numbers[1:] != 0) | (numbers[:-1] != 0))
    return _row("block long, places binary", block, _packed(numbers[kept]))


def _word_places(blocks: DataFrame, found: DataFrame, ranges: int) -> DataFrame:
    """The numbers of frequent words at each place of each block; others become 0."""

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                places = _unpacked(row["places"])
                at, ids = _found_numbers(row["found"], ranges)
                new = np.zeros(int(places.max()) + 1, np.uint32)
                new[np.concatenate([_unpacked(a) for a in at]) + _WORDS] = ids
                yield _compact(row["block"], new[places])

    return _with_found(blocks, found).mapInArrow(change, "block long, places binary")


def _pairs(places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where two frequent phrases follow each other, and the permuted pair of their ``width``-bit numbers."""
    at = np.flatnonzero((places[:-1] != 0) & (places[1:] != 0))
    return at, counting_filter.permute((places[at].astype(np.uint64) << np.uint64(width)) | places[at + 1], 2 * width)


def _longer_phrases(places: DataFrame, ranges: int, width: int, least: int) -> DataFrame:
    """Count neighbouring pairs over all blocks and keep those that occur ``least`` times.

    One row per range and block, with its frequent pairs and their ranks in the range, and one
    row per range without a block, with all its frequent pairs and their counts.
    """
    starts = np.array([(r << (2 * width)) // ranges for r in range(ranges)], np.uint64)
    bits = max(((1 << (2 * width)) // ranges).bit_length(), 1)
    bits = min(bits, 2 * width)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys, counts = counting_filter.count_sorted(_pairs(_unpacked(data.as_py()), width)[1])
                cuts = np.append(np.searchsorted(keys, starts), len(keys))
                for r in np.flatnonzero(np.diff(cuts)).tolist():
                    own = slice(cuts[r], cuts[r + 1])
                    yield _row("range int, block long, filter binary", r, block, counting_filter.encode(keys[own] - starts[r], counts[own], bits))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches, 1):
            number, filters = table.column(0)[0].as_py(), table.column(2).to_pylist()
            keys, counts = counting_filter.merge(filters)
            frequent = counts >= least
            keys, counts = keys[frequent], counts[frequent]
            if not len(keys):
                continue
            yield _row(kept, number, None, (keys + starts[number]).tobytes(), None, counts.astype("<i8").tobytes())
            for block, data in zip(table.column(1).to_pylist(), filters, strict=True):
                own, _ = counting_filter.decode(data)
                rank = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
                held = keys[rank] == own
                if held.any():
                    yield _row(kept, number, block, (own[held] + starts[number]).tobytes(), _packed(rank[held]), None)

    kept = _FOUND + ", counts binary"
    filters = places.mapInArrow(count, "range int, block long, filter binary")
    return filters.repartition(ranges, "range").sortWithinPartitions("range").mapInArrow(merge, kept)


def _numbered_phrases(found: DataFrame, ranges: int, width: int) -> DataFrame:
    """The frequent pairs as rows: id, left, right and a."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, keys, counts in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                pairs = counting_filter.restore(np.frombuffer(keys, "<u8"), 2 * width)
                ids = np.arange(len(pairs)) * ranges + number + 1
                columns = [ids, pairs >> np.uint64(width), pairs & np.uint64((1 << width) - 1), np.frombuffer(counts, "<i8")]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["id", "left", "right", "a"])

    return found.where("block is null").select("range", "places", "counts").mapInArrow(rows, "id long, left long, right long, a long")


def _phrase_places(places: DataFrame, found: DataFrame, ranges: int, width: int) -> DataFrame:
    """The numbers of the longer phrases at each place of each block."""

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                numbers, (keys, ids) = _unpacked(row["places"]), _found_numbers(row["found"], ranges)
                keys = np.frombuffer(b"".join(keys), "<u8")
                at, pairs = _pairs(numbers, width)
                rank = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
                longer = np.zeros(len(numbers), np.uint32)
                longer[at] = np.where(keys[rank] == pairs, ids[rank], 0)
                yield _compact(row["block"], longer)

    return _with_found(places, found).mapInArrow(change, "block long, places binary")


def _number_bits(numbered: DataFrame) -> int:
    """Bits of the largest id, 0 without any."""
    bits = int(numbered.agg(F.max("id").alias("m")).first()["m"] or 0).bit_length()
    if bits > 32:
        raise ValueError("more frequent phrases than 32-bit numbers; raise the least count")
    return bits


def _with_parts(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Words of each phrase, and the counts of all its beginnings and ends, shortest first."""
    left = shorter.select(
        F.col("id").alias("left"), "group", F.col("words").alias("_words"), F.concat("starts", F.array("a")).alias("starts")
    )
    right = shorter.select(F.col("id").alias("right"), F.element_at("words", -1).alias("_last"), F.concat("ends", F.array("a")).alias("ends"))
    joined = pairs.join(left, "left").join(right, "right")
    return joined.select("id", "left", "right", "group", F.concat("_words", F.array("_last")).alias("words"), "a", "starts", "ends")


def _weakest_cut(length: int) -> Column:
    """Score, cut and part counts of the cut with the lowest score, then the fewest first words."""
    exact = "decimal(38,0)"
    cuts = []
    for k in range(1, length):
        left, right = F.element_at("starts", k), F.element_at("ends", length - k)
        score = F.expr(f"(cast(1000 as {exact}) * a * n) div (cast(element_at(starts, {k}) as decimal(19,0)) * cast(element_at(ends, {length - k}) as decimal(19,0)))")
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(
    texts: DataFrame, text: str = "text", group: str = "lang", longest: int = 5, least: int = 100, covered_percent: int = 100
) -> DataFrame:
    """Phrases of 2 to ``longest`` words that occur ``least`` times or more in their group.

    A-Z count as a-z. Words are separated by blanks and tabs, and a phrase doesn't reach over
    punctuation or line ends. A phrase with count a, cut into parts with counts l and r, scores
    floor(1000 * a * n / (l * r)), where n counts the group's words; its lowest-scoring cut
    counts. Phrases inside a longer one that has ``covered_percent`` of their count or more are
    left out. Columns: group (NULL: ``und``), phrase, words, a, l, r, n, score. All counts are exact
    and cover whole texts; NULL and empty texts add nothing, repeated texts count each time, and
    an empty table gives none.
    """
    blocks = stored(word_blocks(texts, text, group), "word-blocks")
    sizes = blocks.groupBy("group").agg(F.sum("size").alias("n"))
    ranges = (sizes.agg(F.sum("n").alias("n")).first()["n"] or 0) // RANGE_WORDS + 1

    found = stored(_frequent_words(blocks, ranges, least), "words")
    empty = F.array().cast("array<bigint>")
    shorter = stored(_numbered_words(found, ranges).select("id", "group", F.array("word").alias("words"), "a", empty.alias("starts"), empty.alias("ends")), "word-numbers")
    places, width, levels = _word_places(blocks, found, ranges), _number_bits(shorter), []
    for length in range(2, longest + 1):
        if not width:
            break
        places = stored(places, f"places-{length}")
        found = stored(_longer_phrases(places, ranges, width, least), f"phrases-{length}")
        shorter = stored(_with_parts(_numbered_phrases(found, ranges, width), shorter), f"phrase-parts-{length}")
        levels.append((length, shorter))
        places, width = _phrase_places(places, found, ranges, width), _number_bits(shorter)

    scored = None
    for i, (length, phrases) in enumerate(levels):
        if i + 1 < len(levels):
            longer = levels[i + 1][1]
            around = longer.select(F.col("left").alias("id"), "a").unionByName(longer.select(F.col("right").alias("id"), "a"))
            around = around.groupBy("id").agg(F.max("a").alias("_around"))
            phrases = phrases.join(around, "id", "left").where(F.col("_around").isNull() | (100 * F.col("_around") < covered_percent * F.col("a")))
        rows = phrases.join(sizes, "group").withColumn("_cut", _weakest_cut(length))
        rows = rows.select("group", F.array_join("words", " ").alias("phrase"), "words", "a", "_cut.l", "_cut.r", "n", F.col("_cut.score").cast("long").alias("score"))
        scored = rows if scored is None else scored.unionByName(rows)
    if scored is None:
        return texts.sparkSession.createDataFrame([], "group string, phrase string, words array<string>, a long, l long, r long, n long, score long")
    return scored


def top_collocations(found: DataFrame, top: int = 2000) -> DataFrame:
    """The first phrases of each group by score, count and phrase, with their rank from 1."""
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
