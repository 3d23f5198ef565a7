"""Pack tokenized documents into sequences of one length with little padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.llm.cutting_stock import fill_bins
from carestar.llm.ranking import gapless_rank
from carestar.llm.storage import stored
from carestar.llm.vocabularies import library_encoder

#: Lengths are planned in steps of this many tokens; at most so many less one are lost per piece.
GRAIN = 8


def token_pieces(texts: DataFrame, tokenizer: str, end_id: int, longest: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each whole text, append ``end_id`` and cut it into pieces of up to ``longest`` ids.

    One row per piece: ``key``, start (the document's ids before it), length, ids_crc32
    and doc_tokens. A NULL or empty text has one piece with the end id alone.
    """
    end = int(end_id).to_bytes(4, "little")
    names = [key, "start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        for batch in batches:
            rows = []
            for k, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(t or "" for t in batch.column(1).to_pylist()), strict=True):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, longest):
                    piece = ids[4 * start : 4 * (start + longest)]
                    rows.append((k, start, len(piece) // 4, zlib.crc32(piece), total))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    schema = f"`{key}` long, start long, length long, ids_crc32 long, doc_tokens long"
    return texts.select(F.col(key).cast("long"), text).mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, capacity: int, grain: int = GRAIN) -> DataFrame:
    """Add sequence_id (from 0) and offset (gapless from 0 in each sequence) to stored pieces.

    A histogram of lengths, rounded up to the grain, is all that the plan needs: column
    generation finds filling patterns for it. Pieces are then ranked within their length
    and take the places that the patterns hold for these ranks. ``pieces`` must be a stored
    table with the columns of ``token_pieces``, the key first; it may be empty.
    """
    spark, key = pieces.sparkSession, pieces.columns[0]
    sized = pieces.withColumn("_units", F.ceil(F.col("length") / grain).cast("int"))
    demand = {row["_units"]: row["count"] for row in sized.groupBy("_units").count().collect()}  # capacity / grain rows at most
    places, first, taken = [], 0, dict.fromkeys(demand, 0)
    for times, pattern in fill_bins(demand, capacity // grain):
        for size, each in pattern.items():
            places.append((size, taken[size], taken[size] + times * each, each, first))
            taken[size] += times * each
        first += times
    plan = spark.createDataFrame(places, "_units int, _from long, _to long, _each long, _first long")
    order = ["length", key, "start", "ids_crc32"]
    ranked = gapless_rank(sized, sized, "_units", order, [key, "start", "ids_crc32"], "_rank")
    # The plan has a row per size and pattern, whatever the number of documents.
    at = (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    placed = ranked.join(F.broadcast(plan.withColumnRenamed("_units", "_planned")), (F.col("_units") == F.col("_planned")) & at).withColumn(
        "sequence_id", F.col("_first") + F.floor((F.col("_rank") - F.col("_from")) / F.col("_each"))
    )
    before = Window.partitionBy("sequence_id").orderBy(F.desc("_units"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(*pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))


def pack_documents(texts: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole texts and pack them: one row per piece of a document with its place.

    Documents over ``capacity`` ids are cut into full sequences and a rest. Each id lies in
    exactly one piece. Columns: those of ``token_pieces``, then sequence_id and offset.
    """
    return pack_pieces(stored(token_pieces(texts, tokenizer, end_id, capacity, key, text), "pieces"), capacity)
