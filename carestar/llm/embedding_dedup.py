"""Near-duplicate vectors by a pivot-permutation index.

Each vector is described by the reference points nearest to it, in order. Inverted lists
hold the vectors that have two given points among these, so vectors that meet in a list
share at least two points. What meets is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.operators.components import connected_components
from carestar.llm.grouped import dealt_in_pairs, groups, smallest_connected, with_blocks
from carestar.llm.storage import stored

#: Reference points. They are chosen from ten times as many vectors, drawn by a hash of
#: their ids: the index's only sample. The index holds every vector.
REFERENCE_POINTS = 200
#: No two reference points have a higher cosine, so a dense group doesn't take them all.
APART = 0.8
#: Points that describe a vector. More find more of the links near the threshold.
NEAREST = 6


def _comparable(vector: Column) -> Column:
    """Neither NULL nor zero, and all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: list) -> np.ndarray:
    rows = np.array(vectors, dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _fitted(vectors: list, width: int) -> np.ndarray:
    """Unit vectors cut or filled up with zeros to ``width``: enough to compare with points."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector[:width]
    return rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True), 1e-300)


def _spread_out(drawn: np.ndarray, points: int) -> np.ndarray:
    """Up to ``points`` of the unit vectors, none close to an earlier one."""
    chosen, free = [], np.ones(len(drawn), bool)
    while free.any() and len(chosen) < points:
        chosen.append(drawn[free.argmax()])
        free &= np.einsum("ij,j->i", drawn, chosen[-1]) < APART
    return np.array(chosen)


def _pairs_above(vectors: np.ndarray, near: np.ndarray, lists: tuple[int, int], block: np.ndarray | None, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Close pairs of the list of two points, unless another list counts them; ``block``: only between blocks."""
    left, right = [], []
    for start in range(0, len(vectors), 1024):
        close = np.einsum("ik,jk->ij", vectors[start : start + 1024], vectors, optimize=True) >= least
        a, b = np.nonzero(close)
        a += start
        keep = a < b if block is None else (a < b) & (block[a] != block[b])
        left.append(a[keep])
        right.append(b[keep])
    a, b = np.concatenate(left), np.concatenate(right)
    # The two smallest points in common name the list that counts the pair.
    shared = (near[a][:, :, None] == near[b][:, None, :]).any(axis=2)
    first = shared.argmax(axis=1)
    rest = shared.copy()
    rest[np.arange(len(a)), first] = False
    here = (near[a, first] == lists[0]) & (near[a, rest.argmax(axis=1)] == lists[1])
    return a[here], b[here]


def near_vectors(
    vectors: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    points: int = REFERENCE_POINTS, nearest: int = NEAREST,
) -> DataFrame:
    """(``key``, n_links, component_id, kept) of every row of ``vectors``.

    Vectors of equal label and length link at a cosine of ``least`` or more in double
    precision. n_links counts the other keys linked directly, component_id is the smallest
    key that links lead to, and kept marks the rows that have this key. Vectors that are
    NULL, zero or hold NULL or non-finite components, and rows with a NULL label or key,
    link with nothing. Equal vectors are compared once for all their keys.
    """
    spark = vectors.sparkSession
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & _comparable(F.col(vector))
    rows = vectors.where(usable).select(F.col(key).cast("long").alias("_key"), F.col(label).alias("_label"), F.col(vector).cast("array<double>").alias("_vector"))
    rows = rows.withColumn("_vector", F.transform("_vector", lambda x: x + F.lit(0.0)))
    alike = F.xxhash64("_label", "_vector")
    kinds = stored(
        rows.groupBy("_label", "_vector").agg(F.min("_key").alias("_kind"), F.count_distinct("_key").alias("_keys")), "vectors"
    )
    drawn = [r["_vector"] for r in kinds.orderBy(F.xxhash64("_kind"), "_kind").limit(10 * points).collect()]
    width = max(map(len, drawn), default=1)
    reference = _spread_out(_unit(_fitted(drawn, width)), points) if drawn else np.zeros((0, 1))
    if len(reference) < 2:
        reference = np.eye(2, width)
    chosen = min(nearest, len(reference))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            fitted = _fitted(batch.column(3).to_pylist(), width)
            order = np.argsort(-np.einsum("ik,jk->ij", fitted, reference, optimize=True), axis=1, kind="stable")[:, :chosen]
            near = np.sort(order, axis=1).astype(np.int32)
            lists = list(combinations(range(chosen), 2))
            repeated = batch.take(pa.array(np.tile(np.arange(len(batch)), len(lists))))
            one, two = (pa.array(np.concatenate([near[:, pair[i]] for pair in lists])) for i in (0, 1))
            described = pa.array(np.tile(near, (len(lists), 1)).tolist(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*repeated.columns, one, two, described], names=[*batch.schema.names, "_one", "_two", "_near"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, 6):
            kinds_of, sizes = np.asarray(group["_kind"]), np.asarray(group["_keys"])
            near = np.array(group["_near"].to_pylist())
            units, head = _unit(group["_vector"].to_pylist()), group.slice(0, 1).to_pylist()[0]
            between = None if head["_i"] == head["_j"] else np.asarray(group["_block"])
            a, b = _pairs_above(units, near, (head["_one"], head["_two"]), between, least)
            if not len(a):
                continue
            counts = np.bincount(a, sizes[b], len(units)) + np.bincount(b, sizes[a], len(units))
            linked = np.flatnonzero(counts)
            towards = smallest_connected(len(units), a, b)[linked]
            yield pa.RecordBatch.from_arrays(
                [pa.array(kinds_of[linked]), pa.array(kinds_of[towards]), pa.array(counts[linked].astype(np.int64))], names=["_kind", "_other", "_links"]
            )

    name = {c: t for c, t in kinds.dtypes}
    fields = f"_kind long, _keys long, _label {name['_label']}, _vector array<double>"
    listed = kinds.select("_kind", "_keys", "_label", "_vector").mapInArrow(describe, f"{fields}, _one int, _two int, _near array<int>")
    keys = ["_label", "_length", "_one", "_two"]
    dealt = dealt_in_pairs(with_blocks(listed.withColumn("_length", F.size("_vector")), keys, "_kind"), keys)
    found = stored(dealt.mapInArrow(compare, "_kind long, _other long, _links long"), "vector-links")
    counts = found.groupBy("_kind").agg(F.sum("_links").alias("_links"))
    named = connected_components(found.select("_kind", "_other")).toDF("_kind", "_component")
    described = kinds.join(counts, "_kind", "left").join(named, "_kind", "left").select(
        alike.alias("_alike"), "_label", "_vector",
        (F.coalesce("_links", F.lit(0)) + F.col("_keys") - 1).alias("_links"), F.coalesce("_component", "_kind").alias("_component"),
    )
    of_rows = rows.select("_key", alike.alias("_alike")).distinct().join(described.select("_alike", "_links", "_component"), "_alike")
    per_key = of_rows.groupBy("_key").agg(F.sum("_links").alias("_links"), F.min("_component").alias("_component"))
    own = vectors.select(F.col(key).cast("long").alias("_own"))
    component = F.coalesce("_component", "_own")
    return own.join(per_key, F.col("_own") == F.col("_key"), "left").select(
        F.col("_own").alias(key), F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("_own") == component, F.lit(True)).alias("kept"),
    )
