"""Groups of rows in tasks: streamed in key order, and split where they are large."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups of up to this many rows stay whole.
WHOLE_ROWS = 128


def groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows with equal values in the first ``keys`` columns, from batches sorted by these."""
    held: list[pa.RecordBatch] = []

    def key_at(batch: pa.RecordBatch, row: int) -> tuple:
        return tuple(batch.column(i)[row].as_py() for i in range(keys))

    for batch in batches:
        if not len(batch):
            continue
        if held and key_at(held[-1], -1) != key_at(batch, 0):
            yield pa.Table.from_batches(held)
            held = []
        changes = np.zeros(len(batch), bool)
        for i in range(keys):
            column = np.asarray(batch.column(i))
            changes[1:] |= column[1:] != column[:-1]
        start = 0
        for end in np.flatnonzero(changes).tolist():
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held, start = [], end
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def with_blocks(rows: DataFrame, keys: list[str], member: str) -> DataFrame:
    """Cut large groups into blocks by a hash of ``member``: new int columns _blocks and _block.

    The number of blocks grows with the root of the group's size, and so do the rows of a
    pair of blocks. Groups of one row are left out; key values must not be NULL.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_rows")).where("_rows > 1")
    blocks = F.when(F.col("_rows") <= WHOLE_ROWS, 1).otherwise(F.ceil(F.sqrt(8 * F.col("_rows") / WHOLE_ROWS))).cast("int")
    split = rows.join(sizes.select(*keys, blocks.alias("_blocks")), keys)
    return split.withColumn("_block", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int"))


def dealt_in_pairs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Deal out rows with blocks so that every two rows of a group meet in some task.

    Each pair of blocks forms a group of its own, numbered by the new int columns _i and
    _j; rows of one block also meet in a group with _i = _j. The result is partitioned and
    sorted by the keys and block pair.
    """
    dealt = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    dealt = dealt.withColumn("_i", F.least("_block", "_other")).withColumn("_j", F.greatest("_block", "_other"))
    order = [*keys, "_i", "_j"]
    kept = [c for c in rows.columns if c not in keys and c != "_blocks"]
    return dealt.select(*order, *kept).repartition(*order).sortWithinPartitions(*order)


def smallest_connected(nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each node, the smallest node that links lead to."""
    least = np.arange(nodes)
    while True:
        before = least.copy()
        np.minimum.at(least, left, least[right])
        np.minimum.at(least, right, least[left])
        least = least[least]
        if (least == before).all():
            return least
