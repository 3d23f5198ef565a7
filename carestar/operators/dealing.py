"""Deal rows out by key over a number of tasks that grows with the data."""

from __future__ import annotations

from pyspark.sql import DataFrame


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with equal ``keys`` in one task, over ``spark.sql.shuffle.partitions`` tasks.

    For counts of nearly unique keys. Adaptive execution merges tasks by their compressed
    size, and ids shrink so well that a merged task's table of counts outgrows its memory;
    this number of tasks it leaves alone. Rows are counted after they are dealt out, as a
    count before would hold as many keys as its task has rows.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
