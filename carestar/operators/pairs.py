"""Co-occurrence counts of two link tables that share a parent key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def code_pair_counts(
    left: DataFrame, right: DataFrame, parent: str, left_code: str, right_code: str, name: str
) -> DataFrame:
    """Number of (left row, right row) pairs per (left_code, right_code) under one parent.

    Equal to joining the two link tables on ``parent`` and counting rows per code pair,
    repeated links counting again, but each side is first reduced to (parent, code,
    count) so the join emits one row per distinct code pair of a parent instead of
    m x n link pairs. A parent with a huge number of links therefore costs no more than
    its distinct codes.
    """
    lc = left.groupBy(parent, left_code).agg(F.count(F.lit(1)).alias("_nl"))
    rc = right.groupBy(parent, right_code).agg(F.count(F.lit(1)).alias("_nr"))
    return (
        lc.join(rc, parent)
        .groupBy(left_code, right_code)
        .agg(F.sum(F.col("_nl") * F.col("_nr")).alias(name))
    )
