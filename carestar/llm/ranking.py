"""Gapless numbering inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CELL = 50_000


def cell_of(columns: list[str], cells: int) -> Column:
    """The cell, 0 to ``cells`` - 1, that a row's columns hash to."""
    return F.pmod(F.xxhash64(*columns), F.lit(cells)).cast("int")


def gapless_rank(
    df: DataFrame, counted: DataFrame, key: str, order: list[str], cell_by: list[str], rank: str,
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Number the rows of each ``key`` from 0 without gaps, in a new long column ``rank``.

    A group is split into cells by a hash of ``cell_by``; cells are numbered apart and
    shifted by the sizes of the cells before them, so no task sorts a whole group.
    ``counted`` must hold the same rows as ``df``, but needs only the columns ``key`` and
    ``cell_by``: a cheaper plan for the sizes. The number of cells follows the row count.
    """
    cells = counted.count() // rows_per_cell + 1
    sizes = counted.groupBy(key, cell_of(cell_by, cells).alias("_cell")).agg(F.count("*").alias("_size"))
    before = Window.partitionBy(key).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "_cell", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(key, "_cell").orderBy(*order)
    return (
        df.withColumn("_cell", cell_of(cell_by, cells))
        .join(offsets, [key, "_cell"])
        .withColumn(rank, (F.row_number().over(within) - 1 + F.col("_offset")).cast("long"))
        .drop("_cell", "_offset")
    )
