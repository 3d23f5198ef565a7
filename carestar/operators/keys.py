"""Dense, repeatable surrogate keys without a single-partition global sort.

``row_number()`` over an unpartitioned window moves every row into one task, and
``monotonically_increasing_id()`` is neither dense nor stable. Instead the ordering
column is cut into cells of fixed width, which depend on the value alone: a cell of a
unique integer id never holds more than a million rows. Cells are counted, running sums
of the counts (first within blocks of cells, then over blocks) give each cell's offset,
and ``row_number()`` runs within each cell. The key is offset + row number, the row's
rank in the global order whatever the partitioning, so a rerun gives the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Values of an integer id in one cell.
CELL_WIDTH = 1_000_000
#: Cells whose counts are added up together.
BLOCK_CELLS = 1_000


#: Below the cell of every integer and day; NULL keys go there.
_BELOW = -(1 << 62)


def _cell(key: Column, dtype: T.DataType) -> Column:
    """A value that never falls as the key rises, equal for keys close to each other.

    It is never NULL, so that numbered rows meet their cell's offset by a plain equality,
    where they already lie, instead of being dealt out once more.
    """
    if isinstance(dtype, T.IntegralType):
        whole = key.cast("long")
        return F.coalesce(F.round((whole - F.pmod(whole, F.lit(CELL_WIDTH))) / CELL_WIDTH).cast("long"), F.lit(_BELOW))
    if isinstance(dtype, T.NumericType):
        return F.coalesce(F.floor(key).cast("double"), F.lit(float("-inf")))
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.coalesce(F.unix_date(F.to_date(key)).cast("long"), F.lit(_BELOW))
    return F.coalesce(F.substring(key.cast("string"), 1, 3), F.lit(""))


def _offsets(cells: DataFrame, numbered: bool) -> DataFrame:
    """Rows before each cell."""
    block = F.floor(F.col("_cell") / BLOCK_CELLS) if numbered else F.substring("_cell", 1, 1)
    sized = cells.withColumn("_block", block)
    blocks = sized.groupBy("_block").agg(F.sum("_rows").alias("_in_block"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select(F.col("_block").alias("_b"), F.coalesce(F.sum("_in_block").over(earlier), F.lit(0)).alias("_start"))
    before = Window.partitionBy("_block").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    within = sized.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    return within.join(starts, F.col("_block").eqNullSafe(F.col("_b"))).select(
        F.col("_cell").alias("_c"), (F.col("_start") + F.col("_before")).alias("_offset")
    )


def assign_surrogate_keys(df: DataFrame, order_by: str, key_name: str, *, start: int = 1) -> DataFrame:
    """Add ``key_name``: the rank of each row in ascending ``order_by`` order, from ``start``.

    ``order_by`` must be unique across rows (a natural key) for the keys to be
    repeatable; NULL sorts first. The key column is placed first. Everything stays in the
    plan: nothing is collected, and no setting changes the keys.
    """
    columns = [c for c in df.columns if c != key_name]
    dtype = df.schema[order_by].dataType
    tagged = df.withColumn("_cell", _cell(F.col(order_by), dtype))
    counts = tagged.groupBy("_cell").agg(F.count(F.lit(1)).alias("_rows"))
    within = Window.partitionBy("_cell").orderBy(F.col(order_by).asc_nulls_first())
    ranked = tagged.withColumn("_place", F.row_number().over(within))
    offsets = _offsets(counts, not isinstance(counts.schema["_cell"].dataType, T.StringType))
    return ranked.join(offsets, F.col("_cell") == F.col("_c")).select(
        (F.lit(start - 1) + F.col("_offset") + F.col("_place")).cast("long").alias(key_name), *columns
    )


def value_at(df: DataFrame, column: str, place: int):
    """The ``place``-th smallest value of an integer ``column`` (from 1), or None if there are fewer.

    Cells are counted first, so that only the rows of one cell are ranked.
    """
    tagged = df.select(column).where(F.col(column).isNotNull()).withColumn("_cell", _cell(F.col(column), df.schema[column].dataType))
    offsets = _offsets(tagged.groupBy("_cell").agg(F.count(F.lit(1)).alias("_rows")), True)
    cell = offsets.where(F.col("_offset") < place).orderBy(F.col("_offset").desc()).first()
    if cell is None:
        return None
    ranked = tagged.where(F.col("_cell") == cell["_c"]).withColumn("_place", F.row_number().over(Window.partitionBy("_cell").orderBy(column)))
    row = ranked.where(F.col("_place") == place - cell["_offset"]).first()
    return None if row is None else row[column]


def lower_median(df: DataFrame, column: str):
    """The lower middle value of ``column`` (exact), found by ranking, not by collecting.

    Ranks come from ``assign_surrogate_keys``; only the one chosen value reaches the driver.
    """
    ranked = assign_surrogate_keys(df.select(column).where(F.col(column).isNotNull()), column, "_rank")
    n = ranked.agg(F.count(F.lit(1)).alias("_n"))
    row = ranked.join(F.broadcast(n), F.col("_rank") == F.floor((F.col("_n") + 1) / 2)).first()
    return None if row is None else row[column]
