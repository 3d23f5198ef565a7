"""Resumable batched appends: rows in file order, committed in fixed-size batches."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH, COMMIT = "batch_no", "first_batch"
#: Commits of one call, and the batches that each has at least, unless the caller says otherwise.
MOST_COMMITS, LEAST_BATCHES = 20, 100


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``_position``: the row's 0-based position in file order (file path, row index).

    Uses the Parquet scan's ``_metadata`` columns. Rows per file are counted (one row
    per file), turned into offsets with a running sum over that small table, and added
    to each row's index within its file; no global sort.
    """
    meta = df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))
    per_file = meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_off"))
    # One row per input file: the driver already holds the file listing of this size.
    return meta.join(offsets, "_file").select(
        *df.columns, (F.col("_off") + F.col("_row")).alias("_position")
    )


def committed_batches(spark: SparkSession, target: str) -> DataFrame:
    """Batch numbers already present in the target."""
    try:
        return spark.read.parquet(target).select(BATCH).distinct()
    except AnalysisException:
        return spark.createDataFrame([], f"{BATCH} long")


def batch_append(
    rows: DataFrame, target: str, batch_size: int = 1000, max_batches: int | None = None, batches_per_commit: int | None = None
) -> int:
    """Append ``rows`` (a Parquet scan) to ``target`` in consecutive batches of ``batch_size``.

    Batch n holds the rows at file-order positions [n*batch_size, (n+1)*batch_size) and is
    committed whole or not at all. ``batches_per_commit`` batches share a commit and its files:
    a stop loses at most these, while one file per batch would be far too many for a large table.
    Each commit looks through all pending rows, so by default there are no more than
    ``MOST_COMMITS`` of at least ``LEAST_BATCHES`` batches, however large the table is.
    Each commit is a partition folder ``first_batch=n``, written with dynamic partition overwrite,
    so that writing it again replaces it. Batch numbers are stored with the rows and are the
    record of committed batches: a rerun writes only those not yet present. ``max_batches``
    bounds the batches written by one call. Returns the number of batches written.
    """
    numbered = with_file_position(rows).withColumn(
        BATCH, F.floor(F.col("_position") / F.lit(batch_size)).cast("long")
    )
    pending = numbered.join(committed_batches(rows.sparkSession, target), BATCH, "left_anti").persist()
    first, last = pending.agg(F.min(BATCH), F.max(BATCH)).first()
    if first is None:
        pending.unpersist()
        return 0
    end = last + 1 if max_batches is None else min(last + 1, first + max_batches)
    if batches_per_commit is None:
        batches_per_commit = max(LEAST_BATCHES, -(-(end - first) // MOST_COMMITS))
    for start in range(first, end, batches_per_commit):
        group = pending.where(F.col(BATCH).between(start, min(start + batches_per_commit, end) - 1))
        (
            group.repartitionByRange("_position")
            .sortWithinPartitions("_position")
            .drop("_position")
            .withColumn(COMMIT, F.lit(start))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(COMMIT)
            .parquet(target)
        )
    pending.unpersist()
    return end - first


# Reference SQL (DuckDB dialect): after the job the target holds exactly the source rows.
BATCH_APPEND_SQL = "SELECT * FROM billing"
