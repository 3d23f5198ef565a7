"""Table writers: full refresh, month-partitioned fact, reads of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.columns import year_month
from carestar.schemas import STAR_SCHEMAS

MONTH = "encounter_month"
#: Ids and keys take about half the space that Spark's default codec leaves them.
CODEC = "zstd"


def full_refresh(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df`` (rerunning gives the same contents)."""
    df.write.mode("overwrite").parquet(path, compression=CODEC)


def append_rows(df: DataFrame, path: str) -> None:
    """Add rows to the table at ``path``."""
    df.write.mode("append").parquet(path, compression=CODEC)


def write_month_partitioned_fact(fact: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store the fact with one partition folder per encounter month ('yyyy-MM').

    Rows are range-partitioned on the encounter date first, so each write task holds a
    contiguous span of days and writes into one or two month folders (few, large files
    rather than one file per task and month), then sorted by month and date within
    each task (the month first, or the write would sort again and lose the dates) so
    Parquet row-group statistics on encounter_date are tight. With dynamic partition
    overwrite, a write replaces only the months it contains.
    """
    (
        fact.repartitionByRange("encounter_date", "encounter_id")
        .withColumn(MONTH, year_month("encounter_date"))
        .sortWithinPartitions(MONTH, "encounter_date", "encounter_id")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MONTH)
        .parquet(path, compression=CODEC)
    )


def empty_months(spark: SparkSession, path: str, months: DataFrame) -> None:
    """Replace these months of a stored fact (one column, encounter_month) by an empty file each.

    A dynamic overwrite replaces only months that it has rows for.
    """
    empty = spark.createDataFrame([], STAR_SCHEMAS["fact_encounters"])
    for (month,) in months.collect():  # calendar months
        folder = "__HIVE_DEFAULT_PARTITION__" if month is None else month
        full_refresh(empty, f"{path}/{MONTH}={folder}")


def read_month_partitioned_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored fact, keeping ``encounter_month`` for partition pruning."""
    schema = T.StructType(
        list(STAR_SCHEMAS["fact_encounters"].fields) + [T.StructField(MONTH, T.StringType())]
    )
    return spark.read.schema(schema).parquet(path)


def read_star_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    if name == "fact_encounters":
        return read_month_partitioned_fact(spark, f"{root}/{name}").drop(MONTH)
    return spark.read.schema(STAR_SCHEMAS[name]).parquet(f"{root}/{name}")


def row_count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count"
    )


def create_tables(spark: SparkSession, root: str, schemas: dict[str, T.StructType]) -> None:
    """Create (or reset to empty) one typed Parquet table per schema under ``root``."""
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{root}/{name}")
