"""Typed tables of both models in two catalog databases, to be queried by name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.sources.sinks import CODEC

SOURCE_DATABASE, STAR_DATABASE = "hospital_source", "hospital_star"


def create_database(spark: SparkSession, database: str, schemas: dict[str, T.StructType], root: str) -> None:
    """Drop ``database`` if present and create it anew with one empty table per schema.

    Each table's files lie in a folder of its own under ``root``, outside the database, so
    dropping one forgets the tables but deletes no data. Use a new ``root`` for each creation.
    """
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    spark.sql(f"CREATE DATABASE {database}")
    for name, schema in schemas.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE {database}.{name} ({columns}) USING parquet OPTIONS (compression '{CODEC}') LOCATION '{root}/{name}'")


def fill_table(rows: DataFrame, database: str, name: str) -> None:
    """Replace the contents of a table; ``rows`` must have its columns."""
    spark = rows.sparkSession
    rows.select(*spark.table(f"{database}.{name}").columns).write.mode("overwrite").insertInto(f"{database}.{name}")


def describe_columns(spark: SparkSession, databases: dict[str, str]) -> DataFrame:
    """One row per column of all tables in ``databases`` (model name to database).

    Columns: model, table_name, position (from 1), column_name, column_type and filled_rows (rows
    with a value). Each table is read once.
    """
    described = []
    for model, database in databases.items():
        for table in spark.catalog.listTables(database):
            if table.isTemporary:
                continue
            rows = spark.table(f"{database}.{table.name}")
            columns = [
                F.struct(
                    F.lit(i).alias("position"), F.lit(f.name.lower()).alias("column_name"), F.lit(f.dataType.simpleString().lower()).alias("column_type"),
                    F.count(F.col(f"`{f.name}`")).alias("filled_rows"),
                )
                for i, f in enumerate(rows.schema, 1)
            ]
            each = rows.agg(F.array(*columns).alias("_columns")).select(F.lit(model).alias("model"), F.lit(table.name.lower()).alias("table_name"), F.inline("_columns"))
            described.append(each)
    return reduce(DataFrame.unionByName, described)
