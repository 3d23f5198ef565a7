"""Typed scans of the source tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestar.schemas import SOURCE_SCHEMAS


class SchemaDriftError(ValueError):
    """A stored file's columns or types differ from the declared schema."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema (no inference).

    Catalyst prunes columns and pushes filters into the Parquet scan as usual.
    """
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(source_dir, name))


def check_schema(spark: SparkSession, source_dir: str, name: str) -> None:
    """Raise ``SchemaDriftError`` unless the file's own schema equals the declared one.

    Only the file footer is read.
    """
    declared = SOURCE_SCHEMAS[name]
    found = spark.read.parquet(table_path(source_dir, name)).schema
    want = [(f.name, f.dataType.simpleString()) for f in declared]
    got = [(f.name, f.dataType.simpleString()) for f in found]
    if want != got:
        raise SchemaDriftError(f"{name}: declared {want}, found {got}")


class SourceTables:
    """The normalized tables of one source folder, read lazily by attribute name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.source_dir, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **frames: DataFrame) -> "SourceTables":
        """A copy whose named tables are replaced by the given frames."""
        out = SourceTables(self.spark, self.source_dir)
        out._cache = {**self._cache, **frames}
        return out
