"""Several tables that change together: readers see one version of all of them.

Every table consists of parts (an encounter month, a slice of ids), each a folder of Parquet
files that is written once and never changed. A version is a list of the folders that make
up each table. A writer puts new parts into new folders and then adds one version to the
list, as a single file; this moves all tables at once. If it stops before that, readers
still see the last version whole, and a new run starts from there.

One writer at a time; readers may read meanwhile. Folders that no version names any more
are left to the storage's own retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.sources.sinks import CODEC

PART = "part"
#: The only part of a table that isn't divided.
WHOLE = "all"
_VERSIONS = "_versions"


class VersionedTables:
    """The tables under ``root``. ``folders`` arguments and results map a part to its folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._new = uuid.uuid4().hex[:12]

    def version(self) -> tuple[int, dict[str, dict[str, str]]]:
        """The newest version's number (0: nothing stored) and the folders of each table."""
        try:
            listed = self.spark.read.parquet(f"{self.root}/{_VERSIONS}")
        except AnalysisException:
            return 0, {}
        newest = listed.agg(F.max("version").alias("m")).first()["m"]
        tables: dict[str, dict[str, str]] = {}
        for row in listed.where(F.col("version") == newest).collect():  # one row per table and part
            tables.setdefault(row["table_name"], {})[row[PART]] = row["folder"]
        return newest, tables

    def read_folders(self, folders: dict[str, str], with_part: bool = False) -> DataFrame:
        """The rows in these folders, if wanted with the new column ``part``."""
        rows = self.spark.read.parquet(*(f"{self.root}/{folder}" for folder in sorted(set(folders.values()))))
        if not with_part:
            return rows
        return rows.select("*", F.regexp_extract(F.col("_metadata.file_path"), f"/{PART}=([^/]+)/[^/]+$", 1).alias(PART))

    def read(self, table: str) -> DataFrame:
        """The newest version of one table."""
        return self.read_folders(self.version()[1][table])

    def write(self, table: str, rows: DataFrame, part: Column | None = None, order: list[str] | None = None) -> dict[str, str]:
        """Store rows in new folders, one for each value of ``part``, and return these.

        No version names them yet. Rows are dealt out by ranges of part and ``order``, so a
        large part is written by several tasks and a small one isn't scattered.
        """
        folder = f"{table}/{self._new}"
        divided = rows.withColumn(PART, F.lit(WHOLE) if part is None else part)
        if order:
            divided = divided.repartitionByRange(PART, *order).sortWithinPartitions(PART, *order)
        divided.write.mode("overwrite").partitionBy(PART).parquet(f"{self.root}/{folder}", compression=CODEC)
        if part is None:
            return {WHOLE: f"{folder}/{PART}={WHOLE}"}
        written = self.spark.read.parquet(f"{self.root}/{folder}").select(F.col(PART).cast("string")).distinct().collect()
        return {row[PART]: f"{folder}/{PART}={row[PART]}" for row in written}

    def commit(self, tables: dict[str, dict[str, str]]) -> int:
        """Make the given folders of each table the new version; other tables stay as they are."""
        number, known = self.version()
        rows = [(number + 1, table, part, folder) for table, folders in (known | tables).items() for part, folder in folders.items()]
        listed = self.spark.createDataFrame(rows, f"version long, table_name string, {PART} string, folder string")
        listed.coalesce(1).write.mode("append").parquet(f"{self.root}/{_VERSIONS}")
        return number + 1
