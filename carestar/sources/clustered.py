"""The fact and both bridges in catalog tables, divided alike by encounter.

Spark knows how these tables are divided. So joins and counts by encounter read matching
parts side by side without a shuffle, and a filter on one encounter reads one part of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.sources.sinks import CODEC

CLUSTER_KEY = "encounter_id"
CLUSTERED_TABLES = ("fact_encounters", "bridge_encounter_diagnoses", "bridge_encounter_procedures")


def store_clustered(tables: dict[str, DataFrame], database: str, root: str, parts: int = 16) -> None:
    """Store each table as ``database``.name, in ``parts`` buckets of encounter_id, sorted by it.

    Choose ``parts`` so that a part is a few hundred megabytes: a part is one file, written and
    read by one task. Files go under ``root``, which must be new for each run; an earlier table of
    the same name is forgotten, but its files stay.
    """
    spark = next(iter(tables.values())).sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, rows in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        # The same hash decides about tasks and parts, so that each part is written as one file.
        (
            rows.repartition(parts, CLUSTER_KEY)
            .write.bucketBy(parts, CLUSTER_KEY).sortBy(CLUSTER_KEY)
            .option("compression", CODEC).option("path", f"{root}/{name}").saveAsTable(f"{database}.{name}")
        )


def part_number() -> Column:
    """The part that a stored row lies in, from the name of its file."""
    return F.regexp_extract(F.col("_metadata.file_name"), r"_(\d{5})\.", 1).cast("int")


def encounter_parts(spark: SparkSession, database: str) -> DataFrame:
    """encounter_id, part, diagnosis_rows and procedure_rows for each row of the stored fact.

    Bridge rows count only if they lie in the part with the fact row's number.
    """
    found = spark.table(f"{database}.fact_encounters").select(CLUSTER_KEY, part_number().alias("part"))
    for name, column in (("bridge_encounter_diagnoses", "diagnosis_rows"), ("bridge_encounter_procedures", "procedure_rows")):
        links = spark.table(f"{database}.{name}").select(CLUSTER_KEY, part_number().alias("_part"))
        rows = links.groupBy(CLUSTER_KEY, "_part").agg(F.count("*").alias("_rows"))
        here = F.when(F.col("_part") == F.col("part"), F.col("_rows"))
        found = found.join(rows, CLUSTER_KEY, "left").withColumn(column, F.coalesce(here, F.lit(0))).drop("_part", "_rows")
    return found


def one_encounter(spark: SparkSession, database: str, encounter_id: int) -> dict[str, DataFrame]:
    """All that the three tables hold about one encounter; each reads a single part."""
    return {name: spark.table(f"{database}.{name}").where(F.col(CLUSTER_KEY) == encounter_id) for name in CLUSTERED_TABLES}


def _encounter_links_sql() -> str:
    from carestar.plans.star import STAR_MODEL_SQL

    return STAR_MODEL_SQL + """
SELECT encounter_id, (SELECT count(*) FROM bridge_encounter_diagnoses b WHERE b.encounter_id = f.encounter_id) AS diagnosis_rows,
       (SELECT count(*) FROM bridge_encounter_procedures b WHERE b.encounter_id = f.encounter_id) AS procedure_rows
FROM fact_encounters f"""


# Reference SQL (DuckDB dialect, source tables as views) for all columns but the part.
ENCOUNTER_LINKS_SQL = _encounter_links_sql()
