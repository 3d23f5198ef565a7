"""Ingest of raw source tables: typed read, re-sent copy removal, quarantine, clean write.

Each raw table is read with its declared schema (a file whose own schema differs is
rejected before anything is written). Rows repeating an earlier row's id are re-sent
copies and one is kept. Kept rows with a non-NULL reference to no row of the raw parent
table are written to a quarantine table with the table name, the failed references and
the row as JSON; the rest are written as the clean table. Every write replaces its
target whole, so a rerun after a stop yields the same tables and counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.schemas import SOURCE_SCHEMAS
from carestar.session import fresh_path
from carestar.sources.tables import check_schema, read_table

# References checked on ingest: table -> [(column, parent table, parent column)].
INGEST_REFERENCES: dict[str, list[tuple[str, str, str]]] = {
    "providers": [
        ("specialty_id", "specialties", "specialty_id"),
        ("department_id", "departments", "department_id"),
    ],
    "encounters": [
        ("patient_id", "patients", "patient_id"),
        ("provider_id", "providers", "provider_id"),
        ("department_id", "departments", "department_id"),
    ],
    "encounter_diagnoses": [
        ("encounter_id", "encounters", "encounter_id"),
        ("diagnosis_id", "diagnosis_codes", "diagnosis_id"),
    ],
    "encounter_procedures": [
        ("encounter_id", "encounters", "encounter_id"),
        ("procedure_id", "procedure_codes", "procedure_id"),
    ],
    "billing": [("encounter_id", "encounters", "encounter_id")],
}

INGEST_TABLES = list(SOURCE_SCHEMAS)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, so that the planner knows how small it is."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def flag_dangling(df: DataFrame, refs, parents: dict[str, DataFrame], raw: DataFrame) -> DataFrame:
    """Add ``failed_reference``: comma-separated columns whose value has no parent (or NULL).

    The values without a parent are found first, on the one column of ``raw``. They are few as a
    rule, so whole rows need not move to meet them.
    """
    for i, (column, parent, parent_column) in enumerate(refs):
        values = raw.select(column).where(F.col(column).isNotNull()).distinct()
        missing = _stored(values.join(parents[parent].select(F.col(parent_column).alias(column)), column, "left_anti"), "dangling")
        df = df.join(missing.withColumn(f"_fail{i}", F.lit(column)), column, "left")
    named = F.concat_ws(",", *(f"_fail{i}" for i in range(len(refs))))
    return df.withColumn("failed_reference", F.when(named != "", named)).drop(*(f"_fail{i}" for i in range(len(refs))))


def ingest_table(
    spark: SparkSession, source_dir: str, name: str, target: str, parents: dict[str, DataFrame]
) -> DataFrame:
    """Clean one table into ``target/clean/<name>`` and ``target/quarantine/<name>``.

    Returns a one-row frame of counts, computed from the written outputs.
    """
    check_schema(spark, source_dir, name)
    raw = read_table(spark, source_dir, name)
    columns = raw.columns
    key = columns[0]
    # Only rows whose id comes again are compared with others; NULL ids count as repeats.
    repeated = _stored(
        raw.groupBy(F.col(key).alias("_id")).agg(F.count("*").alias("_n")).where("_n > 1 or _id is null"), "repeated-ids"
    )
    again = F.col(key).eqNullSafe(F.col("_id"))
    kept = raw.join(repeated, again, "left_anti").unionByName(raw.join(repeated, again, "left_semi").dropDuplicates([key]))
    refs = INGEST_REFERENCES.get(name, [])
    flagged = flag_dangling(kept, refs, parents, raw) if refs else kept.withColumn(
        "failed_reference", F.lit(None).cast("string")
    )
    clean_path, quarantine_path = f"{target}/clean/{name}", f"{target}/quarantine/{name}"
    flagged.where(F.col("failed_reference").isNull()).select(*columns).write.mode(
        "overwrite"
    ).parquet(clean_path)
    flagged.where(F.col("failed_reference").isNotNull()).select(
        F.lit(name).alias("table_name"),
        "failed_reference",
        F.to_json(F.struct(*columns)).alias("record"),
    ).write.mode("overwrite").parquet(quarantine_path)
    # Four one-row counts, combined by a union and a grouped sum rather than a join.
    counted = {
        "rows_read": (raw, F.count("*")),
        "duplicate_rows": (repeated, F.sum(F.col("_n") - F.when(F.col("_id").isNull(), 0).otherwise(1))),
        "rows_quarantined": (spark.read.parquet(quarantine_path), F.count("*")),
        "rows_written": (spark.read.schema(SOURCE_SCHEMAS[name]).parquet(clean_path), F.count("*")),
    }
    parts = [rows.agg(value.alias("_n")).select(F.lit(label).alias("_what"), "_n") for label, (rows, value) in counted.items()]
    return reduce(DataFrame.unionByName, parts).agg(
        *(F.coalesce(F.sum(F.when(F.col("_what") == label, F.col("_n"))), F.lit(0)).cast("long").alias(label) for label in counted)
    ).select(F.lit(name).alias("table_name"), *counted)


def ingest_source_tables(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Ingest all eleven source tables; one row of counts per table."""
    parents = {n: read_table(spark, source_dir, n) for n in SOURCE_SCHEMAS}
    counts = [ingest_table(spark, source_dir, n, target, parents) for n in INGEST_TABLES]
    return reduce(DataFrame.unionByName, counts)


def _ingest_sql() -> str:
    parts = []
    for name in INGEST_TABLES:
        key = SOURCE_SCHEMAS[name].fieldNames()[0]
        refs = INGEST_REFERENCES.get(name, [])
        bad = " OR ".join(
            f"({c} IS NOT NULL AND {c} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL))"
            for c, p, pc in refs
        ) or "FALSE"
        parts.append(
            f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, "
            f"(SELECT count(*) - count(DISTINCT {key}) FROM {name}) AS duplicate_rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT ON ({key}) * FROM {name}) WHERE {bad}) "
            f"AS rows_quarantined, "
            f"(SELECT count(*) FROM (SELECT DISTINCT ON ({key}) * FROM {name}) WHERE NOT ({bad})) "
            f"AS rows_written"
        )
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB dialect, raw source tables as views): counts per ingested table.
INGEST_SOURCE_TABLES_SQL = _ingest_sql()
