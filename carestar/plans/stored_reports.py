"""The four business reports, worked out once per load from the stored star tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.plans import reports_star
from carestar.plans.warehouse import run_concurrently
from carestar.schemas import MONEY_SUM
from carestar.sources.versions import VersionedTables

REPORT_COLUMNS = {
    "specialty_name": "string", "encounter_type_name": "string", "icd10_code": "string", "cpt_code": "string", "total_encounters": "long",
    "unique_patients": "long", "overlap_count": "long", "index_admissions": "long", "readmissions": "long", "readmission_rate": "double",
    "total_revenue": MONEY_SUM.simpleString(),
}


def store_reports(spark: SparkSession, root: str) -> None:
    """Answer the four questions from the warehouse stored under ``root`` and store the answers.

    Each report is a table beside the star tables, and all four change in one version.
    """
    tables = VersionedTables(spark, root)
    folders = tables.version()[1]

    def table(name: str) -> DataFrame:
        return tables.read_folders(folders[name])

    fact, specialties = table("fact_encounters"), table("dim_specialty")
    reports = {
        "encounters": reports_star.monthly_encounters_star_with_year(fact, specialties, table("dim_encounter_type")),
        "code_pairs": reports_star.diagnosis_procedure_pairs_star(
            table("bridge_encounter_diagnoses"), table("bridge_encounter_procedures"), table("dim_diagnosis"), table("dim_procedure")
        ),
        "readmissions": reports_star.readmission_rate_star(fact, specialties),
        "revenue": reports_star.revenue_by_month_star_with_year(fact, specialties),
    }
    tables.commit(run_concurrently({f"report_{name}": lambda name=name, rows=rows: tables.write(f"report_{name}", rows) for name, rows in reports.items()}))


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the four stored reports of one load, in common columns.

    ``report`` names the report and ``month`` is 'yyyy-MM'; columns that a report lacks are NULL.
    """
    tables = VersionedTables(spark, root)
    folders = tables.version()[1]
    each = []
    for name in ("encounters", "code_pairs", "readmissions", "revenue"):
        rows = tables.read_folders(folders[f"report_{name}"])
        month = F.format_string("%04d-%02d", "year", "month") if "year" in rows.columns else F.lit(None)
        month = F.when(F.col("year").isNotNull(), month) if "year" in rows.columns else month
        columns = [(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in REPORT_COLUMNS.items()]
        each.append(rows.select(F.lit(name).alias("report"), month.cast("string").alias("month"), *columns))
    return reduce(DataFrame.unionByName, each)


def _stored_reports_sql() -> str:
    sources = {
        "encounters": (reports_star.MONTHLY_ENCOUNTERS_STAR_WITH_YEAR_SQL, True, ["specialty_name", "encounter_type_name", "total_encounters", "unique_patients"]),
        "code_pairs": (reports_star.DIAGNOSIS_PROCEDURE_PAIRS_STAR_SQL, False, ["icd10_code", "cpt_code", "overlap_count"]),
        "readmissions": (reports_star.READMISSION_RATE_STAR_SQL, False, ["specialty_name", "index_admissions", "readmissions", "readmission_rate"]),
        "revenue": (reports_star.REVENUE_BY_MONTH_STAR_WITH_YEAR_SQL, True, ["specialty_name", "total_revenue"]),
    }
    month = "CASE WHEN year IS NOT NULL THEN printf('%04d-%02d', year, month) END"
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, {month if dated else 'NULL'} AS month, {', '.join(c if c in columns else f'NULL AS {c}' for c in REPORT_COLUMNS)} FROM ({sql})"
        for name, (sql, dated, columns) in sources.items()
    )


# Reference SQL (DuckDB dialect, source tables as views).
STORED_WAREHOUSE_REPORTS_SQL = _stored_reports_sql()
