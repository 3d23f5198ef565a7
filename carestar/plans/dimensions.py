"""Dimension loads: the seven dimensions of the encounter star schema.

Surrogate keys are dense 1..N in natural-key order (NULL first), so the same source
gives the same keys on every run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import age_years, full_name
from carestar.operators.calendar import calendar_days
from carestar.operators.keys import assign_surrogate_keys

DEFAULT_AS_OF = dt.date(2027, 1, 1)


def dim_patient(patients: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per patient: attributes copied exactly, birth date as ``dob``, age at ``as_of``."""
    rows = patients.select(
        "patient_id",
        "first_name",
        "last_name",
        F.col("date_of_birth").alias("dob"),
        age_years("date_of_birth", as_of).alias("current_age"),
        "gender",
        "mrn",
    )
    return assign_surrogate_keys(rows, "patient_id", "patient_key")


def dim_specialty(specialties: DataFrame) -> DataFrame:
    rows = specialties.select("specialty_id", "specialty_name", "specialty_code")
    return assign_surrogate_keys(rows, "specialty_id", "specialty_key")


def dim_department(departments: DataFrame) -> DataFrame:
    """Id and name only; floor and capacity are not carried into the warehouse."""
    rows = departments.select("department_id", "department_name")
    return assign_surrogate_keys(rows, "department_id", "department_key")


def dim_encounter_type(encounters: DataFrame) -> DataFrame:
    """Distinct type labels exactly as used ('ER' and 'ER ' differ); NULL gets its own row."""
    rows = encounters.select(F.col("encounter_type").alias("encounter_type_name")).distinct()
    return assign_surrogate_keys(rows, "encounter_type_name", "encounter_type_key")


def dim_diagnosis(diagnosis_codes: DataFrame) -> DataFrame:
    rows = diagnosis_codes.select("diagnosis_id", "icd10_code", "icd10_description")
    return assign_surrogate_keys(rows, "diagnosis_id", "diagnosis_key")


def dim_procedure(procedure_codes: DataFrame) -> DataFrame:
    rows = procedure_codes.select("procedure_id", "cpt_code", "cpt_description")
    return assign_surrogate_keys(rows, "procedure_id", "procedure_key")


def dim_provider(providers: DataFrame, specialties: DataFrame, departments: DataFrame) -> DataFrame:
    """Providers with specialty and department names flattened on.

    A provider whose specialty or department is NULL or unknown is left out (inner
    joins). The two code tables are fixed-size reference lists, so they are broadcast.
    """
    rows = (
        providers.join(
            specialties.select("specialty_id", "specialty_name"), "specialty_id"
        )
        .join(
            departments.select("department_id", "department_name"),
            "department_id",
        )
        .select(
            "provider_id",
            full_name("first_name", "last_name").alias("provider_name"),
            "credential",
            "specialty_name",
            "department_name",
        )
    )
    return assign_surrogate_keys(
        rows, "provider_id", "provider_key"
    )


def dim_date(encounters: DataFrame, encounter_procedures: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest encounter or procedure day.

    1 = Sunday ... 7 = Saturday. The bounds come from one global min/max aggregate.
    """
    days = encounters.select(F.to_date("encounter_date").alias("d")).unionByName(
        encounter_procedures.select(F.col("procedure_date").alias("d"))
    )
    bounds = days.agg(F.min("d").alias("first"), F.max("d").alias("last"))
    return calendar_days(bounds, "first", "last")


# Reference SQL (DuckDB dialect, source tables as views) for the dimension loads. Keys are
# numbered in natural-key order with NULL first, as the Spark loads do.
def _ymd(col: str) -> str:
    return f"(year({col}) * 10000 + month({col}) * 100 + day({col}))"


DIM_PATIENT_SQL = f"""
SELECT row_number() OVER (ORDER BY patient_id NULLS FIRST) AS patient_key, patient_id,
       first_name, last_name, date_of_birth AS dob,
       CAST(trunc(({_ymd("DATE '2027-01-01'")} - {_ymd("date_of_birth")}) / 10000.0) AS INTEGER)
         AS current_age,
       gender, mrn
FROM patients
"""

DIM_SPECIALTY_SQL = """
SELECT row_number() OVER (ORDER BY specialty_id NULLS FIRST) AS specialty_key, specialty_id,
       specialty_name, specialty_code
FROM specialties
"""

DIM_DEPARTMENT_SQL = """
SELECT row_number() OVER (ORDER BY department_id NULLS FIRST) AS department_key, department_id,
       department_name
FROM departments
"""

DIM_ENCOUNTER_TYPE_SQL = """
SELECT row_number() OVER (ORDER BY encounter_type_name NULLS FIRST) AS encounter_type_key,
       encounter_type_name
FROM (SELECT DISTINCT encounter_type AS encounter_type_name FROM encounters)
"""

DIM_DIAGNOSIS_SQL = """
SELECT row_number() OVER (ORDER BY diagnosis_id NULLS FIRST) AS diagnosis_key, diagnosis_id,
       icd10_code, icd10_description
FROM diagnosis_codes
"""

DIM_PROCEDURE_SQL = """
SELECT row_number() OVER (ORDER BY procedure_id NULLS FIRST) AS procedure_key, procedure_id,
       cpt_code, cpt_description
FROM procedure_codes
"""

DIM_PROVIDER_SQL = """
SELECT row_number() OVER (ORDER BY p.provider_id NULLS FIRST) AS provider_key, p.provider_id,
       p.first_name || ' ' || p.last_name AS provider_name, p.credential,
       s.specialty_name, d.department_name
FROM providers p
JOIN specialties s ON s.specialty_id = p.specialty_id
JOIN departments d ON d.department_id = p.department_id
"""

DIM_DATE_SQL = f"""
WITH days AS (
  SELECT CAST(encounter_date AS DATE) AS d FROM encounters
  UNION ALL SELECT procedure_date FROM encounter_procedures
), span AS (SELECT min(d) AS lo, max(d) AS hi FROM days),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date
        FROM span WHERE lo IS NOT NULL)
SELECT CAST({_ymd("full_date")} AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       strftime(full_date, '%B') AS month_name, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week,
       dayname(full_date) AS day_name
FROM cal
"""

SURROGATE_KEYS_SQL = """
SELECT encounter_id, row_number() OVER (ORDER BY encounter_id) AS encounter_key FROM encounters
"""
