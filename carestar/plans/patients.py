"""Patient dimension maintenance from the patient change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import age_years
from carestar.operators.scd import latest_updates, scd1_upsert
from carestar.plans.dimensions import DEFAULT_AS_OF

ATTRS = ["first_name", "last_name", "date_of_birth", "gender", "mrn"]
DIM_COLUMNS = ["patient_key", "patient_id", "first_name", "last_name", "dob", "current_age", "gender", "mrn"]


def winning_patient_updates(updates: DataFrame) -> DataFrame:
    """Latest update per patient (ties: larger update_id), re-sent copies counted once."""
    return latest_updates(updates, "patient_id", ATTRS)


def upsert_patient_dimension(
    dim_patient: DataFrame,
    updates: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    start_key: int | None = None,
) -> DataFrame:
    """Type 1 upsert of dim_patient: winners overwrite, new patients get keys above the max.

    ``start_key`` overrides the first new key (default: the dimension's max plus one).
    """
    dim = dim_patient.withColumnRenamed("dob", "date_of_birth").drop("current_age")
    winners = winning_patient_updates(updates)
    merged = scd1_upsert(
        dim, winners, key="patient_id", surrogate="patient_key", attrs=ATTRS, start_key=start_key
    )
    return merged.select(
        "patient_key", "patient_id", "first_name", "last_name",
        F.col("date_of_birth").alias("dob"),
        age_years("date_of_birth", as_of).alias("current_age"),
        "gender", "mrn",
    )


# Reference SQL (DuckDB dialect, source tables as views), as_of 2027-01-01.
_WINNERS_SQL = """
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY updated_at DESC, update_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM patient_updates)
  ) WHERE rn = 1
)"""

SCD1_PATIENT_UPSERT_SQL = f"""
WITH dim AS (SELECT row_number() OVER (ORDER BY patient_id) AS patient_key, * FROM patients),
{_WINNERS_SQL},
merged AS (
  SELECT d.patient_key, coalesce(d.patient_id, w.patient_id) AS patient_id,
         CASE WHEN w.patient_id IS NULL THEN d.first_name ELSE w.first_name END AS first_name,
         CASE WHEN w.patient_id IS NULL THEN d.last_name ELSE w.last_name END AS last_name,
         CASE WHEN w.patient_id IS NULL THEN d.date_of_birth ELSE w.date_of_birth END AS dob,
         CASE WHEN w.patient_id IS NULL THEN d.gender ELSE w.gender END AS gender,
         CASE WHEN w.patient_id IS NULL THEN d.mrn ELSE w.mrn END AS mrn
  FROM dim d FULL OUTER JOIN winners w ON w.patient_id = d.patient_id
)
SELECT coalesce(patient_key, (SELECT max(patient_key) FROM dim)
         + row_number() OVER (PARTITION BY patient_key IS NULL ORDER BY patient_id)) AS patient_key,
       patient_id, first_name, last_name, dob,
       CAST(trunc((20270101 - (year(dob) * 10000 + month(dob) * 100 + day(dob))) / 10000.0)
            AS INTEGER) AS current_age,
       gender, mrn
FROM merged
"""

SCD2_PATIENT_HISTORY_SQL = """
WITH events AS (
  SELECT patient_id, first_name, last_name, date_of_birth, gender, mrn,
         CAST(NULL AS TIMESTAMP) AS updated_at, CAST(NULL AS BIGINT) AS update_id
  FROM patients
  UNION ALL
  SELECT DISTINCT patient_id, first_name, last_name, date_of_birth, gender, mrn, updated_at,
         update_id
  FROM patient_updates
), ordered AS (
  SELECT *, row_number() OVER w AS rn,
         lag(first_name) OVER w AS p1, lag(last_name) OVER w AS p2,
         lag(date_of_birth) OVER w AS p3, lag(gender) OVER w AS p4, lag(mrn) OVER w AS p5
  FROM events
  WINDOW w AS (PARTITION BY patient_id ORDER BY updated_at NULLS FIRST, update_id NULLS FIRST)
), versions AS (
  SELECT * FROM ordered
  WHERE rn = 1 OR first_name IS DISTINCT FROM p1 OR last_name IS DISTINCT FROM p2
     OR date_of_birth IS DISTINCT FROM p3 OR gender IS DISTINCT FROM p4 OR mrn IS DISTINCT FROM p5
)
SELECT patient_id, CAST(row_number() OVER w AS INTEGER) AS version, first_name, last_name,
       date_of_birth, gender, mrn, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       lead(rn) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY patient_id ORDER BY updated_at NULLS FIRST, update_id NULLS FIRST)
"""
