"""A master patient index: which registrations belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.operators.components import connected_components


def master_patient_index(patients: DataFrame, patient_updates: DataFrame) -> DataFrame:
    """(patient_id, person_id, registrations) for every patient id in either table.

    Registrations that ever had the same medical record number are one person, also through
    others. The person's id is its smallest patient id. A missing number links nothing.

    Each number links its registrations to the smallest of them only, so a number that very
    many share (a placeholder, say) gives as many links as registrations, not their pairs.
    """
    records = patients.select("patient_id", "mrn").union(patient_updates.select("patient_id", "mrn")).where("patient_id is not null").distinct()
    known = records.where("mrn is not null")
    smallest = known.groupBy("mrn").agg(F.min("patient_id").alias("_first"), F.max("patient_id").alias("_last")).where("_first < _last")
    links = known.join(smallest, "mrn").select("patient_id", "_first")
    persons = connected_components(links).withColumnRenamed("node", "patient_id")
    sizes = persons.groupBy("component").agg(F.count("*").alias("_size"))
    linked = persons.join(sizes, "component")
    return records.select("patient_id").distinct().join(linked, "patient_id", "left").select(
        "patient_id", F.coalesce("component", "patient_id").alias("person_id"), F.coalesce("_size", F.lit(1)).cast("long").alias("registrations")
    )


# Reference SQL (DuckDB dialect, source tables as views).
MASTER_PATIENT_INDEX_SQL = """
WITH RECURSIVE records AS (
  SELECT patient_id, mrn FROM patients UNION SELECT patient_id, mrn FROM patient_updates
),
links AS (SELECT DISTINCT a.patient_id AS a, b.patient_id AS b FROM records a JOIN records b USING (mrn)),
reached AS (
  SELECT patient_id AS a, patient_id AS b FROM records
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
)
SELECT a AS patient_id, min(b) AS person_id, count(*) AS registrations FROM reached WHERE a IS NOT NULL GROUP BY a
"""
