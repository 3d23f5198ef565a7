"""Declared schemas of the source (normalized) and star (warehouse) tables.

Schemas are never inferred: source files are read with these types, and a file whose
own schema differs is rejected as schema drift by the ingest job. Every column but the
first (the key) may be NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)
TOTAL = T.DecimalType(38, 2)
FLAG = T.ByteType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "specialties": _struct(("specialty_id", L), ("specialty_name", S), ("specialty_code", S)),
    "departments": _struct(
        ("department_id", L), ("department_name", S), ("floor", I), ("capacity", I)
    ),
    "diagnosis_codes": _struct(("diagnosis_id", L), ("icd10_code", S), ("icd10_description", S)),
    "procedure_codes": _struct(("procedure_id", L), ("cpt_code", S), ("cpt_description", S)),
    "patients": _struct(
        ("patient_id", L), ("first_name", S), ("last_name", S), ("date_of_birth", D),
        ("gender", S), ("mrn", S),
    ),
    "providers": _struct(
        ("provider_id", L), ("first_name", S), ("last_name", S), ("credential", S),
        ("specialty_id", L), ("department_id", L),
    ),
    "encounters": _struct(
        ("encounter_id", L), ("patient_id", L), ("provider_id", L), ("encounter_type", S),
        ("encounter_date", TS), ("discharge_date", TS), ("department_id", L),
    ),
    "encounter_diagnoses": _struct(
        ("encounter_diagnosis_id", L), ("encounter_id", L), ("diagnosis_id", L),
        ("diagnosis_sequence", I),
    ),
    "encounter_procedures": _struct(
        ("encounter_procedure_id", L), ("encounter_id", L), ("procedure_id", L),
        ("procedure_date", D),
    ),
    "billing": _struct(
        ("billing_id", L), ("encounter_id", L), ("claim_amount", MONEY),
        ("allowed_amount", MONEY), ("claim_date", D), ("claim_status", S),
    ),
    "patient_updates": _struct(
        ("update_id", L), ("patient_id", L), ("first_name", S), ("last_name", S),
        ("date_of_birth", D), ("gender", S), ("mrn", S), ("updated_at", TS),
    ),
}

# Source tables in load order: parents before the tables that reference them.
SOURCE_TABLES = [
    "specialties", "departments", "diagnosis_codes", "procedure_codes", "patients",
    "providers", "encounters", "encounter_diagnoses", "encounter_procedures", "billing",
]

STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _struct(
        ("date_key", I), ("full_date", D), ("year", I), ("month", I), ("month_name", S),
        ("quarter", I), ("day_of_week", I), ("day_name", S),
    ),
    "dim_patient": _struct(
        ("patient_key", L), ("patient_id", L), ("first_name", S), ("last_name", S),
        ("dob", D), ("current_age", I), ("gender", S), ("mrn", S),
    ),
    "dim_specialty": _struct(
        ("specialty_key", L), ("specialty_id", L), ("specialty_name", S), ("specialty_code", S)
    ),
    "dim_department": _struct(("department_key", L), ("department_id", L), ("department_name", S)),
    "dim_encounter_type": _struct(("encounter_type_key", L), ("encounter_type_name", S)),
    "dim_diagnosis": _struct(
        ("diagnosis_key", L), ("diagnosis_id", L), ("icd10_code", S), ("icd10_description", S)
    ),
    "dim_procedure": _struct(
        ("procedure_key", L), ("procedure_id", L), ("cpt_code", S), ("cpt_description", S)
    ),
    "dim_provider": _struct(
        ("provider_key", L), ("provider_id", L), ("provider_name", S), ("credential", S),
        ("specialty_name", S), ("department_name", S),
    ),
    "fact_encounters": _struct(
        ("encounter_key", L), ("encounter_id", L), ("patient_key", L), ("provider_key", L),
        ("date_key", I), ("specialty_key", L), ("department_key", L),
        ("encounter_type_key", L), ("length_of_stay", I), ("total_claim_amount", MONEY),
        ("total_allowed_amount", MONEY), ("diagnosis_count", I), ("procedure_count", I),
        ("is_inpatient_flag", FLAG), ("encounter_date", D), ("discharge_date", D),
        ("claim_date", D),
    ),
    "bridge_encounter_diagnoses": _struct(
        ("bridge_id", L), ("encounter_diagnosis_id", L), ("encounter_id", L),
        ("diagnosis_id", L), ("encounter_key", L), ("diagnosis_key", L),
        ("diagnosis_sequence", I),
    ),
    "bridge_encounter_procedures": _struct(
        ("bridge_id", L), ("encounter_procedure_id", L), ("encounter_id", L),
        ("procedure_id", L), ("encounter_key", L), ("procedure_key", L),
        ("procedure_date_key", I),
    ),
}

# Star tables in build order: dimensions, then the fact, then the bridges.
STAR_TABLES = list(STAR_SCHEMAS)

FACT_COLUMNS = STAR_SCHEMAS["fact_encounters"].fieldNames()
