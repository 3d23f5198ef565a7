"""Encounters for research: linked and correctly spaced per patient, but naming nobody."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import age_years
from carestar.operators.dealing import dealt

#: Dates of one patient move by 1 to this many days, forwards or backwards.
MOST_DAYS = 182
#: Everyone older is given this age.
OLDEST = 90


def keyed_code(secret: str, purpose: str, value: Column) -> Column:
    """HMAC-SHA-256 of a value as hexadecimal text, under a key of its own for each purpose."""
    key = hashlib.sha256(f"{purpose}:{secret}".encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("string").cast("binary")), 256))), 256)


def moved_days(secret: str, patient: Column) -> Column:
    """From -182 to 182 without 0, the same for all dates of a patient."""
    drawn = F.conv(F.substring(keyed_code(secret, "dates", patient), 1, 15), 16, 10).cast("long") % (2 * MOST_DAYS)
    return (drawn - MOST_DAYS + F.when(drawn >= MOST_DAYS, 1).otherwise(0)).cast("int")


def research_extract(
    fact: DataFrame, dims: dict[str, DataFrame], bridge_dx: DataFrame, bridge_px: DataFrame, secret: str
) -> DataFrame:
    """One row per loaded encounter without names, ids, record numbers, keys or true dates.

    Codes of patients and encounters are the same whenever ``secret`` is, so extracts can be
    joined by whoever made them; nobody can compute them from the ids without it. ``dims``
    holds dim_patient, dim_specialty, dim_encounter_type, dim_diagnosis and dim_procedure.
    The bridges need no numbers of their own rows. Rows are dealt out and sorted by encounter
    code, so their place tells nothing either; the long codes are written out only after that.
    """
    patient_columns = dims["dim_patient"].select("patient_key", "patient_id", "dob", "gender")
    dx = bridge_dx.join(F.broadcast(dims["dim_diagnosis"].select("diagnosis_key", "icd10_code")), "diagnosis_key")
    px = bridge_px.join(F.broadcast(dims["dim_procedure"].select("procedure_key", "cpt_code")), "procedure_key")
    moved = moved_days(secret, F.col("patient_id"))
    age = F.least(age_years("dob", "encounter_date"), F.lit(OLDEST))
    no_codes = F.array().cast("array<string>")
    encounter_code = keyed_code(secret, "encounter", F.col("encounter_id"))
    visits = fact.select("encounter_id", "patient_key", "specialty_key", "encounter_type_key", "encounter_date", "discharge_date", "length_of_stay")
    return (
        dealt(visits.join(patient_columns, "patient_key").drop("patient_key"), "encounter_id")
        .join(dx.groupBy("encounter_id").agg(F.array_sort(F.collect_set("icd10_code")).alias("_icd10")), "encounter_id", "left")
        .join(px.groupBy("encounter_id").agg(F.array_sort(F.collect_set("cpt_code")).alias("_cpt")), "encounter_id", "left")
        .repartition(encounter_code)
        .join(F.broadcast(dims["dim_specialty"].select("specialty_key", "specialty_name")), "specialty_key", "left")
        .join(F.broadcast(dims["dim_encounter_type"].select("encounter_type_key", "encounter_type_name")), "encounter_type_key", "left")
        .select(
            keyed_code(secret, "patient", F.col("patient_id")).alias("patient_code"),
            encounter_code.alias("encounter_code"),
            F.date_add("encounter_date", moved).alias("encounter_date"), F.date_add("discharge_date", moved).alias("discharge_date"),
            F.when(F.col("dob").isNotNull() & F.col("encounter_date").isNotNull(), age).alias("age"),
            "gender", "specialty_name", "encounter_type_name", "length_of_stay",
            F.coalesce("_icd10", no_codes).alias("icd10_codes"), F.coalesce("_cpt", no_codes).alias("cpt_codes"),
        )
        .sortWithinPartitions("encounter_code")
    )
