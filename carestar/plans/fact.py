"""Encounter fact and bridge loads.

The fact has one row per encounter that passes all five dimension lookups (inner
joins: an encounter with a NULL or unknown patient, provider, provider specialty,
department or type is dropped; ``fact_drop_audit`` lists those). Paid claims and link
counts are aggregated per encounter before they are joined, so each join sees at most
one row per encounter on its right side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import (
    PAID,
    date_key,
    default_zero,
    inpatient_flag,
    length_of_stay,
    truncate_to_date,
)
from carestar.operators.dealing import dealt
from carestar.operators.keys import assign_surrogate_keys
from carestar.schemas import FACT_COLUMNS, MONEY


def single_claims(billing: DataFrame) -> DataFrame:
    """One row per billing_id; rows that share one are re-sent copies of a claim.

    Copies are few, so that dropping them before the shuffle would save little and hold or
    sort a whole file's claims in one task.
    """
    return dealt(billing, "billing_id").dropDuplicates(["billing_id"])


def paid_claims(billing: DataFrame, paid: str = PAID) -> DataFrame:
    """Claims whose status is exactly ``paid``, one row per billing_id."""
    return single_claims(billing.where(F.col("claim_status") == F.lit(paid)))


def paid_billing_rollup(billing: DataFrame, paid: str = PAID) -> DataFrame:
    """One row per encounter_id of the paid claims: latest claim date and both sums.

    NULL and unknown encounter ids are kept as their own groups; sums skip NULL
    amounts (NULL if all are NULL), and negative reversals are added like any claim.
    """
    return paid_claims(billing, paid).groupBy("encounter_id").agg(
        F.max("claim_date").alias("claim_date"),
        F.sum("claim_amount").alias("total_claim"),
        F.sum("allowed_amount").alias("total_allowed"),
    )


def link_counts(links: DataFrame, name: str) -> DataFrame:
    """Number of link rows per encounter_id, repeats counted."""
    return links.groupBy("encounter_id").agg(F.count(F.lit(1)).alias(name))


def provider_lookup(dim_provider: DataFrame, providers: DataFrame) -> DataFrame:
    """provider_id -> provider_key and the provider's own specialty_id."""
    return dim_provider.select("provider_id", "provider_key").join(
        providers.select("provider_id", "specialty_id"), "provider_id"
    )


def known_encounters(encounters: DataFrame, providers: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Encounters whose provider, specialty, department and type are known, with these keys.

    Three numbers for each provider, and fewer rows for the rest, are broadcast, so that
    encounters stay where they are. The patient, the one large dimension, is still missing.
    """
    types = dims["dim_encounter_type"].select(F.col("encounter_type_name").alias("encounter_type"), "encounter_type_key")
    return (
        encounters.join(F.broadcast(provider_lookup(dims["dim_provider"], providers)), "provider_id")
        .join(F.broadcast(dims["dim_specialty"].select("specialty_id", "specialty_key")), "specialty_id")
        .join(F.broadcast(dims["dim_department"].select("department_id", "department_key")), "department_id")
        .join(F.broadcast(types), "encounter_type")
        .select(
            "encounter_id", "patient_id", "provider_key", "specialty_key", "department_key", "encounter_type_key",
            length_of_stay("encounter_date", "discharge_date").alias("length_of_stay"),
            inpatient_flag("encounter_type").alias("is_inpatient_flag"),
            truncate_to_date("encounter_date").alias("encounter_date"),
            truncate_to_date("discharge_date").alias("discharge_date"),
        )
    )


def fact_rows(
    encounters: DataFrame,
    providers: DataFrame,
    encounter_diagnoses: DataFrame,
    encounter_procedures: DataFrame,
    billing: DataFrame,
    dims: dict[str, DataFrame],
    start: int | None = None,
) -> DataFrame:
    """Fact rows, with ``encounter_key`` from ``start`` in encounter_id order if it is given.

    Patients are looked up, and keys numbered, on the ids alone. The other columns of an
    encounter are dealt out once, by encounter_id, to meet its patient, claims and links.
    All of these are sorted or counted side by side in one task, so the number of tasks is
    kept: merged by their small compressed size they would outgrow memory and spill.
    """
    known = known_encounters(encounters, providers, dims)
    ids = known.select("encounter_id", "patient_id").join(dims["dim_patient"].select("patient_id", "patient_key"), "patient_id").drop("patient_id")
    if start is not None:
        ids = assign_surrogate_keys(ids, "encounter_id", "encounter_key", start=start)
    joined = (
        dealt(known.drop("patient_id"), "encounter_id").join(ids, "encounter_id")
        .join(paid_billing_rollup(billing), "encounter_id", "left")
        .join(link_counts(encounter_diagnoses, "_dx"), "encounter_id", "left")
        .join(link_counts(encounter_procedures, "_px"), "encounter_id", "left")
    )
    return joined.select(
        *(["encounter_key"] if start is not None else []),
        "encounter_id",
        "patient_key",
        "provider_key",
        date_key("encounter_date").alias("date_key"),
        "specialty_key",
        "department_key",
        "encounter_type_key",
        "length_of_stay",
        default_zero("total_claim").cast(MONEY).alias("total_claim_amount"),
        default_zero("total_allowed").cast(MONEY).alias("total_allowed_amount"),
        default_zero("_dx").cast("int").alias("diagnosis_count"),
        default_zero("_px").cast("int").alias("procedure_count"),
        "is_inpatient_flag",
        "encounter_date",
        "discharge_date",
        "claim_date",
    )


def fact_encounters(
    encounters: DataFrame,
    providers: DataFrame,
    encounter_diagnoses: DataFrame,
    encounter_procedures: DataFrame,
    billing: DataFrame,
    dims: dict[str, DataFrame],
    start: int = 1,
) -> DataFrame:
    """The encounter fact: keys, stay length, paid totals, link counts, flag and dates.

    ``encounter_key`` is dense from ``start`` in encounter_id order.
    """
    return fact_rows(
        encounters, providers, encounter_diagnoses, encounter_procedures, billing, dims, start
    ).select(*FACT_COLUMNS)


def bridge_rows(links: DataFrame, fact_keys: DataFrame, codes: DataFrame, link_id: str, code_id: str, numbered: bool) -> DataFrame:
    """Links of loaded encounters and known codes, with the columns of ``fact_keys`` and ``codes``.

    ``bridge_id`` follows ``link_id`` from 1 if ``numbered``. The code catalogue is a short list
    and is broadcast; its keys come last, so that no shuffle carries them.
    """
    rows = links.join(F.broadcast(codes), code_id, "left_semi").join(fact_keys, "encounter_id")
    if numbered:
        rows = assign_surrogate_keys(rows, link_id, "bridge_id")
    return rows.join(F.broadcast(codes), code_id)


def bridge_encounter_diagnoses(
    encounter_diagnoses: DataFrame, fact_keys: DataFrame, dim_diagnosis: DataFrame, numbered: bool = True
) -> DataFrame:
    """Diagnosis links of loaded encounters with fact and dimension keys; repeats kept.

    ``fact_keys`` holds (encounter_id, encounter_key), read from the stored fact; further
    columns are passed on. Without ``numbered`` the column bridge_id is left out.
    """
    codes = dim_diagnosis.select("diagnosis_id", "diagnosis_key")
    rows = bridge_rows(encounter_diagnoses, fact_keys, codes, "encounter_diagnosis_id", "diagnosis_id", numbered)
    return rows.select(
        *(["bridge_id"] if numbered else []), "encounter_diagnosis_id", "encounter_id", "diagnosis_id",
        "encounter_key", "diagnosis_key", "diagnosis_sequence", *fact_keys.drop("encounter_id", "encounter_key").columns,
    )


def bridge_encounter_procedures(
    encounter_procedures: DataFrame, fact_keys: DataFrame, dim_procedure: DataFrame, numbered: bool = True
) -> DataFrame:
    """Procedure links of loaded encounters with keys and the procedure's date key."""
    codes = dim_procedure.select("procedure_id", "procedure_key")
    rows = bridge_rows(encounter_procedures, fact_keys, codes, "encounter_procedure_id", "procedure_id", numbered)
    return rows.select(
        *(["bridge_id"] if numbered else []), "encounter_procedure_id", "encounter_id", "procedure_id",
        "encounter_key", "procedure_key", date_key("procedure_date").alias("procedure_date_key"),
        *fact_keys.drop("encounter_id", "encounter_key").columns,
    )


# Reference SQL (DuckDB dialect, source tables as views).
PAID_BILLING_ROLLUP_SQL = """
SELECT encounter_id, max(claim_date) AS claim_date,
       CAST(sum(claim_amount) AS DECIMAL(22,2)) AS total_claim,
       CAST(sum(allowed_amount) AS DECIMAL(22,2)) AS total_allowed
FROM (SELECT DISTINCT * FROM billing WHERE claim_status = 'Paid')
GROUP BY encounter_id
"""
