"""The four business questions asked of the normalized (source) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import INPATIENT, PAID, year_month
from carestar.operators.dealing import dealt
from carestar.operators.intervals import returns_within, stay_return_pairs
from carestar.operators.pairs import code_pair_counts
from carestar.plans.fact import paid_claims


def provider_specialty(providers: DataFrame, specialties: DataFrame) -> DataFrame:
    """provider_id -> specialty_name for providers whose specialty exists.

    The specialty list is a fixed-size reference table and is broadcast; providers
    grow with the data and are left to the planner (AQE broadcasts them while small).
    """
    return providers.select("provider_id", "specialty_id").join(
        specialties.select("specialty_id", "specialty_name"), "specialty_id"
    ).select("provider_id", "specialty_name")


def with_specialty(df: DataFrame, providers: DataFrame, specialties: DataFrame) -> DataFrame:
    """``df`` (with provider_id) joined to its provider's specialty_name; misses dropped.

    Written as two joins from ``df`` rather than a nested lookup, so the two small
    sides are broadcast concurrently instead of one after the other.
    """
    return (
        df.join(providers.select("provider_id", "specialty_id"), "provider_id")
        .join(specialties.select("specialty_id", "specialty_name"), "specialty_id")
        .drop("specialty_id")
    )


def sort_bounded(df: DataFrame, *order) -> DataFrame:
    """Total order of a report; free-text labels and code pairs may make it long."""
    return df.orderBy(*order)


def monthly_encounters_oltp(
    encounters: DataFrame, providers: DataFrame, specialties: DataFrame
) -> DataFrame:
    """Encounters and distinct patients per month, provider specialty and encounter type.

    Encounters lacking a provider or specialty match are left out; labels are grouped
    exactly as stored and NULL is its own group.
    """
    return (
        with_specialty(encounters, providers, specialties)
        .groupBy(
            year_month("encounter_date").alias("month"), "specialty_name", "encounter_type"
        )
        .agg(
            F.count(F.lit(1)).alias("total_encounters"),
            F.count_distinct("patient_id").alias("unique_patients"),
        )
        .transform(
            sort_bounded, F.col("month").asc(), F.col("specialty_name").desc(),
            F.col("encounter_type").asc(),
        )
    )


def approx_monthly_encounters_oltp(
    encounters: DataFrame, providers: DataFrame, specialties: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """As ``monthly_encounters_oltp`` with an HLL sketch estimate of distinct patients.

    The sketch (2^lg_config_k registers) is exact for small groups and within about
    1% (relative standard error) for large ones; sketches are fixed-size, so the
    aggregate never holds a group's patient ids.
    """
    return (
        with_specialty(encounters, providers, specialties)
        .groupBy(
            year_month("encounter_date").alias("month"), "specialty_name", "encounter_type"
        )
        .agg(
            F.count(F.lit(1)).alias("total_encounters"),
            F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", lg_config_k))
            .cast("double")
            .alias("approx_unique_patients"),
        )
        .transform(
            sort_bounded, F.col("month").asc(), F.col("specialty_name").desc(),
            F.col("encounter_type").asc(),
        )
    )


def diagnosis_procedure_pairs_oltp(
    encounters: DataFrame,
    encounter_diagnoses: DataFrame,
    encounter_procedures: DataFrame,
    diagnosis_codes: DataFrame,
    procedure_codes: DataFrame,
) -> DataFrame:
    """Pairs of a diagnosis link and a procedure link of the same encounter, per code pair.

    Links naming no encounter or an unknown code are ignored; two ids sharing a code
    merge. The count is of link pairs, so a repeated link counts again.
    """
    known = encounters.select("encounter_id")
    dx = dealt(encounter_diagnoses.select("encounter_id", "diagnosis_id"), "encounter_id").join(
        F.broadcast(diagnosis_codes.select("diagnosis_id", "icd10_code")), "diagnosis_id"
    ).join(known, "encounter_id", "left_semi")
    px = dealt(encounter_procedures.select("encounter_id", "procedure_id"), "encounter_id").join(
        F.broadcast(procedure_codes.select("procedure_id", "cpt_code")), "procedure_id"
    )
    return code_pair_counts(
        dx, px, "encounter_id", "icd10_code", "cpt_code", "Number_of_visits_with_this_pair"
    ).transform(
        sort_bounded, F.col("Number_of_visits_with_this_pair").desc(), "icd10_code", "cpt_code"
    )


def index_stays_oltp(
    encounters: DataFrame, providers: DataFrame, specialties: DataFrame, inpatient: str = INPATIENT
) -> DataFrame:
    """Inpatient encounters whose provider and provider's specialty are known."""
    stays = encounters.where(F.col("encounter_type") == F.lit(inpatient))
    return with_specialty(stays, providers, specialties)


def readmission_rate(
    stays: DataFrame,
    visits: DataFrame,
    *,
    entity: str,
    stay_id: str,
    visit_id: str,
    discharge: str,
    start: str,
    days: int,
) -> DataFrame:
    """Per specialty: index stays, returning visits and their rate.

    Stay and visit ids are unique (encounter ids), each stay has one specialty and each
    return is one row per (specialty, visit), so plain counts are the distinct counts
    and one partially aggregated shuffle computes both.
    """
    returns = returns_within(
        stays, visits, entity=entity, group="specialty_name", discharge=discharge,
        start=start, visit_id=visit_id, days=days,
    )
    tagged = stays.select(
        "specialty_name", F.col(stay_id).alias("_stay"), F.lit(None).cast("long").alias("_ret")
    ).unionByName(
        returns.select(
            "specialty_name", F.lit(None).cast("long").alias("_stay"),
            F.col(visit_id).alias("_ret"),
        )
    )
    counts = tagged.groupBy("specialty_name").agg(
        F.count("_stay").alias("index_admissions"),
        F.count("_ret").alias("readmissions"),
    )
    return (
        counts.where(F.col("index_admissions") > 0)
        .withColumn(
            "readmission_rate",
            (F.col("readmissions") / F.col("index_admissions")) * F.lit(100.0),
        )
        .transform(sort_bounded, F.col("readmission_rate").desc(), "specialty_name")
    )


def readmission_rate_oltp(
    encounters: DataFrame, providers: DataFrame, specialties: DataFrame, days: int = 30
) -> DataFrame:
    """Per specialty, inpatient stays and the visits within ``days`` after discharge.

    A return is any encounter of the same non-NULL patient (any type, provider or
    department, the stay itself included) starting after the discharge timestamp and
    no later than ``days`` days after it. A visit counts once per specialty however
    many stays it follows; the rate may exceed 100.
    """
    stays = index_stays_oltp(encounters, providers, specialties).select(
        "encounter_id", "patient_id", "discharge_date", "specialty_name"
    )
    visits = encounters.select("encounter_id", "patient_id", "encounter_date")
    return readmission_rate(
        stays, visits, entity="patient_id", stay_id="encounter_id", visit_id="encounter_id",
        discharge="discharge_date", start="encounter_date", days=days,
    )


def readmission_pairs_oltp(
    encounters: DataFrame, providers: DataFrame, specialties: DataFrame, days: int = 30
) -> DataFrame:
    """Every (index stay, return) pair behind ``readmission_rate_oltp``, for audit.

    ``hours_after`` is the whole hours from discharge to the return's start, truncated.
    """
    stays = index_stays_oltp(encounters, providers, specialties).select(
        "encounter_id", "patient_id", "discharge_date", "specialty_name"
    )
    visits = encounters.select("encounter_id", "patient_id", "encounter_date")
    pairs = stay_return_pairs(
        stays, visits, entity="patient_id", discharge="discharge_date",
        start="encounter_date", days=days,
    )
    return pairs.select(
        F.col("index_encounter_id"),
        F.col("readmit_encounter_id"),
        F.col("index_patient_id").alias("patient_id"),
        F.col("index_specialty_name").alias("specialty_name"),
        F.timestamp_diff("HOUR", "index_discharge_date", "readmit_encounter_date")
        .cast("long")
        .alias("hours_after"),
    )


def revenue_by_month_oltp(
    billing: DataFrame,
    encounters: DataFrame,
    providers: DataFrame,
    specialties: DataFrame,
    paid: str = PAID,
) -> DataFrame:
    """Allowed amounts of paid claims per claim month and provider specialty.

    Claims are summed per (encounter, month) first, so the joins to encounters and
    providers see at most one row per encounter and month.
    """
    per_encounter = (
        paid_claims(billing, paid)
        .groupBy("encounter_id", year_month("claim_date").alias("month"))
        .agg(F.sum("allowed_amount").alias("_allowed"))
    )
    located = per_encounter.join(encounters.select("encounter_id", "provider_id"), "encounter_id")
    return (
        with_specialty(located, providers, specialties)
        .groupBy("month", "specialty_name")
        .agg(F.sum("_allowed").cast("decimal(22,2)").alias("total_revenue"))
        .transform(sort_bounded, F.col("month").asc(), F.col("total_revenue").desc(), "specialty_name")
    )


# Reference SQL (DuckDB dialect, source tables as views) stating what each report returns.
MONTHLY_ENCOUNTERS_OLTP_SQL = """
SELECT strftime(e.encounter_date, '%Y-%m') AS month, s.specialty_name, e.encounter_type,
       count(*) AS total_encounters, count(DISTINCT e.patient_id) AS unique_patients
FROM encounters e
JOIN providers p ON p.provider_id = e.provider_id
JOIN specialties s ON s.specialty_id = p.specialty_id
GROUP BY 1, 2, 3
ORDER BY 1, 2 DESC, 3
"""

DIAGNOSIS_PROCEDURE_PAIRS_OLTP_SQL = """
SELECT d.icd10_code, c.cpt_code, count(*) AS Number_of_visits_with_this_pair
FROM encounters e
JOIN encounter_diagnoses ed ON ed.encounter_id = e.encounter_id
JOIN diagnosis_codes d ON d.diagnosis_id = ed.diagnosis_id
JOIN encounter_procedures ep ON ep.encounter_id = e.encounter_id
JOIN procedure_codes c ON c.procedure_id = ep.procedure_id
GROUP BY 1, 2
ORDER BY 3 DESC
"""

_STAYS_OLTP_SQL = """
stays AS (
  SELECT e.encounter_id, e.patient_id, e.discharge_date, s.specialty_name
  FROM encounters e
  JOIN providers p ON p.provider_id = e.provider_id
  JOIN specialties s ON s.specialty_id = p.specialty_id
  WHERE e.encounter_type = 'Inpatient'
),
pairs AS (
  SELECT st.encounter_id AS index_encounter_id, v.encounter_id AS readmit_encounter_id,
         st.patient_id, st.specialty_name, st.discharge_date, v.encounter_date
  FROM stays st
  JOIN encounters v ON v.patient_id = st.patient_id
   AND v.encounter_date > st.discharge_date
   AND v.encounter_date <= st.discharge_date + INTERVAL 30 DAY
)
"""

READMISSION_RATE_OLTP_SQL = f"""
WITH {_STAYS_OLTP_SQL},
idx AS (SELECT specialty_name, count(DISTINCT encounter_id) AS index_admissions
        FROM stays GROUP BY 1),
ret AS (SELECT specialty_name, count(DISTINCT readmit_encounter_id) AS readmissions
        FROM pairs GROUP BY 1)
SELECT idx.specialty_name, idx.index_admissions, coalesce(ret.readmissions, 0) AS readmissions,
       coalesce(ret.readmissions, 0) / idx.index_admissions * 100 AS readmission_rate
FROM idx LEFT JOIN ret ON ret.specialty_name IS NOT DISTINCT FROM idx.specialty_name
ORDER BY 4 DESC
"""

READMISSION_PAIRS_OLTP_SQL = f"""
WITH {_STAYS_OLTP_SQL}
SELECT index_encounter_id, readmit_encounter_id, patient_id, specialty_name,
       CAST(floor(date_diff('second', discharge_date, encounter_date) / 3600) AS BIGINT)
         AS hours_after
FROM pairs
"""

REVENUE_BY_MONTH_OLTP_SQL = """
SELECT strftime(b.claim_date, '%Y-%m') AS month, s.specialty_name,
       CAST(sum(b.allowed_amount) AS DECIMAL(22,2)) AS total_revenue
FROM (SELECT DISTINCT * FROM billing WHERE claim_status = 'Paid') b
JOIN encounters e ON e.encounter_id = b.encounter_id
JOIN providers p ON p.provider_id = e.provider_id
JOIN specialties s ON s.specialty_id = p.specialty_id
GROUP BY 1, 2
ORDER BY 1, 3 DESC
"""
