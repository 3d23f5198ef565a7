"""The four business questions asked of the star model, plus drill-downs.

Reports read the fact's own dates (no calendar join) and the specialty key stored on
the fact (no provider hop). The fixed code lists (specialties, diagnosis and procedure
catalogues) are broadcast; other dimensions are left to the planner.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import month_name, year_month
from carestar.operators.dealing import dealt
from carestar.operators.intervals import returns_within, stay_return_pairs
from carestar.operators.pairs import code_pair_counts
from carestar.plans.reports_oltp import readmission_rate, sort_bounded


def _with_labels(fact: DataFrame, dim_specialty: DataFrame, dim_encounter_type: DataFrame | None):
    out = fact.join(
        dim_specialty.select("specialty_key", "specialty_name"), "specialty_key"
    )
    if dim_encounter_type is not None:
        # Type labels are free text, so their number is not bounded up front; AQE
        # broadcasts this side from its measured size.
        out = out.join(
            dim_encounter_type.select("encounter_type_key", "encounter_type_name"),
            "encounter_type_key",
        )
    return out


def monthly_encounters_star_with_year(
    fact: DataFrame, dim_specialty: DataFrame, dim_encounter_type: DataFrame
) -> DataFrame:
    """Fact rows and distinct patients per year, month, specialty and type."""
    d = F.col("encounter_date")
    return (
        _with_labels(fact, dim_specialty, dim_encounter_type)
        .groupBy(
            F.year(d).alias("year"), F.month(d).alias("month"), month_name(d).alias("month_name"),
            "specialty_name", "encounter_type_name",
        )
        .agg(
            F.count(F.lit(1)).alias("total_encounters"),
            F.count_distinct("patient_key").alias("unique_patients"),
        )
        .transform(sort_bounded, "year", "month", "specialty_name", "encounter_type_name")
    )


def monthly_encounters_star(
    fact: DataFrame, dim_specialty: DataFrame, dim_encounter_type: DataFrame
) -> DataFrame:
    """As the ``_with_year`` form, showing only the month name.

    Groups are still per year, so a month name appears once per year; sorted by year
    and month, which are then dropped.
    """
    return monthly_encounters_star_with_year(fact, dim_specialty, dim_encounter_type).select(
        "month_name", "specialty_name", "encounter_type_name", "total_encounters",
        "unique_patients",
    )


def monthly_encounters_calendar(
    fact: DataFrame, dim_date: DataFrame, dim_specialty: DataFrame, dim_encounter_type: DataFrame
) -> DataFrame:
    """The monthly report taking year, month and month name from the calendar dimension.

    The calendar has one row per day of the data's span; its size depends on the
    dates present, so the join strategy is left to AQE's measured sizes.
    """
    cal = dim_date.select("date_key", "year", "month", "month_name")
    return (
        _with_labels(fact, dim_specialty, dim_encounter_type)
        .join(cal, "date_key")
        .groupBy("year", "month", "month_name", "specialty_name", "encounter_type_name")
        .agg(
            F.count(F.lit(1)).alias("total_encounters"),
            F.count_distinct("patient_key").alias("unique_patients"),
        )
        .transform(sort_bounded, "year", "month", "specialty_name", "encounter_type_name")
        .select(
            "month_name", "specialty_name", "encounter_type_name", "total_encounters",
            "unique_patients",
        )
    )


def _bridge_codes(
    bridge_dx: DataFrame, bridge_px: DataFrame, dim_diagnosis: DataFrame, dim_procedure: DataFrame
):
    dx = dealt(bridge_dx.select("encounter_key", "diagnosis_key"), "encounter_key").join(
        F.broadcast(dim_diagnosis.select("diagnosis_key", "icd10_code")), "diagnosis_key"
    )
    px = dealt(bridge_px.select("encounter_key", "procedure_key"), "encounter_key").join(
        F.broadcast(dim_procedure.select("procedure_key", "cpt_code")), "procedure_key"
    )
    return dx, px


def diagnosis_procedure_pairs_star(
    bridge_dx: DataFrame, bridge_px: DataFrame, dim_diagnosis: DataFrame, dim_procedure: DataFrame
) -> DataFrame:
    """Code pairs from the two bridges joined on encounter_key, without the fact."""
    dx, px = _bridge_codes(bridge_dx, bridge_px, dim_diagnosis, dim_procedure)
    return code_pair_counts(
        dx, px, "encounter_key", "icd10_code", "cpt_code", "overlap_count"
    ).transform(sort_bounded, F.col("overlap_count").desc(), "icd10_code", "cpt_code")


def primary_diagnosis_procedure_pairs(
    bridge_dx: DataFrame,
    bridge_px: DataFrame,
    dim_diagnosis: DataFrame,
    dim_procedure: DataFrame,
    sequence: int = 1,
) -> DataFrame:
    """As ``diagnosis_procedure_pairs_star`` with only diagnoses of rank ``sequence``."""
    ranked = bridge_dx.where(F.col("diagnosis_sequence") == F.lit(sequence))
    return diagnosis_procedure_pairs_star(ranked, bridge_px, dim_diagnosis, dim_procedure)


def _star_stays(fact: DataFrame, dim_specialty: DataFrame) -> DataFrame:
    # is_inpatient_flag is 1 exactly when the type name is 'Inpatient'.
    return _with_labels(fact.where(F.col("is_inpatient_flag") == 1), dim_specialty, None)


def readmission_rate_star(fact: DataFrame, dim_specialty: DataFrame, days: int = 30) -> DataFrame:
    """Per specialty readmission rate on the fact, comparing calendar dates.

    A return later on the discharge day does not count; one on day ``days`` does.
    """
    stays = _star_stays(fact, dim_specialty).select(
        "encounter_key", "patient_key", "discharge_date", "specialty_name"
    )
    visits = fact.select("encounter_key", "patient_key", "encounter_date")
    return readmission_rate(
        stays, visits, entity="patient_key", stay_id="encounter_key", visit_id="encounter_key",
        discharge="discharge_date", start="encounter_date", days=days,
    )


def readmission_rate_by_month(fact: DataFrame, dim_specialty: DataFrame, days: int = 30) -> DataFrame:
    """The rate of ``readmission_rate_star`` per month of discharge and specialty.

    A visit counts once for each month and specialty whose stays it follows. Stays without a
    discharge form groups with a NULL month and have no returns.
    """
    month = year_month("discharge_date").alias("month")
    stays = _star_stays(fact, dim_specialty).select(
        "patient_key", "discharge_date", F.struct(month, "specialty_name").alias("_group")
    )
    returns = returns_within(
        stays, fact.select("encounter_key", "patient_key", "encounter_date"), entity="patient_key",
        group="_group", discharge="discharge_date", start="encounter_date", visit_id="encounter_key", days=days,
    )
    both = stays.select("_group", F.lit(0).alias("_return")).union(returns.select("_group", F.lit(1)))
    counts = both.groupBy("_group.month", "_group.specialty_name").agg(
        F.count_if(F.col("_return") == 0).alias("index_admissions"), F.count_if(F.col("_return") == 1).alias("readmissions")
    )
    rate = F.col("readmissions") / F.col("index_admissions") * 100.0
    return counts.withColumn("readmission_rate", rate).transform(sort_bounded, "month", "specialty_name")


def readmission_pairs_star(fact: DataFrame, dim_specialty: DataFrame, days: int = 30) -> DataFrame:
    """Every (index stay, return) pair behind ``readmission_rate_star``, with days between."""
    stays = _star_stays(fact, dim_specialty).select(
        "encounter_id", "patient_key", "discharge_date", "specialty_name"
    )
    visits = fact.select("encounter_id", "patient_key", "encounter_date")
    pairs = stay_return_pairs(
        stays, visits, entity="patient_key", discharge="discharge_date",
        start="encounter_date", days=days,
    )
    return pairs.select(
        "index_encounter_id",
        "readmit_encounter_id",
        F.col("index_specialty_name").alias("specialty_name"),
        F.datediff("readmit_encounter_date", "index_discharge_date").alias("days_after"),
    )


def revenue_by_month_star_with_year(fact: DataFrame, dim_specialty: DataFrame) -> DataFrame:
    """Cash-basis revenue: total allowed per year and month of the latest paid claim."""
    d = F.col("claim_date")
    return (
        _with_labels(fact.where(d.isNotNull()), dim_specialty, None)
        .groupBy(
            F.year(d).alias("year"), F.month(d).alias("month"), month_name(d).alias("month_name"),
            "specialty_name",
        )
        .agg(F.sum("total_allowed_amount").alias("total_revenue"))
        .transform(sort_bounded, "year", "month", F.col("total_revenue").desc(), "specialty_name")
    )


def revenue_by_month_star(fact: DataFrame, dim_specialty: DataFrame) -> DataFrame:
    """As the ``_with_year`` form, showing only the month name (rows of years not merged)."""
    return revenue_by_month_star_with_year(fact, dim_specialty).select(
        "month_name", "specialty_name", "total_revenue"
    )


def encounter_lookup(fact: DataFrame, encounter_id: int) -> DataFrame:
    """One fact row by natural id (a pushed-down equality on the Parquet scan)."""
    return fact.where(F.col("encounter_id") == F.lit(encounter_id)).select(
        "encounter_id", "claim_date", "is_inpatient_flag"
    )


def median_encounter_id(fact: DataFrame) -> DataFrame:
    """One-row frame holding the lower median encounter_id of the fact.

    encounter_key is dense 1..N in encounter_id order, so the median is the row whose
    key is (N + 1) / 2: a count and a filter, no sort.
    """
    n = fact.agg(F.count(F.lit(1)).alias("_n"))
    return fact.join(
        F.broadcast(n), F.col("encounter_key") == F.floor((F.col("_n") + 1) / 2)
    ).select("encounter_id")


def complex_cases(fact: DataFrame, min_diagnoses: int = 3, min_procedures: int = 2) -> DataFrame:
    """Encounters with many diagnoses and procedures, from the counts stored on the fact."""
    return fact.where(
        (F.col("diagnosis_count") >= min_diagnoses) & (F.col("procedure_count") >= min_procedures)
    ).select(
        "encounter_id", "diagnosis_count", "procedure_count", "is_inpatient_flag",
        "length_of_stay", "total_allowed_amount",
    )


def diagnoses_by_rank(bridge_dx: DataFrame, dim_diagnosis: DataFrame, sequence: int = 1) -> DataFrame:
    """Diagnoses of rank ``sequence`` per loaded encounter; repeats kept, NULL rank never matches."""
    return bridge_dx.where(F.col("diagnosis_sequence") == F.lit(sequence)).join(
        dim_diagnosis.select("diagnosis_key", "icd10_code", "icd10_description"),
        "diagnosis_key",
    ).select("encounter_id", "icd10_code", "icd10_description")


def encounters_in_range(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Fact rows with encounter_date in [start, end].

    When ``fact`` is the month-partitioned stored table, the predicate on
    ``encounter_month`` prunes the partitions outside the range before any file is read.
    """
    pred = F.col("encounter_date").between(F.lit(start), F.lit(end))
    if "encounter_month" in fact.columns:
        pred = F.col("encounter_month").between(
            F.lit(start.strftime("%Y-%m")), F.lit(end.strftime("%Y-%m"))
        ) & pred
    return fact.where(pred).select(
        "encounter_id", "encounter_date", "discharge_date", "length_of_stay",
        "total_allowed_amount", "claim_date",
    )


def month_column(fact: DataFrame) -> DataFrame:
    """The fact with its partition column ``encounter_month`` ('yyyy-MM')."""
    return fact.withColumn("encounter_month", year_month("encounter_date"))


# Reference SQL (DuckDB dialect): each star report as a final SELECT over the star
# model's common table expressions (``carestar.plans.star.STAR_MODEL_SQL``).
def _over_star(select: str) -> str:
    from carestar.plans.star import STAR_MODEL_SQL

    return STAR_MODEL_SQL + select


MONTHLY_ENCOUNTERS_STAR_WITH_YEAR_SQL = _over_star("""
SELECT CAST(year(f.encounter_date) AS INTEGER) AS year,
       CAST(month(f.encounter_date) AS INTEGER) AS month,
       strftime(f.encounter_date, '%B') AS month_name, s.specialty_name,
       t.encounter_type_name, count(*) AS total_encounters,
       count(DISTINCT f.patient_key) AS unique_patients
FROM fact_encounters f
JOIN dim_specialty s ON s.specialty_key = f.specialty_key
JOIN dim_encounter_type t ON t.encounter_type_key = f.encounter_type_key
GROUP BY 1, 2, 3, 4, 5
ORDER BY 1, 2
""")

MONTHLY_ENCOUNTERS_STAR_SQL = _over_star("""
SELECT month_name, specialty_name, encounter_type_name, total_encounters, unique_patients
FROM (
  SELECT year(f.encounter_date) AS y, month(f.encounter_date) AS m,
         strftime(f.encounter_date, '%B') AS month_name, s.specialty_name,
         t.encounter_type_name, count(*) AS total_encounters,
         count(DISTINCT f.patient_key) AS unique_patients
  FROM fact_encounters f
  JOIN dim_specialty s ON s.specialty_key = f.specialty_key
  JOIN dim_encounter_type t ON t.encounter_type_key = f.encounter_type_key
  GROUP BY 1, 2, 3, 4, 5
)
ORDER BY y, m
""")

MONTHLY_ENCOUNTERS_CALENDAR_SQL = _over_star("""
SELECT month_name, specialty_name, encounter_type_name, total_encounters, unique_patients
FROM (
  SELECT c.year, c.month, c.month_name, s.specialty_name, t.encounter_type_name,
         count(*) AS total_encounters, count(DISTINCT f.patient_key) AS unique_patients
  FROM fact_encounters f
  JOIN dim_date c ON c.date_key = f.date_key
  JOIN dim_specialty s ON s.specialty_key = f.specialty_key
  JOIN dim_encounter_type t ON t.encounter_type_key = f.encounter_type_key
  GROUP BY 1, 2, 3, 4, 5
)
ORDER BY year, month
""")

DIAGNOSIS_PROCEDURE_PAIRS_STAR_SQL = _over_star("""
SELECT d.icd10_code, c.cpt_code, count(*) AS overlap_count
FROM bridge_encounter_diagnoses bd
JOIN bridge_encounter_procedures bp ON bp.encounter_key = bd.encounter_key
JOIN dim_diagnosis d ON d.diagnosis_key = bd.diagnosis_key
JOIN dim_procedure c ON c.procedure_key = bp.procedure_key
GROUP BY 1, 2
ORDER BY 3 DESC
""")

PRIMARY_DIAGNOSIS_PROCEDURE_PAIRS_SQL = _over_star("""
SELECT d.icd10_code, c.cpt_code, count(*) AS overlap_count
FROM bridge_encounter_diagnoses bd
JOIN bridge_encounter_procedures bp ON bp.encounter_key = bd.encounter_key
JOIN dim_diagnosis d ON d.diagnosis_key = bd.diagnosis_key
JOIN dim_procedure c ON c.procedure_key = bp.procedure_key
WHERE bd.diagnosis_sequence = 1
GROUP BY 1, 2
ORDER BY 3 DESC
""")

_STAR_PAIRS = """,
stays AS (
  SELECT f.encounter_key, f.encounter_id, f.patient_key, f.discharge_date, s.specialty_name
  FROM fact_encounters f
  JOIN dim_specialty s ON s.specialty_key = f.specialty_key
  JOIN dim_encounter_type t ON t.encounter_type_key = f.encounter_type_key
  WHERE t.encounter_type_name = 'Inpatient'
),
pairs AS (
  SELECT st.encounter_key AS index_key, st.encounter_id AS index_encounter_id,
         v.encounter_key AS readmit_key, v.encounter_id AS readmit_encounter_id,
         st.specialty_name, st.discharge_date, v.encounter_date
  FROM stays st
  JOIN fact_encounters v ON v.patient_key = st.patient_key
   AND v.encounter_date > st.discharge_date
   AND v.encounter_date <= CAST(st.discharge_date + INTERVAL 30 DAY AS DATE)
)
"""

READMISSION_RATE_STAR_SQL = _over_star(_STAR_PAIRS + """,
idx AS (SELECT specialty_name, count(DISTINCT encounter_key) AS index_admissions
        FROM stays GROUP BY 1),
ret AS (SELECT specialty_name, count(DISTINCT readmit_key) AS readmissions FROM pairs GROUP BY 1)
SELECT idx.specialty_name, idx.index_admissions, coalesce(ret.readmissions, 0) AS readmissions,
       coalesce(ret.readmissions, 0) / idx.index_admissions * 100 AS readmission_rate
FROM idx LEFT JOIN ret ON ret.specialty_name IS NOT DISTINCT FROM idx.specialty_name
ORDER BY 4 DESC
""")

READMISSION_RATE_BY_MONTH_SQL = _over_star(_STAR_PAIRS + """,
idx AS (SELECT strftime(discharge_date, '%Y-%m') AS month, specialty_name, count(DISTINCT encounter_key) AS index_admissions
        FROM stays GROUP BY 1, 2),
ret AS (SELECT strftime(discharge_date, '%Y-%m') AS month, specialty_name, count(DISTINCT readmit_key) AS readmissions
        FROM pairs GROUP BY 1, 2)
SELECT idx.month, idx.specialty_name, idx.index_admissions, coalesce(ret.readmissions, 0) AS readmissions,
       coalesce(ret.readmissions, 0) / idx.index_admissions * 100 AS readmission_rate
FROM idx LEFT JOIN ret ON ret.month = idx.month AND ret.specialty_name IS NOT DISTINCT FROM idx.specialty_name
ORDER BY 1, 2
""")

READMISSION_PAIRS_STAR_SQL = _over_star(_STAR_PAIRS + """
SELECT index_encounter_id, readmit_encounter_id, specialty_name,
       CAST(encounter_date - discharge_date AS INTEGER) AS days_after
FROM pairs
""")

REVENUE_BY_MONTH_STAR_WITH_YEAR_SQL = _over_star("""
SELECT CAST(year(f.claim_date) AS INTEGER) AS year, CAST(month(f.claim_date) AS INTEGER) AS month,
       strftime(f.claim_date, '%B') AS month_name, s.specialty_name,
       CAST(sum(f.total_allowed_amount) AS DECIMAL(22,2)) AS total_revenue
FROM fact_encounters f
JOIN dim_specialty s ON s.specialty_key = f.specialty_key
WHERE f.claim_date IS NOT NULL
GROUP BY 1, 2, 3, 4
ORDER BY 1, 2, 5 DESC
""")

REVENUE_BY_MONTH_STAR_SQL = _over_star("""
SELECT month_name, specialty_name, total_revenue FROM (
  SELECT year(f.claim_date) AS y, month(f.claim_date) AS m,
         strftime(f.claim_date, '%B') AS month_name, s.specialty_name,
         CAST(sum(f.total_allowed_amount) AS DECIMAL(22,2)) AS total_revenue
  FROM fact_encounters f
  JOIN dim_specialty s ON s.specialty_key = f.specialty_key
  WHERE f.claim_date IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
ORDER BY y, m, total_revenue DESC
""")

ENCOUNTER_LOOKUP_SQL = _over_star("""
SELECT encounter_id, claim_date, is_inpatient_flag FROM fact_encounters
WHERE encounter_id = (SELECT quantile_disc(encounter_id, 0.5) FROM fact_encounters)
""")

COMPLEX_CASES_SQL = _over_star("""
SELECT encounter_id, diagnosis_count, procedure_count, is_inpatient_flag, length_of_stay,
       total_allowed_amount
FROM fact_encounters WHERE diagnosis_count >= 3 AND procedure_count >= 2
""")

DIAGNOSES_BY_RANK_SQL = _over_star("""
SELECT b.encounter_id, d.icd10_code, d.icd10_description
FROM bridge_encounter_diagnoses b JOIN dim_diagnosis d ON d.diagnosis_key = b.diagnosis_key
WHERE b.diagnosis_sequence = 1
""")

ENCOUNTERS_IN_RANGE_SQL = _over_star("""
SELECT encounter_id, encounter_date, discharge_date, length_of_stay, total_allowed_amount,
       claim_date
FROM fact_encounters WHERE encounter_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
""")

MONTH_PARTITIONED_FACT_SQL = _over_star("""
SELECT encounter_id, encounter_date, strftime(encounter_date, '%Y-%m') AS encounter_month
FROM fact_encounters
""")
