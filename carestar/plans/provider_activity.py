"""Activity per provider with subtotals per specialty and department, from the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.schemas import MONEY_SUM

#: Grouping ids of the four levels: one bit for each column that a level doesn't group by.
LEVELS = {0: "provider", 1: "specialty", 3: "department", 7: "all"}


def provider_activity_rollup(fact: DataFrame, dim_provider: DataFrame) -> DataFrame:
    """Encounters, patients, inpatient stays and paid amounts at four levels.

    The fact is reduced to one row per provider and patient first, and all levels come from
    these in one pass. ``level`` tells a subtotal from a group whose name is NULL.
    """
    inpatient = F.col("is_inpatient_flag") == 1
    stay = F.when(inpatient, F.col("length_of_stay"))  # NULL where the admission has no date
    visits = fact.groupBy("provider_key", "patient_key").agg(
        F.count("*").alias("_visits"), F.count_if(inpatient).alias("_stays"), F.sum(stay).alias("_days"), F.count(stay).alias("_timed"),
        F.sum("total_claim_amount").alias("_claimed"), F.sum("total_allowed_amount").alias("_allowed"),
    )
    named = visits.join(dim_provider.select("provider_key", "provider_id", "specialty_name", "department_name"), "provider_key")
    level = F.grouping_id()
    rolled = named.rollup("department_name", "specialty_name", "provider_id").agg(
        level.alias("_level"), F.sum("_visits").alias("encounters"), F.count_distinct("patient_key").alias("unique_patients"),
        F.sum("_stays").alias("inpatient_stays"), F.sum("_days").alias("_days"), F.sum("_timed").alias("_timed"), F.sum("_claimed").alias("_claimed"), F.sum("_allowed").alias("_allowed"),
    )
    name = F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair])[F.col("_level").cast("int")]
    return rolled.select(
        name.alias("level"), "department_name", "specialty_name", "provider_id", "encounters", "unique_patients", "inpatient_stays",
        F.when(F.col("_timed") > 0, F.col("_days") / F.col("_timed")).alias("average_stay"),
        F.col("_claimed").cast(MONEY_SUM).alias("total_claim_amount"), F.col("_allowed").cast(MONEY_SUM).alias("total_allowed_amount"),
    )


def _provider_activity_sql() -> str:
    from carestar.plans.star import STAR_MODEL_SQL

    levels = {
        "provider": "department_name, specialty_name, provider_id",
        "specialty": "department_name, specialty_name, NULL::BIGINT",
        "department": "department_name, NULL::VARCHAR, NULL::BIGINT",
        "all": "NULL::VARCHAR, NULL::VARCHAR, NULL::BIGINT",
    }
    return STAR_MODEL_SQL + "\nUNION ALL\n".join(
        f"""SELECT '{level}' AS level, {columns.replace("NULL::VARCHAR, NULL::VARCHAR", "NULL::VARCHAR AS department_name, NULL::VARCHAR AS specialty_name").replace("NULL::BIGINT", "NULL::BIGINT AS provider_id")},
       count(*) AS encounters, count(DISTINCT patient_key) AS unique_patients,
       count(*) FILTER (is_inpatient_flag = 1) AS inpatient_stays,
       avg(length_of_stay) FILTER (is_inpatient_flag = 1) AS average_stay,
       sum(total_claim_amount) AS total_claim_amount, sum(total_allowed_amount) AS total_allowed_amount
FROM fact_encounters JOIN dim_provider USING (provider_key) GROUP BY ALL"""
        for level, columns in levels.items()
    )


# Reference SQL (DuckDB dialect, source tables as views).
PROVIDER_ACTIVITY_ROLLUP_SQL = _provider_activity_sql()
