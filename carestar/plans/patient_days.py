"""Exact distinct patients of any date range, from stored daily patient sets.

Counts of distinct patients can't be added up over days, but sets can be merged. So each day's
patients are stored per specialty, as sorted places within slices of 32,768 patient keys. A
slice bounds a set's size, however many patients a day has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.functions.columns import year_month
from carestar.sources.sinks import MONTH

DAY = "encounter_date"
PATIENT_DAYS = f"{DAY} date, specialty_key long, key_slice long, encounters long, patients array<int>, {MONTH} string"


def store_patient_days(fact: DataFrame, path: str, days: DataFrame | None = None) -> None:
    """Store the patient sets of all days of ``fact``, or only those around ``days`` (one column, encounter_date).

    After a load, pass the stored fact and the days of the load's encounters. Sets are stored by
    month, as the fact is: only the months of these days are read and replaced, and their other
    days come out as they were. Fact rows without a date are left out.
    """
    key = F.col("patient_key").cast("long")
    fact = fact.where(f"{DAY} is not null").withColumn(MONTH, year_month(DAY))
    if days is not None:
        months = days.where(f"{DAY} is not null").select(year_month(DAY).alias(MONTH)).distinct()
        fact = fact.join(months, MONTH, "left_semi")
    visits = fact.groupBy(MONTH, DAY, "specialty_key", key.alias("_key")).agg(F.count("*").alias("_visits"))
    sets = visits.groupBy(MONTH, DAY, "specialty_key", F.bitmap_bucket_number("_key").alias("key_slice")).agg(
        F.sum("_visits").alias("encounters"), F.sort_array(F.collect_list(F.bitmap_bit_position("_key").cast("int"))).alias("patients")
    )
    if days is not None:  # a month whose encounters are all gone is replaced by an empty row
        sets = months.join(sets, MONTH, "left").withColumn("encounters", F.coalesce("encounters", F.lit(0)))
    (
        sets.repartitionByRange(MONTH, DAY, "specialty_key", "key_slice").sortWithinPartitions(MONTH, DAY, "specialty_key", "key_slice")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)
    )


def read_patient_days(spark: SparkSession, path: str, dim_specialty: DataFrame) -> DataFrame:
    """The stored sets with the specialties' present names; equal names are one group."""
    sets = spark.read.schema(PATIENT_DAYS).parquet(path).where("encounters > 0")
    return sets.join(dim_specialty.select("specialty_key", "specialty_name"), "specialty_key").drop("specialty_key")


def unique_patients_between(sets: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """specialty_name, encounters and unique_patients from ``first`` to ``last``, both included.

    Sets are merged as bitmaps of one slice each, so patients never have to be shuffled.
    """
    within = sets.where(F.col(DAY).between(first, last))
    places = within.select("specialty_name", "key_slice", F.posexplode("patients").alias("_nth", "_place"), "encounters")
    merged = places.groupBy("specialty_name", "key_slice").agg(
        F.bitmap_construct_agg(F.col("_place").cast("long")).alias("_patients"),
        F.sum(F.when(F.col("_nth") == 0, F.col("encounters"))).alias("encounters"),  # once for each set
    )
    return merged.groupBy("specialty_name").agg(F.sum("encounters").alias("encounters"), F.sum(F.bitmap_count("_patients")).alias("unique_patients"))


def rolling_unique_patients(sets: DataFrame, days: int = 30) -> DataFrame:
    """Encounters and distinct patients of the last ``days`` days, for every day and specialty.

    One row per calendar day of the stored range and specialty_name with an encounter in the
    day's window. A patient counts from a visit until ``days`` days later or until the next
    visit, which takes over; so the report is a running sum of arrivals and departures, and no
    window is put together anew.
    """
    until = F.date_add(DAY, days)
    visits = sets.groupBy("specialty_name", DAY).agg(F.sum("encounters").alias("_n"))
    seen = sets.select("specialty_name", "key_slice", F.explode("patients").alias("_place"), DAY)
    later = F.lead(DAY).over(Window.partitionBy("specialty_name", "key_slice", "_place").orderBy(DAY))
    stays = seen.select("specialty_name", DAY, F.least(until, later).alias("_until"))  # least() ignores NULL
    zero = F.lit(0).cast("long")

    def changes(rows: DataFrame, day: str, encounters, patients) -> DataFrame:
        return rows.groupBy("specialty_name", F.col(day).alias("as_of_date")).agg(encounters.alias("_encounters"), patients.alias("_patients"))

    moves = (
        changes(visits, DAY, F.sum("_n"), zero)
        .union(changes(visits.select("specialty_name", until.alias("_until"), "_n"), "_until", -F.sum("_n"), zero))
        .union(changes(stays, DAY, zero, F.count("*")))
        .union(changes(stays, "_until", zero, -F.count("*")))
    )
    daily = moves.groupBy("specialty_name", "as_of_date").agg(F.sum("_encounters").alias("_encounters"), F.sum("_patients").alias("_patients"))
    by_day = Window.partitionBy("specialty_name").orderBy("as_of_date")  # at most one row per calendar day
    levels = daily.select(
        "specialty_name", "as_of_date", F.lead("as_of_date").over(by_day).alias("_next"),
        F.sum("_encounters").over(by_day).alias("encounters"), F.sum("_patients").over(by_day).alias("unique_patients"),
    )
    newest = sets.agg(F.max(DAY).alias("_newest"))
    held = levels.where("encounters > 0").crossJoin(F.broadcast(newest))  # one row
    return held.where("as_of_date <= _newest").select(
        F.explode(F.sequence("as_of_date", F.least(F.date_sub("_next", 1), F.col("_newest")))).alias("as_of_date"), "specialty_name", "encounters", "unique_patients"
    )


def _rolling_unique_patients_sql() -> str:
    from carestar.plans.star import STAR_MODEL_SQL

    return STAR_MODEL_SQL + """
SELECT CAST(d.as_of_date AS DATE) AS as_of_date, s.specialty_name, count(*) AS encounters, count(DISTINCT f.patient_key) AS unique_patients
FROM (SELECT unnest(generate_series(min(encounter_date), max(encounter_date), INTERVAL 1 DAY)) AS as_of_date FROM fact_encounters) d
JOIN fact_encounters f ON f.encounter_date BETWEEN d.as_of_date - INTERVAL 29 DAY AND d.as_of_date
JOIN dim_specialty s ON s.specialty_key = f.specialty_key
GROUP BY ALL"""


# Reference SQL (DuckDB dialect, source tables as views).
ROLLING_UNIQUE_PATIENTS_SQL = _rolling_unique_patients_sql()
