"""Distinct patients of date ranges, from stored daily sets."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from carestar.plans.patient_days import read_patient_days, rolling_unique_patients, store_patient_days, unique_patients_between

START = date(2024, 2, 20)


def fact_table(spark, rows):
    """Made-up visits: (day number or None, specialty_key, patient_key)."""
    visits = [(None if d is None else START + timedelta(d), s, p) for d, s, p in rows]
    return spark.createDataFrame(visits, "encounter_date date, specialty_key long, patient_key long")


def counted(rows, names, first, last):
    """{name: (visits, patients)} from day ``first`` to ``last`` by plain counting."""
    groups = {}
    for day, specialty, patient in rows:
        if day is not None and first <= day <= last:
            groups.setdefault(names[specialty], []).append(patient)
    return {name: (len(p), len(set(p))) for name, p in groups.items()}


NAMES = {1: "Heart", 2: None, 3: "Heart"}
# Key 32,768 and 32,769 lie in different slices; patient 7 comes twice a day and after gaps of 4, 5 and 6 days.
ROWS = [(0, 1, 7), (0, 1, 7), (4, 1, 7), (9, 3, 7), (9, 1, 7), (15, 1, 7), (2, 2, 32768), (3, 2, 32769), (3, 2, 1), (30, 2, 1), (None, 1, 9)]


def test_sets_answer_every_range_and_window(spark, scratch):
    specialties = spark.createDataFrame(list(NAMES.items()), "specialty_key long, specialty_name string")
    store_patient_days(fact_table(spark, ROWS), scratch)
    sets = read_patient_days(spark, scratch, specialties).cache()
    for first, last in ((0, 30), (3, 9), (10, 14), (15, 15)):
        found = unique_patients_between(sets, START + timedelta(first), START + timedelta(last)).collect()
        assert {r.specialty_name: (r.encounters, r.unique_patients) for r in found} == counted(ROWS, NAMES, first, last)
    for days in (1, 5, 30):
        expected = {(START + timedelta(d), name): n for d in range(31) for name, n in counted(ROWS, NAMES, d - days + 1, d).items()}
        found = rolling_unique_patients(sets, days).collect()
        assert len(found) == len(expected)
        assert {(r.as_of_date, r.specialty_name): (r.encounters, r.unique_patients) for r in found} == expected


def test_a_load_replaces_only_its_months(spark, scratch):
    specialties = spark.createDataFrame(list(NAMES.items()), "specialty_key long, specialty_name string")

    def files():
        stored = spark.read.parquet(scratch).select("encounter_month", F.col("_metadata.file_name").alias("file")).distinct().collect()
        return {r.encounter_month: r.file for r in stored}

    first = [*ROWS, (50, 1, 3)]
    store_patient_days(fact_table(spark, first), scratch)
    before = files()
    later = [*ROWS, (12, 2, 5), (15, 1, 8)]  # days 10 to 40 are March; April loses its only visit
    days = fact_table(spark, [(12, 1, 1), (15, 1, 1), (50, 1, 1), (None, 1, 1)]).select("encounter_date")
    store_patient_days(fact_table(spark, later), scratch, days)
    after = files()
    assert {m for m in before if before[m] != after[m]} == {"2024-03", "2024-04"}
    found = rolling_unique_patients(read_patient_days(spark, scratch, specialties), 5).collect()
    expected = {(START + timedelta(d), name): n for d in range(31) for name, n in counted(later, NAMES, d - 4, d).items()}
    assert {(r.as_of_date, r.specialty_name): (r.encounters, r.unique_patients) for r in found} == expected


def test_no_visits(spark, scratch):
    store_patient_days(fact_table(spark, []), scratch)
    specialties = spark.createDataFrame([(1, "Heart")], "specialty_key long, specialty_name string")
    assert rolling_unique_patients(read_patient_days(spark, scratch, specialties)).collect() == []
