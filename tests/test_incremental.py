"""Incremental and look-back fact loads against a full build."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from carestar import jobs
from carestar.operators.keys import lower_median
from carestar.plans import incremental, warehouse
from carestar.session import fresh_path
from carestar.sources.sinks import read_star_table
from carestar.sources.tables import SourceTables
from tests.fixtures import base_rows, write_tables

NON_KEY = [
    "date_key", "length_of_stay", "total_claim_amount", "total_allowed_amount",
    "diagnosis_count", "procedure_count", "is_inpatient_flag", "encounter_date",
    "discharge_date", "claim_date",
]


def by_id(df):
    return {r.encounter_id: tuple(r[c] for c in NON_KEY) for r in df.collect()}


def test_incremental_appends_rows_dated_after_the_watermark(spark, sf_dir):
    src = SourceTables(spark, sf_dir)
    k = lower_median(src.encounters, "encounter_id")
    full = by_id(jobs.fact_encounters(spark, sf_dir))
    appended = jobs.incremental_fact_load(spark, sf_dir, k)
    prior = src.encounters.where(F.col("encounter_id") <= k)
    hwm = prior.agg(F.max("encounter_date")).first()[0]
    later = {r.encounter_id for r in src.encounters.where(F.col("encounter_date") > hwm).collect()}
    got = by_id(appended)
    assert set(got) == later & set(full)
    assert all(got[i] == full[i] for i in got)
    keys = [r.encounter_key for r in appended.collect()]
    prior_n = jobs.fact_encounters(spark, sf_dir).where(F.col("encounter_id") <= k).count()
    assert len(set(keys)) == len(keys) and min(keys) > prior_n - 1


def test_lookback_matches_full_build_and_keeps_keys(spark, sf_dir):
    full = by_id(jobs.fact_encounters(spark, sf_dir))
    refreshed = jobs.lookback_fact_refresh(spark, sf_dir)
    assert by_id(refreshed) == full
    keys = [r.encounter_key for r in refreshed.collect()]
    assert len(set(keys)) == len(keys)


def test_incremental_load_can_run_again_and_knows_its_days(spark, sf_dir):
    src = SourceTables(spark, sf_dir)
    mark = src.encounters.agg(F.max("encounter_date")).first()[0] - timedelta(days=90)
    path = fresh_path(spark, "rerun")
    warehouse.write_star(src.with_tables(encounters=src.encounters.where(F.col("encounter_date") <= F.lit(mark))), path)
    counts = []
    for _ in range(2):  # the second run finds the old mark, as after a stop before the last step
        incremental.write_watermark(spark, f"{path}/fact_encounters", mark)
        incremental.incremental_fact_load(src, path)
        counts.append([read_star_table(spark, path, t).count() for t in ("fact_encounters", "bridge_encounter_diagnoses", "bridge_encounter_procedures", "dim_date")])
    assert counts[0] == counts[1]
    fact = read_star_table(spark, path, "fact_encounters").where("date_key is not null")
    assert fact.join(read_star_table(spark, path, "dim_date"), "date_key", "left_anti").count() == 0


def test_new_labels_and_patients_resolve_and_change_no_stored_key(spark, scratch):
    rows = base_rows()
    early = SourceTables(spark, write_tables(spark, f"{scratch}/early", rows))
    rows["patients"].insert(0, (0, "New", "First", None, "F", "MRN0"))
    rows["encounters"] += [(8, 0, 1, "Ambulatory", datetime(2026, 1, 1), None, 1), (9, 1, 1, "ER", datetime(2026, 1, 2), None, 1)]
    path = f"{scratch}/stored"
    before = {r.encounter_type_name: r.encounter_type_key for r in warehouse.write_star(early, path).dim_encounter_type.collect()}
    incremental.write_watermark(spark, f"{path}/fact_encounters", datetime(2025, 6, 1))
    incremental.incremental_fact_load(SourceTables(spark, write_tables(spark, f"{scratch}/late", rows)), path)
    star = warehouse.read_built_star(spark, path)
    after = {r.encounter_type_name: r.encounter_type_key for r in star.dim_encounter_type.collect()}
    assert before.items() <= after.items() and after["Ambulatory"] > max(before.values())
    named = star.fact_encounters.join(star.dim_encounter_type, "encounter_type_key").join(star.dim_patient, "patient_key")
    assert {(r.encounter_id, r.encounter_type_name, r.patient_id) for r in named.where("encounter_id > 7").collect()} == {(8, "Ambulatory", 0), (9, "ER", 1)}
    assert named.count() == star.fact_encounters.count()


def test_lookback_forgets_encounters_that_are_gone(spark, scratch):
    rows = base_rows()
    rows["encounters"].append((8, 1, 1, "ER", None, None, 1))  # the only one without a date
    path = f"{scratch}/stored"
    warehouse.write_star(SourceTables(spark, write_tables(spark, f"{scratch}/early", rows)), path)
    gone = {1, 2, 6, 8}  # two of January 2024, all of January 2025 and all without a date
    for name, place in (("encounters", 0), ("encounter_diagnoses", 1), ("encounter_procedures", 1), ("billing", 1)):
        rows[name] = [r for r in rows[name] if r[place] not in gone]
    late = write_tables(spark, f"{scratch}/late", rows)
    assert by_id(incremental.lookback_fact_refresh(SourceTables(spark, late), path)) == by_id(jobs.fact_encounters(spark, late))
    assert all(read_star_table(spark, path, f"bridge_encounter_{kind}").count() == 0 for kind in ("diagnoses", "procedures"))
