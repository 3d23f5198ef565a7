"""The fact load deals out each encounter's columns once, by its id."""

import re

from carestar.plans.fact import bridge_encounter_diagnoses
from carestar.plans.star import build_dimensions, build_fact
from carestar.sources.tables import SourceTables


def test_only_ids_are_dealt_out_by_patient(spark, sf_dir):
    src = SourceTables(spark, sf_dir)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if patients were many
        plan = build_fact(src, build_dimensions(src))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt = re.findall(r"Exchange hashpartitioning\((\w+)#\d+L?, \d+\)[^\n]*\n[^\n]*Project \[([^\]]*)\]", plan)
    by_patient = [columns for key, columns in dealt if key == "patient_id"]
    assert by_patient and not any("discharge_date" in columns for columns in by_patient)
    assert not re.search(r"hashpartitioning\((provider_id|specialty_id|department_id|encounter_type)#\d+L?, \d+\), ENSURE_REQUIREMENTS[^\n]*\n[^\n]*(Filter|Project) [^\n]*discharge_date", plan)


def test_unnumbered_bridge_rows_meet_only_their_encounter(spark, sf_dir):
    src = SourceTables(spark, sf_dir)
    keys = src.encounters.selectExpr("encounter_id", "encounter_id AS encounter_key", "encounter_type AS part")
    codes = src.diagnosis_codes.selectExpr("diagnosis_id", "diagnosis_id AS diagnosis_key")
    rows = bridge_encounter_diagnoses(src.encounter_diagnoses, keys, codes, numbered=False)
    assert "part" in rows.columns and "bridge_id" not in rows.columns
    assert "Window" not in rows._jdf.queryExecution().executedPlan().toString()


def test_the_joins_by_encounter_keep_their_number_of_tasks(spark, sf_dir):
    src = SourceTables(spark, sf_dir)
    plan = build_fact(src, build_dimensions(src))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(encounter_id#\d+L, \d+\), REPARTITION_BY_NUM", plan)
