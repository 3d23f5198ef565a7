"""Counts of nearly unique ids hold one task's share of them, never a whole file's."""

import re

from carestar.plans.checks import check_unique
from carestar.plans.fact import paid_billing_rollup, single_claims
from carestar.plans.reports_oltp import diagnosis_procedure_pairs_oltp
from carestar.sources.tables import SourceTables


def counted_early(df, keys):
    """Whether rows are counted by these columns before those with equal ids have met."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    counts = [m.start() for m in re.finditer(rf"HashAggregate\(keys=\[{keys}", plan)]
    assert counts
    return any("REPARTITION_BY_NUM" not in plan[at:plan.index("FileScan", at)] for at in counts)


def test_ids_are_dealt_out_before_they_are_counted(spark, sf_dir):
    s = SourceTables(spark, sf_dir)
    unique = check_unique({"patients": s.patients, "billing": s.billing}, [("patients", "mrn")])
    pairs = diagnosis_procedure_pairs_oltp(s.encounters, s.encounter_diagnoses, s.encounter_procedures, s.diagnosis_codes, s.procedure_codes)
    for df, keys in ((unique, r"_place#\d+, _v#\d+"), (pairs, r"encounter_id#\d+L, (icd10|cpt)_code#\d+")):
        assert not counted_early(df, keys)


def test_claims_are_dealt_out_before_copies_are_dropped(spark, sf_dir):
    billing = SourceTables(spark, sf_dir).billing
    for df in (single_claims(billing), paid_billing_rollup(billing)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate" not in plan[plan.index("REPARTITION_BY_NUM"):]


def test_repeated_and_missing_values_of_all_types(spark):
    rows = spark.createDataFrame([(1, "a"), (1, None), (2, None), (None, "b"), (None, "b")], "id long, code string")
    labels = spark.createDataFrame([("x", 7), ("x", 7), (None, 8)], "label string, n int")
    found = {tuple(r) for r in check_unique({"t": rows, "u": labels}, [("t", "code"), ("u", "n")]).collect()}
    assert found == {("t", "id", "1", 2), ("t", "id", None, 2), ("t", "code", "b", 2), ("u", "label", "x", 2), ("u", "label", None, 1), ("u", "n", "7", 2)}
    once = {tuple(r) for r in check_unique({"u": labels}, [], nulls_once=True).collect()}
    assert once == {("u", "label", "x", 2), ("u", "label", None, 1)}
    both = {tuple(r) for r in check_unique({"t": rows}, [("t", "code")], nulls_once=True).collect()}
    assert ("t", "code", None, 2) in both
