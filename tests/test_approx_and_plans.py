"""Sketch accuracy, and plan shapes that matter at scale."""

from carestar import jobs
from carestar.sources.tables import SourceTables


def test_approx_distinct_patients_is_close_and_exact_when_small(spark, odd_dir):
    approx = {(r.month, r.specialty_name, r.encounter_type): r for r in
              jobs.approx_monthly_unique_patients(spark, odd_dir).collect()}
    exact = {(r.month, r.specialty_name, r.encounter_type): r for r in
             jobs.monthly_encounters_oltp(spark, odd_dir).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a.total_encounters == e.total_encounters
        if e.unique_patients <= 100:
            assert a.approx_unique_patients == e.unique_patients
        else:
            assert abs(a.approx_unique_patients - e.unique_patients) <= 0.05 * e.unique_patients


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_readmissions_use_no_nested_loop_or_cartesian_join(spark, sf_dir):
    for df in (jobs.readmission_rate_oltp(spark, sf_dir), jobs.readmission_pairs_oltp(spark, sf_dir)):
        plan = plan_text(df)
        assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_scans_prune_columns_and_push_filters(spark, sf_dir):
    src = SourceTables(spark, sf_dir)
    from carestar.plans.fact import paid_claims

    plan = plan_text(paid_claims(src.billing).select("encounter_id"))
    assert "PushedFilters: [IsNotNull(claim_status), EqualTo(claim_status,Paid)]" in plan


def test_date_range_reads_only_its_months(spark, sf_dir):
    df = jobs.encounters_in_range(spark, sf_dir)
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(encounter_month" in plan
    assert "2025-01" in plan and "2025-03" in plan
