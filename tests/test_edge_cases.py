"""Hand-made cases for the semantics the two models deliberately do not share."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carestar import jobs
from carestar.functions.columns import age_years
from tests.fixtures import write_tables


@pytest.fixture(scope="module")
def tiny(spark):
    from carestar.session import fresh_path

    return write_tables(spark, fresh_path(spark, "tiny"))


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_readmissions_compare_timestamps_in_normalized_form(spark, tiny):
    r = rows_by(jobs.readmission_rate_oltp(spark, tiny), "specialty_name")["Cardiology"]
    assert (r["index_admissions"], r["readmissions"]) == (2, 3)
    assert r["readmission_rate"] == pytest.approx(150.0)


def test_readmissions_compare_dates_in_star_form(spark, tiny):
    r = rows_by(jobs.readmission_rate_star(spark, tiny), "specialty_name")["Cardiology"]
    assert (r["index_admissions"], r["readmissions"]) == (2, 2)
    assert r["readmission_rate"] == pytest.approx(100.0)


def test_readmission_pairs_list_each_return(spark, tiny):
    oltp = {(r.index_encounter_id, r.readmit_encounter_id): r.hours_after
            for r in jobs.readmission_pairs_oltp(spark, tiny).collect()}
    assert oltp == {(1, 2): 1, (1, 3): 13, (1, 4): 720}
    star = {(r.index_encounter_id, r.readmit_encounter_id): r.days_after
            for r in jobs.readmission_pairs_star(spark, tiny).collect()}
    assert star == {(1, 4): 30, (1, 5): 30}


def test_fact_drops_provider_without_department_and_rounds_stays(spark, tiny):
    fact = rows_by(jobs.fact_encounters(spark, tiny), "encounter_id")
    assert sorted(fact) == [1, 2, 3, 4, 5, 6]
    assert [fact[i]["length_of_stay"] for i in (1, 2, 3, 6)] == [2, 1, 0, 0]
    assert fact[1]["total_allowed_amount"] == Decimal("150.00")
    assert fact[1]["claim_date"] == dt.date(2024, 2, 10)
    assert fact[2]["total_allowed_amount"] == Decimal("0.00")
    assert fact[2]["claim_date"] is None
    assert (fact[1]["diagnosis_count"], fact[1]["procedure_count"]) == (3, 2)
    assert (fact[2]["diagnosis_count"], fact[2]["procedure_count"]) == (1, 0)
    audit = rows_by(jobs.fact_drop_audit(spark, tiny), "encounter_id")
    assert list(audit) == [7] and audit[7]["no_provider"] and not audit[7]["no_specialty"]


def test_revenue_months_differ_between_models(spark, tiny):
    oltp = {r.month: r.total_revenue for r in jobs.revenue_by_month_oltp(spark, tiny).collect()}
    assert oltp == {"2024-01": Decimal("100.00"), "2024-02": Decimal("50.00")}
    star = {(r.year, r.month): r.total_revenue
            for r in jobs.revenue_by_month_star_with_year(spark, tiny).collect()}
    assert star == {(2024, 2): Decimal("150.00")}
    shift = {r.month: r.shift for r in jobs.revenue_month_shift(spark, tiny).collect()}
    assert shift == {"2024-01": Decimal("-100.00"), "2024-02": Decimal("100.00")}
    rec = jobs.reconcile_revenue(spark, tiny).first()
    assert rec.matches and rec.difference == 0


def test_pairs_count_link_pairs(spark, tiny):
    oltp = jobs.diagnosis_procedure_pairs_oltp(spark, tiny).collect()
    assert sum(r.Number_of_visits_with_this_pair for r in oltp) == 6
    assert sum(r.overlap_count for r in jobs.diagnosis_procedure_pairs_star(spark, tiny).collect()) == 6


def test_month_names_repeat_per_year(spark, tiny):
    rows = jobs.monthly_encounters_star(spark, tiny).collect()
    inpatient_january = [
        r for r in rows if r.month_name == "January" and r.encounter_type_name == "Inpatient"
    ]
    assert len(inpatient_january) == 2
    assert rows[0].month_name == "January" and rows[-1].month_name == "January"


def test_provider_name_is_null_when_a_part_is_null(spark, tiny):
    dims = rows_by(jobs.dim_provider(spark, tiny), "provider_id")
    assert list(dims) == [1] and dims[1]["provider_name"] is None


def test_age_in_completed_years_across_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),)], "dob date")
    ages = [
        df.select(age_years("dob", d).alias("a")).first().a
        for d in (dt.date(2025, 2, 28), dt.date(2025, 3, 1), dt.date(1999, 1, 1))
    ]
    assert ages == [24, 25, -1]


def test_sorted_reports(spark, tiny):
    monthly = jobs.monthly_encounters_oltp(spark, tiny).collect()
    assert [r.month for r in monthly] == sorted(r.month for r in monthly)
    rate = jobs.readmission_rate_oltp(spark, tiny).collect()
    assert [r.readmission_rate for r in rate] == sorted((r.readmission_rate for r in rate), reverse=True)


def test_unique_and_foreign_key_checks_find_planted_defects(spark):
    from carestar.session import fresh_path
    from tests.fixtures import base_rows

    rows = base_rows()
    rows["patients"].append((4, "Dup", "Mrn", dt.date(1970, 1, 1), "F", "MRN1"))
    rows["billing"].append((5, 99, Decimal("1.00"), Decimal("1.00"), dt.date(2024, 1, 1), "Paid"))
    folder = write_tables(spark, fresh_path(spark, "defects"), rows)
    dupes = [(r.table_name, r.column_name, r.key_value, r.n) for r in jobs.check_unique_oltp(spark, folder).collect()]
    assert dupes == [("patients", "mrn", "MRN1", 2)]
    orphans = {(r.table_name, r.column_name): r.orphans for r in jobs.check_foreign_keys_oltp(spark, folder).collect()}
    assert len(orphans) == 10 and orphans[("billing", "encounter_id")] == 1
    assert orphans[("providers", "department_id")] == 0
    assert sum(orphans.values()) == 1


def test_star_checks_are_clean(spark, tiny):
    assert jobs.check_unique_star(spark, tiny).count() == 0
    fks = jobs.check_foreign_keys_star(spark, tiny).collect()
    assert len(fks) == 11 and all(r.orphans == 0 for r in fks)
    parity = {r.check_name: r.agrees for r in jobs.model_parity_checks(spark, tiny).collect()}
    assert parity["revenue"] and parity["diagnosis_links"] and parity["procedure_links"]
    assert not parity["encounter_count"]
