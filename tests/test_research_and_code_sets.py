"""Frequent code sets by plain counting, and what a research extract shows and hides."""

from collections import Counter
from itertools import combinations
from math import prod

import pytest
from pyspark.sql import functions as F

from carestar import jobs
from carestar.plans.code_sets import frequent_code_sets
from carestar.plans.research import keyed_code, moved_days, research_extract
from carestar.plans.star import build_bridges, build_dimensions, build_fact
from carestar.sources.tables import SourceTables


def counted_sets(baskets, one_in):
    n = len(baskets)
    times = Counter(s for b in baskets for size in range(1, len(b) + 1) for s in combinations(sorted(b), size))
    return {s: (c, c / n / prod(times[(i,)] / n for i in s)) for s, c in times.items() if len(s) > 1 and c >= max(2, n / one_in)}


# Made-up encounters; 'd' marks a diagnosis code and 'p' a procedure code.
BASKETS = [{"dA", "dB", "p1"}, {"dA", "dB", "p1", "p2"}, {"dA", "p1"}, {"dB"}, {"p2"}, {"dC", "p2"}, {"dA", "dB"}, {"dC", "p2", "dA"}, {"dA"}, {"dD", "dE"}]


@pytest.mark.parametrize("baskets, one_in", [(BASKETS, 1000), (BASKETS, 4), (BASKETS, 1), (BASKETS[:1], 1000), ([], 1000)])
def test_frequent_sets_equal_plain_counts(spark, baskets, one_in):
    codes = spark.createDataFrame([(i, sorted(b)) for i, b in enumerate(baskets)], "encounter_key long, items array<string>")
    found = {tuple([f"d{c}" for c in r.icd10_codes] + [f"p{c}" for c in r.cpt_codes]): (r.encounters, r.lift) for r in frequent_code_sets(codes, one_in).collect()}
    expected = counted_sets(baskets, one_in)
    assert found.keys() == expected.keys()
    for s, (n, lift) in expected.items():
        assert found[s] == (n, pytest.approx(lift))


def test_keyed_codes_are_hmac(spark):
    import hashlib
    import hmac

    key = hashlib.sha256(b"patient:made-up secret").digest()
    code = spark.range(7, 8).select(keyed_code("made-up secret", "patient", F.col("id"))).first()[0]
    assert code == hmac.new(key, b"7", hashlib.sha256).hexdigest()


def test_dates_move_by_up_to_half_a_year(spark):
    days = {r[0] for r in spark.range(20000).select(moved_days("made-up secret", F.col("id"))).collect()}
    assert days == set(range(-182, 183)) - {0}


def test_extract_keeps_spacing_and_hides_identities(spark, sf_dir):
    first = jobs.research_extract(spark, sf_dir, "made-up secret").collect()
    again = jobs.research_extract(spark, sf_dir, "made-up secret").collect()
    other = jobs.research_extract(spark, sf_dir, "another secret").collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    assert not {r.patient_code for r in first} & {r.patient_code for r in other}
    model = jobs.star_from_sources(jobs.SourceTables(spark, sf_dir))
    fact = model.fact_encounters.join(model.dim_patient, "patient_key").collect()
    assert len(first) == len({r.encounter_code for r in first}) == len(fact)
    codes = spark.createDataFrame([(r.encounter_id, r.patient_id) for r in fact], "e long, p long").select(
        "e", keyed_code("made-up secret", "encounter", F.col("e")), keyed_code("made-up secret", "patient", F.col("p"))
    )
    code_of = {e: (encounter, patient) for e, encounter, patient in codes.collect()}
    rows, moved = {r.encounter_code: r for r in first}, {}
    for r in fact:
        encounter, patient = code_of[r.encounter_id]
        found = rows[encounter]
        assert (found.patient_code, found.gender, found.length_of_stay) == (patient, r.gender, r.length_of_stay)
        assert len(found.icd10_codes) <= r.diagnosis_count and found.icd10_codes == sorted(set(found.icd10_codes))
        for true, shown in ((r.encounter_date, found.encounter_date), (r.discharge_date, found.discharge_date)):
            assert (true is None) == (shown is None)
            if true:
                moved.setdefault(patient, set()).add((shown - true).days)
        if r.dob is None or r.encounter_date is None:
            assert found.age is None
        else:
            assert found.age <= 90
    assert all(len(days) == 1 for days in moved.values())


def test_long_codes_are_written_out_after_the_last_shuffle(spark, sf_dir):
    src = SourceTables(spark, sf_dir)
    dims = build_dimensions(src)
    fact = build_fact(src, dims)
    bridges = build_bridges(src, fact, dims, numbered=False)
    assert not any("bridge_id" in b.columns for b in bridges.values())
    rows = research_extract(fact, dims, *bridges.values(), "made-up secret")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "AS patient_code" in plan[:plan.index("Exchange hashpartitioning")]
    assert "AS patient_code" not in plan[plan.index("Exchange hashpartitioning"):]
