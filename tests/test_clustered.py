"""Tables divided by encounter: matching parts, joins without a shuffle, reads of one part."""

from collections import Counter

import pytest

from carestar import jobs
from carestar.operators.pairs import code_pair_counts
from carestar.sources.clustered import ENCOUNTER_LINKS_SQL, one_encounter
from tests.compare import assert_same_rows

DATABASE = "clustered_test"


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parts_hold_all_rows_of_their_encounters(spark, odd_dir):
    found = jobs.encounter_clustered_tables(spark, odd_dir, database=DATABASE)
    assert_same_rows(found.drop("part"), ENCOUNTER_LINKS_SQL, odd_dir)
    first = {r.encounter_id: r.part for r in found.collect()}
    sizes = Counter(first.values())
    assert set(sizes) == set(range(16)) and max(sizes.values()) <= 2 * len(first) / 16
    again = jobs.encounter_clustered_tables(spark, odd_dir, database=DATABASE)
    assert {r.encounter_id: r.part for r in again.collect()} == first


@pytest.fixture
def no_broadcast(spark):
    """Joins as for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_joins_by_encounter_need_no_shuffle(spark, sf_dir, no_broadcast):
    parts = jobs.encounter_clustered_tables(spark, sf_dir, database=DATABASE)
    assert "SortMergeJoin" in plan_text(parts) and "Exchange" not in plan_text(parts)
    links = [spark.table(f"{DATABASE}.bridge_encounter_{kind}") for kind in ("diagnoses", "procedures")]
    pairs = code_pair_counts(*links, "encounter_id", "diagnosis_key", "procedure_key", "n")
    assert plan_text(pairs).count("Exchange") == 1  # for the totals by code pair, after the join


def test_one_encounter_reads_one_part(spark, sf_dir):
    encounter = jobs.encounter_clustered_tables(spark, sf_dir, database=DATABASE).where("diagnosis_rows > 1").first()
    found = one_encounter(spark, DATABASE, encounter.encounter_id)
    assert [rows.count() for rows in found.values()] == [1, encounter.diagnosis_rows, encounter.procedure_rows]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(1 << 17))  # a task for each of these small files
    try:
        assert spark.table(f"{DATABASE}.fact_encounters").rdd.getNumPartitions() == 16
        assert [rows.rdd.getNumPartitions() for rows in one_encounter(spark, DATABASE, encounter.encounter_id).values()] == [1, 1, 1]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
