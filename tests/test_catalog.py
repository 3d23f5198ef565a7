"""Both databases with all tables, queried by name."""

from carestar import jobs
from carestar.schemas import SOURCE_SCHEMAS, SOURCE_TABLES, STAR_SCHEMAS
from carestar.sources.catalog import SOURCE_DATABASE, STAR_DATABASE


def test_tables_can_be_queried_by_name_and_created_again(spark, odd_dir):
    first = sorted(map(tuple, jobs.create_tables(spark, odd_dir).collect()))
    declared = [("source", t, SOURCE_SCHEMAS[t]) for t in SOURCE_TABLES] + [("star", t, s) for t, s in STAR_SCHEMAS.items()]
    expected = {(m, t, i, f.name, f.dataType.simpleString()) for m, t, s in declared for i, f in enumerate(s, 1)}
    assert {row[:5] for row in first} == expected
    claims = spark.sql(f"SELECT count(*) AS n, count(DISTINCT billing_id) AS ids, count(claim_date) AS dated FROM {SOURCE_DATABASE}.billing").first()
    assert claims["n"] == claims["ids"] and ("source", "billing", 5, "claim_date", "date", claims["dated"]) in first
    joined = spark.sql(f"SELECT count(*) AS n FROM {STAR_DATABASE}.fact_encounters JOIN {STAR_DATABASE}.dim_patient USING (patient_key)").first()["n"]
    assert joined == spark.table(f"{STAR_DATABASE}.fact_encounters").count() > 0
    assert sorted(map(tuple, jobs.create_tables(spark, odd_dir).collect())) == first
