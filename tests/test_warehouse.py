"""Full-refresh builds: rerunnable, checked before publishing."""


from dataclasses import replace
from datetime import datetime

from carestar.plans.warehouse import build_warehouse, published_path, read_built_star, verify_build
from carestar.sources.tables import SourceTables


def test_rebuild_with_same_id_leaves_no_duplicates(spark, sf_dir, scratch):
    src = SourceTables(spark, sf_dir)
    build, counts = build_warehouse(src, scratch, build_id="b1")
    first = {r.table_name: r.row_count for r in counts.collect()}
    _, counts = build_warehouse(src, scratch, build_id="b1")
    assert {r.table_name: r.row_count for r in counts.collect()} == first
    assert published_path(spark, scratch) == build.path
    star = read_built_star(spark, build.path)
    assert star.fact_encounters.count() == first["fact_encounters"]
    assert sorted(first) == sorted(star.tables())


def test_checks_block_a_bad_build(spark, sf_dir, scratch):
    src = SourceTables(spark, sf_dir)
    build, _ = build_warehouse(src, scratch, build_id="good")
    star = read_built_star(spark, build.path)
    assert verify_build(src, star) == []
    duplicated = star.dim_specialty.unionByName(star.dim_specialty.limit(1))
    orphaned = star.fact_encounters.withColumn("provider_key", star.fact_encounters.provider_key + 10**6)
    problems = verify_build(src, replace(star, dim_specialty=duplicated, fact_encounters=orphaned))
    assert any(p.startswith("duplicate keys dim_specialty.specialty_key") for p in problems)
    assert any(p.startswith("orphans fact_encounters.provider_key") for p in problems)


def test_stored_fact_files_are_in_date_order(spark, scratch):
    import pyarrow.dataset as ds

    from carestar.sources.sinks import write_month_partitioned_fact

    days = [(i, datetime(2024, 1 + i % 3, 1 + i * 7 % 28, i % 24)) for i in range(300)]
    fact = spark.createDataFrame(days, "encounter_id long, encounter_date timestamp_ntz")
    write_month_partitioned_fact(fact, scratch)
    files = ds.dataset(scratch.removeprefix("file:"), format="parquet", exclude_invalid_files=True).get_fragments()
    for file in files:
        dates = file.to_table()["encounter_date"].to_pylist()
        assert dates == sorted(dates)
