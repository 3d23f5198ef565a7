"""Batched appends resume without duplicates; ingest rejects schema drift."""

import pytest
from pyspark.sql import DataFrameWriter

from carestar.sources import batches
from carestar.sources.batches import batch_append
from carestar.sources.ingest import flag_dangling, ingest_source_tables
from carestar.sources.tables import SchemaDriftError, check_schema, read_table
from tests.compare import as_multiset


def test_batch_append_resumes_after_a_stop(spark, sf_dir, scratch):
    billing = read_table(spark, sf_dir, "billing")
    target = f"{scratch}/claims"
    assert batch_append(billing, target, batch_size=100, max_batches=3) == 3
    assert spark.read.parquet(target).count() == 300
    total = -(-billing.count() // 100)
    assert batch_append(billing, target, batch_size=100) == total - 3
    assert batch_append(billing, target, batch_size=100) == 0
    stored = spark.read.parquet(target).select(*billing.columns)
    assert as_multiset(stored.collect()) == as_multiset(billing.collect())
    sizes = [r["count"] for r in spark.read.parquet(target).groupBy("batch_no").count().collect()]
    assert sorted(sizes)[-1] == 100


def test_batches_before_a_stop_stay_committed(spark, sf_dir, scratch, monkeypatch):
    billing, target, writes = read_table(spark, sf_dir, "billing"), f"{scratch}/claims", []
    write = DataFrameWriter.parquet

    def stopping(self, path, *args, **kwargs):
        writes.append(path)
        if len(writes) == 3:
            raise RuntimeError("stopped")
        write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
    with pytest.raises(RuntimeError):
        batch_append(billing, target, batch_size=100, batches_per_commit=4)
    assert spark.read.parquet(target).count() == 800
    assert batch_append(billing, target, batch_size=100, batches_per_commit=4) == -(-billing.count() // 100) - 8
    assert as_multiset(spark.read.parquet(target).select(*billing.columns).collect()) == as_multiset(billing.collect())


def test_large_tables_need_no_more_commits(spark, sf_dir, scratch, monkeypatch):
    monkeypatch.setattr(batches, "MOST_COMMITS", 3)
    monkeypatch.setattr(batches, "LEAST_BATCHES", 2)
    billing = read_table(spark, sf_dir, "billing")
    assert batch_append(billing, f"{scratch}/claims", batch_size=100) > 6
    stored = spark.read.parquet(f"{scratch}/claims")
    assert stored.select("first_batch").distinct().count() == 3 and stored.count() == billing.count()


def test_rows_without_copies_stay_where_they_are(spark, sf_dir):
    tables = {name: read_table(spark, sf_dir, name) for name in ("encounters", "billing")}
    flagged = flag_dangling(tables["billing"], [("encounter_id", "encounters", "encounter_id")], tables, tables["billing"])
    assert "Exchange hashpartitioning" not in flagged._jdf.queryExecution().executedPlan().toString()


def test_schema_drift_is_rejected(spark, sf_dir, scratch):
    drifted = read_table(spark, sf_dir, "departments").withColumnRenamed("floor", "level")
    drifted.write.parquet(f"{scratch}/departments.parquet")
    with pytest.raises(SchemaDriftError):
        check_schema(spark, scratch, "departments")


def test_ingest_rerun_gives_same_counts(spark, odd_dir, scratch):
    first = {r.table_name: tuple(r) for r in ingest_source_tables(spark, odd_dir, scratch).collect()}
    second = {r.table_name: tuple(r) for r in ingest_source_tables(spark, odd_dir, scratch).collect()}
    assert first == second and len(first) == 11
    assert first["billing"][2] > 0
    quarantine = spark.read.parquet(f"{scratch}/quarantine/encounters")
    assert quarantine.count() == first["encounters"][3]
