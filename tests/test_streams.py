"""Streams fed file by file in arrival order, with a restart, equal the batch results."""

import pytest
from pyspark.sql import functions as F

from carestar import jobs
from carestar.schemas import SOURCE_SCHEMAS
from carestar.sources.tables import SourceTables, read_table
from carestar.streaming import jobs as streams
from carestar.streaming import warehouse as stream_wh
from tests.compare import as_multiset


def land_in_chunks(spark, df, folder, chunks, first=None, start=1):
    """Write chunks ``start``..``first`` (default: all) of ``df`` split into ``chunks``
    files of a landing folder, in reverse id order so that later rows arrive first
    (back-dated arrivals). Landed files are never rewritten. Returns the folder."""
    key = df.columns[0]
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(F.col(key).desc())))
    stop = chunks if first is None else first
    for c in range(start, stop + 1):
        ranked.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part={c:03d}"
        )
    return folder


def stream_of(spark, folder, table):
    return (spark.readStream.schema(SOURCE_SCHEMAS[table]).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


@pytest.fixture
def paths(scratch):
    return {"land": f"{scratch}/landing", "out": f"{scratch}/out", "ckpt": f"{scratch}/ckpt"}


def test_claim_dedup_and_revenue_with_restart(spark, sf_dir, paths):
    billing = read_table(spark, sf_dir, "billing")
    src = SourceTables(spark, sf_dir)
    land_in_chunks(spark, billing, paths["land"], 4, first=2)
    for start in (3, None):
        streams.claim_dedup(stream_of(spark, paths["land"], "billing"), paths["out"] + "/c", paths["ckpt"] + "/c")
        streams.paid_revenue(stream_of(spark, paths["land"], "billing"), src.encounters, src.providers,
                             src.specialties, paths["out"] + "/r", paths["ckpt"] + "/r")
        if start:
            land_in_chunks(spark, billing, paths["land"], 4, start=start)
    clean = spark.read.schema(SOURCE_SCHEMAS["billing"]).parquet(paths["out"] + "/c")
    assert as_multiset(clean.collect()) == as_multiset(billing.distinct().collect())
    revenue = spark.read.parquet(paths["out"] + "/r")
    assert as_multiset(revenue.collect()) == as_multiset(jobs.revenue_by_month_oltp(spark, sf_dir).collect())


def test_monthly_and_readmissions_in_any_arrival_order(spark, sf_dir, paths):
    enc = read_table(spark, sf_dir, "encounters")
    src = SourceTables(spark, sf_dir)
    land_in_chunks(spark, enc, paths["land"], 3, first=1)
    for start in (2, 3):
        streams.monthly_encounters(stream_of(spark, paths["land"], "encounters"), src.providers,
                                   src.specialties, paths["out"] + "/m", paths["ckpt"] + "/m")
        streams.readmissions(stream_of(spark, paths["land"], "encounters"),
                             stream_of(spark, paths["land"], "encounters"), src.providers,
                             src.specialties, paths["out"] + "/r", paths["ckpt"] + "/r")
        land_in_chunks(spark, enc, paths["land"], 3, first=start, start=start)
    streams.monthly_encounters(stream_of(spark, paths["land"], "encounters"), src.providers,
                               src.specialties, paths["out"] + "/m", paths["ckpt"] + "/m")
    streams.readmissions(stream_of(spark, paths["land"], "encounters"),
                         stream_of(spark, paths["land"], "encounters"), src.providers,
                         src.specialties, paths["out"] + "/r", paths["ckpt"] + "/r")
    got = streams.monthly_result(spark, paths["out"] + "/m")
    assert as_multiset(got.collect()) == as_multiset(jobs.monthly_encounters_oltp(spark, sf_dir).collect())
    rate = streams.readmission_result(spark, paths["out"] + "/r")
    want = jobs.readmission_rate_oltp(spark, sf_dir).select(*rate.columns)
    assert as_multiset(rate.collect()) == as_multiset(want.collect())


def test_patient_upsert_ignores_older_late_updates(spark, sf_dir, paths):
    updates = read_table(spark, sf_dir, "patient_updates")
    land_in_chunks(spark, updates, paths["land"], 3, first=2)
    src = SourceTables(spark, sf_dir)
    from carestar.plans.dimensions import dim_patient

    stream_wh.start_patient_dimension(dim_patient(src.patients), paths["out"])
    stream_wh.patient_upsert(stream_of(spark, paths["land"], "patient_updates"), paths["out"], paths["ckpt"])
    assert stream_wh.compact_patient_dimension(spark, paths["out"]) is not None
    land_in_chunks(spark, updates, paths["land"], 3, start=3)
    stream_wh.patient_upsert(stream_of(spark, paths["land"], "patient_updates"), paths["out"], paths["ckpt"])
    got = stream_wh.current_patient_dimension(spark, paths["out"])
    want = jobs.scd1_patient_upsert(spark, sf_dir)
    cols = ["patient_id", "first_name", "last_name", "dob", "current_age", "gender", "mrn"]
    assert as_multiset(got.select(*cols).collect()) == as_multiset(want.select(*cols).collect())
    old = {r.patient_id: r.patient_key for r in jobs.dim_patient(spark, sf_dir).collect()}
    keys = {r.patient_id: r.patient_key for r in got.collect()}
    assert all(keys[p] == k for p, k in old.items())
    assert len(set(keys.values())) == len(keys)


def test_fact_append_stream_equals_full_fact(spark, sf_dir, paths):
    enc = read_table(spark, sf_dir, "encounters")
    src = SourceTables(spark, sf_dir)
    stream_wh.prepare_fact_target(src, paths["out"])
    land_in_chunks(spark, enc, paths["land"], 3, first=2)
    stream_wh.fact_append(stream_of(spark, paths["land"], "encounters"), src, paths["out"], paths["ckpt"])
    land_in_chunks(spark, enc, paths["land"], 3, start=3)
    stream_wh.fact_append(stream_of(spark, paths["land"], "encounters"), src, paths["out"], paths["ckpt"])
    from carestar.sources.sinks import read_month_partitioned_fact

    for name in ("bridge_encounter_diagnoses", "bridge_encounter_procedures"):
        stored = spark.read.parquet(f"{paths['out']}/{name}")
        full = getattr(jobs, name)(spark, sf_dir)
        assert stored.count() == full.count()
        assert stored.select("bridge_id").distinct().count() == stored.count()
        link_ids = [r[0] for r in stored.select(stored.columns[1]).collect()]
        assert len(link_ids) == len(set(link_ids))

    got = read_month_partitioned_fact(spark, paths["out"] + "/fact_encounters")
    cols = ["encounter_id", "date_key", "length_of_stay", "total_allowed_amount", "diagnosis_count",
            "procedure_count", "is_inpatient_flag", "claim_date"]
    want = jobs.fact_encounters(spark, sf_dir)
    assert as_multiset(got.select(*cols).collect()) == as_multiset(want.select(*cols).collect())
    keys = [r.encounter_key for r in got.collect()]
    assert len(set(keys)) == len(keys)
