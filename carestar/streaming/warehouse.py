"""Streaming warehouse maintenance: fact appends and patient dimension upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.columns import year_month
from carestar.plans import fact as fact_plans
from carestar.plans.dimensions import DEFAULT_AS_OF
from carestar.plans.incremental import max_key, new_fact_rows
from carestar.plans.patients import DIM_COLUMNS, upsert_patient_dimension, winning_patient_updates
from carestar.plans.warehouse import store_dimensions
from carestar.schemas import FACT_COLUMNS, STAR_SCHEMAS
from carestar.sources.sinks import (
    MONTH,
    append_rows,
    full_refresh,
    read_month_partitioned_fact,
    read_star_table,
    write_month_partitioned_fact,
)
from carestar.sources.tables import SourceTables
from carestar.streaming.jobs import run


def prepare_fact_target(src: SourceTables, path: str, as_of: dt.date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Store the dimensions and empty fact and bridge tables under ``path``."""
    spark = src.spark
    dims = store_dimensions(src, path, as_of)
    empty_fact = spark.createDataFrame([], STAR_SCHEMAS["fact_encounters"])
    write_month_partitioned_fact(empty_fact, f"{path}/fact_encounters")
    for name in ("bridge_encounter_diagnoses", "bridge_encounter_procedures"):
        full_refresh(spark.createDataFrame([], STAR_SCHEMAS[name]), f"{path}/{name}")
    return dims


APPEND_LOG = "_append_log"
BRIDGE_STEPS = {
    "bridge_encounter_diagnoses": ("encounter_diagnoses", "dim_diagnosis", fact_plans.bridge_encounter_diagnoses),
    "bridge_encounter_procedures": ("encounter_procedures", "dim_procedure", fact_plans.bridge_encounter_procedures),
}


def _log_entries(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.parquet(f"{path}/{APPEND_LOG}")
    except AnalysisException:
        return spark.createDataFrame([], "batch_id long, step string, first_id long, last_id long")


def _record(spark: SparkSession, path: str, batch_id: int, step: str, first: int, last: int) -> None:
    spark.createDataFrame(
        [(batch_id, step, first, last)], "batch_id long, step string, first_id long, last_id long"
    ).coalesce(1).write.mode("append").parquet(f"{path}/{APPEND_LOG}")


def fact_append(
    encounters: DataFrame,
    src: SourceTables,
    path: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Append fact rows (and their bridge rows) for encounters as they arrive.

    Each micro-batch is looked up against the stored dimensions and the complete
    claim and link tables, then written in three steps (fact, two bridges). Before a step
    writes, a small log records the id range that it will use. A batch replayed after a stop
    takes the same range, so each row gets the id it had, and adds only the rows that
    the stopped attempt didn't write. Later batches continue above all logged ranges.
    Encounters stored by earlier batches (checked in the batch's months only) are skipped.
    """
    spark = src.spark
    dims = {name: read_star_table(spark, path, name) for name in STAR_SCHEMAS if name.startswith("dim_")}
    fact_path = f"{path}/fact_encounters"

    def last_id(step: str, stored: DataFrame, id_column: str) -> int:
        logged = _log_entries(spark, path).where(F.col("step") == step).agg(F.max("last_id").alias("m")).first()["m"]
        return max_key(stored, id_column) if logged is None else logged

    def append(batch: DataFrame, batch_id: int) -> None:
        ranges = {r.step: (r.first_id, r.last_id) for r in _log_entries(spark, path).where(F.col("batch_id") == batch_id).collect()}

        def write_step(step: str, id_column: str, natural: str, stored: DataFrame, rows_from, write) -> tuple[int, int]:
            first = ranges[step][0] if step in ranges else last_id(step, stored, id_column) + 1
            rows = rows_from(first).persist()
            if step not in ranges:
                ranges[step] = (first, first + rows.count() - 1)
                _record(spark, path, batch_id, step, *ranges[step])
            written = stored.where(F.col(id_column) >= first).select(natural)
            write(rows.join(written, natural, "left_anti"))
            rows.unpersist()
            return ranges[step]

        months = [r[0] for r in batch.select(year_month("encounter_date")).distinct().collect()]
        in_batch = F.col(MONTH).isin([m for m in months if m is not None]) | (F.col(MONTH).isNull() if None in months else F.lit(False))
        loaded = read_month_partitioned_fact(spark, fact_path)

        def new_facts(first: int) -> DataFrame:
            earlier = loaded.where(in_batch & (F.col("encounter_key") < first)).select("encounter_id")
            return new_fact_rows(src, batch.join(earlier, "encounter_id", "left_anti"), dims, first)

        first, last = write_step(
            "fact", "encounter_key", "encounter_id", loaded, new_facts,
            lambda rows: write_month_partitioned_fact(rows.select(*FACT_COLUMNS), fact_path, mode="append"),
        )
        keys = read_month_partitioned_fact(spark, fact_path).where(in_batch & F.col("encounter_key").between(first, last)).select("encounter_id", "encounter_key")
        for name, (links, dim, plan) in BRIDGE_STEPS.items():
            stored = spark.read.schema(STAR_SCHEMAS[name]).parquet(f"{path}/{name}")
            write_step(
                name, "bridge_id", STAR_SCHEMAS[name].fieldNames()[1], stored,
                lambda start, links=links, dim=dim, plan=plan: plan(src.table(links), keys, dims[dim]).withColumn("bridge_id", F.col("bridge_id") + F.lit(start - 1)),
                lambda rows, name=name: append_rows(rows.select(*STAR_SCHEMAS[name].fieldNames()), f"{path}/{name}"),
            )

    writer = encounters.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    return run(writer, available_now)


APPLIED = ["_updated_at", "_update_id"]
DELTAS = "deltas"


BASES = "_bases"


def _base_entry(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """(folder, version, last batch folded in) of the newest base; version 0 is the start."""
    try:
        log = spark.read.parquet(f"{path}/{BASES}")
    except AnalysisException:
        return f"{path}/base", 0, -1
    row = log.agg(F.max(F.struct("version", "through_batch")).alias("b")).first()["b"]
    return f"{path}/base_v={row['version']}", row["version"], row["through_batch"]


def _base(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(_base_entry(spark, path)[0])


def _deltas(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Delta rows not yet folded into the base (only batches before ``before`` if given)."""
    try:
        deltas = spark.read.parquet(f"{path}/{DELTAS}")
    except AnalysisException:
        return None
    deltas = deltas.where(F.col("batch") > _base_entry(spark, path)[2])
    return deltas if before is None else deltas.where(F.col("batch") < before)


def compact_patient_dimension(spark: SparkSession, path: str) -> int | None:
    """Fold all committed deltas into a new base version; returns the last batch folded.

    The new base is written to its own folder and then recorded in a small log, so
    readers switch to it only once it is complete; later deltas stay on top of it.
    Run it while the stream is stopped or between its batches.
    """
    _, version, _ = _base_entry(spark, path)
    deltas = _deltas(spark, path)
    if deltas is None:
        return None
    last = deltas.agg(F.max("batch")).first()[0]
    if last is None:
        return None
    _resolve(_base(spark, path), deltas.where(F.col("batch") <= last)).write.mode(
        "overwrite"
    ).parquet(f"{path}/base_v={version + 1}")
    spark.createDataFrame([(version + 1, last)], "version long, through_batch long").coalesce(
        1
    ).write.mode("append").parquet(f"{path}/{BASES}")
    return last


def _resolve(base: DataFrame, deltas: DataFrame | None) -> DataFrame:
    """Newest row per patient: a delta beats the base, a later update beats an earlier one.

    A ``max`` over (update time, update id, row) per patient, partially aggregated.
    """
    rows = base if deltas is None else base.unionByName(deltas.drop("batch"))
    newest = F.max(F.struct(*APPLIED, *[c for c in DIM_COLUMNS])).alias("_n")
    return rows.groupBy("patient_id").agg(newest).select(
        *[F.col(f"_n.{c}").alias(c) for c in DIM_COLUMNS], *[F.col(f"_n.{c}").alias(c) for c in APPLIED]
    )


def current_patient_dimension(spark: SparkSession, path: str) -> DataFrame:
    """The patient dimension kept by ``patient_upsert``: base plus the newest changes."""
    return _resolve(_base(spark, path), _deltas(spark, path)).select(*DIM_COLUMNS)


def start_patient_dimension(dim_patient: DataFrame, path: str) -> None:
    """Store the base: the dimension before any change is applied (written once)."""
    spark = dim_patient.sparkSession
    try:
        _base(spark, path)
        return
    except AnalysisException:
        pass
    dim_patient.select(
        *DIM_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("_updated_at"),
        F.lit(None).cast("long").alias("_update_id"),
    ).write.mode("overwrite").parquet(f"{path}/base")


def patient_upsert(
    updates: DataFrame,
    path: str,
    checkpoint: str,
    as_of: dt.date = DEFAULT_AS_OF,
    available_now: bool = True,
):
    """Apply the patient change feed to the dimension as changes arrive.

    Each batch's winning update per patient is applied only if it is newer (update
    time, then update id) than the update already applied, so an older change that
    arrives late never overwrites a newer one, and re-sent copies change nothing.
    A batch writes only the patients it changes, into its own delta folder, so its
    cost follows the batch, not the dimension; a replayed batch rewrites the same
    folder from the same inputs (deltas of earlier batches only). Existing patients
    keep their keys; new ones get keys above the largest key so far.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        base = _base(spark, path)
        earlier = _deltas(spark, path, before=batch_id)
        winners = winning_patient_updates(batch)
        ids = winners.select("patient_id")
        known = base.join(ids, "patient_id", "left_semi")
        if earlier is not None:
            known = known.unionByName(earlier.drop("batch").join(ids, "patient_id", "left_semi"))
        current = _resolve(known, None)
        newer = winners.join(current.select("patient_id", *APPLIED), "patient_id", "left").where(
            F.col("_updated_at").isNull()
            | (F.struct("updated_at", "update_id") > F.struct(*APPLIED))
        ).drop(*APPLIED)
        top = [base.agg(F.max("patient_key").alias("m"))]
        if earlier is not None:
            top.append(earlier.agg(F.max("patient_key").alias("m")))
        max_key = max((t.first()["m"] or 0) for t in top)
        dim = upsert_patient_dimension(
            current.select(*DIM_COLUMNS).join(newer.select("patient_id"), "patient_id", "left_semi"),
            newer, as_of, start_key=max_key + 1,
        )
        changed = dim.join(
            newer.select("patient_id", F.col("updated_at").alias("_updated_at"),
                         F.col("update_id").alias("_update_id")),
            "patient_id",
        )
        changed.select(*DIM_COLUMNS, *APPLIED).write.mode("overwrite").parquet(
            f"{path}/{DELTAS}/batch={batch_id}"
        )

    writer = updates.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return run(writer, available_now)
