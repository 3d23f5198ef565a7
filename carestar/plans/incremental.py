"""Incremental fact loads: high-water-mark append and month look-back refresh.

Both work on a stored, month-partitioned fact (``sources.sinks``) and keep existing
surrogate keys: new encounters get keys above the stored maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.columns import year_month
from carestar.operators.keys import assign_surrogate_keys
from carestar.operators.changes import changed_rows, with_new_keys
from carestar.plans import fact as fact_plans
from carestar.plans.refresh import NATURAL_KEYS, SURROGATE_KEYS
from carestar.plans.star import build_one_dimension
from carestar.schemas import FACT_COLUMNS, STAR_SCHEMAS
from carestar.session import fresh_path
from carestar.sources.sinks import (
    MONTH,
    append_rows,
    empty_months,
    full_refresh,
    read_month_partitioned_fact,
    read_star_table,
    write_month_partitioned_fact,
)
from carestar.sources.tables import SourceTables

WATERMARK = "_watermark"


def read_watermark(spark: SparkSession, fact_path: str):
    """The stored high-water mark (largest encounter timestamp loaded), or None."""
    rows = spark.read.parquet(f"{fact_path}/{WATERMARK}").collect()
    return rows[0]["high_water_mark"] if rows else None


def write_watermark(spark: SparkSession, fact_path: str, value) -> None:
    spark.createDataFrame([(value,)], "high_water_mark timestamp_ntz").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{fact_path}/{WATERMARK}")


def max_key(df: DataFrame, column: str) -> int:
    return df.agg(F.coalesce(F.max(column), F.lit(0)).alias("m")).first()["m"]


def extend_dimensions(src: SourceTables, path: str) -> dict[str, DataFrame]:
    """Add members that the stored dimensions lack, with keys above the stored ones.

    Stored members keep their keys and values (``plans.refresh`` also applies changes to them).
    Returns the stored dimensions.
    """
    for name in STAR_SCHEMAS:
        if name.startswith("dim_"):
            natural, surrogate = NATURAL_KEYS[name], SURROGATE_KEYS[name]
            stored = read_star_table(src.spark, path, name)
            new = changed_rows(stored, build_one_dimension(src, name), natural, surrogate, []).where("_added")
            if surrogate:
                new = with_new_keys(new, natural, surrogate, max_key(stored, surrogate))
            append_rows(new.select(*stored.columns), f"{path}/{name}")
    return {name: read_star_table(src.spark, path, name) for name in STAR_SCHEMAS if name.startswith("dim_")}


def new_fact_rows(
    src: SourceTables, encounters: DataFrame, dims: dict[str, DataFrame], start_key: int
) -> DataFrame:
    """Fact rows for ``encounters`` valued against all current source rows.

    Claims and links are restricted to the given encounters before aggregation, so
    only their rows are rolled up.
    """
    ids = encounters.select("encounter_id")
    return fact_plans.fact_encounters(
        encounters,
        src.providers,
        src.encounter_diagnoses.join(ids, "encounter_id", "left_semi"),
        src.encounter_procedures.join(ids, "encounter_id", "left_semi"),
        src.billing.join(ids, "encounter_id", "left_semi"),
        dims,
        start_key,
    )


def append_bridges(src: SourceTables, path: str, new_keys: DataFrame, dims: dict[str, DataFrame]) -> None:
    """Append bridge rows of newly loaded encounters, ids continuing from the stored max.

    Encounters that have bridge rows already are left as they are.
    """
    spark = src.spark
    for name, links, dim, plan in (
        ("bridge_encounter_diagnoses", src.encounter_diagnoses, dims["dim_diagnosis"],
         fact_plans.bridge_encounter_diagnoses),
        ("bridge_encounter_procedures", src.encounter_procedures, dims["dim_procedure"],
         fact_plans.bridge_encounter_procedures),
    ):
        stored = spark.read.schema(STAR_SCHEMAS[name]).parquet(f"{path}/{name}")
        start = max_key(stored, "bridge_id")
        missing = new_keys.join(stored.select("encounter_id"), "encounter_id", "left_anti")
        rows = plan(links, missing, dim).withColumn("bridge_id", F.col("bridge_id") + F.lit(start))
        append_rows(rows, f"{path}/{name}")


def incremental_fact_load(src: SourceTables, path: str) -> DataFrame:
    """Append encounters dated after the stored high-water mark to the stored fact.

    Encounters entered late with an earlier date are not picked up (the documented
    limitation of a date high-water mark; ``lookback_fact_refresh`` covers them).
    The mark moves last, and encounters already stored are skipped, so a load that
    stopped can be run again. Returns the rows dated after the mark as stored.
    """
    spark = src.spark
    fact_path = f"{path}/fact_encounters"
    hwm = read_watermark(spark, fact_path)
    stored = read_month_partitioned_fact(spark, fact_path)
    prior_max = max_key(stored, "encounter_key")
    new_encounters = src.encounters.where(F.col("encounter_date") > F.lit(hwm))
    dims = extend_dimensions(src, path)
    missing = new_encounters.join(stored.select("encounter_id"), "encounter_id", "left_anti")
    rows = new_fact_rows(src, missing, dims, prior_max + 1)
    write_month_partitioned_fact(rows, fact_path, mode="append")
    appended = read_month_partitioned_fact(spark, fact_path).join(
        new_encounters.select("encounter_id"), "encounter_id", "left_semi"
    )
    append_bridges(src, path, appended.select("encounter_id", "encounter_key"), dims)
    new_hwm = new_encounters.agg(F.max("encounter_date").alias("m")).first()["m"]
    if new_hwm is not None:
        write_watermark(spark, fact_path, max(new_hwm, hwm) if hwm is not None else new_hwm)
    return appended.select(*FACT_COLUMNS)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder and read back."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _differs(a: DataFrame, b: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``a`` with no row of ``b`` equal on all ``columns`` (NULL equals NULL)."""
    cond = None
    for c in columns:
        e = a[c].eqNullSafe(b[c])
        cond = e if cond is None else cond & e
    return a.join(b, cond, "left_anti")


def lookback_fact_refresh(src: SourceTables, path: str) -> DataFrame:
    """Rewrite only the encounter months touched by late encounters, claims or links.

    Fresh fact rows are computed from all current sources and compared with the
    stored fact; a month is affected if it holds an encounter that is new, changed or
    gone. Those months are rebuilt (existing encounters keep their keys, new ones get
    keys above the stored maximum) and overwritten partition by partition; other
    months are not touched. Bridge rows of the affected encounters are rebuilt.
    Returns the whole fact after the refresh.
    """
    spark = src.spark
    fact_path = f"{path}/fact_encounters"
    stored = read_month_partitioned_fact(spark, fact_path)
    prior_max = max_key(stored, "encounter_key")
    dims = extend_dimensions(src, path)
    fresh = fact_plans.fact_rows(
        src.encounters, src.providers, src.encounter_diagnoses, src.encounter_procedures,
        src.billing, dims,
    ).withColumn(MONTH, year_month("encounter_date"))
    compare = [c for c in fresh.columns if c != "encounter_id"]
    known = stored.select(F.col("encounter_id").alias("_id"), "encounter_key", F.struct(*compare).alias("_old"))
    # Both states of every encounter, met once and kept: the stored months are about to be replaced.
    both = _stored(
        fresh.withColumn("_new", F.struct(*compare)).join(known, F.col("encounter_id") == F.col("_id"), "full").select(
            "encounter_key", F.coalesce("encounter_id", "_id").alias("encounter_id"), *(F.col(f"_new.{c}").alias(c) for c in compare),
            F.col("_new").isNull().alias("_gone"), F.col(f"_old.{MONTH}").alias("_old_month"),
            (~F.col("_new").eqNullSafe(F.col("_old"))).alias("_differs"),
        ),
        "fact-states",
    )
    # Encounters that are no longer in the month they are stored in.
    left_month = F.col("_gone") | ~F.col("_old_month").eqNullSafe(F.col(MONTH))
    gone = both.where(F.col("encounter_key").isNotNull() & left_month).select("encounter_id", F.col("_old_month").alias(MONTH))
    changed = both.where("_differs and not _gone").select(MONTH)
    months = F.broadcast(changed.unionByName(gone.select(MONTH)).distinct())
    rebuilt = both.where("not _gone").join(months, both[MONTH].eqNullSafe(months[MONTH]), "left_semi")
    new = rebuilt.where("encounter_key is null")
    keyed_new = assign_surrogate_keys(new, "encounter_id", "encounter_key", start=prior_max + 1)
    replacement = rebuilt.where("encounter_key is not null").select(*FACT_COLUMNS).unionByName(keyed_new.select(*FACT_COLUMNS))
    write_month_partitioned_fact(replacement, fact_path, mode="overwrite")
    left = rebuilt.select(MONTH).distinct()
    empty_months(spark, fact_path, _differs(gone.select(MONTH).distinct(), left, [MONTH]))
    refreshed = read_month_partitioned_fact(spark, fact_path)
    affected = rebuilt.select("encounter_id").union(gone.select("encounter_id"))
    _rebuild_bridges(src, path, refreshed, affected, dims)
    return refreshed.select(*FACT_COLUMNS)


def _rebuild_bridges(
    src: SourceTables, path: str, fact: DataFrame, affected: DataFrame, dims: dict[str, DataFrame]
) -> None:
    """Replace bridge rows of affected encounters; other rows keep their bridge ids."""
    spark = src.spark
    keys = fact.join(affected, "encounter_id", "left_semi").select("encounter_id", "encounter_key")
    for name, links, dim, plan in (
        ("bridge_encounter_diagnoses", src.encounter_diagnoses, dims["dim_diagnosis"],
         fact_plans.bridge_encounter_diagnoses),
        ("bridge_encounter_procedures", src.encounter_procedures, dims["dim_procedure"],
         fact_plans.bridge_encounter_procedures),
    ):
        stored = spark.read.schema(STAR_SCHEMAS[name]).parquet(f"{path}/{name}")
        kept = stored.join(affected, "encounter_id", "left_anti")
        start = max_key(stored, "bridge_id")
        fresh = plan(links, keys, dim).withColumn("bridge_id", F.col("bridge_id") + F.lit(start))
        full_refresh(_stored(kept.unionByName(fresh.select(*stored.columns)), name), f"{path}/{name}")
