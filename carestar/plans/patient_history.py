"""A stored patient history: late and repeated changes, and visits with their patient's data.

The history is kept with the feed it came from, because a change that altered nothing when
it came may matter once an earlier one arrives. Both tables are divided into slices of
patients, and a batch writes only the slices of the patients that it names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.columns import age_years
from carestar.operators.asof import as_of_join
from carestar.operators.scd import scd2_history
from carestar.plans.patients import ATTRS
from carestar.sources.versions import PART, VersionedTables

HISTORY, FEED = "patient_history", "patient_feed"
SLICES = 64
_FEED_COLUMNS = ["patient_id", *ATTRS, "updated_at", "update_id"]


def _slice() -> Column:
    return F.pmod(F.xxhash64("patient_id"), F.lit(SLICES)).cast("string")


def _versions(feed: DataFrame) -> DataFrame:
    """All versions of the patients in ``feed``; rows without an update id come from the snapshot."""
    snapshot = feed.where("update_id is null").select("patient_id", *ATTRS)
    return scd2_history(snapshot, feed.where("update_id is not null"), key="patient_id", attrs=ATTRS)


def start_patient_history(spark: SparkSession, root: str, patients: DataFrame, updates: DataFrame) -> None:
    """Store the history that a snapshot of all patients and the updates so far give."""
    tables = VersionedTables(spark, root)
    first = patients.select("patient_id", *ATTRS, F.lit(None).cast("timestamp_ntz").alias("updated_at"), F.lit(None).cast("long").alias("update_id"))
    feed = first.unionByName(updates.select(*_FEED_COLUMNS).dropDuplicates(["update_id"]))
    feed_folders = tables.write(FEED, feed, _slice(), ["patient_id"])
    history = _versions(tables.read_folders(feed_folders)) if feed_folders else _versions(feed)
    tables.commit({FEED: feed_folders, HISTORY: tables.write(HISTORY, history, _slice(), ["patient_id"])})


def apply_patient_updates(spark: SparkSession, root: str, updates: DataFrame) -> int:
    """Apply a batch of the change feed to the stored history; returns the number of new updates.

    Updates take their place by time, then id, wherever stored versions begin, so versions may be
    changed, numbered anew or removed. Updates that are stored already count once. Only
    patients with a new update are worked out again. The result doesn't depend on how the feed
    is divided into batches, nor on their order.
    """
    tables = VersionedTables(spark, root)
    known = tables.version()[1]
    batch = updates.select(*_FEED_COLUMNS).dropDuplicates(["update_id"]).withColumn(PART, _slice())
    named = {row[PART] for row in batch.select(PART).distinct().collect()}  # SLICES at most

    def slices(table: str) -> tuple[dict[str, str], dict[str, str]]:
        folders = known.get(table, {})
        return {p: f for p, f in folders.items() if p in named}, {p: f for p, f in folders.items() if p not in named}

    (old_feed, other_feed), (old_history, other_history) = slices(FEED), slices(HISTORY)
    stored = tables.read_folders(old_feed) if old_feed else None
    new = batch.drop(PART) if stored is None else batch.drop(PART).join(stored.select("update_id"), "update_id", "left_anti").select(*_FEED_COLUMNS)
    added = new.count()
    if not added:
        return 0
    feed_folders = tables.write(FEED, new if stored is None else stored.unionByName(new), _slice(), ["patient_id"])
    touched = new.select("patient_id").distinct()
    history = _versions(tables.read_folders(feed_folders).join(touched, "patient_id", "left_semi"))
    if old_history:
        history = tables.read_folders(old_history).join(touched, "patient_id", "left_anti").unionByName(history)
    history_folders = tables.write(HISTORY, history, _slice(), ["patient_id"])
    tables.commit({FEED: other_feed | feed_folders, HISTORY: other_history | history_folders})
    return added


def read_patient_history(spark: SparkSession, root: str) -> DataFrame:
    return VersionedTables(spark, root).read(HISTORY)


def encounter_patient_as_of(encounters: DataFrame, history: DataFrame) -> DataFrame:
    """Every encounter with its patient's attributes and age at the time of the visit."""
    states = history.withColumnRenamed("version", "patient_version")
    joined = as_of_join(
        encounters.select("encounter_id", "patient_id", "encounter_date"), states, key="patient_id", time="encounter_date",
        valid_from="valid_from", order="patient_version", columns=["patient_version", *ATTRS],
    )
    age = age_years("date_of_birth", F.to_date("encounter_date")).alias("age_at_encounter")
    return joined.select("encounter_id", "patient_id", "patient_version", *ATTRS, age)


def _encounter_patient_as_of_sql() -> str:
    from carestar.plans.patients import SCD2_PATIENT_HISTORY_SQL

    return f"""
WITH history AS ({SCD2_PATIENT_HISTORY_SQL})
SELECT e.encounter_id, e.patient_id, h.version AS patient_version, h.first_name, h.last_name,
       h.date_of_birth, h.gender, h.mrn,
       CAST(trunc(((year(e.encounter_date) * 10000 + month(e.encounter_date) * 100 + day(e.encounter_date))
            - (year(h.date_of_birth) * 10000 + month(h.date_of_birth) * 100 + day(h.date_of_birth))) / 10000.0)
            AS INTEGER) AS age_at_encounter
FROM encounters e
LEFT JOIN history h ON h.patient_id = e.patient_id AND e.encounter_date IS NOT NULL
  AND (h.valid_from IS NULL OR h.valid_from <= e.encounter_date)
  AND (h.valid_to IS NULL OR h.valid_to > e.encounter_date)
"""


# Reference SQL (DuckDB dialect, source tables as views).
ENCOUNTER_PATIENT_AS_OF_SQL = _encounter_patient_as_of_sql()
