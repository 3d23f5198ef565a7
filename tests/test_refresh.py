"""Stored warehouses that catch up with changed sources. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carestar.plans import checks, refresh, stored_reports
from carestar.plans.encounter_types import load_encounter_types
from carestar.plans.star import star_from_sources
from carestar.schemas import STAR_TABLES
from carestar.sources.tables import SourceTables
from carestar.sources.versions import PART, VersionedTables
from tests.fixtures import base_rows, write_tables

TS, D = dt.datetime, dt.date
KEYS = {name: [c for c in (refresh.SURROGATE_KEYS[name], refresh.NATURAL_KEYS[name]) if c] for name in STAR_TABLES}


def later_rows():
    """A new patient, type label and month; a late claim and link; and a changed provider."""
    rows = base_rows()
    rows["patients"].append((4, "Di", "Low", D(1970, 1, 1), "F", "MRN4"))
    rows["providers"][0] = (1, "Dee", "Oak", "MD", 1, 1)
    rows["encounters"] += [
        (8, 4, 1, "Ambulatory", TS(2024, 2, 5, 9), TS(2024, 2, 5, 10), 1),
        (9, 4, 1, "ER", TS(2026, 5, 1, 9), TS(2026, 5, 1, 10), 1),
    ]
    rows["encounter_diagnoses"].append((5, 2, 2, 2))
    rows["billing"].append((5, 1, Decimal("10.00"), Decimal("5.00"), D(2024, 4, 1), "Paid"))
    return rows


def contents(tables, folders):
    return {name: tables.read_folders(folders[name]) for name in STAR_TABLES}


def keys(frames):
    return {name: {tuple(r) for r in frames[name].select(*KEYS[name]).collect()} for name in STAR_TABLES}


@pytest.fixture(scope="module")
def refreshed(spark):
    from carestar.session import fresh_path

    folder = fresh_path(spark, "refresh-test")
    early = SourceTables(spark, write_tables(spark, f"{folder}/early"))
    late = SourceTables(spark, write_tables(spark, f"{folder}/late", later_rows()))
    refresh.refresh_warehouse(early, f"{folder}/stored")
    tables = VersionedTables(spark, f"{folder}/stored")
    before = tables.version()[1]
    counts = refresh.refresh_warehouse(late, f"{folder}/stored")
    return late, f"{folder}/stored", before, {r.table_name: (r.rows_added, r.rows_changed) for r in counts.collect()}


def test_refresh_equals_a_full_build_and_keeps_keys(spark, refreshed):
    late, root, before, counts = refreshed
    tables = VersionedTables(spark, root)
    stored, after = contents(tables, before), contents(tables, tables.version()[1])
    full = star_from_sources(late).tables()
    for name in STAR_TABLES:
        plain = [c for c in full[name].columns if not c.endswith("_key") and c != "bridge_id"]
        assert sorted(map(str, after[name].select(*plain).collect())) == sorted(map(str, full[name].select(*plain).collect())), name
        assert keys(stored)[name] <= keys(after)[name]
    assert counts["fact_encounters"] == (2, 2) and counts["dim_patient"] == (1, 0) and counts["dim_encounter_type"] == (1, 0)
    assert counts["dim_provider"] == (0, 1)
    assert counts["bridge_encounter_diagnoses"] == (1, 0) and counts["dim_specialty"] == (0, 0)
    assert checks.check_foreign_keys(after, checks.STAR_FOREIGN_KEYS).where("orphans > 0").count() == 0
    assert checks.check_unique(after, checks.STAR_UNIQUE, nulls_once=True).count() == 0


def test_only_months_with_changes_are_written_again(spark, refreshed):
    _, root, before, _ = refreshed
    after = VersionedTables(spark, root).version()[1]["fact_encounters"]
    same = {month for month, folder in before["fact_encounters"].items() if after[month] == folder}
    assert same == {"2024-03", "2025-01"} & set(before["fact_encounters"]) and set(after) - set(before["fact_encounters"]) == {"2026-05"}


def test_second_refresh_changes_nothing(spark, refreshed):
    late, root, _, _ = refreshed
    version = VersionedTables(spark, root).version()
    counts = refresh.refresh_warehouse(late, root)
    assert counts.where("rows_added + rows_changed > 0").count() == 0
    assert VersionedTables(spark, root).version() == version


@pytest.mark.parametrize("stop_at", ["fact_encounters", "commit"])
def test_a_stopped_refresh_leaves_the_stored_warehouse(spark, scratch, monkeypatch, stop_at):
    early = SourceTables(spark, write_tables(spark, f"{scratch}/early"))
    late = SourceTables(spark, write_tables(spark, f"{scratch}/late", later_rows()))
    root = f"{scratch}/stored"
    refresh.refresh_warehouse(early, root)
    version = VersionedTables(spark, root).version()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        if stop_at == "commit":
            patch.setattr(VersionedTables, "commit", stop)
        else:
            write = refresh.Refresh.update
            patch.setattr(refresh.Refresh, "update", lambda run, name, fresh: (write(run, name, fresh), name == stop_at and stop()))
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.refresh_warehouse(late, root)
    assert VersionedTables(spark, root).version() == version
    refresh.refresh_warehouse(late, root)
    fact = VersionedTables(spark, root).read("fact_encounters")
    assert fact.count() == fact.select("encounter_id").distinct().count() == fact.select("encounter_key").distinct().count()


def test_patient_updates_bring_new_patients_and_their_visits(spark, scratch):
    rows = base_rows()
    rows["encounters"].append((10, 9, 1, "ER", TS(2024, 1, 9, 9), None, 1))
    rows["patient_updates"] = [(1, 9, "New", "Person", D(2001, 1, 1), "F", "MRN9", TS(2025, 1, 1)), (2, 1, "Anna", "Lee", D(1980, 5, 1), "F", "MRN1", TS(2025, 1, 1))]
    src = SourceTables(spark, write_tables(spark, f"{scratch}/src", rows))
    refresh.refresh_warehouse(src, f"{scratch}/stored")
    counts = {r.table_name: (r.rows_added, r.rows_changed) for r in refresh.refresh_warehouse(src, f"{scratch}/stored", patient_updates=src.patient_updates).collect()}
    assert counts["dim_patient"] == (1, 1) and counts["fact_encounters"] == (1, 0)


def test_reports_stay_until_they_are_stored_again(spark, scratch):
    src = SourceTables(spark, write_tables(spark, f"{scratch}/src"))
    root = f"{scratch}/stored"
    refresh.refresh_warehouse(src, root)
    stored_reports.store_reports(spark, root)
    before = sorted(map(str, stored_reports.read_reports(spark, root).collect()))
    refresh.refresh_warehouse(SourceTables(spark, write_tables(spark, f"{scratch}/late", later_rows())), root)
    assert sorted(map(str, stored_reports.read_reports(spark, root).collect())) == before
    stored_reports.store_reports(spark, root)
    assert sorted(map(str, stored_reports.read_reports(spark, root).collect())) != before


def test_type_labels_keep_their_keys_over_monthly_loads(spark, scratch, odd_dir):
    encounters = SourceTables(spark, odd_dir).encounters.where("encounter_date < '2023-05-01' or encounter_date is null")
    months = [r[0] for r in encounters.select(F.date_format("encounter_date", "yyyy-MM")).distinct().collect()]
    for month in sorted(months, key=lambda m: m or "~"):
        load = encounters.where(F.date_format("encounter_date", "yyyy-MM").eqNullSafe(month))
        one_by_one = load_encounter_types(load, f"{scratch}/monthly")
    at_once = load_encounter_types(encounters, f"{scratch}/once")
    assert sorted(map(str, one_by_one.collect())) == sorted(map(str, at_once.collect()))
    load_encounter_types(encounters, f"{scratch}/once")
    assert VersionedTables(spark, f"{scratch}/once").version()[0] == 1


def test_parts_of_a_table(spark, scratch):
    tables = VersionedTables(spark, scratch)
    assert tables.version() == (0, {})
    folders = tables.write("t", spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string"), F.col("name"), ["id"])
    assert tables.commit({"t": folders}) == 1
    assert {(r.id, r[PART]) for r in tables.read_folders(folders, with_part=True).collect()} == {(1, "a"), (2, "b")}
