"""Keep a stored warehouse up to date between full reloads.

A refresh compares what the sources hold now with the stored tables and writes only what
differs: whole dimensions (small), and those months of the fact and bridges that hold a new
or changed row. Stored rows keep their surrogate keys. All tables move to the new version
together (``sources.versions``), so no reader meets a key without its parent row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import year_month
from carestar.operators.changes import changed_rows, replaced, with_new_keys
from carestar.operators.keys import assign_surrogate_keys
from carestar.plans import fact as fact_plans
from carestar.plans.dimensions import DEFAULT_AS_OF
from carestar.plans.patients import upsert_patient_dimension
from carestar.plans.star import build_one_dimension
from carestar.plans.warehouse import DIMENSIONS, run_concurrently
from carestar.schemas import STAR_SCHEMAS, STAR_TABLES
from carestar.session import fresh_path
from carestar.sources.sinks import full_refresh
from carestar.sources.tables import SourceTables
from carestar.sources.versions import PART, VersionedTables

#: The column that says which source row, day or label a row stands for.
NATURAL_KEYS = {
    "dim_date": "date_key", "dim_patient": "patient_id", "dim_specialty": "specialty_id", "dim_department": "department_id",
    "dim_encounter_type": "encounter_type_name", "dim_diagnosis": "diagnosis_id", "dim_procedure": "procedure_id",
    "dim_provider": "provider_id", "fact_encounters": "encounter_id", "bridge_encounter_diagnoses": "encounter_diagnosis_id",
    "bridge_encounter_procedures": "encounter_procedure_id",
}
#: A table's own surrogate key is its first column; the calendar has none.
SURROGATE_KEYS = {name: None if name == "dim_date" else schema.fieldNames()[0] for name, schema in STAR_SCHEMAS.items()}
BRIDGES = {
    "bridge_encounter_diagnoses": ("encounter_diagnoses", "dim_diagnosis", fact_plans.bridge_encounter_diagnoses),
    "bridge_encounter_procedures": ("encounter_procedures", "dim_procedure", fact_plans.bridge_encounter_procedures),
}
UNDATED = "undated"
COUNTS = "table_name string, rows_added long, rows_changed long, row_count long"


@dataclass
class Refresh:
    """One run: the version it starts from and the folders that make up the next one."""

    tables: VersionedTables
    known: dict[str, dict[str, str]]
    folders: dict[str, dict[str, str]] = field(default_factory=dict)
    counts: dict[str, tuple[int, int]] = field(default_factory=dict)

    def read(self, name: str, with_part: bool = False) -> DataFrame:
        return self.tables.read_folders(self.folders[name], with_part)

    def stored_changes(self, name: str, changes: DataFrame) -> DataFrame:
        path = fresh_path(self.tables.spark, f"changes-{name}")
        full_refresh(changes, path)
        return self.tables.spark.read.schema(changes.schema).parquet(path)

    def update(self, name: str, fresh: DataFrame) -> None:
        """Bring one table up to date with ``fresh``, its rows without a surrogate key.

        Rows of a table that is not stored yet may have their keys already. ``fresh`` has the column ``part`` if the table is divided; only parts with a new or
        changed row are written again, together with the parts such rows leave.
        """
        natural, surrogate, columns = NATURAL_KEYS[name], SURROGATE_KEYS[name], STAR_SCHEMAS[name].fieldNames()
        divided = PART in fresh.columns
        part, order = (F.col(PART), [natural]) if divided else (None, None)
        if name not in self.known:
            keyed = not surrogate or surrogate in fresh.columns
            rows = fresh if keyed else assign_surrogate_keys(fresh, natural, surrogate)
            self.folders[name] = self.tables.write(name, rows.select(*columns, *([PART] if divided else [])), part, order)
            self.counts[name] = (self.read(name).count(), 0)
            return
        stored = self.tables.read_folders(self.known[name], with_part=divided)
        ignored = [PART, *(c for c in columns if c.endswith("_key") and c not in ("date_key", "procedure_date_key"))]
        changes = changed_rows(stored, fresh, natural, surrogate, ignored)
        # Numbering reads its rows more than once; the comparison with the stored table runs once.
        changes = self.stored_changes(name, changes)
        if surrogate:
            largest = stored.agg(F.coalesce(F.max(surrogate), F.lit(0)).alias("m")).first()["m"]
            # The changes are read several times and must keep the keys they were given.
            changes = self.stored_changes(name, with_new_keys(changes, natural, surrogate, largest))
        total = changes.agg(F.count("*").alias("n"), F.count_if("_added").alias("added"), F.count_if("_changed").alias("changed")).first()
        self.counts[name], self.folders[name] = (total["added"], total["changed"]), dict(self.known[name])
        if not total["n"]:
            return
        if divided:
            moved = stored.join(changes.where("not _added").select(natural), natural, "left_semi").select(PART)
            touched = {row[PART] for row in changes.select(PART).union(moved).distinct().collect()}  # months
            kept = {p: f for p, f in self.known[name].items() if p not in touched}
            old = {p: f for p, f in self.known[name].items() if p in touched}
            stored = self.tables.read_folders(old, with_part=True) if old else stored.limit(0)
        written = self.tables.write(name, replaced(stored, changes, natural), part, order)
        self.folders[name] = kept | written if divided else written


def current_dimension(src: SourceTables, name: str, as_of: dt.date, patient_updates: DataFrame | None) -> DataFrame:
    """One dimension as the sources describe it now; its surrogate keys are left out."""
    rows = build_one_dimension(src, name, as_of)
    if name == "dim_patient" and patient_updates is not None:
        rows = upsert_patient_dimension(rows, patient_updates, as_of)
    return rows.drop(SURROGATE_KEYS[name]) if SURROGATE_KEYS[name] else rows


def refresh_warehouse(src: SourceTables, root: str, as_of: dt.date = DEFAULT_AS_OF, patient_updates: DataFrame | None = None) -> DataFrame:
    """Bring the warehouse stored under ``root`` to the state of the sources.

    The first run stores all tables. Later ones add new dimension members, days, facts and
    bridge rows and replace changed ones; ``patient_updates``, a change feed, is applied to the
    patients. Nothing that is stored disappears. A run that finds no difference stores no new
    version, and after a stop a new run starts from the last complete version. Returns one
    row per table: table_name, rows_added, rows_changed (in other columns than surrogate keys)
    and row_count.
    """
    tables = VersionedTables(src.spark, root)
    run = Refresh(tables, tables.version()[1])
    run_concurrently({name: lambda name=name: run.update(name, current_dimension(src, name, as_of, patient_updates)) for name in DIMENSIONS})
    dims = {name: run.read(name) for name in DIMENSIONS}
    month = F.coalesce(year_month("encounter_date"), F.lit(UNDATED))
    facts = fact_plans.fact_rows(src.encounters, src.providers, src.encounter_diagnoses, src.encounter_procedures, src.billing, dims, start=None if "fact_encounters" in run.known else 1)
    run.update("fact_encounters", facts.withColumn(PART, month))
    keys = run.read("fact_encounters").select("encounter_id", "encounter_key", month.alias(PART))
    run_concurrently({
        name: lambda name=name, links=links, dim=dim, plan=plan: run.update(
            name, plan(src.table(links), keys, dims[dim], numbered=name not in run.known)
        )
        for name, (links, dim, plan) in BRIDGES.items()
    })
    if run.folders != run.known:
        tables.commit(run.folders)
    sizes = run_concurrently({name: run.read(name).count for name in STAR_TABLES})
    return src.spark.createDataFrame([(name, *run.counts[name], sizes[name]) for name in STAR_TABLES], COUNTS)
