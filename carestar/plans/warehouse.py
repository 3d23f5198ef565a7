"""Warehouse builds: full refresh, with checks before readers are switched over.

A build writes every star table into a new folder ``<root>/builds/<build_id>``:
dimensions first, then the fact (month-partitioned), then the bridges, which read
the stored fact's keys. The new build is checked (keys unique, every foreign key
resolving, fact revenue equal to the paid claims of its encounters) and only then
published by writing its id to ``<root>/_published``. Readers resolve that pointer,
so a failed or interrupted build is never seen; rerunning with the same build id
overwrites each table whole and leaves no duplicate rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from carestar.plans import checks
from carestar.plans import fact as fact_plans
from carestar.plans.dimensions import DEFAULT_AS_OF
from carestar.plans.star import StarModel, build_fact, build_one_dimension
from carestar.schemas import STAR_TABLES
from carestar.sources.sinks import (
    full_refresh,
    read_star_table,
    row_count,
    write_month_partitioned_fact,
)
from carestar.sources.tables import SourceTables

DIMENSIONS = [t for t in STAR_TABLES if t.startswith("dim_")]


class BuildCheckError(RuntimeError):
    """A new build failed its key or revenue checks and was not published."""


@dataclass
class Build:
    root: str
    build_id: str

    @property
    def path(self) -> str:
        return f"{self.root}/builds/{self.build_id}"


def read_built_star(spark: SparkSession, path: str) -> StarModel:
    return StarModel(**{name: read_star_table(spark, path, name) for name in STAR_TABLES})


def run_concurrently(tasks: dict[str, Callable[[], object]], threads: int = 8) -> dict[str, object]:
    """Run independent Spark actions from several driver threads.

    Spark schedules jobs submitted from different threads side by side, so small
    independent writes overlap instead of queueing behind each other.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(tasks)))) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def store_dimensions(src: SourceTables, path: str, as_of: dt.date) -> dict[str, DataFrame]:
    builders = {
        name: (lambda name=name: full_refresh(build_one_dimension(src, name, as_of), f"{path}/{name}"))
        for name in DIMENSIONS
    }
    run_concurrently(builders)
    return {name: read_star_table(src.spark, path, name) for name in DIMENSIONS}


def store_fact(src: SourceTables, path: str, dims: dict[str, DataFrame]) -> DataFrame:
    write_month_partitioned_fact(build_fact(src, dims), f"{path}/fact_encounters")
    return read_star_table(src.spark, path, "fact_encounters")


def store_bridges(src: SourceTables, path: str, fact: DataFrame, dims: dict[str, DataFrame]) -> None:
    keys = fact.select("encounter_id", "encounter_key")
    run_concurrently({
        "bridge_encounter_diagnoses": lambda: full_refresh(
            fact_plans.bridge_encounter_diagnoses(src.encounter_diagnoses, keys, dims["dim_diagnosis"]),
            f"{path}/bridge_encounter_diagnoses",
        ),
        "bridge_encounter_procedures": lambda: full_refresh(
            fact_plans.bridge_encounter_procedures(src.encounter_procedures, keys, dims["dim_procedure"]),
            f"{path}/bridge_encounter_procedures",
        ),
    })


def write_star(src: SourceTables, path: str, as_of: dt.date = DEFAULT_AS_OF) -> StarModel:
    """Write all eleven star tables under ``path`` (no checks) and read them back."""
    dims = store_dimensions(src, path, as_of)
    fact = store_fact(src, path, dims)
    store_bridges(src, path, fact, dims)
    return read_built_star(src.spark, path)


def revenue_check(src: SourceTables, fact: DataFrame) -> DataFrame:
    """One row: fact revenue vs the allowed amounts of the paid claims of its encounters."""
    kept = fact.select("encounter_id")
    paid = fact_plans.paid_claims(src.billing).join(kept, "encounter_id", "left_semi")
    return checks.model_parity_checks(
        [("fact_revenue", fact, "total_allowed_amount", paid, "allowed_amount")]
    )


def verify_build(src: SourceTables, star: StarModel) -> list[str]:
    """Problems found in a stored build (empty when it may be published)."""
    tables = star.tables()
    results = run_concurrently({
        "dupes": lambda: checks.check_unique(tables, checks.STAR_UNIQUE, nulls_once=True).groupBy("table_name", "column_name").count().collect(),
        "orphans": lambda: checks.check_foreign_keys(tables, checks.STAR_FOREIGN_KEYS).where("orphans > 0").collect(),
        "revenue": lambda: revenue_check(src, star.fact_encounters).first(),
    })
    problems = [f"duplicate keys {r.table_name}.{r.column_name}: {r['count']}" for r in results["dupes"]]
    problems += [f"orphans {r.table_name}.{r.column_name}: {r.orphans}" for r in results["orphans"]]
    rev = results["revenue"]
    if not rev.agrees:
        problems.append(f"fact revenue {rev.left_value} != paid claims {rev.right_value}")
    return problems


def publish(spark: SparkSession, build: Build) -> None:
    spark.createDataFrame([(build.build_id,)], "build_id string").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{build.root}/_published")


def published_path(spark: SparkSession, root: str) -> str:
    """Folder of the currently published build under ``root``."""
    build_id = spark.read.parquet(f"{root}/_published").first()["build_id"]
    return Build(root, build_id).path


def build_warehouse(
    src: SourceTables,
    root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    build_id: str | None = None,
) -> tuple[Build, DataFrame]:
    """Full refresh of all eleven star tables; returns the build and rows per table.

    Raises ``BuildCheckError`` (without publishing) if the new build fails its checks.
    """
    build = Build(root.rstrip("/"), build_id or uuid.uuid4().hex[:12])
    star = write_star(src, build.path, as_of)
    problems = verify_build(src, star)
    if problems:
        raise BuildCheckError("; ".join(problems))
    publish(src.spark, build)
    counts = reduce(
        DataFrame.unionByName, [row_count(df, name) for name, df in star.tables().items()]
    )
    return build, counts


def _build_warehouse_sql() -> str:
    from carestar.plans.star import STAR_MODEL_SQL

    return STAR_MODEL_SQL + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in STAR_TABLES
    )


# Reference SQL (DuckDB dialect): rows per star table after a full build.
BUILD_WAREHOUSE_SQL = _build_warehouse_sql()
