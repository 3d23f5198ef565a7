"""The star model as a set of DataFrames, built from sources or read from storage."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from carestar.plans import dimensions as dims
from carestar.plans import fact as fact_plans
from carestar.schemas import STAR_SCHEMAS
from carestar.session import ensure_checkpoint_dir
from carestar.sources.tables import SourceTables


@dataclass
class StarModel:
    dim_date: DataFrame
    dim_patient: DataFrame
    dim_specialty: DataFrame
    dim_department: DataFrame
    dim_encounter_type: DataFrame
    dim_diagnosis: DataFrame
    dim_procedure: DataFrame
    dim_provider: DataFrame
    fact_encounters: DataFrame
    bridge_encounter_diagnoses: DataFrame
    bridge_encounter_procedures: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def build_one_dimension(src: SourceTables, name: str, as_of: dt.date = dims.DEFAULT_AS_OF) -> DataFrame:
    """One dimension by name, as ``build_dimensions`` builds it."""
    return LazyStar._DIMS[name](src, as_of)


def build_dimensions(src: SourceTables, as_of: dt.date = dims.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    return {
        "dim_date": dims.dim_date(src.encounters, src.encounter_procedures),
        "dim_patient": dims.dim_patient(src.patients, as_of),
        "dim_specialty": dims.dim_specialty(src.specialties),
        "dim_department": dims.dim_department(src.departments),
        "dim_encounter_type": dims.dim_encounter_type(src.encounters),
        "dim_diagnosis": dims.dim_diagnosis(src.diagnosis_codes),
        "dim_procedure": dims.dim_procedure(src.procedure_codes),
        "dim_provider": dims.dim_provider(src.providers, src.specialties, src.departments),
    }


def build_fact(src: SourceTables, dim_tables: dict[str, DataFrame]) -> DataFrame:
    return fact_plans.fact_encounters(
        src.encounters, src.providers, src.encounter_diagnoses, src.encounter_procedures,
        src.billing, dim_tables,
    )


def build_bridges(
    src: SourceTables, fact: DataFrame, dim_tables: dict[str, DataFrame], numbered: bool = True
) -> dict[str, DataFrame]:
    """Both bridges for the encounters of ``fact``; without ``numbered`` they lack bridge_id."""
    keys = fact.select("encounter_id", "encounter_key")
    return {
        "bridge_encounter_diagnoses": fact_plans.bridge_encounter_diagnoses(
            src.encounter_diagnoses, keys, dim_tables["dim_diagnosis"], numbered
        ),
        "bridge_encounter_procedures": fact_plans.bridge_encounter_procedures(
            src.encounter_procedures, keys, dim_tables["dim_procedure"], numbered
        ),
    }


class LazyStar:
    """The star model as plans over the source tables, each built on first use.

    The fact is checkpointed (written once to the shared checkpoint folder) when first
    used: reports such as readmissions and code pairs read it more than once, and
    the checkpoint keeps its join pipeline from running again for each read.
    """

    _DIMS = {
        "dim_date": lambda s, a: dims.dim_date(s.encounters, s.encounter_procedures),
        "dim_patient": lambda s, a: dims.dim_patient(s.patients, a),
        "dim_specialty": lambda s, a: dims.dim_specialty(s.specialties),
        "dim_department": lambda s, a: dims.dim_department(s.departments),
        "dim_encounter_type": lambda s, a: dims.dim_encounter_type(s.encounters),
        "dim_diagnosis": lambda s, a: dims.dim_diagnosis(s.diagnosis_codes),
        "dim_procedure": lambda s, a: dims.dim_procedure(s.procedure_codes),
        "dim_provider": lambda s, a: dims.dim_provider(s.providers, s.specialties, s.departments),
    }

    def __init__(self, src: SourceTables, as_of: dt.date):
        self._src, self._as_of, self._built = src, as_of, {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._built:
            if name in self._DIMS:
                self._built[name] = self._DIMS[name](self._src, self._as_of)
            elif name == "fact_encounters":
                needed = ["dim_patient", "dim_provider", "dim_specialty", "dim_department",
                          "dim_encounter_type"]
                ensure_checkpoint_dir(self._src.spark)
                fact = build_fact(self._src, {d: getattr(self, d) for d in needed})
                self._built[name] = fact.checkpoint(eager=True)
            elif name.startswith("bridge_"):
                d = {"dim_diagnosis": self.dim_diagnosis, "dim_procedure": self.dim_procedure}
                self._built.update(build_bridges(self._src, self.fact_encounters, d))
            else:
                raise AttributeError(name)
        return self._built[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_SCHEMAS}


def star_from_sources(src: SourceTables, as_of: dt.date = dims.DEFAULT_AS_OF) -> LazyStar:
    """The star model as lazy plans over the source tables (nothing is written).

    Suited to one-off questions; a scheduled workload builds and stores the model once
    with ``build_warehouse`` and reads it with ``read_built_star``.
    """
    return LazyStar(src, as_of)


# Reference SQL (DuckDB dialect): the whole star model as common table expressions over
# the source tables, as_of 2027-01-01. Star report SQL is written as STAR_MODEL_SQL + a
# final SELECT.
def _star_model_sql() -> str:
    from carestar.plans import dimensions as d
    from carestar.plans.fact import PAID_BILLING_ROLLUP_SQL

    return f"""
WITH dim_patient AS ({d.DIM_PATIENT_SQL}),
dim_specialty AS ({d.DIM_SPECIALTY_SQL}),
dim_department AS ({d.DIM_DEPARTMENT_SQL}),
dim_encounter_type AS ({d.DIM_ENCOUNTER_TYPE_SQL}),
dim_diagnosis AS ({d.DIM_DIAGNOSIS_SQL}),
dim_procedure AS ({d.DIM_PROCEDURE_SQL}),
dim_provider AS ({d.DIM_PROVIDER_SQL}),
dim_date AS ({d.DIM_DATE_SQL}),
paid_rollup AS ({PAID_BILLING_ROLLUP_SQL}),
dx_counts AS (SELECT encounter_id, count(*) AS n FROM encounter_diagnoses GROUP BY 1),
px_counts AS (SELECT encounter_id, count(*) AS n FROM encounter_procedures GROUP BY 1),
fact_encounters AS (
  SELECT row_number() OVER (ORDER BY e.encounter_id) AS encounter_key, e.encounter_id,
         dp.patient_key, dv.provider_key,
         CAST(year(e.encounter_date) * 10000 + month(e.encounter_date) * 100
              + day(e.encounter_date) AS INTEGER) AS date_key,
         ds.specialty_key, dd.department_key, dt.encounter_type_key,
         CAST(CASE WHEN e.discharge_date IS NULL THEN 0
              ELSE round(date_diff('second', e.encounter_date, e.discharge_date) / 86400.0)
              END AS INTEGER) AS length_of_stay,
         CAST(coalesce(r.total_claim, 0) AS DECIMAL(12,2)) AS total_claim_amount,
         CAST(coalesce(r.total_allowed, 0) AS DECIMAL(12,2)) AS total_allowed_amount,
         CAST(coalesce(x.n, 0) AS INTEGER) AS diagnosis_count,
         CAST(coalesce(y.n, 0) AS INTEGER) AS procedure_count,
         CAST(CASE WHEN e.encounter_type = 'Inpatient' THEN 1 ELSE 0 END AS TINYINT)
           AS is_inpatient_flag,
         CAST(e.encounter_date AS DATE) AS encounter_date,
         CAST(e.discharge_date AS DATE) AS discharge_date,
         r.claim_date
  FROM encounters e
  JOIN dim_patient dp ON dp.patient_id = e.patient_id
  JOIN dim_provider dv ON dv.provider_id = e.provider_id
  JOIN providers pr ON pr.provider_id = e.provider_id
  JOIN dim_specialty ds ON ds.specialty_id = pr.specialty_id
  JOIN dim_department dd ON dd.department_id = e.department_id
  JOIN dim_encounter_type dt ON dt.encounter_type_name = e.encounter_type
  LEFT JOIN paid_rollup r ON r.encounter_id = e.encounter_id
  LEFT JOIN dx_counts x ON x.encounter_id = e.encounter_id
  LEFT JOIN px_counts y ON y.encounter_id = e.encounter_id
),
bridge_encounter_diagnoses AS (
  SELECT row_number() OVER (ORDER BY l.encounter_diagnosis_id) AS bridge_id,
         l.encounter_diagnosis_id, l.encounter_id, l.diagnosis_id, f.encounter_key,
         g.diagnosis_key, l.diagnosis_sequence
  FROM encounter_diagnoses l
  JOIN fact_encounters f ON f.encounter_id = l.encounter_id
  JOIN dim_diagnosis g ON g.diagnosis_id = l.diagnosis_id
),
bridge_encounter_procedures AS (
  SELECT row_number() OVER (ORDER BY l.encounter_procedure_id) AS bridge_id,
         l.encounter_procedure_id, l.encounter_id, l.procedure_id, f.encounter_key,
         g.procedure_key,
         CAST(year(l.procedure_date) * 10000 + month(l.procedure_date) * 100
              + day(l.procedure_date) AS INTEGER) AS procedure_date_key
  FROM encounter_procedures l
  JOIN fact_encounters f ON f.encounter_id = l.encounter_id
  JOIN dim_procedure g ON g.procedure_id = l.procedure_id
)
"""


STAR_MODEL_SQL = _star_model_sql()

FACT_ENCOUNTERS_SQL = STAR_MODEL_SQL + "SELECT * FROM fact_encounters"
BRIDGE_ENCOUNTER_DIAGNOSES_SQL = STAR_MODEL_SQL + "SELECT * FROM bridge_encounter_diagnoses"
BRIDGE_ENCOUNTER_PROCEDURES_SQL = STAR_MODEL_SQL + "SELECT * FROM bridge_encounter_procedures"
