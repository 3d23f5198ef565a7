"""Entry points: each job takes a SparkSession and the folder of source tables.

Jobs read the normalized tables from ``source_dir`` (one Parquet dataset per table),
run one load, report or check, and return the result as a DataFrame. Jobs that must
store tables write them under a fresh folder of the session's shared root
(``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators.keys import assign_surrogate_keys, lower_median
from carestar.operators.scd import scd2_history
from carestar.plans import census
from carestar.plans import checks
from carestar.plans import code_sets
from carestar.plans import dimensions as dims
from carestar.plans import episodes
from carestar.plans import fact as fact_plans
from carestar.plans import incremental
from carestar.plans import patient_index
from carestar.plans import readmission_risk as risk
from carestar.plans import reports_oltp as oltp
from carestar.plans import reports_star as star_reports
from carestar.plans import research
from carestar.plans import stored_reports
from carestar.plans import warehouse
from carestar.plans.encounter_types import load_encounter_types
from carestar.plans.patient_history import encounter_patient_as_of as attributes_as_of
from carestar.plans import patient_days
from carestar.plans.patients import upsert_patient_dimension
from carestar.plans.provider_activity import provider_activity_rollup as activity_rollup
from carestar.plans.refresh import refresh_warehouse
from carestar.plans.star import build_bridges, build_dimensions, star_from_sources
from carestar.schemas import SOURCE_SCHEMAS, SOURCE_TABLES, STAR_SCHEMAS, STAR_TABLES
from carestar.session import fresh_path
from carestar.sources import batches
from carestar.sources import catalog
from carestar.sources import clustered
from carestar.sources import ingest as ingest_plans
from carestar.sources.sinks import MONTH, full_refresh, read_month_partitioned_fact, read_star_table
from carestar.sources.tables import SourceTables, read_table
from carestar.streaming import jobs as streams
from carestar.streaming import warehouse as stream_warehouse

AS_OF = dims.DEFAULT_AS_OF


def _src(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables(spark, source_dir)


# ---------------------------------------------------------------- normalized reports


def monthly_encounters_oltp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters and distinct patients per month, provider specialty and type (source tables)."""
    s = _src(spark, source_dir)
    return oltp.monthly_encounters_oltp(s.encounters, s.providers, s.specialties)


def approx_monthly_unique_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly encounter report with an HLL-sketch estimate of distinct patients."""
    s = _src(spark, source_dir)
    return oltp.approx_monthly_encounters_oltp(s.encounters, s.providers, s.specialties)


def diagnosis_procedure_pairs_oltp(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each diagnosis code and procedure code share an encounter (source tables)."""
    s = _src(spark, source_dir)
    return oltp.diagnosis_procedure_pairs_oltp(
        s.encounters, s.encounter_diagnoses, s.encounter_procedures, s.diagnosis_codes,
        s.procedure_codes,
    )


def readmission_rate_oltp(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Per specialty: inpatient stays, returns within ``days`` (timestamps) and the rate."""
    s = _src(spark, source_dir)
    return oltp.readmission_rate_oltp(s.encounters, s.providers, s.specialties, days)


def readmission_pairs_oltp(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Every (inpatient stay, return visit) pair behind the normalized readmission rate."""
    s = _src(spark, source_dir)
    return oltp.readmission_pairs_oltp(s.encounters, s.providers, s.specialties, days)


def revenue_by_month_oltp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allowed amounts of paid claims per claim month and provider specialty (source tables)."""
    s = _src(spark, source_dir)
    return oltp.revenue_by_month_oltp(s.billing, s.encounters, s.providers, s.specialties)


# ---------------------------------------------------------------- dimensions and fact


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense encounter keys 1..N in encounter_id order, independent of partitioning."""
    enc = _src(spark, source_dir).encounters.select("encounter_id")
    return assign_surrogate_keys(enc, "encounter_id", "encounter_key").select(
        "encounter_id", "encounter_key"
    )


def dim_patient(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The patient dimension: attributes as stored, birth date as dob, age at ``as_of``."""
    return dims.dim_patient(_src(spark, source_dir).patients, as_of)


def dim_specialty(spark: SparkSession, source_dir: str) -> DataFrame:
    """The specialty dimension with surrogate keys."""
    return dims.dim_specialty(_src(spark, source_dir).specialties)


def dim_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """The department dimension (id and name) with surrogate keys."""
    return dims.dim_department(_src(spark, source_dir).departments)


def dim_encounter_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct encounter type label, compared exactly."""
    return dims.dim_encounter_type(_src(spark, source_dir).encounters)


def dim_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """The diagnosis code dimension with surrogate keys."""
    return dims.dim_diagnosis(_src(spark, source_dir).diagnosis_codes)


def dim_procedure(spark: SparkSession, source_dir: str) -> DataFrame:
    """The procedure code dimension with surrogate keys."""
    return dims.dim_procedure(_src(spark, source_dir).procedure_codes)


def dim_provider(spark: SparkSession, source_dir: str) -> DataFrame:
    """Providers with specialty and department names and a full name; unresolved ones left out."""
    s = _src(spark, source_dir)
    return dims.dim_provider(s.providers, s.specialties, s.departments)


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """One calendar row per day from the first to the last encounter or procedure day."""
    s = _src(spark, source_dir)
    return dims.dim_date(s.encounters, s.encounter_procedures)


def paid_billing_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid claims reduced to one row per encounter: latest claim date and both sums."""
    return fact_plans.paid_billing_rollup(_src(spark, source_dir).billing)


# ---------------------------------------------------------------- star reports (lazy model)


def monthly_encounters_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows and distinct patients per year, month, specialty and type, month name shown."""
    m = star_from_sources(_src(spark, source_dir))
    return star_reports.monthly_encounters_star(m.fact_encounters, m.dim_specialty, m.dim_encounter_type)


def monthly_encounters_star_with_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star monthly report with year and month number shown."""
    m = star_from_sources(_src(spark, source_dir))
    return star_reports.monthly_encounters_star_with_year(
        m.fact_encounters, m.dim_specialty, m.dim_encounter_type
    )


def monthly_encounters_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star monthly report taking year, month and month name from dim_date."""
    m = star_from_sources(_src(spark, source_dir))
    return star_reports.monthly_encounters_calendar(
        m.fact_encounters, m.dim_date, m.dim_specialty, m.dim_encounter_type
    )


def diagnosis_procedure_pairs_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code pairs from the two bridges joined on encounter_key, without the fact."""
    m = star_from_sources(_src(spark, source_dir))
    return star_reports.diagnosis_procedure_pairs_star(
        m.bridge_encounter_diagnoses, m.bridge_encounter_procedures, m.dim_diagnosis,
        m.dim_procedure,
    )


def primary_diagnosis_procedure_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Code pairs of primary diagnoses (rank 1) and procedures, from the bridges."""
    m = star_from_sources(_src(spark, source_dir))
    return star_reports.primary_diagnosis_procedure_pairs(
        m.bridge_encounter_diagnoses, m.bridge_encounter_procedures, m.dim_diagnosis,
        m.dim_procedure,
    )


def readmission_rate_star(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Per-specialty readmission rate on the fact, comparing calendar dates."""
    m = star_from_sources(_src(spark, source_dir))
    return star_reports.readmission_rate_star(m.fact_encounters, m.dim_specialty, days)


def readmission_pairs_star(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Every (inpatient stay, return visit) pair behind the star readmission rate."""
    m = star_from_sources(_src(spark, source_dir))
    return star_reports.readmission_pairs_star(m.fact_encounters, m.dim_specialty, days)


def revenue_by_month_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cash-basis revenue: allowed totals by month of the latest paid claim and specialty."""
    m = star_from_sources(_src(spark, source_dir))
    return star_reports.revenue_by_month_star(m.fact_encounters, m.dim_specialty)


def revenue_by_month_star_with_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star revenue report with year and month number shown."""
    m = star_from_sources(_src(spark, source_dir))
    return star_reports.revenue_by_month_star_with_year(m.fact_encounters, m.dim_specialty)


def provider_activity_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters, patients, stays and paid amounts per provider, with three levels of subtotals."""
    m = star_from_sources(_src(spark, source_dir))
    return activity_rollup(m.fact_encounters, m.dim_provider)


def rolling_unique_patients(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Store each day's patients per specialty; returns the exact counts of the last 30 days for every day."""
    m, path = star_from_sources(_src(spark, source_dir)), fresh_path(spark, "patient_days")
    patient_days.store_patient_days(m.fact_encounters, path)
    return patient_days.rolling_unique_patients(patient_days.read_patient_days(spark, path, m.dim_specialty), days)


def readmission_rate_by_month(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """The star readmission rate per month of discharge and specialty."""
    m = star_from_sources(_src(spark, source_dir))
    return star_reports.readmission_rate_by_month(m.fact_encounters, m.dim_specialty, days)


def readmission_risk(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2026, 1, 1), days: int = 30) -> DataFrame:
    """Store a model of the stays before ``cutoff`` and score the later ones whose ``days`` have passed."""
    m, path = star_from_sources(_src(spark, source_dir)), fresh_path(spark, "risk_model")
    stays = risk.discharged_stays(m.fact_encounters, m.dim_patient, m.dim_specialty, days).checkpoint()
    risk.train_risk_model(stays, cutoff, path, days)
    latest = m.fact_encounters.agg(F.date_sub(F.max("encounter_date"), days)).first()[0]
    return risk.score_stays(stays.where(F.col("discharge_date").between(F.lit(cutoff), F.lit(latest))), path)


def care_episodes(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Each patient's visits joined into episodes of care, with their length and paid amount."""
    m = star_from_sources(_src(spark, source_dir))
    return episodes.care_episodes(m.fact_encounters, m.dim_patient, days)


def department_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """How full each department was on every day, against its capacity (source tables)."""
    s = _src(spark, source_dir)
    return census.department_census(s.encounters, s.departments)


def frequent_code_sets(spark: SparkSession, source_dir: str, one_in: int = 1000) -> DataFrame:
    """Sets of codes found together on at least one in ``one_in`` encounters, with their lift."""
    m = star_from_sources(_src(spark, source_dir))
    codes = code_sets.encounter_codes(m.bridge_encounter_diagnoses, m.bridge_encounter_procedures, m.dim_diagnosis, m.dim_procedure)
    return code_sets.frequent_code_sets(codes, one_in)


def master_patient_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the index of persons behind all patient registrations; returns the stored rows."""
    s, path = _src(spark, source_dir), fresh_path(spark, "patient_index")
    full_refresh(patient_index.master_patient_index(s.patients, s.patient_updates), path)
    return spark.read.parquet(path)


def research_extract(spark: SparkSession, source_dir: str, secret: str | None = None) -> DataFrame:
    """Store the loaded encounters without anything that names a patient; returns the stored rows.

    ``secret`` defaults to the session's setting ``spark.carestar.research.secret``. Without
    one, a new secret is drawn and forgotten, so the extract can't be joined with others.
    """
    secret = secret or spark.conf.get("spark.carestar.research.secret", None) or secrets.token_hex(32)
    s, path = _src(spark, source_dir), fresh_path(spark, "research_extract")
    m = star_from_sources(s)
    names = ("dim_patient", "dim_specialty", "dim_encounter_type", "dim_diagnosis", "dim_procedure")
    d = {n: getattr(m, n) for n in names}
    bridges = build_bridges(s, m.fact_encounters, d, numbered=False)
    extract = research.research_extract(m.fact_encounters, d, bridges["bridge_encounter_diagnoses"], bridges["bridge_encounter_procedures"], secret)
    full_refresh(extract, path)
    return spark.read.parquet(path)


def complex_cases(
    spark: SparkSession, source_dir: str, min_diagnoses: int = 3, min_procedures: int = 2
) -> DataFrame:
    """Encounters with many diagnoses and procedures, from counts stored on the fact."""
    m = star_from_sources(_src(spark, source_dir))
    return star_reports.complex_cases(m.fact_encounters, min_diagnoses, min_procedures)


def diagnoses_by_rank(spark: SparkSession, source_dir: str, sequence: int = 1) -> DataFrame:
    """Diagnoses of one rank (primary by default) per loaded encounter."""
    m = star_from_sources(_src(spark, source_dir))
    return star_reports.diagnoses_by_rank(m.bridge_encounter_diagnoses, m.dim_diagnosis, sequence)


def encounter_lookup(spark: SparkSession, source_dir: str, encounter_id: int | None = None) -> DataFrame:
    """The fact row of one encounter; by default the lower median encounter_id."""
    m = star_from_sources(_src(spark, source_dir))
    fact = m.fact_encounters
    if encounter_id is None:
        target = star_reports.median_encounter_id(fact).withColumnRenamed("encounter_id", "_id")
        return fact.join(F.broadcast(target), F.col("encounter_id") == F.col("_id")).select(
            "encounter_id", "claim_date", "is_inpatient_flag"
        )
    return star_reports.encounter_lookup(fact, encounter_id)


# ---------------------------------------------------------------- stored warehouse


def build_warehouse(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Full refresh of the star schema into a new folder; rows written per star table."""
    _, counts = warehouse.build_warehouse(
        _src(spark, source_dir), fresh_path(spark, "warehouse"), as_of
    )
    return counts


def _stored_star(spark: SparkSession, source_dir: str, name: str):
    return warehouse.write_star(_src(spark, source_dir), fresh_path(spark, name))


def fact_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and store the encounter fact (month-partitioned); returns the stored rows."""
    s = _src(spark, source_dir)
    return warehouse.store_fact(s, fresh_path(spark, "fact"), build_dimensions(s))


def _stored_bridge(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    s = _src(spark, source_dir)
    path = fresh_path(spark, name)
    d = build_dimensions(s)
    fact = warehouse.store_fact(s, path, d)
    full_refresh(build_bridges(s, fact, d)[name], f"{path}/{name}")
    return read_star_table(spark, path, name)


def bridge_encounter_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact, then load and store the diagnosis bridge from its keys."""
    return _stored_bridge(spark, source_dir, "bridge_encounter_diagnoses")


def bridge_encounter_procedures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact, then load and store the procedure bridge from its keys."""
    return _stored_bridge(spark, source_dir, "bridge_encounter_procedures")


def month_partitioned_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact partitioned by encounter month; returns id, date and partition value."""
    s = _src(spark, source_dir)
    path = fresh_path(spark, "fact_by_month")
    warehouse.store_fact(s, path, build_dimensions(s))
    stored = read_month_partitioned_fact(spark, f"{path}/fact_encounters")
    return stored.select("encounter_id", "encounter_date", MONTH)


def encounters_in_range(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = dt.date(2025, 1, 1),
    end: dt.date = dt.date(2025, 3, 31),
) -> DataFrame:
    """Fact rows dated in [start, end], read from the stored month partitions that overlap."""
    s = _src(spark, source_dir)
    path = fresh_path(spark, "fact_by_month")
    warehouse.store_fact(s, path, build_dimensions(s))
    stored = read_month_partitioned_fact(spark, f"{path}/fact_encounters")
    return star_reports.encounters_in_range(stored, start, end)


def encounter_clustered_tables(spark: SparkSession, source_dir: str, parts: int = 16, database: str = "hospital_clustered") -> DataFrame:
    """Store the fact and bridges divided alike by encounter; returns each encounter's part and link rows."""
    m = star_from_sources(_src(spark, source_dir))
    tables = {name: getattr(m, name) for name in clustered.CLUSTERED_TABLES}
    clustered.store_clustered(tables, database, fresh_path(spark, "clustered"), parts)
    return clustered.encounter_parts(spark, database)


def stored_warehouse_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the warehouse, answer the four questions from its tables and return the stored answers."""
    root = fresh_path(spark, "warehouse-reports")
    refresh_warehouse(_src(spark, source_dir), root)
    stored_reports.store_reports(spark, root)
    return stored_reports.read_reports(spark, root)


def create_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create both databases with all 21 tables, fill them, and list their columns."""
    s, root = _src(spark, source_dir), fresh_path(spark, "databases")
    catalog.create_database(spark, catalog.SOURCE_DATABASE, {t: SOURCE_SCHEMAS[t] for t in SOURCE_TABLES}, f"{root}/source")
    catalog.create_database(spark, catalog.STAR_DATABASE, STAR_SCHEMAS, f"{root}/star")
    warehouse.run_concurrently({
        t: lambda t=t: catalog.fill_table(fact_plans.single_claims(s.billing) if t == "billing" else s.table(t), catalog.SOURCE_DATABASE, t)
        for t in SOURCE_TABLES
    })
    star = warehouse.write_star(s, f"{root}/load").tables()
    warehouse.run_concurrently({t: lambda t=t: catalog.fill_table(star[t], catalog.STAR_DATABASE, t) for t in STAR_TABLES})
    return catalog.describe_columns(spark, {"source": catalog.SOURCE_DATABASE, "star": catalog.STAR_DATABASE})


# ---------------------------------------------------------------- checks


def check_unique_oltp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or NULL primary keys and repeated MRNs in the source tables."""
    s = _src(spark, source_dir)
    return checks.check_unique({t: s.table(t) for t in SOURCE_TABLES}, checks.OLTP_UNIQUE)


def check_foreign_keys_oltp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan counts for the ten source foreign keys."""
    s = _src(spark, source_dir)
    return checks.check_foreign_keys({t: s.table(t) for t in SOURCE_TABLES}, checks.OLTP_FOREIGN_KEYS)


def check_unique_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star tables into a new folder and report duplicate or NULL keys."""
    star = _stored_star(spark, source_dir, "star_check")
    return checks.check_unique(star.tables(), checks.STAR_UNIQUE, nulls_once=True)


def check_foreign_keys_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star tables into a new folder and count orphan keys per foreign key."""
    star = _stored_star(spark, source_dir, "star_check")
    return checks.check_foreign_keys(star.tables(), checks.STAR_FOREIGN_KEYS)


def reconcile_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total paid revenue of both models, their difference and whether they match."""
    s = _src(spark, source_dir)
    m = star_from_sources(s)
    return checks.reconcile_revenue(
        oltp.revenue_by_month_oltp(s.billing, s.encounters, s.providers, s.specialties),
        star_reports.revenue_by_month_star(m.fact_encounters, m.dim_specialty),
    )


def revenue_month_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, revenue dated by claim versus by latest paid claim, and the shift."""
    s = _src(spark, source_dir)
    m = star_from_sources(s)
    return checks.revenue_month_shift(
        oltp.revenue_by_month_oltp(s.billing, s.encounters, s.providers, s.specialties),
        star_reports.revenue_by_month_star_with_year(m.fact_encounters, m.dim_specialty),
    )


def fact_drop_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters the fact load leaves out, with a flag per failed lookup."""
    s = _src(spark, source_dir)
    return checks.fact_drop_audit(
        s.encounters, s.patients, s.providers,
        dims.dim_provider(s.providers, s.specialties, s.departments), s.specialties,
        s.departments,
    )


def model_parity_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals both models should share, side by side, and whether they agree."""
    s = _src(spark, source_dir)
    m = star_from_sources(s)
    f = m.fact_encounters
    pairs = [
        ("encounter_count",
         oltp.monthly_encounters_oltp(s.encounters, s.providers, s.specialties), "total_encounters",
         star_reports.monthly_encounters_star(f, m.dim_specialty, m.dim_encounter_type),
         "total_encounters"),
        ("pair_count",
         oltp.diagnosis_procedure_pairs_oltp(
             s.encounters, s.encounter_diagnoses, s.encounter_procedures, s.diagnosis_codes,
             s.procedure_codes),
         "Number_of_visits_with_this_pair",
         star_reports.diagnosis_procedure_pairs_star(
             m.bridge_encounter_diagnoses, m.bridge_encounter_procedures, m.dim_diagnosis,
             m.dim_procedure),
         "overlap_count"),
        ("revenue",
         oltp.revenue_by_month_oltp(s.billing, s.encounters, s.providers, s.specialties),
         "total_revenue", star_reports.revenue_by_month_star(f, m.dim_specialty), "total_revenue"),
        ("index_admissions",
         oltp.readmission_rate_oltp(s.encounters, s.providers, s.specialties), "index_admissions",
         star_reports.readmission_rate_star(f, m.dim_specialty), "index_admissions"),
        ("diagnosis_links", f, "diagnosis_count", m.bridge_encounter_diagnoses, None),
        ("procedure_links", f, "procedure_count", m.bridge_encounter_procedures, None),
    ]
    return checks.model_parity_checks(pairs)


# ---------------------------------------------------------------- ingest, SCD, incremental


def ingest_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed ingest of the eleven raw tables into clean and quarantine tables; counts per table."""
    return ingest_plans.ingest_source_tables(spark, source_dir, fresh_path(spark, "ingest"))


PATIENT_ATTRS = ["first_name", "last_name", "date_of_birth", "gender", "mrn"]


def scd1_patient_upsert(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Apply the patient change feed to dim_patient: overwrite, insert, keep keys; stored."""
    s = _src(spark, source_dir)
    root = fresh_path(spark, "dim_patient")
    initial = f"{root}/v0"
    dims.dim_patient(s.patients, as_of).write.mode("overwrite").parquet(f"{initial}/dim_patient")
    current = read_star_table(spark, initial, "dim_patient")
    updated = upsert_patient_dimension(current, s.patient_updates, as_of)
    updated.write.mode("overwrite").parquet(f"{root}/v1/dim_patient")
    return read_star_table(spark, f"{root}/v1", "dim_patient")


def scd2_patient_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated versions of patient attributes from the snapshot and the change feed; stored."""
    s = _src(spark, source_dir)
    path = fresh_path(spark, "patient_history")
    scd2_history(s.patients, s.patient_updates, key="patient_id", attrs=PATIENT_ATTRS).write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def encounter_patient_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every encounter with the patient's attributes as they were at the time of the visit."""
    return attributes_as_of(_src(spark, source_dir).encounters, scd2_patient_history(spark, source_dir))


def encounter_type_dimension_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The encounter type dimension after all monthly loads, with the month that brought each label."""
    return load_encounter_types(_src(spark, source_dir).encounters, fresh_path(spark, "encounter-types"))


def _median_encounter_id(s: SourceTables):
    return lower_median(s.encounters, "encounter_id")


def incremental_fact_load(spark: SparkSession, source_dir: str, k: int | None = None) -> DataFrame:
    """Append encounters dated after the high-water mark of a prior load (ids <= k)."""
    s = _src(spark, source_dir)
    k = _median_encounter_id(s) if k is None else k
    prior_encounters = s.encounters.where(F.col("encounter_id") <= F.lit(k))
    path = fresh_path(spark, "warehouse_incremental")
    warehouse.write_star(s.with_tables(encounters=prior_encounters), path)
    hwm = prior_encounters.agg(F.max("encounter_date").alias("m")).first()["m"]
    incremental.write_watermark(spark, f"{path}/fact_encounters", hwm)
    return incremental.incremental_fact_load(s, path)


def lookback_fact_refresh(spark: SparkSession, source_dir: str, k: int | None = None) -> DataFrame:
    """Refresh a prior load (ids <= k with their claims and links) month by month."""
    s = _src(spark, source_dir)
    k = _median_encounter_id(s) if k is None else k
    prior_encounters = s.encounters.where(F.col("encounter_id") <= F.lit(k))
    ids = prior_encounters.select("encounter_id")
    prior = s.with_tables(
        encounters=prior_encounters,
        billing=s.billing.join(ids, "encounter_id", "left_semi"),
        encounter_diagnoses=s.encounter_diagnoses.join(ids, "encounter_id", "left_semi"),
        encounter_procedures=s.encounter_procedures.join(ids, "encounter_id", "left_semi"),
    )
    path = fresh_path(spark, "warehouse_lookback")
    warehouse.write_star(prior, path)
    return incremental.lookback_fact_refresh(s, path).select(
        "encounter_key", "encounter_id", "date_key", "length_of_stay", "total_claim_amount",
        "total_allowed_amount", "diagnosis_count", "procedure_count", "is_inpatient_flag",
        "encounter_date", "discharge_date", "claim_date",
    )


# ---------------------------------------------------------------- streaming


def _table_stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None):
    """The source table file as a file stream (a landing folder works the same way)."""
    return streams.read_stream(spark, f"{source_dir.rstrip('/')}/{table}.parquet*", table, max_files)


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:

    root = fresh_path(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


def stream_claim_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream claims into a clean table, one copy per billing_id; returns the table."""
    target, ckpt = _stream_paths(spark, "claims_clean")
    streams.claim_dedup(_table_stream(spark, source_dir, "billing"), target, ckpt)
    return spark.read.schema(SOURCE_SCHEMAS["billing"]).parquet(target)


def stream_paid_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream claims into paid revenue per claim month and specialty; returns the table."""
    s = _src(spark, source_dir)
    target, ckpt = _stream_paths(spark, "paid_revenue")
    streams.paid_revenue(_table_stream(spark, source_dir, "billing"), s.encounters, s.providers,
                 s.specialties, target, ckpt)
    return spark.read.parquet(target).select("month", "specialty_name", "total_revenue")


def stream_monthly_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream encounters into monthly counts and distinct patients; returns the report."""
    s = _src(spark, source_dir)
    target, ckpt = _stream_paths(spark, "monthly_encounters")
    streams.monthly_encounters(_table_stream(spark, source_dir, "encounters"), s.providers,
                       s.specialties, target, ckpt)
    return streams.monthly_result(spark, target)


def stream_readmission_rate(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Stream encounters into stays and return pairs; returns the current rate per specialty."""
    s = _src(spark, source_dir)
    target, ckpt = _stream_paths(spark, "readmissions")
    streams.readmissions(_table_stream(spark, source_dir, "encounters"),
                 _table_stream(spark, source_dir, "encounters"), s.providers, s.specialties,
                 target, ckpt, days)
    return streams.readmission_result(spark, target)


def stream_fact_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream encounters into the month-partitioned fact; returns the stored fact."""
    s = _src(spark, source_dir)
    root, ckpt = _stream_paths(spark, "fact_stream")
    stream_warehouse.prepare_fact_target(s, root)
    stream_warehouse.fact_append(_table_stream(spark, source_dir, "encounters"), s, root, ckpt)
    return read_month_partitioned_fact(spark, f"{root}/fact_encounters").select(
        "encounter_key", "encounter_id", "date_key", "length_of_stay", "total_claim_amount",
        "total_allowed_amount", "diagnosis_count", "procedure_count", "is_inpatient_flag",
        "encounter_date", "discharge_date", "claim_date",
    )


def stream_patient_upsert(spark: SparkSession, source_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Stream the patient change feed into the patient dimension; returns its current version."""
    s = _src(spark, source_dir)
    root, ckpt = _stream_paths(spark, "dim_patient_stream")
    stream_warehouse.start_patient_dimension(dims.dim_patient(s.patients, as_of), root)
    stream_warehouse.patient_upsert(_table_stream(spark, source_dir, "patient_updates"), root, ckpt, as_of)
    return stream_warehouse.current_patient_dimension(spark, root)


def batch_append(spark: SparkSession, source_dir: str, batch_size: int = 1000) -> DataFrame:
    """Append the claims to a new target in 1,000-row batches (resumable); returns the target."""
    target = fresh_path(spark, "claims_batched")
    batches.batch_append(read_table(spark, source_dir, "billing"), target, batch_size)
    return spark.read.parquet(target).select(*SOURCE_SCHEMAS["billing"].fieldNames())
