"""Integrity checks and cross-model comparisons, run as Spark jobs.

Parquet tables do not enforce keys, so uniqueness and referential integrity are
checked after loading: duplicates with a grouped count over the values of all columns,
orphans with one anti-join per foreign key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.operators.dealing import dealt
from carestar.schemas import TOTAL

# Unique columns checked beside each table's first column.
OLTP_UNIQUE = [("patients", "mrn")]
STAR_UNIQUE = [("dim_encounter_type", "encounter_type_name")]

# Declared foreign keys: (table, column, parent table, parent column).
OLTP_FOREIGN_KEYS = [
    ("providers", "specialty_id", "specialties", "specialty_id"),
    ("providers", "department_id", "departments", "department_id"),
    ("encounters", "patient_id", "patients", "patient_id"),
    ("encounters", "provider_id", "providers", "provider_id"),
    ("encounters", "department_id", "departments", "department_id"),
    ("encounter_diagnoses", "encounter_id", "encounters", "encounter_id"),
    ("encounter_diagnoses", "diagnosis_id", "diagnosis_codes", "diagnosis_id"),
    ("encounter_procedures", "encounter_id", "encounters", "encounter_id"),
    ("encounter_procedures", "procedure_id", "procedure_codes", "procedure_id"),
    ("billing", "encounter_id", "encounters", "encounter_id"),
]
STAR_FOREIGN_KEYS = [
    ("fact_encounters", "patient_key", "dim_patient", "patient_key"),
    ("fact_encounters", "provider_key", "dim_provider", "provider_key"),
    ("fact_encounters", "date_key", "dim_date", "date_key"),
    ("fact_encounters", "specialty_key", "dim_specialty", "specialty_key"),
    ("fact_encounters", "department_key", "dim_department", "department_key"),
    ("fact_encounters", "encounter_type_key", "dim_encounter_type", "encounter_type_key"),
    ("bridge_encounter_diagnoses", "encounter_key", "fact_encounters", "encounter_key"),
    ("bridge_encounter_diagnoses", "diagnosis_key", "dim_diagnosis", "diagnosis_key"),
    ("bridge_encounter_procedures", "encounter_key", "fact_encounters", "encounter_key"),
    ("bridge_encounter_procedures", "procedure_key", "dim_procedure", "procedure_key"),
    ("bridge_encounter_procedures", "procedure_date_key", "dim_date", "date_key"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _values(columns: list[tuple[DataFrame, str, str, bool]], whole: bool) -> DataFrame | None:
    """The values of all columns that hold whole numbers (or of the others, as text), with their place in the list."""
    picked = [
        df.select(F.lit(i).alias("_place"), F.col(column).cast("long" if whole else "string").alias("_v"))
        for i, (df, _, column, _) in enumerate(columns)
        if isinstance(df.schema[column].dataType, T.IntegralType) == whole
    ]
    return _union(picked) if picked else None


def duplicate_values(columns: list[tuple[DataFrame, str, str, bool]], *, nulls_once: bool = False) -> DataFrame:
    """Values held by more than one row of their column, with their row counts.

    ``columns`` holds (frame, table name, column, whether it is the table's key). For a key,
    NULLs are reported as one row (key_value NULL) however many there are. For another
    unique column NULLs are allowed, or allowed once if ``nulls_once``.
    """
    keys = [i for i, (*_, is_key) in enumerate(columns) if is_key]
    found = []
    for values in filter(None, (_values(columns, True), _values(columns, False))):
        repeated = dealt(values.where(F.col("_v").isNotNull()), "_place", "_v").groupBy("_place", "_v").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        # NULLs of a column may be many, so they are counted where they lie.
        nulls = values.where(F.col("_v").isNull()).groupBy("_place").agg(F.count(F.lit(1)).alias("n"))
        wrong = F.col("_place").isin(keys) | (F.lit(nulls_once) & (F.col("n") > 1))
        found += [repeated.withColumn("_v", F.col("_v").cast("string")), nulls.where(wrong).select("_place", F.lit(None).cast("string").alias("_v"), "n")]
    tables, names = (F.array(*[F.lit(c[k]) for c in columns]) for k in (1, 2))
    return _union(found).select(
        F.get(tables, F.col("_place")).alias("table_name"), F.get(names, F.col("_place")).alias("column_name"), F.col("_v").alias("key_value"), "n"
    )


def check_unique(tables: dict[str, DataFrame], unique: list[tuple[str, str]], nulls_once=False):
    """Duplicate or NULL first-column keys of each table, plus duplicate unique values."""
    keys = [(df, name, df.columns[0], True) for name, df in tables.items()]
    return duplicate_values(keys + [(tables[t], t, c, False) for t, c in unique], nulls_once=nulls_once)


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_column: str, table: str):
    """One row: the number of non-NULL ``column`` values with no parent row (repeats count)."""
    parents = parent.select(F.col(parent_column).alias("_p"))
    orphans = child.select(F.col(column).alias("_c")).where(F.col("_c").isNotNull()).join(
        parents, F.col("_c") == F.col("_p"), "left_anti"
    )
    return orphans.agg(F.count(F.lit(1)).alias("orphans")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "orphans"
    )


def check_foreign_keys(tables: dict[str, DataFrame], foreign_keys) -> DataFrame:
    """Orphan counts for every declared foreign key, one row each (0 included)."""
    return _union(
        [orphan_count(tables[t], c, tables[p], pc, t) for t, c, p, pc in foreign_keys]
    )


def _total(df: DataFrame, column: str, label: str) -> DataFrame:
    return df.agg(F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL).alias("v")).select(
        F.lit(label).alias("side"), "v"
    )


def reconcile_revenue(oltp_revenue: DataFrame, star_revenue: DataFrame) -> DataFrame:
    """One row comparing total paid revenue of the two models.

    Both totals are single-row aggregates; they are combined by a union and a
    conditional sum rather than a join.
    """
    both = _total(oltp_revenue, "total_revenue", "oltp").unionByName(
        _total(star_revenue, "total_revenue", "star")
    )
    sums = both.agg(
        F.sum(F.when(F.col("side") == "oltp", F.col("v"))).cast(TOTAL).alias("oltp_total"),
        F.sum(F.when(F.col("side") == "star", F.col("v"))).cast(TOTAL).alias("star_total"),
    )
    return sums.select(
        "oltp_total",
        "star_total",
        (F.col("oltp_total") - F.col("star_total")).cast(TOTAL).alias("difference"),
        (F.col("oltp_total") == F.col("star_total")).alias("matches"),
    )


def revenue_month_shift(oltp_revenue: DataFrame, star_revenue_with_year: DataFrame) -> DataFrame:
    """Per 'yyyy-MM' month: revenue dated by claim vs by latest paid claim, and the shift."""
    oltp = oltp_revenue.where(F.col("month").isNotNull()).select(
        "month", F.col("total_revenue").alias("_o"), F.lit(None).cast(TOTAL).alias("_s")
    )
    star = star_revenue_with_year.select(
        F.format_string("%04d-%02d", "year", "month").alias("month"),
        F.lit(None).cast(TOTAL).alias("_o"),
        F.col("total_revenue").alias("_s"),
    )
    sums = oltp.unionByName(star).groupBy("month").agg(
        F.coalesce(F.sum("_o"), F.lit(0)).cast(TOTAL).alias("oltp_revenue"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast(TOTAL).alias("star_revenue"),
    )
    return sums.withColumn(
        "shift", (F.col("star_revenue") - F.col("oltp_revenue")).cast(TOTAL)
    ).orderBy("month")


def fact_drop_audit(
    encounters: DataFrame,
    patients: DataFrame,
    providers: DataFrame,
    dim_provider: DataFrame,
    specialties: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """Encounters the fact load drops, with a flag for each lookup that fails."""

    def present(df: DataFrame, key: str, flag: str) -> DataFrame:
        return df.select(key).distinct().withColumn(flag, F.lit(True))

    provider_specialty = providers.select("provider_id", "specialty_id").join(
        present(specialties, "specialty_id", "_spec_ok"), "specialty_id", "left"
    ).select("provider_id", "_spec_ok")
    looked_up = (
        encounters.select(
            "encounter_id", "patient_id", "provider_id", "department_id", "encounter_type"
        )
        .join(present(patients, "patient_id", "_pat_ok"), "patient_id", "left")
        .join(present(dim_provider, "provider_id", "_prov_ok"), "provider_id", "left")
        .join(provider_specialty, "provider_id", "left")
        .join(present(departments, "department_id", "_dept_ok"), "department_id", "left")
    )
    flags = looked_up.select(
        "encounter_id",
        F.col("_pat_ok").isNull().alias("no_patient"),
        F.col("_prov_ok").isNull().alias("no_provider"),
        F.col("_spec_ok").isNull().alias("no_specialty"),
        F.col("_dept_ok").isNull().alias("no_department"),
        F.col("encounter_type").isNull().alias("no_type"),
    )
    return flags.where(
        F.col("no_patient") | F.col("no_provider") | F.col("no_specialty")
        | F.col("no_department") | F.col("no_type")
    )


def model_parity_checks(pairs: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Totals the two models should share, left versus right, and whether they agree.

    ``pairs`` holds (check_name, left frame, left column, right frame, right column);
    a column of None counts rows instead of summing.
    """
    frames = []
    for name, left, lcol, right, rcol in pairs:
        for side, df, col in (("left", left, lcol), ("right", right, rcol)):
            value = F.count(F.lit(1)) if col is None else F.coalesce(F.sum(col), F.lit(0))
            frames.append(
                df.agg(value.cast(TOTAL).alias("v")).select(
                    F.lit(name).alias("check_name"), F.lit(side).alias("side"), "v"
                )
            )
    sums = _union(frames).groupBy("check_name").agg(
        F.sum(F.when(F.col("side") == "left", F.col("v"))).cast(TOTAL).alias("left_value"),
        F.sum(F.when(F.col("side") == "right", F.col("v"))).cast(TOTAL).alias("right_value"),
    )
    return sums.withColumn("agrees", F.col("left_value") == F.col("right_value"))


# Reference SQL (DuckDB dialect, source tables as views).
def _unique_sql(table: str, column: str, is_key: bool) -> str:
    keep = "v IS NULL OR n > 1" if is_key else "v IS NOT NULL AND n > 1"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(v AS VARCHAR) AS key_value, n "
        f"FROM (SELECT {column} AS v, count(*) AS n FROM {table} GROUP BY 1) WHERE {keep}"
    )


def _check_unique_oltp_sql() -> str:
    from carestar.schemas import SOURCE_SCHEMAS, SOURCE_TABLES

    parts = [_unique_sql(t, SOURCE_SCHEMAS[t].fieldNames()[0], True) for t in SOURCE_TABLES]
    parts += [_unique_sql(t, c, False) for t, c in OLTP_UNIQUE]
    return "\nUNION ALL\n".join(parts)


def _fk_sql(fks) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
        f"(SELECT count(*) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN "
        f"(SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphans"
        for t, c, p, pc in fks
    )


CHECK_UNIQUE_OLTP_SQL = _check_unique_oltp_sql()
CHECK_FOREIGN_KEYS_OLTP_SQL = _fk_sql(OLTP_FOREIGN_KEYS)

FACT_DROP_AUDIT_SQL = """
WITH prov AS (
  SELECT p.provider_id FROM providers p
  JOIN specialties s ON s.specialty_id = p.specialty_id
  JOIN departments d ON d.department_id = p.department_id
), flags AS (
  SELECT e.encounter_id,
         e.patient_id IS NULL OR e.patient_id NOT IN (SELECT patient_id FROM patients) AS no_patient,
         e.provider_id IS NULL OR e.provider_id NOT IN (SELECT provider_id FROM prov) AS no_provider,
         coalesce((SELECT p.specialty_id FROM providers p WHERE p.provider_id = e.provider_id)
                  IN (SELECT specialty_id FROM specialties), FALSE) = FALSE AS no_specialty,
         e.department_id IS NULL
           OR e.department_id NOT IN (SELECT department_id FROM departments) AS no_department,
         e.encounter_type IS NULL AS no_type
  FROM encounters e
)
SELECT * FROM flags WHERE no_patient OR no_provider OR no_specialty OR no_department OR no_type
"""


def _star_sql(select: str) -> str:
    from carestar.plans.star import STAR_MODEL_SQL

    return STAR_MODEL_SQL + select


def _check_unique_star_sql() -> str:
    from carestar.schemas import STAR_SCHEMAS

    parts = [_unique_sql(t, s.fieldNames()[0], True) for t, s in STAR_SCHEMAS.items()]
    parts += [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(v AS VARCHAR) AS key_value, n "
        f"FROM (SELECT {c} AS v, count(*) AS n FROM {t} GROUP BY 1) WHERE n > 1"
        for t, c in STAR_UNIQUE
    ]
    return _star_sql("\nUNION ALL\n".join(parts))


CHECK_UNIQUE_STAR_SQL = _check_unique_star_sql()
CHECK_FOREIGN_KEYS_STAR_SQL = _star_sql(_fk_sql(STAR_FOREIGN_KEYS))

_REVENUE_CTES = """,
oltp_rev AS (
  SELECT strftime(b.claim_date, '%Y-%m') AS month, s.specialty_name,
         sum(b.allowed_amount) AS total_revenue
  FROM (SELECT DISTINCT * FROM billing WHERE claim_status = 'Paid') b
  JOIN encounters e ON e.encounter_id = b.encounter_id
  JOIN providers p ON p.provider_id = e.provider_id
  JOIN specialties s ON s.specialty_id = p.specialty_id
  GROUP BY 1, 2
),
star_rev AS (
  SELECT year(f.claim_date) AS y, month(f.claim_date) AS m, s.specialty_name,
         sum(f.total_allowed_amount) AS total_revenue
  FROM fact_encounters f JOIN dim_specialty s ON s.specialty_key = f.specialty_key
  WHERE f.claim_date IS NOT NULL
  GROUP BY 1, 2, 3
)
"""

RECONCILE_REVENUE_SQL = _star_sql(_REVENUE_CTES + """
SELECT CAST(o AS DECIMAL(38,2)) AS oltp_total, CAST(s AS DECIMAL(38,2)) AS star_total,
       CAST(o - s AS DECIMAL(38,2)) AS difference, o = s AS matches
FROM (SELECT coalesce((SELECT sum(total_revenue) FROM oltp_rev), 0) AS o,
             coalesce((SELECT sum(total_revenue) FROM star_rev), 0) AS s)
""")

REVENUE_MONTH_SHIFT_SQL = _star_sql(_REVENUE_CTES + """,
o AS (SELECT month, sum(total_revenue) AS v FROM oltp_rev WHERE month IS NOT NULL GROUP BY 1),
s AS (SELECT printf('%04d-%02d', y, m) AS month, sum(total_revenue) AS v FROM star_rev GROUP BY 1)
SELECT coalesce(o.month, s.month) AS month,
       CAST(coalesce(o.v, 0) AS DECIMAL(38,2)) AS oltp_revenue,
       CAST(coalesce(s.v, 0) AS DECIMAL(38,2)) AS star_revenue,
       CAST(coalesce(s.v, 0) - coalesce(o.v, 0) AS DECIMAL(38,2)) AS shift
FROM o FULL OUTER JOIN s ON o.month = s.month
ORDER BY 1
""")

MODEL_PARITY_CHECKS_SQL = _star_sql(_REVENUE_CTES + """,
vals AS (
  SELECT 'encounter_count' AS check_name,
    (SELECT count(*) FROM encounters e JOIN providers p ON p.provider_id = e.provider_id
       JOIN specialties s ON s.specialty_id = p.specialty_id) AS l,
    (SELECT count(*) FROM fact_encounters) AS r
  UNION ALL SELECT 'pair_count',
    (SELECT count(*) FROM encounters e
       JOIN encounter_diagnoses ed ON ed.encounter_id = e.encounter_id
       JOIN diagnosis_codes d ON d.diagnosis_id = ed.diagnosis_id
       JOIN encounter_procedures ep ON ep.encounter_id = e.encounter_id
       JOIN procedure_codes c ON c.procedure_id = ep.procedure_id),
    (SELECT count(*) FROM bridge_encounter_diagnoses bd
       JOIN bridge_encounter_procedures bp ON bp.encounter_key = bd.encounter_key)
  UNION ALL SELECT 'revenue',
    coalesce((SELECT sum(total_revenue) FROM oltp_rev), 0),
    coalesce((SELECT sum(total_revenue) FROM star_rev), 0)
  UNION ALL SELECT 'index_admissions',
    (SELECT count(*) FROM encounters e JOIN providers p ON p.provider_id = e.provider_id
       JOIN specialties s ON s.specialty_id = p.specialty_id
       WHERE e.encounter_type = 'Inpatient'),
    (SELECT count(*) FROM fact_encounters WHERE is_inpatient_flag = 1)
  UNION ALL SELECT 'diagnosis_links',
    coalesce((SELECT sum(diagnosis_count) FROM fact_encounters), 0),
    (SELECT count(*) FROM bridge_encounter_diagnoses)
  UNION ALL SELECT 'procedure_links',
    coalesce((SELECT sum(procedure_count) FROM fact_encounters), 0),
    (SELECT count(*) FROM bridge_encounter_procedures)
)
SELECT check_name, CAST(l AS DECIMAL(38,2)) AS left_value, CAST(r AS DECIMAL(38,2)) AS right_value,
       l = r AS agrees
FROM vals
""")
