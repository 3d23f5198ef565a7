"""Streaming versions of the loads and reports.

Each job reads a table as a file stream in arrival order, keeps its state in Spark's
state store under a checkpoint location, and writes to a table that is updated as
rows arrive. A restart with the same checkpoint resumes after the last committed
micro-batch: file sinks are exactly-once through their commit log, and batch writers
(``foreachBatch``) are written so that replaying a batch gives the same result.

No watermark is set: late and back-dated rows must still count, so state is kept
for all keys (use the RocksDB state store provider for large state).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.columns import INPATIENT, PAID, year_month
from carestar.operators.intervals import stay_return_pairs
from carestar.plans.reports_oltp import provider_specialty
from carestar.schemas import SOURCE_SCHEMAS


def read_stream(
    spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream of one source table with its declared schema.

    ``path`` is a landing folder (or glob) where new Parquet files of the table arrive.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run(writer, available_now: bool = True):
    """Start a query; with ``available_now`` process what has arrived and stop."""
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def _overwrite_each_batch(target: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return write


def claim_dedup(claims: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Append each claim once to ``target``; later copies of a billing_id are dropped."""
    writer = (
        claims.dropDuplicates(["billing_id"])
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return run(writer, available_now)


def paid_revenue(
    claims: DataFrame,
    encounters: DataFrame,
    providers: DataFrame,
    specialties: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
    paid: str = PAID,
):
    """Paid revenue per claim month and specialty, rewritten in ``target`` every batch.

    Re-sent claims are dropped by billing_id however far apart they arrive; claims of
    any age update their own month (the result is complete, never finalized by time).
    """
    lookup = encounters.select("encounter_id", "provider_id").join(
        provider_specialty(providers, specialties), "provider_id"
    )
    totals = (
        claims.where(F.col("claim_status") == F.lit(paid))
        .dropDuplicates(["billing_id"])
        .join(lookup, "encounter_id")
        .groupBy(year_month("claim_date").alias("month"), "specialty_name")
        .agg(F.sum("allowed_amount").cast("decimal(22,2)").alias("total_revenue"))
    )
    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(target))
    )
    return run(writer, available_now)


def monthly_encounters(
    encounters: DataFrame,
    providers: DataFrame,
    specialties: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Encounter counts and distinct patients per month, specialty and type, kept current.

    Two queries share the stream: one counts encounters per group, the other first
    drops repeated (group, patient) pairs with keyed state and then counts per group,
    which is an exact distinct count whose state is one small entry per pair.
    Results go to ``target/encounters`` and ``target/patients``; ``monthly_result``
    joins them.
    """
    keyed = encounters.join(provider_specialty(providers, specialties), "provider_id").select(
        year_month("encounter_date").alias("month"), "specialty_name", "encounter_type",
        "patient_id",
    )
    groups = ["month", "specialty_name", "encounter_type"]
    counts = keyed.groupBy(*groups).agg(F.count(F.lit(1)).alias("total_encounters"))
    patients = (
        keyed.where(F.col("patient_id").isNotNull())
        .dropDuplicates(groups + ["patient_id"])
        .groupBy(*groups)
        .agg(F.count(F.lit(1)).alias("unique_patients"))
    )
    queries = []
    for name, frame in (("encounters", counts), ("patients", patients)):
        writer = (
            frame.writeStream.outputMode("complete")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .foreachBatch(_overwrite_each_batch(f"{target}/{name}"))
        )
        queries.append(run(writer, available_now))
    return queries


def monthly_result(spark: SparkSession, target: str) -> DataFrame:
    """The current monthly encounter report from the two tables ``monthly_encounters`` keeps."""
    groups = ["month", "specialty_name", "encounter_type"]
    counts = spark.read.parquet(f"{target}/encounters")
    patients = spark.read.parquet(f"{target}/patients")
    cond = None
    for g in groups:
        e = counts[g].eqNullSafe(patients[g])
        cond = e if cond is None else cond & e
    return counts.join(patients, cond, "left").select(
        *[counts[g] for g in groups],
        counts["total_encounters"],
        F.coalesce(patients["unique_patients"], F.lit(0)).alias("unique_patients"),
    )


def readmissions(
    encounters_stays: DataFrame,
    encounters_visits: DataFrame,
    providers: DataFrame,
    specialties: DataFrame,
    target: str,
    checkpoint: str,
    days: int = 30,
    available_now: bool = True,
    inpatient: str = INPATIENT,
):
    """Index stays and (stay, return) pairs, appended as they arrive in any date order.

    ``encounters_stays`` and ``encounters_visits`` are two streams of the same
    encounters. Pairs come from a stream-stream join on (patient, 30-day bucket) with
    the time range as condition; the join state keeps every patient's rows, so a pair
    is emitted exactly once, when the later of its two rows arrives.
    """
    stays = (
        encounters_stays.where(F.col("encounter_type") == F.lit(inpatient))
        .join(provider_specialty(providers, specialties), "provider_id")
        .select("encounter_id", "patient_id", "discharge_date", "specialty_name")
    )
    visits = encounters_visits.select("encounter_id", "patient_id", "encounter_date")
    pairs = stay_return_pairs(
        stays, visits, entity="patient_id", discharge="discharge_date", start="encounter_date",
        days=days,
    ).select(
        F.col("index_specialty_name").alias("specialty_name"),
        F.col("index_encounter_id"),
        F.col("readmit_encounter_id"),
    )
    queries = []
    for name, frame in (("stays", stays), ("pairs", pairs)):
        writer = (
            frame.writeStream.format("parquet")
            .option("path", f"{target}/{name}")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .outputMode("append")
        )
        queries.append(run(writer, available_now))
    return queries


def readmission_result(spark: SparkSession, target: str) -> DataFrame:
    """Current readmission rate per specialty from the tables ``readmissions`` keeps."""
    stays = spark.read.parquet(f"{target}/stays")
    pairs = spark.read.parquet(f"{target}/pairs")
    tagged = stays.select(
        "specialty_name", F.col("encounter_id").alias("_stay"), F.lit(None).cast("long").alias("_ret")
    ).unionByName(
        pairs.select(
            "specialty_name", F.lit(None).cast("long").alias("_stay"),
            F.col("readmit_encounter_id").alias("_ret"),
        )
    )
    counts = tagged.groupBy("specialty_name").agg(
        F.count_distinct("_stay").alias("index_admissions"),
        F.count_distinct("_ret").alias("readmissions"),
    )
    return counts.where(F.col("index_admissions") > 0).withColumn(
        "readmission_rate", (F.col("readmissions") / F.col("index_admissions")) * F.lit(100.0)
    )


# Reference SQL (DuckDB dialect, source tables as views): once the whole table has
# arrived, each stream's table equals its batch report.
CLAIM_DEDUP_SQL = "SELECT DISTINCT * FROM billing"


def _batch_sql(name: str) -> str:
    from carestar.plans import patients, reports_oltp

    return {
        "paid_revenue": reports_oltp.REVENUE_BY_MONTH_OLTP_SQL,
        "monthly_encounters": reports_oltp.MONTHLY_ENCOUNTERS_OLTP_SQL,
        "readmissions": reports_oltp.READMISSION_RATE_OLTP_SQL,
        "patient_upsert": patients.SCD1_PATIENT_UPSERT_SQL,
    }[name]


PAID_REVENUE_STREAM_SQL = _batch_sql("paid_revenue")
MONTHLY_ENCOUNTERS_STREAM_SQL = _batch_sql("monthly_encounters")
READMISSION_RATE_STREAM_SQL = _batch_sql("readmissions")
PATIENT_UPSERT_STREAM_SQL = _batch_sql("patient_upsert")
