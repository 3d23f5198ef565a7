"""The encounter type dimension, kept between loads: a label never changes its key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.columns import year_month
from carestar.operators.keys import assign_surrogate_keys
from carestar.sources.versions import VersionedTables

TABLE = "dim_encounter_type"


def load_encounter_types(encounters: DataFrame, root: str) -> DataFrame:
    """Add the type labels of newly arrived encounters to the stored dimension.

    Encounters may span several months, as after a pause: labels are numbered in the order of
    the month that brought them (undated encounters last), so the keys are those that monthly
    loads would have given. Labels are compared exactly, NULL is one label, and stored rows stay
    as they are. A load without a new label writes nothing. Returns the stored dimension.
    """
    spark = encounters.sparkSession
    tables = VersionedTables(spark, root)
    arrived = encounters.groupBy(F.col("encounter_type").alias("encounter_type_name")).agg(F.min(year_month("encounter_date")).alias("first_month"))
    known = tables.version()[1].get(TABLE)
    stored = tables.read_folders(known) if known else spark.createDataFrame([], "encounter_type_key long, encounter_type_name string, first_month string")
    held = stored.select(F.col("encounter_type_name").alias("_held"), F.lit(True).alias("_known"))
    new = arrived.join(held, F.col("encounter_type_name").eqNullSafe(F.col("_held")), "left").where("_known is null").drop("_held", "_known")
    order = F.concat(F.coalesce("first_month", F.lit("~")), F.when(F.col("encounter_type_name").isNull(), " ").otherwise(F.concat(F.lit("!"), "encounter_type_name")))
    largest = stored.agg(F.coalesce(F.max("encounter_type_key"), F.lit(0)).alias("m")).first()["m"]
    keyed = assign_surrogate_keys(new.withColumn("_order", order), "_order", "encounter_type_key", start=largest + 1).drop("_order")
    if known is None or not new.isEmpty():
        tables.commit({TABLE: tables.write(TABLE, stored.unionByName(keyed))})
    return read_encounter_types(spark, root)


def read_encounter_types(spark: SparkSession, root: str) -> DataFrame:
    return VersionedTables(spark, root).read(TABLE)


# Reference SQL (DuckDB dialect, source tables as views).
ENCOUNTER_TYPE_LOADS_SQL = """
SELECT row_number() OVER (ORDER BY first_month NULLS LAST, encounter_type_name NULLS FIRST) AS encounter_type_key,
       encounter_type_name, first_month
FROM (SELECT encounter_type AS encounter_type_name, min(strftime(encounter_date, '%Y-%m')) AS first_month
      FROM encounters GROUP BY 1)
"""
