"""How likely an inpatient is to return, judged at discharge by a model of earlier stays."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.columns import age_years

#: Days before a discharge over which a patient's visits are counted.
LOOK_BACK = (30, 90, 365)
_NUMBERS = [*(f"visits_{days}" for days in LOOK_BACK), "days_in_hospital", "age", "no_age"]


def discharged_stays(fact: DataFrame, dim_patient: DataFrame, dim_specialty: DataFrame, days: int = 30) -> DataFrame:
    """Inpatient stays with a discharge, what is known of them that day, and whether a return followed.

    A return is any visit of the patient that begins 1 to ``days`` days after the discharge
    day. All else is known at discharge: visits begun by then, the length of the stay, age and
    specialty; claims and later counts on the fact are not used.

    Visits and discharges are reduced to one row per patient and day first, so the windows
    over a patient hold at most as many rows as the calendar has days.
    """
    stays = fact.where("is_inpatient_flag = 1 and discharge_date is not null")
    visit_days = fact.where("encounter_date is not null").select("patient_key", F.col("encounter_date").alias("_day"), F.lit(1).alias("_visit"))
    both = visit_days.union(stays.select("patient_key", "discharge_date", F.lit(0))).groupBy("patient_key", "_day").agg(F.sum("_visit").alias("_visits"))
    by_day = Window.partitionBy("patient_key").orderBy(F.unix_date("_day"))
    known = both.select(
        F.col("patient_key").alias("_patient"), "_day",
        *[F.log1p(F.sum("_visits").over(by_day.rangeBetween(-back, 0))).alias(f"visits_{back}") for back in LOOK_BACK],
        (F.coalesce(F.sum("_visits").over(by_day.rangeBetween(1, days)), F.lit(0)) > 0).alias("readmitted"),
    )
    length = F.greatest(F.coalesce(F.datediff("discharge_date", "encounter_date"), F.lit(0)), F.lit(0))
    age = age_years("dob", "discharge_date")
    return (
        stays.join(known, (F.col("patient_key") == F.col("_patient")) & (F.col("discharge_date") == F.col("_day")))
        .join(dim_patient.select("patient_key", "dob"), "patient_key")
        .join(dim_specialty.select("specialty_key", F.coalesce("specialty_name", F.lit("")).alias("specialty")), "specialty_key")
        .select(
            "encounter_id", "discharge_date", "readmitted", *(f"visits_{back}" for back in LOOK_BACK), F.log1p(length).alias("days_in_hospital"),
            F.coalesce(age / 100, F.lit(0.0)).alias("age"), age.isNull().cast("int").alias("no_age"), "specialty",
        )
    )


def train_risk_model(stays: DataFrame, cutoff: dt.date, path: str, days: int = 30) -> None:
    """Learn from all stays whose ``days`` after discharge ended before ``cutoff``, and store the model."""
    learned = stays.where(F.col("discharge_date") < F.date_sub(F.lit(cutoff), days)).withColumn("label", F.col("readmitted").cast("double"))
    steps = [
        StringIndexer(inputCol="specialty", outputCol="specialty_number", handleInvalid="keep"),
        OneHotEncoder(inputCol="specialty_number", outputCol="specialty_flags"),
        VectorAssembler(inputCols=[*_NUMBERS, "specialty_flags"], outputCol="features"),
        LogisticRegression(regParam=0.001),
    ]
    Pipeline(stages=steps).fit(learned).write().overwrite().save(path)


def score_stays(stays: DataFrame, path: str) -> DataFrame:
    """(encounter_id, readmitted, risk) by the model stored at ``path``; risk is above 0 and below 1."""
    risk = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-6)), F.lit(1 - 1e-6))
    return PipelineModel.load(path).transform(stays).select("encounter_id", "readmitted", risk.alias("risk"))
