"""Calendar dimension: one row per day between two dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.functions.columns import date_key, month_name


def calendar_days(bounds: DataFrame, first: str, last: str) -> DataFrame:
    """One row per day from ``first`` to ``last`` of the one-row frame ``bounds``.

    The row count is the length of the span in days, not the data volume.
    """
    days = bounds.where(F.col(first).isNotNull()).select(
        F.explode(F.sequence(F.col(first), F.col(last))).alias("full_date")
    )
    d: Column = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
    )
