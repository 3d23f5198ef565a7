"""Interval self-joins: visits that follow a stay within a number of days.

A return of a stay is a visit of the same entity whose start lies in
(discharge, discharge + days]. Both operators cut the per-entity work by a time
bucket: each stay is copied into the buckets its window touches and each visit sits in
the bucket of its start day, so a heavy entity's history is split into bounded pieces
rather than handled in one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carestar.functions.columns import add_days

def _day_number(c: Column) -> Column:
    """Days since 1970-01-01 of the calendar day of ``c``."""
    return F.unix_date(F.to_date(c))


def _bucket_of(c: Column, bucket_days: int) -> Column:
    return F.floor(_day_number(c) / F.lit(bucket_days)).cast("long")


def _stay_buckets(discharge: Column, days: int, bucket_days: int) -> Column:
    """All buckets a window (discharge, discharge + days] can reach."""
    first = _bucket_of(discharge, bucket_days)
    last = F.floor((_day_number(discharge) + F.lit(days)) / F.lit(bucket_days)).cast("long")
    return F.explode(F.sequence(first, last))


def returns_within(
    stays: DataFrame,
    visits: DataFrame,
    *,
    entity: str,
    group: str,
    discharge: str,
    start: str,
    visit_id: str,
    days: int = 30,
    bucket_days: int = 30,
) -> DataFrame:
    """(group, visit_id) of visits that are a return of at least one stay of the group.

    Each visit sits in exactly one time bucket, so a visit appears at most once per
    group when ``visit_id`` is unique among ``visits``.

    ``stays`` has ``entity``, ``group`` and ``discharge``; ``visits`` has ``entity``,
    ``visit_id`` and ``start`` (same type as ``discharge``: date or timestamp). No
    pairs are formed: within each (entity, group, bucket) the rows are ordered by time
    and a running maximum keeps the latest discharge before each visit, which is a
    return exactly when that discharge is within ``days`` before it. Work is linear in
    stays and visits, however many visits an entity has.
    """
    is_date = isinstance(stays.schema[discharge].dataType, T.DateType)
    stay_rows = stays.where(F.col(entity).isNotNull() & F.col(discharge).isNotNull()).select(
        F.col(entity).alias("_e"),
        F.col(group).alias("_g"),
        _stay_buckets(F.col(discharge), days, bucket_days).alias("_b"),
        F.col(discharge).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("long").alias("_vid"),
    )
    # Visits are only needed for (entity, group) pairs that have a stay in that bucket.
    stay_keys = stay_rows.select("_e", "_g", "_b").distinct()
    visit_rows = (
        visits.where(F.col(entity).isNotNull() & F.col(start).isNotNull())
        .select(
            F.col(entity).alias("_e"),
            _bucket_of(F.col(start), bucket_days).alias("_b"),
            F.col(start).alias("_t"),
            F.lit(0).alias("_kind"),
            F.col(visit_id).cast("long").alias("_vid"),
        )
        .join(stay_keys, ["_e", "_b"])
        .select("_e", "_g", "_b", "_t", "_kind", "_vid")
    )
    # At equal times visits sort before stays, so a discharge never counts as
    # "before" a visit that starts at the same instant.
    w = (
        Window.partitionBy("_e", "_g", "_b")
        .orderBy("_t", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_discharge = F.max(F.when(F.col("_kind") == 1, F.col("_t"))).over(w)
    flagged = stay_rows.unionByName(visit_rows).withColumn("_last", last_discharge)
    return (
        flagged.where(
            (F.col("_kind") == 0)
            & F.col("_last").isNotNull()
            & (F.col("_t") <= add_days(F.col("_last"), days, is_date))
        )
        .select(F.col("_g").alias(group), F.col("_vid").alias(visit_id))
    )


def stay_return_pairs(
    stays: DataFrame,
    visits: DataFrame,
    *,
    entity: str,
    discharge: str,
    start: str,
    days: int = 30,
    bucket_days: int = 30,
    stay_prefix: str = "index_",
    visit_prefix: str = "readmit_",
) -> DataFrame:
    """Every (stay, visit) pair with the same entity and start in (discharge, discharge + days].

    An equi-join on (entity, time bucket) with the range as a residual condition, so
    the candidates per stay are the entity's visits in at most ceil(days/bucket_days)+1
    buckets. Each pair is produced once because a visit lives in one bucket. Columns
    of ``stays`` get ``stay_prefix`` and columns of ``visits`` get ``visit_prefix``.
    """
    is_date = isinstance(stays.schema[discharge].dataType, T.DateType)
    s = stays.where(F.col(entity).isNotNull() & F.col(discharge).isNotNull()).select(
        *[F.col(c).alias(stay_prefix + c) for c in stays.columns],
        _stay_buckets(F.col(discharge), days, bucket_days).alias("_b"),
    )
    v = visits.where(F.col(entity).isNotNull() & F.col(start).isNotNull()).select(
        *[F.col(c).alias(visit_prefix + c) for c in visits.columns],
        _bucket_of(F.col(start), bucket_days).alias("_b"),
    )
    se, sd = F.col(stay_prefix + entity), F.col(stay_prefix + discharge)
    ve, vs = F.col(visit_prefix + entity), F.col(visit_prefix + start)
    cond = (
        (se == ve)
        & (s["_b"] == v["_b"])
        & (vs > sd)
        & (vs <= add_days(sd, days, is_date))
    )
    return s.join(v, cond).drop("_b")
