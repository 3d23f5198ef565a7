"""As-of join: each event with the state that was valid at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    events: DataFrame, states: DataFrame, *, key: str, time: str, valid_from: str, order: str, columns: list[str], bucket_format: str = "yyyyMM"
) -> DataFrame:
    """Add to each event the ``columns`` of its key's latest state that began at or before ``time``.

    A state whose ``valid_from`` is NULL has always been valid; ``order`` decides between states that
    began together. Events keep all their rows and columns; without a key, a time or such a
    state the new columns are NULL. ``columns`` must not be columns of ``events``.

    Events and states are merged in time order and the state is carried along, so no pairs
    are formed. This is done within time buckets (months by default); one small row per key
    and bucket carries the last state into later buckets, so a key with very many events is
    spread over many tasks.
    """
    state = F.struct(*columns).alias("_state")
    timed = F.col(key).isNotNull() & F.col(time).isNotNull()
    width = F.date_format(F.col("_time"), bucket_format).cast("long")
    visits = events.where(timed).select(
        F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(None).cast("long").alias("_order"), F.struct(*events.columns).alias("_event"), F.lit(1).alias("_kind")
    )
    versions = states.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(valid_from).cast(events.schema[time].dataType).alias("_time"), F.col(order).cast("long").alias("_order"), state, F.lit(0).alias("_kind")
    )
    merged = visits.unionByName(versions, allowMissingColumns=True).withColumn("_bucket", F.coalesce(width, F.lit(-1)))

    by_bucket = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    newest = F.max(F.when(F.col("_kind") == 0, F.struct("_time", "_order", "_state")))
    ends = merged.groupBy("_key", "_bucket").agg(newest.alias("_newest"))
    carried = ends.select("_key", "_bucket", F.last("_newest._state", ignorenulls=True).over(by_bucket).alias("_carried"))

    so_far = Window.partitionBy("_key", "_bucket").orderBy(F.col("_time").asc_nulls_first(), "_kind", "_order").rowsBetween(Window.unboundedPreceding, 0)
    within = merged.withColumn("_valid", F.last("_state", ignorenulls=True).over(so_far)).where(F.col("_kind") == 1)
    joined = within.join(carried, ["_key", "_bucket"]).withColumn("_valid", F.coalesce("_valid", "_carried"))
    known = joined.select("_event.*", *[F.col(f"_valid.{c}").alias(c) for c in columns])
    return known.unionByName(events.where(~timed), allowMissingColumns=True)
