"""Slowly changing dimensions from a change feed: overwrite (type 1) and history (type 2).

The change feed holds the full new state of a row per update, with an update id and
an update time; re-sent copies share the update id. The winning update of a key is
the one with the latest update time, ties broken by the larger update id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.operators.keys import assign_surrogate_keys


def latest_updates(
    updates: DataFrame, key: str, attrs: list[str], order: tuple[str, str] = ("updated_at", "update_id")
) -> DataFrame:
    """The winning update per key: max of (update time, update id, attributes).

    A ``max`` over a struct is an ordinary aggregate with a map-side partial step, so
    a key with very many updates is reduced before the shuffle.
    """
    winner = F.max(F.struct(*[F.col(c) for c in order], *[F.col(a) for a in attrs]))
    return updates.groupBy(key).agg(winner.alias("_w")).select(
        key, *[F.col(f"_w.{c}").alias(c) for c in order], *[F.col(f"_w.{a}").alias(a) for a in attrs]
    )


def scd1_upsert(
    dim: DataFrame,
    changes: DataFrame,
    *,
    key: str,
    surrogate: str,
    attrs: list[str],
    start_key: int | None = None,
) -> DataFrame:
    """Overwrite changed attributes, insert new keys, keep existing surrogate keys.

    ``changes`` holds one row per key (see ``latest_updates``) with ``attrs``. Rows of
    ``dim`` without a change are kept as they are; new keys get surrogate keys from
    ``start_key`` (default: above the dimension's current maximum), in key order.
    """
    if start_key is None:
        start_key = dim.agg(F.coalesce(F.max(surrogate), F.lit(0)).alias("m")).first()["m"] + 1
    incoming = changes.select(key, *[F.col(a).alias(f"_new_{a}") for a in attrs]).withColumn(
        "_changed", F.lit(True)
    )
    merged = dim.join(incoming, key, "full_outer")
    out = merged.select(
        surrogate,
        key,
        *[
            F.when(F.col("_changed"), F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a)
            for a in attrs
        ],
    )
    existing = out.where(F.col(surrogate).isNotNull())
    new = assign_surrogate_keys(
        out.where(F.col(surrogate).isNull()).drop(surrogate), key, surrogate, start=start_key
    )
    return existing.unionByName(new)


def scd2_history(
    snapshot: DataFrame,
    updates: DataFrame,
    *,
    key: str,
    attrs: list[str],
    order: tuple[str, str] = ("updated_at", "update_id"),
    bucket_format: str = "yyyyMM",
) -> DataFrame:
    """Dated versions of each key from a snapshot (version 1, valid_from NULL) and updates.

    Updates are taken in (update time, update id) order, copies once. An update opens
    a new version when any attribute differs from the current version (NULL equals
    NULL), otherwise it changes nothing; the current version always carries the
    latest event's attributes, so comparing each event with the previous one is enough.

    A key's events are ordered within time buckets (``bucket_format`` of the update
    time, monthly by default), never all at once: one small summary row per
    (key, bucket) carries the last state into the next bucket, the version-number
    offset and the first new version of the next bucket. A key with a huge number of
    updates is therefore spread over many window partitions.
    """
    t, u = order
    state = F.struct(*[F.col(a) for a in attrs])
    events = snapshot.select(
        key, *attrs, F.lit(None).cast("timestamp_ntz").alias(t), F.lit(None).cast("long").alias(u)
    ).unionByName(updates.select(key, *attrs, t, u).dropDuplicates([u]))
    events = events.withColumn(
        "_b", F.coalesce(F.date_format(t, bucket_format).cast("long"), F.lit(-1))
    )
    within = Window.partitionBy(key, "_b").orderBy(F.col(t).asc_nulls_first(), F.col(u).asc_nulls_first())
    across = Window.partitionBy(key).orderBy("_b")

    # The last state of each bucket, handed to the next bucket of the same key.
    last = events.groupBy(key, "_b").agg(F.max(F.struct(t, u, state.alias("s"))).alias("_last"))
    carried = last.select(key, "_b", F.lag("_last.s").over(across).alias("_carried"))
    ranked = events.withColumn("_rn", F.row_number().over(within)).withColumn(
        "_prev", F.lag(state).over(within)
    )
    ranked = ranked.join(carried, [key, "_b"]).withColumn(
        "_prev", F.when(F.col("_rn") == 1, F.col("_carried")).otherwise(F.col("_prev"))
    )
    same = None
    for a in attrs:
        cond = F.col(a).eqNullSafe(F.col(f"_prev.{a}"))
        same = cond if same is None else same & cond
    versions = ranked.where(F.col("_prev").isNull() | ~same).select(key, *attrs, t, u, "_b")

    # Version numbers and validity ends across buckets, from per-bucket summaries.
    summary = versions.groupBy(key, "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(t, u)).alias("_first")
    )
    summary = summary.select(
        key,
        "_b",
        F.coalesce(
            F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lead("_first").over(across).alias("_next"),
    )
    return versions.join(summary, [key, "_b"]).select(
        key,
        (F.col("_offset") + F.row_number().over(within)).cast("int").alias("version"),
        *attrs,
        F.col(t).alias("valid_from"),
        F.coalesce(F.lead(t).over(within), F.col(f"_next.{t}")).alias("valid_to"),
        (F.lead(u).over(within).isNull() & F.col("_next").isNull()).alias("is_current"),
    )
