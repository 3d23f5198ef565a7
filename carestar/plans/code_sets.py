"""Sets of diagnosis and procedure codes that often occur on the same encounter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.session import fresh_path

_DIAGNOSIS, _PROCEDURE = "d", "p"  # the first letter of an item tells the kind of its code


def encounter_codes(bridge_dx: DataFrame, bridge_px: DataFrame, dim_diagnosis: DataFrame, dim_procedure: DataFrame) -> DataFrame:
    """(encounter_key, items): the distinct codes of each encounter that has any."""
    dx = bridge_dx.join(dim_diagnosis.select("diagnosis_key", "icd10_code"), "diagnosis_key")
    px = bridge_px.join(dim_procedure.select("procedure_key", "cpt_code"), "procedure_key")
    items = dx.select("encounter_key", F.concat(F.lit(_DIAGNOSIS), "icd10_code").alias("_item")).union(
        px.select("encounter_key", F.concat(F.lit(_PROCEDURE), "cpt_code"))
    )
    return items.where("_item is not null").groupBy("encounter_key").agg(F.collect_set("_item").alias("items"))


def _codes(kind: str) -> Column:
    own = F.filter("items", lambda item: item.startswith(kind))
    return F.array_sort(F.transform(own, lambda item: F.substring(item, 2, 1 << 30)))


def _frequent_sets(baskets: DataFrame, least: int) -> DataFrame:
    """(items, freq): all sets, single items too, that lie in ``least`` or more of the sorted ``items``.

    A set grows by one later item at a time, within the encounters that hold it, and only if it
    is frequent itself. With ``least`` a fixed share of the encounters, the number of frequent
    sets doesn't grow with the data: they are broadcast, while encounters are only read.
    """
    spark = baskets.sparkSession

    def kept(sets: DataFrame) -> DataFrame:
        path = fresh_path(spark, "code-sets")
        sets.where(F.col("freq") >= least).withColumn("_set", F.monotonically_increasing_id()).write.parquet(path)
        return spark.read.parquet(path)

    # Each encounter's frequent sets so far, with its items after the last one of the set.
    held = baskets.select(F.lit(-1).cast("long").alias("_set"), F.col("items").alias("_later"))
    found = []
    while not found or not found[-1].isEmpty():
        longer = held.select("_set", F.posexplode("_later").alias("_at", "_item"), "_later")
        if not found:
            counts = longer.groupBy("_item").agg(F.count("*").alias("freq"))
            found.append(kept(counts.select(F.array("_item").alias("items"), "freq", F.lit(-1).cast("long").alias("_from"), "_item")))
        else:
            alone = F.broadcast(found[0].select("_item"))
            counts = longer.select("_set", "_item").join(alone, "_item", "left_semi").groupBy("_set", "_item").agg(F.count("*").alias("freq"))
            grown = counts.join(F.broadcast(found[-1].select("_set", "items")), "_set")
            found.append(kept(grown.select(F.concat("items", F.array("_item")).alias("items"), "freq", F.col("_set").alias("_from"), "_item")))
        step = F.broadcast(found[-1].select(F.col("_from"), F.col("_item").alias("_next"), F.col("_set").alias("_grown")))
        held = longer.join(step, (F.col("_set") == F.col("_from")) & (F.col("_item") == F.col("_next"))).select(
            F.col("_grown").alias("_set"), F.slice("_later", F.col("_at") + 2, F.size("_later")).alias("_later")
        ).where(F.size("_later") > 0)
    return reduce(DataFrame.unionByName, found).select("items", "freq")


def frequent_code_sets(codes: DataFrame, one_in: int = 1000) -> DataFrame:
    """All sets of two or more codes on at least two and at least one in ``one_in`` encounters.

    ``codes`` comes from ``encounter_codes``. ``lift`` compares how often a set occurs with how
    often it would if its codes were independent.
    """
    path = fresh_path(codes.sparkSession, "encounter-codes")
    codes.select(F.array_sort("items").alias("items")).write.parquet(path)
    baskets = codes.sparkSession.read.parquet(path)
    n = baskets.count()
    found = _frequent_sets(baskets, max(2, -(-n // one_in)))
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("_item"), (F.col("freq") / n).alias("_share"))
    sets = found.where(F.size("items") > 1).select(_codes(_DIAGNOSIS).alias("icd10_codes"), _codes(_PROCEDURE).alias("cpt_codes"), "freq", "items")
    chance = sets.withColumn("_item", F.explode("items")).join(single, "_item").groupBy("icd10_codes", "cpt_codes", "freq").agg(F.product("_share").alias("_chance"))
    return chance.select("icd10_codes", "cpt_codes", F.col("freq").alias("encounters"), (F.col("freq") / n / F.col("_chance")).alias("lift"))
