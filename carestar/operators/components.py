"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.session import fresh_path


def _written(links: DataFrame) -> DataFrame:
    """Store links in the shared folder and read them back, so that rounds don't pile up in one plan."""
    spark, path = links.sparkSession, fresh_path(links.sparkSession, "links")
    links.write.parquet(path)
    return spark.read.schema(links.schema).parquet(path)


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node itself.

    ``larger`` moves the neighbours above the node, otherwise those below it and the node.
    """
    around = links.union(links.select("b", "a")).toDF("a", "b") if larger else links
    smallest = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    near = around.join(smallest, "a")
    if larger:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; component is the smallest node reachable.

    ``links`` has two long columns; direction, repeats and self-links don't matter, rows
    with a NULL end are ignored. Each round moves links towards the smallest node around
    (the alternating star method), which takes a number of rounds logarithmic in the
    longest chain; links never multiply, and each round is stored in the shared folder.
    An empty table gives an empty result.
    """
    a, b = (F.col(c).cast("long") for c in links.columns)
    current = _written(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct()
    )
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        current = _written(_to_smallest(_to_smallest(current, larger=True), larger=False))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct()
    )
