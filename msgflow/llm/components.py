"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame, upwards: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them.

    With ``upwards`` only neighbours above the node move, else the node itself
    and all neighbours below it.
    """
    ends = links.union(links.select("b", "a")).toDF("a", "b") if upwards else links
    smallest = ends.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = ends.join(smallest, "a")
    if upwards:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return moved.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        smallest.select("a", "least")
    ).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns) that isn't the smallest of its component.

    Each round replaces links by links to smaller nodes, first above and then
    below every node, until all point at the smallest node they can reach.
    Every round is written to the checkpoint folder.
    """
    a, b = links.columns
    current = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct().checkpoint()
    state = lambda rows: rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, after = None, state(current)
    while before != after:
        current = _to_smallest(_to_smallest(current, upwards=True), upwards=False).checkpoint()
        before, after = after, state(current)
    return current.toDF("node", "component")
