"""Connected components of a graph too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.sources.tables import store_once


def star(edges: DataFrame, smaller: bool) -> DataFrame:
    """Link each node's larger neighbours (or it and its smaller ones) to the least of them all.

    ``edges`` has ``a > b``. The least neighbour comes from a partial aggregation and is
    joined back, so a hub's neighbours are never gathered in one task.
    """
    both = edges if smaller else edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = both.join(least, "a")
    if smaller:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    else:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its least node.

    Alternating star operations shorten all paths at once, so the number of
    rounds grows with the logarithm of the longest one.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    state = None
    while True:
        edges = store_once(star(star(edges, smaller=False), smaller=True), "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
