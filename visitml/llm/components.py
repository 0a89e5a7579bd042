"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitml.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.

    ``links`` has two long columns. Each round hangs every node's larger
    neighbours under its smallest one, then its smaller ones too, until all
    components are stars. Rounds grow with the logarithm of a component's
    length, and each starts from stored files. Smallest nodes aren't listed as
    ``node``, nor are nodes without links.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("head")).filter("node > head").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "head").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("head").alias("component"))
        before = state
        both = edges.unionByName(edges.select(F.col("head").alias("node"), F.col("node").alias("head")))
        least = both.groupBy("node").agg(F.least(F.min("head"), F.col("node")).alias("least"))
        hung = both.filter("head > node").join(least, "node").select(F.col("head").alias("node"), F.col("least").alias("head"))
        hung = hung.unionByName(edges.join(least, "node").select("node", F.col("least").alias("head"))).distinct()
        lowest = hung.groupBy("node").agg(F.min("head").alias("lowest"))
        placed = hung.join(lowest, "node")
        edges = stored(placed.select("node", F.col("lowest").alias("head")).unionByName(
            placed.select(F.col("head").alias("node"), F.col("lowest").alias("head"))).filter("node > head").distinct(), "links")
