"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import cut_lineage


def _toward_smallest(arcs: DataFrame) -> DataFrame:
    """Each arc (node, other) with the smallest of the node and all its others."""
    least = arcs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return arcs.join(least, "node")


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for all linked nodes.

    ``pairs`` has two columns of node ids. In turn, every node hands its larger and then its
    smaller neighbours to the smallest one around, until only stars are left. That takes
    a number of rounds logarithmic in the longest path. Minima are aggregated before the
    shuffle, so a node with very many links does no harm.
    """
    a, b = pairs.columns
    edges = cut_lineage(pairs.select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).filter("node <> other").distinct(), "edges")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _toward_smallest(both).filter("other > node").select(
            F.col("other").alias("node"), F.col("least").alias("other")).filter("node <> other").distinct()
        small = _toward_smallest(large)
        edges = cut_lineage(small.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
            small.select("node", F.col("least").alias("other"))).filter("node <> other").distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("other").alias("component"))
        state = now
