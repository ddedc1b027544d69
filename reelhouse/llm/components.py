"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to ``component``, the smallest node reachable from it.

    ``links`` has columns ``a`` and ``b``.  Each pass points every node's larger
    neighbours at its smallest neighbour and then every node's smaller
    neighbours too, until each component is a star around its smallest node.
    The number of passes grows with the logarithm of the longest chain.
    Nulls and links of a node to itself are ignored.
    """
    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select("node", F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
        state = now
        both = edges.union(edges.select("low", "node"))
        least = both.groupBy("node").agg(F.min("low").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("m").alias("low")).union(
            least.where("m < node").select("node", F.col("m").alias("low"))).distinct()
        least = large.groupBy("node").agg(F.min("low").alias("m"))
        small = large.join(least, "node").where("low != m").select(F.col("low").alias("node"), F.col("m").alias("low")).union(
            least.select("node", F.col("m").alias("low"))).distinct()
        edges = materialize(small, "links")
