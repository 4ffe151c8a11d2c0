"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node that it can reach.

    Large-star and small-star steps in turn (Kiveris and others, 2014): every node's larger, then its
    smaller neighbours are linked to the smallest node in reach, until only stars are left. Their
    number is about the logarithm of the longest path, and a node's neighbours are never gathered.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        roots = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        edges = both.join(roots, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b").distinct()
        roots = edges.groupBy("a").agg(F.min("b").alias("root"))
        joined = edges.join(roots, "a")
        edges = saved(joined.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(joined.select("a", F.col("root").alias("b"))).where("a != b").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
