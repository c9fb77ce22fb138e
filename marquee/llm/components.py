"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """edges (a, b) with `least`, the smallest of a and all its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").withColumn("least", F.least("a", "least"))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of edges (a, b); root is the smallest node reachable.

    Alternates large-star and small-star steps: neighbours move to the smallest node
    nearby until each component is a star. Long chains need only logarithmically many
    steps, and each step's table is written to the shared folder.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
        small = _least_neighbour(down)
        edges = stored(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                       .unionByName(small.select("a", F.col("least").alias("b")))
                       .where("a != b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
