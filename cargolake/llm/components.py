"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolake.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a, b`` of one sortable type); the component is its smallest node.

    Larger neighbours, then smaller ones, are linked to the smallest neighbour until only stars are left. The number
    of edges never grows, and the number of passes is logarithmic in the longest path. Every pass is stored.
    """
    link = lambda a, b: (F.col(a).alias("a"), F.col(b).alias("b"))
    larger = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") != F.col("b")).distinct()
    edges, state = stored(larger, "edges"), None
    while True:
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = found
        both = edges.unionByName(edges.select(*link("b", "a")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(lowest, "a").where(F.col("b") > F.col("a")).select(*link("b", "low")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where(F.col("b") != F.col("low")).select(*link("b", "low"))
        edges = stored(small.unionByName(lowest.select(*link("a", "low"))).distinct(), "edges")
