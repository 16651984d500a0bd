"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilake.llm.storage import save


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) for every node with a link.

    ``links`` has two long columns. Every round links each node to the smallest
    neighbour of its neighbours (large star), then to its own smallest neighbour
    (small star), until only stars around the smallest nodes are left. The
    number of rounds grows with the logarithm of the graph, and the links stay
    in tables throughout. Self-links, repeated links and nulls add nothing; an
    empty table gives no rows.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = save(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a != b).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state == seen:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                edges.select("low", "low").distinct())
        seen = state
        parents = edges.groupBy(F.col("high").alias("via")).agg(F.min("low").alias("parent"))
        large = save(edges.join(parents, edges.low == parents.via, "left")
                     .select("high", F.coalesce("parent", "low").alias("low")).distinct(), "large-stars")
        nearest = large.groupBy(F.col("high").alias("via")).agg(F.min("low").alias("parent"))
        small = (large.join(nearest, large.high == nearest.via).where("low != parent")
                 .select(F.col("low").alias("high"), F.col("parent").alias("low")))
        edges = save(small.union(nearest).distinct(), "small-stars")
