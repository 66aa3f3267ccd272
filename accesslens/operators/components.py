"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.session import checkpointed

MAX_ROUNDS = 100


def component_ids(links: DataFrame) -> DataFrame:
    """``node`` and ``component_id``, the smallest node it reaches; the smallest ones have no row.

    ``links`` has columns ``a`` and ``b``. In every round each node's larger
    neighbours, then its smaller ones, are hung onto its smallest neighbour,
    which halves the depth of the graph until only stars are left. Rounds are
    checkpointed, so a lost executor costs one round at most.
    """
    edges = links.where("a <> b").selectExpr("greatest(a, b) as node", "least(a, b) as low").distinct()
    edges = checkpointed(edges)
    state = None
    for _ in range(MAX_ROUNDS):
        both = edges.union(edges.select("low", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("root"))
        large = (both.join(lowest, "node").where("low > node")
                 .select(F.col("low").alias("node"), F.col("root").alias("low")))
        lowest = large.groupBy("node").agg(F.min("low").alias("root"))
        small = large.join(lowest, "node")
        small = (small.where("low <> root").selectExpr("low as node", "root as low")
                 .union(lowest.select("node", "root")))
        edges = checkpointed(small.distinct())
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select("node", F.col("low").alias("component_id"))
        state = seen
    raise RuntimeError(f"the components did not settle in {MAX_ROUNDS} rounds")
