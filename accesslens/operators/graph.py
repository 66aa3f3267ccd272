"""PageRank over the page-transition graph, iterated as DataFrame joins.

Each iteration sends every node's score along its out-edges in proportion to
the edge weights (one join and one aggregation, distributed by node), spreads
the score of nodes without out-edges evenly, and adds the uniform teleport.
Scores are checkpointed every iteration, which keeps the plan short and lets
a lost executor recompute from the last saved scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.session import checkpoint_root

DAMPING = 0.85
TOLERANCE = 1e-10
MAX_ITERATIONS = 1000


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = DAMPING,
             tolerance: float = TOLERANCE, max_iterations: int = MAX_ITERATIONS) -> DataFrame:
    """Scores of ``nodes`` (column node) over weighted ``edges`` (src, dst, weight).

    Iterates until no score changes by more than ``tolerance`` and raises if
    that takes more than ``max_iterations``. Returns node,
    rank_score and out_weight (the node's summed outgoing weight, 0 if none).
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    nodes = (nodes.select("node").distinct()
             .join(out.withColumnRenamed("src", "node"), "node", "left")
             .fillna(0, ["out_weight"]).checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank_score"), "out_weight")
    shares = (edges.join(out, "src")
              .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("p"))
              .checkpoint())
    ranks = (nodes.select("node", F.lit(1.0 / n).alias("r"),
                          (F.col("out_weight") == 0).alias("dangling")).checkpoint())
    lost = ranks.agg(F.sum(F.when(F.col("dangling"), F.col("r")))).first()[0] or 0.0
    base = (1.0 - damping) / n
    for _ in range(max_iterations):
        scores = ranks.select(F.col("node").alias("src"), "r")
        flow = (shares.join(scores, "src")
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("r") * F.col("p")).alias("c")))
        spread = F.lit(base + damping * lost / n)
        new = (ranks.join(flow, "node", "left")
               .select("node", "dangling", F.col("r").alias("old"),
                       (spread + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("r"))
               .checkpoint())
        stats = new.agg(F.max(F.abs(F.col("r") - F.col("old"))).alias("change"),
                        F.sum(F.when(F.col("dangling"), F.col("r"))).alias("lost")).first()
        ranks = new.select("node", "r", "dangling")
        lost = stats["lost"] or 0.0
        if stats["change"] is None or stats["change"] <= tolerance:
            return (nodes.join(ranks, "node")
                    .select("node", F.col("r").alias("rank_score"), "out_weight"))
    raise RuntimeError(f"the scores still change by {stats['change']} after {max_iterations} iterations")
