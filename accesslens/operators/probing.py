"""Clients that ask for the same missing paths.

All pairs of clients that are alike enough are found, without comparing all
pairs. Clients with equal sets of paths are handled as one. Of two sets that
share enough paths, each has a shared path among its rarest ones, so only
clients with such a path in common are compared, and of them only those that
may still share enough of the paths after it. The few rows of these rare paths
make very many pairs, so they are dealt out to all tasks, those of one path too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions import derive
from accesslens.operators.components import component_ids
from accesslens.session import checkpointed

MIN_PATHS = 3
MIN_LIKENESS = 0.5

# Parts into which the pairs of one path are split.
PATH_PARTS = 16


def _candidates(sets: DataFrame, min_likeness: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of owners in ``sets`` (owner, path, n) that may be alike, with repeats."""
    common = sets.groupBy("path").agg(F.count(F.lit(1)).alias("owners"))
    rarest = Window.partitionBy("owner").orderBy("owners", "path")
    first = (sets.join(common, "path").withColumn("place", F.row_number().over(rarest))
             .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * min_likeness) + 1))
    a, b = (first.select("path", F.col("owner").alias(x), F.col("n").alias(f"n_{x}"), F.col("place").alias(f"place_{x}"))
            for x in "ab")
    a = a.withColumn("part", F.pmod(F.xxhash64("a"), F.lit(PATH_PARTS)).cast("int"))
    b = b.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PATH_PARTS - 1))))
    # A given number of partitions is kept, where small ones would be merged into one task.
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a, b = (side.repartition(tasks, "path", "part") for side in (a, b))
    near = (F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * min_likeness) & (F.col("a") < F.col("b"))
    # Holds for the rarest path that two alike sets share, as they have no other one before it.
    most = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) + 1
    enough = most * (1 + min_likeness) >= (F.col("n_a") + F.col("n_b")) * min_likeness - 1e-6
    return a.join(b, ["path", "part"]).where(near & enough).select("a", "b", "n_a", "n_b")


def _alike(sets: DataFrame, min_likeness: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of owners in ``sets`` (owner, path, n) with their ``likeness``."""
    pairs = _candidates(sets, min_likeness).distinct()
    shared = (pairs.join(sets.select(F.col("owner").alias("a"), "path"), "a")
              .join(sets.select(F.col("owner").alias("b"), "path"), ["b", "path"])
              .groupBy("a", "b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("shared")))
    likeness = F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))
    return shared.select("a", "b", likeness.alias("likeness")).where(F.col("likeness") >= min_likeness)


def clients_probing_together(requests: DataFrame, min_paths: int = MIN_PATHS,
                             min_likeness: float = MIN_LIKENESS) -> DataFrame:
    """Groups of clients linked by their likeness: the missing paths they share, of all that either has.

    One row per client of a group of two or more: group_id (its smallest
    remote_ip), remote_ip, group_clients, missing_paths and closest, the
    highest likeness to another client.
    """
    missing = checkpointed(requests.where(F.col("status") == 404)
                           .select("remote_ip", derive.path_clean(F.col("path")).alias("path"))
                           .where("path is not null").distinct())
    # Equal sets have equal sizes and equal sums of hashes.
    sums = [F.sum(F.xxhash64("path", F.lit(i)).cast("decimal(38,0)")).alias(f"hash_{i}") for i in range(2)]
    same = ["n", "hash_0", "hash_1"]
    clients = missing.groupBy("remote_ip").agg(F.count(F.lit(1)).alias("n"), *sums).where(F.col("n") >= min_paths)
    owners = clients.groupBy(*same).agg(F.min("remote_ip").alias("owner"), F.count(F.lit(1)).alias("members"))
    clients = checkpointed(clients.join(owners, same).select("remote_ip", "owner", "n", "members"))
    sets = missing.join(clients.where("remote_ip = owner"), "remote_ip").select("owner", "path", "n")
    pairs = checkpointed(_alike(sets, min_likeness))
    groups = component_ids(pairs).select(F.col("node").alias("owner"), F.col("component_id").alias("linked"))
    closest = (pairs.select(F.col("a").alias("owner"), "likeness").union(pairs.select("b", "likeness"))
               .groupBy("owner").agg(F.max("likeness").alias("likeness")))
    found = (clients.join(groups, "owner", "left").join(closest, "owner", "left")
             .where("members > 1 or likeness is not null")
             .select(F.coalesce("linked", "owner").alias("group_id"), "remote_ip", F.col("n").alias("missing_paths"),
                     F.when(F.col("members") > 1, 1.0).otherwise(F.col("likeness")).alias("closest")))
    sizes = found.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_clients"))
    return found.join(sizes, "group_id").select("group_id", "remote_ip", "group_clients", "missing_paths", "closest")
