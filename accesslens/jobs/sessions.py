"""Jobs: client visits, their daily summary, navigation and page rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import derive
from accesslens.operators import graph, sequences, sessions
from accesslens.sources.tables import LogTables


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LogTables.at(spark, tables_dir).request_log


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's visits, split by more than 30 minutes of silence."""
    return sessions.client_sessions(_requests(spark, tables_dir))


def session_summary_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: visits, clients, mean visit size and length, single-request share."""
    return sessions.session_summary_daily(sessions.client_sessions(_requests(spark, tables_dir)))


def path_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often visitors go from one page to the next within a visit."""
    return sessions.path_transitions(_requests(spark, tables_dir))


def path_graph_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of query-free paths over the visit transition graph."""
    def page(path: Column) -> Column:
        """The path in a struct, as a missing path is a page too, and structs of NULL are equal."""
        return F.struct(path.alias("path"))

    requests = _requests(spark, tables_dir)
    nodes = requests.select(page(derive.path_clean(F.col("path"))).alias("node"))
    edges = (sessions.path_transitions(requests)
             .select(page(F.col("from_path")).alias("src"), page(F.col("to_path")).alias("dst"),
                     F.col("transitions").alias("weight")))
    ranked = graph.pagerank(nodes, edges)
    return ranked.select(F.col("node.path").alias("path_clean"), "rank_score",
                         F.col("out_weight").cast("bigint").alias("out_weight"))


def frequent_page_sequences(spark: SparkSession, tables_dir: str, min_share: float = sequences.MIN_SHARE) -> DataFrame:
    """Sequences of pages that at least ``min_share`` of all visits have in common."""
    requests = _requests(spark, tables_dir)
    _, local = sessions.day_local_sessions(requests)
    visits = sessions.stitch(local).select("remote_ip", "sid").distinct().count()
    return sequences.frequent_sequences(requests, visits, min_share)
