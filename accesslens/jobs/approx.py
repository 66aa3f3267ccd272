"""Jobs: approximate traffic aggregates over the request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import approx
from accesslens.operators.overlap import ClientSummaries
from accesslens.session import work_dir
from accesslens.sources.tables import LogTables


def approx_unique_clients_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clients per hour estimated within a few percent."""
    return approx.approx_unique_clients_hourly(LogTables.at(spark, tables_dir).request_log)


def approx_distinct_paths_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct query-free paths per day estimated within a few percent."""
    return approx.approx_distinct_paths_daily(LogTables.at(spark, tables_dir).request_log)


def approx_bytes_percentiles_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and tail response sizes per query-free path."""
    return approx.approx_bytes_percentiles_by_path(LogTables.at(spark, tables_dir).request_log)


def approx_heavy_hitter_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients with a large share of each day's requests."""
    return approx.heavy_hitter_clients(LogTables.at(spark, tables_dir).request_log)


def client_overlap_between_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients of every range of days, and those of both its first and last day, from daily summaries."""
    requests = LogTables.at(spark, tables_dir).request_log
    summaries = ClientSummaries(spark, f"{work_dir(spark, 'overlap')}/clients_daily").create()
    summaries.renew(requests, [r[0] for r in requests.select("event_date").distinct().collect()])
    return summaries.overlaps()
