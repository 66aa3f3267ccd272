"""Jobs: the staged view and the marts over the request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import marts
from accesslens.plans.tables import MartTables
from accesslens.session import work_dir
from accesslens.sources.tables import LogTables


def stage_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request with its query-free path and status class."""
    return marts.stage_requests(LogTables.at(spark, tables_dir).request_log)


def error_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests answered with status 400 or more, from the staged view."""
    staged = marts.stage_requests(LogTables.at(spark, tables_dir).request_log)
    return marts.error_requests(staged)


def fct_requests_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the hourly traffic mart from the whole request table and returns it."""
    tables = MartTables(spark, work_dir(spark, "hourly-mart"))
    tables.rebuild(LogTables.at(spark, tables_dir).request_log, (MartTables.HOURLY,))
    return tables.read_hourly()


def fct_errors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the mart of daily errors per query-free path and status; returns it, largest first."""
    tables = MartTables(spark, work_dir(spark, "errors-mart"))
    tables.rebuild(LogTables.at(spark, tables_dir).request_log, (MartTables.ERRORS,))
    return tables.read_errors()
