"""Jobs: traffic, client and error reports over the request table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import caching, probing, reports
from accesslens.sources.tables import LogTables


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LogTables.at(spark, tables_dir).request_log


def daily_traffic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: requests, exact distinct clients, bytes and error counts."""
    return reports.daily_traffic_summary(_requests(spark, tables_dir))


def status_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: requests by status class and each class's share."""
    return reports.status_mix_daily(_requests(spark, tables_dir))


def top_error_paths(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k query-free paths with the most error responses over all history."""
    return reports.top_error_paths(_requests(spark, tables_dir), k)


def peak_hours_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three busiest UTC hours of each day."""
    return reports.peak_hours_per_day(_requests(spark, tables_dir))


def bandwidth_by_path_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and query-free path: requests, bytes and mean bytes."""
    return reports.bandwidth_by_path_daily(_requests(spark, tables_dir))


def client_requests_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and client: requests, bytes, errors and distinct paths."""
    return reports.client_requests_daily(_requests(spark, tables_dir))


def user_agent_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and user agent: requests, clients and share of the day."""
    return reports.user_agent_share_daily(_requests(spark, tables_dir))


def requests_in_day_window(spark: SparkSession, tables_dir: str,
                           day: dt.date = dt.date(2026, 5, 2)) -> DataFrame:
    """One UTC day of requests selected by a half-open time range."""
    return reports.requests_in_day_window(_requests(spark, tables_dir), day)


def sample_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A repeatable one-percent sample of requests chosen by their line hash."""
    return reports.sample_requests(_requests(spark, tables_dir))


def path_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per path template, numeric id segments collapsed."""
    return reports.path_templates(_requests(spark, tables_dir))


def query_parameter_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query-string parameters per path: requests carrying each and distinct values."""
    return reports.query_parameter_usage(_requests(spark, tables_dir))


def request_bursts(spark: SparkSession, tables_dir: str, limit: int = 60) -> DataFrame:
    """Client and minute pairs above a rate limit."""
    return reports.request_bursts(_requests(spark, tables_dir), limit)


def scanner_clients(spark: SparkSession, tables_dir: str, min_paths: int = 5) -> DataFrame:
    """Clients probing many non-existent paths in a day."""
    return reports.scanner_clients(_requests(spark, tables_dir), min_paths)


def error_spike_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours whose 5xx rate jumps far above the preceding day's rate."""
    return reports.error_spike_hours(_requests(spark, tables_dir))


def new_clients_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: active, first-time and returning clients."""
    return reports.new_clients_daily(_requests(spark, tables_dir))


def client_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly cohorts of clients and their activity in later weeks."""
    return reports.client_retention_weekly(_requests(spark, tables_dir))


def clients_probing_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of clients that ask for the same missing paths, as one scanner does from many addresses."""
    return probing.clients_probing_together(_requests(spark, tables_dir))


def cache_savings_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes that a ten-minute cache would have spared the servers, to choose which paths to cache."""
    return caching.cache_savings(_requests(spark, tables_dir))
