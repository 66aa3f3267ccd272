"""Jobs on the audit trail of earlier loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import audit
from accesslens.sources.tables import LogTables


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LogTables.at(spark, tables_dir).load_runs


def load_run_status_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and step: the latest attempt's outcome, attempts and failures."""
    return audit.load_run_status_by_file(_runs(spark, tables_dir))


def failed_loads_to_retry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose load never completed, to feed a backfill."""
    return audit.failed_loads_to_retry(_runs(spark, tables_dir))


def load_step_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per step and status: timed attempts and their durations."""
    return audit.load_step_durations(_runs(spark, tables_dir))


def audit_trail_for_day(spark: SparkSession, tables_dir: str,
                        day: dt.date = dt.date(2026, 4, 28)) -> DataFrame:
    """One log date's audit rows in id order."""
    return audit.audit_trail_for_day(_runs(spark, tables_dir), day)
