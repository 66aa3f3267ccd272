"""The audit trail: one row per step of a load run.

Steps are 'parse', 'dq', 'gcs' (archive), 'mysql' (table load) and 'dbt'
(mart build); statuses are 'success' and 'failed'.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.schemas import AUDIT, AUDIT_COLUMNS

STEP_PARSE = "parse"
STEP_DQ = "dq"
STEP_ARCHIVE = "gcs"
STEP_LOAD = "mysql"
STEP_MARTS = "dbt"
SUCCESS = "success"
FAILED = "failed"


def latest_per(runs: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Per key group, the values of ``cols`` in the row with the largest id."""
    latest = F.max_by(F.struct(*cols), F.col("id"))
    return runs.groupBy(*keys).agg(latest.alias("_last")).select(*keys, "_last.*")


def load_run_status_by_file(runs: DataFrame) -> DataFrame:
    """Per (filename, step): the latest attempt's outcome, attempts and failures."""
    last = F.max_by(F.struct("log_date", "status", "error", "started_at", "finished_at"),
                    F.col("id"))
    return (runs.groupBy("filename", "step")
            .agg(last.alias("_last"), F.count(F.lit(1)).alias("attempts"),
                 F.count_if(F.col("status") == FAILED).alias("failures"))
            .select("filename", "step", "_last.*", "attempts", "failures"))


def failed_loads_to_retry(runs: DataFrame) -> DataFrame:
    """Files without a successful table-load step, with their latest step's outcome."""
    done = (F.col("step") == STEP_LOAD) & (F.col("status") == SUCCESS)
    last = F.max_by(F.struct("log_date", F.col("step").alias("last_step"),
                             F.col("status").alias("last_status"),
                             F.col("error").alias("last_error")), F.col("id"))
    return (runs.groupBy("filename")
            .agg(F.max(done.cast("int")).alias("_done"), last.alias("_last"))
            .where(F.col("_done") == 0)
            .select("filename", "_last.*"))


def load_step_durations(runs: DataFrame) -> DataFrame:
    """Per (step, status) of timed rows: runs and mean and max seconds."""
    seconds = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6)
    return (runs.where(F.col("finished_at").isNotNull())
            .groupBy("step", "status")
            .agg(F.count(F.lit(1)).alias("runs"), F.avg(seconds).alias("mean_seconds"),
                 F.max(seconds).alias("max_seconds")))


def audit_trail_for_day(runs: DataFrame, day: dt.date) -> DataFrame:
    """One log date's audit rows in id order."""
    return runs.where(F.col("log_date") == F.lit(day)).orderBy("id")


@dataclass
class AuditLog:
    """Collects audit rows of a run on the driver and appends them in one write.

    Rows are few (a handful per file), so they are built as plain Python
    values; ids continue from the largest id already in the table.
    """

    next_id: int
    rows: list[tuple] = field(default_factory=list)

    @classmethod
    def after(cls, runs: DataFrame | None) -> "AuditLog":
        top = None if runs is None else runs.agg(F.max("id")).first()[0]
        return cls(next_id=(top or 0) + 1)

    def record(self, log_date: dt.date, filename: str, step: str, status: str,
               started_at: dt.datetime, raw_lines: int | None = None,
               parsed_lines: int | None = None, gcs_path: str | None = None,
               mysql_rows: int | None = None, error: str | None = None) -> None:
        finished_at = max(now_utc(), started_at)
        self.rows.append((self.next_id, log_date, filename, step, status, raw_lines, parsed_lines,
                          gcs_path, mysql_rows, started_at, finished_at, error))
        self.next_id += 1

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, AUDIT).select(*AUDIT_COLUMNS)


def now_utc() -> dt.datetime:
    """The current time, marked as UTC so that no local time zone shifts it."""
    return dt.datetime.now(dt.timezone.utc)
