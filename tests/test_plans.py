"""Physical plans stay JVM-side, prune columns and push filters to the scan."""

from __future__ import annotations

import datetime as dt

import pytest

from accesslens.jobs import lines, reports, sessions
from accesslens.operators import marts
from accesslens.sources.staged import read_staged
from accesslens.sources.tables import LogTables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def loss_gate(spark, folder):
    return lines.file_gate(LogTables.at(spark, folder))


def hourly_mart(spark, folder):
    return marts.fct_requests_hourly(LogTables.at(spark, folder).request_log)


def errors_mart(spark, folder):
    return marts.fct_errors_daily(LogTables.at(spark, folder).request_log)


@pytest.mark.parametrize("job", [lines.parse_access_lines, loss_gate,
                                 lines.dedup_requests, hourly_mart,
                                 errors_mart, sessions.client_sessions,
                                 reports.client_requests_daily])
def test_no_python_evaluation(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_hourly_mart_reads_only_needed_columns(spark, sf001):
    text = plan(hourly_mart(spark, sf001))
    assert "ReadSchema: struct<remote_ip:string,ts:timestamp,status:smallint,bytes:bigint>" in text


def test_day_window_pushes_time_filter(spark, sf001):
    text = plan(reports.requests_in_day_window(spark, sf001, dt.date(2026, 5, 2)))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in text


def test_staged_day_read_prunes_partitions(spark, sf0001, tmp_path):
    from accesslens.config import LoadConfig
    from accesslens.jobs.pipeline import stage_all
    root = str(tmp_path / "staging")
    stage_all(spark, LogTables.at(spark, sf0001), root, LoadConfig())
    day = read_staged(spark, root, dt.date(2026, 5, 12))
    text = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in text
    assert day.count() == read_staged(spark, root).where("date = DATE'2026-05-12'").count() > 0
