"""Slow hosts and visit ends against SQL and small made-up requests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from accesslens.jobs import timed as jobs
from accesslens.operators import timed
from accesslens.plans.edge import EdgeLoader
from accesslens.session import work_dir
from accesslens.sources.tables import LogTables
from tests.compare import assert_same_rows

START = dt.datetime(2026, 5, 1, 23, 0, tzinfo=dt.timezone.utc)
SCHEMA = "request_id bigint, host string, remote_ip string, ts timestamp, response_ms bigint"


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,statement", [(jobs.host_slowdown_incidents, jobs.SLOWDOWNS_SQL),
                                           (jobs.client_sessions_by_host, jobs.VISIT_ENDS_SQL),
                                           (jobs.slow_answers_before_errors, jobs.SLOW_BEFORE_ERRORS_SQL),
                                           (jobs.peak_requests_in_flight, jobs.PEAKS_SQL),
                                           (jobs.load_edge_requests, jobs.EDGE_LOAD_SQL)],
                         ids=["slowdowns", "visit_ends", "slow_before_errors", "peaks", "edge_load"])
def test_jobs_match_sql(spark, request, which, job, statement):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, statement)


def test_slow_hours_in_a_row_are_one_incident(spark):
    # Made-up requests: host c is slow in hours 0, 1 and 3.
    rows = [(h * 1000 + i * 10 + n, host, "client", START + dt.timedelta(hours=h, minutes=i),
             900 if host == "c" and h != 2 else 100)
            for h in range(4) for i in range(10) for n, host in enumerate("abc")]
    found = timed.slowdown_incidents(spark.createDataFrame(rows + rows[:5], SCHEMA)).orderBy("started_at").collect()
    assert [(r["host"], r["hours"], r["requests"], r["worst_ms"]) for r in found] == [("c", 2, 20, 900), ("c", 1, 10, 900)]
    assert found[0]["ended_at"] - found[0]["started_at"] == dt.timedelta(hours=2)


def test_a_visit_ends_only_after_more_than_the_gap(spark):
    # Made-up requests: pauses of exactly 30 minutes, then of 30 minutes and a second.
    at = [0, 1800, 3600, 5401]
    rows = [(i, "a", "client", START + dt.timedelta(seconds=s), ms)
            for i, (s, ms) in enumerate(zip(at, [100, 100, 2000, None], strict=True))]
    row, = timed.visit_ends_by_host(spark.createDataFrame(rows, SCHEMA)).collect()
    assert tuple(row) == ("a", 2, 4, 1, 2, 1, 0, 1.0, 0.0)


def test_the_peak_of_an_hour_may_be_left_over_from_the_hour_before(spark):
    # Made-up requests: three run past midnight, one of them ends as the only request of the new hour starts.
    rows = [(1, "a", "client", START + dt.timedelta(minutes=59), 61_000),
            (2, "a", "client", START + dt.timedelta(minutes=59), 61_000),
            (3, "a", "client", START + dt.timedelta(minutes=59), 600_000),
            (4, "a", "client", START + dt.timedelta(minutes=60, seconds=1), 0),
            (5, "a", "client", START + dt.timedelta(minutes=60, seconds=30), 5),
            (6, "a", "client", START, None), (7, "a", "client", START, -1)]
    found = timed.peak_in_flight(spark.createDataFrame(rows + rows[:2], SCHEMA)).orderBy("hour_start").collect()
    assert [(r["requests"], r["peak"], (r["peak_at"].replace(tzinfo=dt.timezone.utc) - START).seconds) for r in found] == [
        (3, 3, 3540), (2, 4, 3601)]


def test_edge_requests_load_once_in_any_portions(spark, sf0001):
    t = LogTables.at(spark, sf0001)
    requests, late = t.read("timed_requests"), F.col("request_id") % 3 == 0
    # A made-up address that is too long for the table.
    requests = requests.withColumn("remote_ip", F.when(F.col("request_id") == 7, F.repeat(F.lit("1"), 46))
                                   .otherwise(F.col("remote_ip")))
    whole = EdgeLoader(spark, work_dir(spark, "whole")).create(t.request_log, t.load_runs)
    parts = EdgeLoader(spark, work_dir(spark, "parts")).create(t.request_log, t.load_runs)
    ids = requests.select("request_id").distinct().count()
    assert whole.load(requests) == ids - 1
    assert parts.load(requests.where(late)) + parts.load(requests.where(~late)) == ids - 1
    assert parts.load(requests) == 0
    assert parts.requests.read().exceptAll(whole.requests.read()).isEmpty()
    assert parts.requests.read().count() == whole.requests.read().count() == t.request_log.count() + ids - 1
    assert parts.set_aside.read().count() == 1
    assert parts.audit.read().where("filename = 'edge requests'").agg(F.sum("mysql_rows")).first()[0] == ids - 1
    total = parts.marts.read_hourly().agg(F.sum("requests")).first()[0]
    assert total == parts.requests.read().count()
