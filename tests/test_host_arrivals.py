"""Files of several hosts on one date load the same, together or one by one; times stay UTC."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from accesslens.config import LoadConfig
from accesslens.operators import audit as A
from accesslens.operators.reports import requests_in_day_window
from accesslens.plans.load import LogLoader
from accesslens.sources.tables import LogTables
from accesslens.streaming.ingest import ingest_arriving_logs

DAY = dt.date(2026, 5, 13)


@pytest.fixture(scope="module")
def three_hosts(spark, sf001, tmp_path_factory):
    """A landing folder in which three made-up hosts have a file for each of two dates."""
    root = str(tmp_path_factory.mktemp("hosts"))
    tables = LogTables.at(spark, sf001)
    names = F.explode(F.array(*map(F.lit, ("east", "west", "north"))))
    named = F.concat("new_host", F.lit("/"), F.element_at(F.split("log_file", "/"), -1))
    wanted = F.col("log_file").rlike("access[.]log-202605(13|14)([.]gz)?$")
    (tables.access_lines.where(wanted).withColumn("new_host", names)
     .withColumn("line", F.regexp_replace("line", r"^\d+", F.length("new_host").cast("string")))
     .withColumn("log_file", named).drop("new_host").write.parquet(f"{root}/access_lines.parquet"))
    (tables.log_files.where(wanted).withColumn("new_host", names).withColumn("log_file", named)
     .withColumn("host", F.col("new_host")).drop("new_host").write.parquet(f"{root}/log_files.parquet"))
    return root


def _rows(loader):
    return sorted(map(tuple, loader.requests.read().collect()))


def test_hosts_may_land_apart(spark, three_hosts, tmp_path):
    tables = LogTables.at(spark, three_hosts)
    whole = LogLoader(spark, tables, str(tmp_path / "whole"), LoadConfig(archive_root=str(tmp_path / "a")))
    whole.load_dates(DAY, DAY + dt.timedelta(days=1), require_files=True)
    want = _rows(whole)
    assert len({r[1] for r in want}) > 3

    landed, cfg = str(tmp_path / "landed"), LoadConfig(archive_root=str(tmp_path / "b"))
    for host in ("west", "east", "north"):
        tables.log_files.where(F.col("host") == host).coalesce(1).write.mode("append").parquet(landed)
        apart = ingest_arriving_logs(spark, tables, landed, str(tmp_path / "apart"), cfg)
    assert _rows(apart) == want
    assert _rows(ingest_arriving_logs(spark, tables, landed, str(tmp_path / "apart"), cfg)) == want
    assert not [d for d in os.listdir(tmp_path / "apart" / "staging") if d.startswith("date=")]


def test_a_failing_step_is_audited_and_leaves_no_staging(spark, three_hosts, tmp_path, monkeypatch):
    loader = LogLoader(spark, LogTables.at(spark, three_hosts), str(tmp_path))

    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(type(loader.requests), "replace_days", fail)
    with pytest.raises(OSError):
        loader.load_dates(DAY, DAY, require_files=True)
    rows = loader.audit.read()
    assert rows.where(F.col("status") == A.FAILED).select("error").distinct().collect() == [("disk full",)]
    assert rows.where(F.col("step") == A.STEP_PARSE).count() == 3
    assert not [d for d in os.listdir(tmp_path / "staging") if d.startswith("date=")]


def test_days_are_utc_wherever_the_driver_runs(spark, sf001, monkeypatch):
    requests = LogTables.at(spark, sf001).request_log
    day = requests.agg(F.min("event_date")).first()[0] + dt.timedelta(days=1)
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        picked = requests_in_day_window(requests, day)
        assert picked.select("event_date").distinct().collect() == [(day,)]
        assert picked.count() == requests.where(F.col("event_date") == F.lit(day)).count()
        stored = spark.createDataFrame([(A.now_utc(),)], "t timestamp")
        assert stored.select(F.abs(F.unix_seconds("t") - F.unix_seconds(F.current_timestamp())) < 600).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
