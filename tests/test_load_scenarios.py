"""Load scenarios: date order, re-runs, missing files and shrinking re-stages."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from accesslens.config import LoadConfig
from accesslens.plans.load import LogLoader, MissingLogFileError
from accesslens.plans.tables import seed_table
from accesslens.sinks.parquet import write_dated
from accesslens.sources.staged import read_staged
from accesslens.sources.tables import LogTables

D1, D2 = dt.date(2026, 5, 13), dt.date(2026, 5, 14)


def _loader(spark, tables_dir, root):
    t = LogTables.at(spark, tables_dir)
    loader = LogLoader(spark, t, str(root), LoadConfig(archive_root=f"{root}/archive"))
    seed_table(loader.requests, t.request_log)
    return loader


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_any_order_and_rerun_give_the_same_table(spark, sf001, tmp_path):
    a = _loader(spark, sf001, tmp_path / "a")
    a.load_dates(D1, D1, require_files=True)
    a.load_dates(D2, D2, require_files=True)
    b = _loader(spark, sf001, tmp_path / "b")
    b.load_dates(D2, D2, require_files=True)
    b.load_dates(D1, D1, require_files=True)
    c = _loader(spark, sf001, tmp_path / "c")
    c.load_dates(D1, D2, require_files=False)
    ra = _rows(a.requests.read())
    assert ra == _rows(b.requests.read()) == _rows(c.requests.read())
    audit_before = a.audit.read().count()
    a.load_dates(D1, D1, require_files=True)
    assert _rows(a.requests.read()) == ra
    assert a.audit.read().count() > audit_before
    hourly = _rows(a.marts.read_hourly())
    from accesslens.operators.marts import fct_requests_hourly
    assert hourly == _rows(fct_requests_hourly(a.requests.read()))
    ids = [r["id"] for r in a.audit.read().collect()]
    assert len(ids) == len(set(ids))


def test_missing_date_fails_and_is_audited(spark, sf001, tmp_path):
    loader = _loader(spark, sf001, tmp_path / "m")
    with pytest.raises(MissingLogFileError):
        loader.load_dates(dt.date(2026, 6, 30), dt.date(2026, 6, 30), require_files=True)
    last = loader.audit.read().orderBy(F.desc("id")).first()
    assert last["status"] == "failed" and last["error"]


def test_backfill_reports_dates_without_files(spark, sf001, tmp_path):
    loader = _loader(spark, sf001, tmp_path / "r")
    result = loader.load_dates(dt.date(2026, 5, 2), dt.date(2026, 5, 4), require_files=False)
    listed = {r["log_date"] for r in loader.listing().collect()}
    want = [d for d in [dt.date(2026, 5, 2), dt.date(2026, 5, 3), dt.date(2026, 5, 4)]
            if d not in listed]
    assert result.missing_dates == want


def test_shrinking_restage_leaves_no_stale_status(spark, tmp_path):
    # Records are made up for the test.
    rows = [("192.0.2.1", dt.datetime(2026, 5, 1, 1), "GET", "/a", s, 1, "ua", f"{i:032x}",
             "h/access.log-20260501", dt.date(2026, 5, 1)) for i, s in enumerate([200, 500, None])]
    schema = ("remote_ip string, ts timestamp, method string, path string, status smallint, "
              "bytes bigint, user_agent string, line_hash string, log_file string, date date")
    root = str(tmp_path / "staging")
    write_dated(spark.createDataFrame(rows, schema), root, LoadConfig(), [dt.date(2026, 5, 1)])
    assert os.path.isdir(f"{root}/date=2026-05-01/status=500")
    write_dated(spark.createDataFrame([r for r in rows if r[4] != 500], schema), root, LoadConfig(),
                [dt.date(2026, 5, 1)])
    assert not os.path.exists(f"{root}/date=2026-05-01/status=500")
    back = read_staged(spark, root)
    assert dict(back.dtypes)["status"] == "smallint"
    assert sorted((r["status"] is None, r["status"]) for r in back.collect()) == [
        (False, 200), (True, None)]
    write_dated(spark.createDataFrame([], schema), root, LoadConfig(), [dt.date(2026, 5, 1)])
    assert read_staged(spark, root).count() == 0


def test_dedup_can_fail_on_duplicates(spark, sf001):
    from accesslens.jobs import lines
    from accesslens.operators.parse import DuplicateRecordsError
    with pytest.raises(DuplicateRecordsError):
        lines.dedup_requests(spark, sf001, on_duplicate="fail").count()


def test_rebuild_exposes_the_staged_view(spark, sf001, tmp_path):
    from accesslens.plans.tables import MartTables
    t = LogTables.at(spark, sf001)
    marts = MartTables(spark, str(tmp_path / "marts"))
    counts = marts.rebuild(t.request_log, ("fct_errors_daily",))
    assert set(counts) == {"fct_errors_daily"}
    view = spark.table(MartTables.STAGED_VIEW)
    assert {"path_clean", "status_class"} <= set(view.columns)
    assert view.count() == t.request_log.count()
    assert not os.path.exists(str(tmp_path / "marts" / "fct_requests_hourly"))
