"""Whole loads and table jobs compared with brute-force SQL of their outcome."""

from __future__ import annotations

import pytest

from accesslens.jobs import pipeline
from accesslens.jobs import reference_sql as sql
from tests.compare import assert_same_rows

CASES = [
    (pipeline.backfill_log_load, sql.BACKFILL_SQL),
    (pipeline.daily_log_load, sql.DAILY_LOAD_SQL),
    (pipeline.replace_day_in_request_table, sql.REPLACE_DAYS_SQL),
    (pipeline.refresh_marts_for_days, sql.REFRESHED_HOURLY_SQL),
    (pipeline.expire_old_partitions, sql.EXPIRE_SQL),
    (pipeline.reconcile_loaded_rows, sql.RECONCILE_SQL),
    (pipeline.parse_log_file_to_staging, sql.STAGED_RECORDS_SQL),
    (pipeline.read_staged_parquet, sql.STAGED_RECORDS_SQL),
    (pipeline.rebuild_marts, sql.MART_ROWS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, statement):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, statement)


def test_daily_load_changes_the_table(spark, sf001):
    loaded, before = pipeline.daily_log_load(spark, sf001), spark.read.parquet(f"{sf001}/request_log.parquet")
    assert loaded.count() > before.count()
