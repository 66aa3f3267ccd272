"""Jobs over the landing tables compared with independent SQL statements."""

from __future__ import annotations

import pytest

from accesslens.jobs import audit, lines, marts, reports
from accesslens.jobs import reference_sql as sql
from tests.compare import assert_same_rows

CASES = [
    (marts.fct_requests_hourly, sql.HOURLY_TRAFFIC_SQL, None),
    (marts.fct_errors_daily, sql.DAILY_ERRORS_SQL, "error_count"),
    (marts.stage_requests, sql.STAGED_REQUESTS_SQL, None),
    (marts.error_requests, sql.ERROR_REQUESTS_SQL, None),
    (reports.daily_traffic_summary, sql.DAILY_TRAFFIC_SQL, None),
    (reports.status_mix_daily, sql.STATUS_MIX_SQL, None),
    (reports.top_error_paths, sql.TOP_ERROR_PATHS_SQL, None),
    (reports.peak_hours_per_day, sql.PEAK_HOURS_SQL, None),
    (reports.bandwidth_by_path_daily, sql.BANDWIDTH_BY_PATH_SQL, None),
    (reports.client_requests_daily, sql.CLIENT_REQUESTS_SQL, None),
    (reports.user_agent_share_daily, sql.USER_AGENT_SHARE_SQL, None),
    (reports.requests_in_day_window, sql.DAY_WINDOW_SQL, None),
    (reports.sample_requests, sql.SAMPLE_SQL, None),
    (reports.request_bursts, sql.REQUEST_BURSTS_SQL, None),
    (reports.scanner_clients, sql.SCANNER_CLIENTS_SQL, None),
    (reports.new_clients_daily, sql.NEW_CLIENTS_SQL, None),
    (reports.client_retention_weekly, sql.RETENTION_SQL, None),
    (reports.cache_savings_by_path, sql.CACHE_SAVINGS_SQL, None),
    (audit.load_run_status_by_file, sql.LATEST_STEP_STATUS_SQL, None),
    (audit.failed_loads_to_retry, sql.FILES_TO_RETRY_SQL, None),
    (audit.load_step_durations, sql.STEP_DURATIONS_SQL, None),
    (audit.audit_trail_for_day, sql.AUDIT_TRAIL_SQL, None),
    (lines.late_file_arrivals, sql.LATE_FILES_SQL, None),
    (lines.file_landing_lag, sql.LANDING_LAG_SQL, None),
    (lines.missing_log_days, sql.MISSING_DAYS_SQL, None),
    (lines.redelivered_rows, sql.REDELIVERED_SQL, None),
    (lines.duplicate_lines_by_file, sql.DUPLICATE_LINES_SQL, None),
    (lines.parse_access_lines, sql.PARSED_LINES_SQL, None),
    (lines.read_log_lines, sql.READ_LINES_SQL, None),
    (lines.parse_loss_gate, sql.LOSS_GATE_SQL, None),
    (lines.parse_counts, sql.PARSE_COUNTS_SQL, None),
    (lines.quarantine_unparsed_lines, sql.QUARANTINE_SQL, None),
    (lines.parse_failure_reasons, sql.FAILURE_REASONS_SQL, None),
    (lines.dedup_requests, sql.DEDUP_REQUESTS_SQL, None),
    (lines.conform_request_columns, sql.CONFORM_SQL, None),
    (lines.load_row_count, sql.LOAD_ROW_COUNT_SQL, None),
    (lines.read_log_lines_for_date, sql.LINES_FOR_DATE_SQL, None),
    (lines.read_log_lines_for_range, sql.LINES_FOR_RANGE_SQL, None),
    (lines.cross_midnight_records, sql.CROSS_MIDNIGHT_SQL, None),
    (lines.host_daily_volume, sql.HOST_VOLUME_SQL, None),
    (reports.path_templates, sql.PATH_TEMPLATES_SQL, None),
    (reports.query_parameter_usage, sql.QUERY_PARAMETERS_SQL, None),
    (reports.error_spike_hours, sql.ERROR_SPIKES_SQL, None),
    (lines.referer_sources_daily, sql.REFERER_SOURCES_SQL, None),
]


@pytest.mark.parametrize("job,statement,ordered_by", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, statement, ordered_by):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, statement, ordered_by)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_host_error_rates(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(lines.host_error_rates_hourly(spark, tables_dir), tables_dir,
                     sql.HOST_ERROR_RATES_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_request_latency_exact_parts_and_rank_bounds(spark, request, which):
    import math

    from tests.compare import duck_rows
    tables_dir = request.getfixturevalue(which)
    got = {(r["log_date"], r["path_clean"]): r
           for r in lines.request_latency_by_path(spark, tables_dir).collect()}
    statement = f"""
      WITH f AS ({sql._fields(sql._DISTINCT_LINES)}),
      t AS (SELECT DISTINCT line_hash, ts, split_part(path, '?', 1) AS pc,
                   TRY_CAST(regexp_extract(line, '"\\s+([0-9]+(\\.[0-9]+)?)\\s*$', 1) AS DOUBLE) AS s
            FROM f WHERE ts IS NOT NULL AND regexp_matches(line, '"\\s+[0-9]+(\\.[0-9]+)?\\s*$'))
      SELECT CAST(ts AS DATE), pc, list(s ORDER BY s) FROM t GROUP BY 1, 2"""
    _, rows = duck_rows(tables_dir, statement)
    assert set(got) == {(r[0], r[1]) for r in rows}
    for day, path, values in rows:
        r = got[(day, path)]
        assert r["n"] == len(values) and r["max_seconds"] == values[-1]
        assert abs(r["mean_seconds"] - sum(values) / len(values)) < 1e-9
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            want = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == r[col]]
            assert ranks and min(abs(k - want) for k in ranks) <= max(1, 0.01 * len(values))
