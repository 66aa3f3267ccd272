"""Approximate aggregates stay inside their stated error bounds."""

from __future__ import annotations

import math

import pytest

from accesslens.jobs import approx
from tests.compare import duck_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_unique_clients_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r["hour_bucket"]: (r["requests"], r["approx_unique_ips"])
           for r in approx.approx_unique_clients_hourly(spark, d).collect()}
    _, rows = duck_rows(d, """SELECT strftime(timezone('UTC', ts), '%Y-%m-%d %H:00:00'),
                                     count(*), count(DISTINCT remote_ip)
                              FROM request_log GROUP BY 1""")
    assert set(got) == {r[0] for r in rows}
    for hour, n, exact in rows:
        assert got[hour][0] == n
        assert abs(got[hour][1] - exact) <= 0.05 * exact


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_distinct_paths_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r["log_date"]: (r["requests"], r["approx_distinct_paths"])
           for r in approx.approx_distinct_paths_daily(spark, d).collect()}
    _, rows = duck_rows(d, """SELECT CAST(timezone('UTC', ts) AS DATE), count(*),
                                     count(DISTINCT split_part(path, '?', 1))
                              FROM request_log GROUP BY 1""")
    assert set(got) == {r[0] for r in rows}
    for day, n, exact in rows:
        assert got[day][0] == n
        assert abs(got[day][1] - exact) <= 0.05 * exact


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_bytes_percentiles_within_rank_error(spark, request, which):
    d = request.getfixturevalue(which)
    got = {r["path_clean"]: r for r in approx.approx_bytes_percentiles_by_path(spark, d).collect()}
    _, rows = duck_rows(d, """SELECT split_part(path, '?', 1), list(bytes ORDER BY bytes)
                              FROM request_log WHERE bytes IS NOT NULL GROUP BY 1""")
    assert set(got) == {r[0] for r in rows}
    for path, values in rows:
        n = len(values)
        r = got[path]
        assert r["n"] == n
        tol = max(1, 0.01 * n)
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            want_rank = math.ceil(q * n)
            v = r[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (path, col, v)
            assert min(abs(k - want_rank) for k in ranks) <= tol


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_heavy_hitters_bounds(spark, request, which):
    d = request.getfixturevalue(which)
    got = {(r["log_date"], r["remote_ip"]): r for r in
           approx.approx_heavy_hitter_clients(spark, d).collect()}
    _, rows = duck_rows(d, """SELECT CAST(timezone('UTC', ts) AS DATE) AS d, remote_ip, count(*),
                                     sum(count(*)) OVER (PARTITION BY CAST(timezone('UTC', ts) AS DATE))
                              FROM request_log GROUP BY 1, 2""")
    for day, ip, c, total in rows:
        if c > 0.01 * total:
            assert (day, ip) in got
        if c < 0.005 * total:
            assert (day, ip) not in got
        if (day, ip) in got:
            assert abs(got[(day, ip)]["approx_requests"] - c) <= 0.001 * total
            assert abs(got[(day, ip)]["share"] - got[(day, ip)]["approx_requests"] / total) < 1e-12
