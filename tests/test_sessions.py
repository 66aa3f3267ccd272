"""Sessions, transitions and page rank against brute-force computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslens.jobs import reference_sql as sql
from accesslens.jobs import sessions
from tests.compare import assert_same_rows, duck_rows

CASES = [
    (sessions.client_sessions, sql.SESSIONS_SQL),
    (sessions.session_summary_daily, sql.SESSION_SUMMARY_SQL),
    (sessions.path_transitions, sql.TRANSITIONS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_sessions_match_sql(spark, request, which, job, statement):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), tables_dir, statement)


def test_session_laws(spark, sf001):
    s = sessions.client_sessions(spark, sf001)
    rows = spark.read.parquet(f"{sf001}/request_log.parquet").count()
    assert s.agg(F.sum("requests")).first()[0] == rows
    t = sessions.path_transitions(spark, sf001).agg(F.sum("transitions")).first()[0]
    assert t == rows - s.count()


def brute_pagerank(nodes, edges, d=0.85, tol=1e-12):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0)
        new = (1 - d) / n + d * (m @ spread + r[out == 0].sum() / n)
        if np.abs(new - r).max() < tol:
            return {k: new[i] for k, i in idx.items()}, out, idx
        r = new
    raise AssertionError("no convergence")


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_path_graph_rank_matches_power_iteration(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = {r["path_clean"]: (r["rank_score"], r["out_weight"])
           for r in sessions.path_graph_rank(spark, tables_dir).collect()}
    _, node_rows = duck_rows(tables_dir, "SELECT DISTINCT split_part(path, '?', 1) FROM request_log")
    _, edge_rows = duck_rows(tables_dir, sql.TRANSITIONS_SQL)
    want, out, idx = brute_pagerank([r[0] for r in node_rows], [(a, b, w) for a, b, w, _ in edge_rows])
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k][0] - v) < 1e-8
        assert got[k][1] == out[idx[k]]
    assert abs(sum(v for v, _ in got.values()) - 1.0) < 1e-9
