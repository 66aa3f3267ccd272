"""Client overlap, page sequences, traffic levels and probing clients against direct computations."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from accesslens.jobs import approx, reports, sessions
from accesslens.operators import levels, probing, sequences
from accesslens.operators.overlap import ClientSummaries
from tests.compare import duck_rows

REQUESTS = "remote_ip string, ts timestamp, line_hash string, path string, status smallint, bytes bigint"


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_client_overlap_within_five_percent(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    clients = {}
    for day, client in duck_rows(tables_dir, "SELECT DISTINCT event_date, remote_ip FROM request_log")[1]:
        clients.setdefault(day, set()).add(client)
    found = {(r.first_day, r.last_day): r for r in approx.client_overlap_between_days(spark, tables_dir).collect()}
    days = sorted(clients)
    assert set(found) == {(a, b) for a in days for b in days if a <= b}
    for (a, b), r in found.items():
        everyone = set().union(*(clients[d] for d in days if a <= d <= b))
        assert abs(r.approx_clients - len(everyone)) <= 0.05 * len(everyone)
        assert abs(r.approx_both - len(clients[a] & clients[b])) <= 0.05 * len(clients[a] | clients[b])
        assert a != b or r.approx_clients == r.approx_both


def test_only_replaced_days_get_new_summaries(spark, tmp_path):
    days = [dt.date(2026, 5, 1), dt.date(2026, 5, 2)]
    rows = spark.range(60_000).select((F.col("id") % 50_000).cast("string").alias("remote_ip"),
                                      F.when(F.col("id") < 40_000, F.lit(days[0])).otherwise(F.lit(days[1])).alias("event_date"))
    summaries = ClientSummaries(spark, str(tmp_path / "daily")).create()
    summaries.renew(rows, days)
    r = summaries.overlaps().where("first_day < last_day").first()
    assert abs(r.approx_clients - 50_000) < 2500 and abs(r.approx_both - 10_000) < 2500
    summaries.renew(rows.limit(0), days[1:])
    assert [tuple(r)[:2] for r in summaries.overlaps().collect()] == [(days[0], days[0])]


def _contains(visit: list[str], pages: tuple[str, ...]) -> bool:
    rest = iter(visit)
    return all(p in rest for p in pages)


def test_sequences_equal_a_direct_count(spark):
    # Made-up visits to pages a to e, with immediate repeats, empty and missing paths.
    rng = random.Random(4)
    visits = [[rng.choice(["a", "a", "b", "c", "d?x=1", "d", "", None]) for _ in range(rng.randint(1, 9))] for _ in range(80)]
    start = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(f"client{i}", start + dt.timedelta(seconds=40 * k), f"{k:03d}", p, 200, 1)
            for i, visit in enumerate(visits) for k, p in enumerate(visit)]
    pages = [[p for p, _ in itertools.groupby(p.split("?")[0] for p in visit if p is not None)] for visit in visits]
    expected, known = {}, [()]
    names = ["a", "b", "c", "d", ""]
    while known:
        longer = [s + (p,) for s in known for p in names]
        counts = {s: sum(_contains(v, s) for v in pages) for s in longer}
        known = [s for s, n in counts.items() if n >= 12]
        expected |= {s: counts[s] for s in known if len(s) > 1}
    found = sequences.frequent_sequences(spark.createDataFrame(rows, REQUESTS), len(visits), 0.15).collect()
    assert {tuple(r.pages): r.visits for r in found} == expected and len(found) == len(expected) > 10
    assert all(r.share == r.visits / 80 for r in found)


def test_every_part_of_a_frequent_sequence_is_frequent(spark, odd_dir):
    found = {tuple(r.pages): r.visits for r in sessions.frequent_page_sequences(spark, odd_dir).collect()}
    assert found
    for pages, n in found.items():
        for i in range(len(pages) if len(pages) > 2 else 0):
            assert found[pages[:i] + pages[i + 1:]] >= n


def test_periods_equal_all_divisions():
    rng = random.Random(1)
    for _ in range(60):
        values = [rng.choice([0, 0, 1, 5]) + (4.5 if i > 6 else 0) for i in range(rng.randint(3, 12))]
        options = []
        for n in range(len(values) // 3 + 1):
            for cuts in itertools.combinations(range(1, len(values)), n):
                periods = list(itertools.pairwise((0, *cuts, len(values))))
                if all(b - a >= 3 for a, b in periods):
                    cost = sum(6 + sum(abs(x - median(values[a:b])) for x in values[a:b]) for a, b in periods)
                    options.append((cost, len(periods), periods))
        assert levels.best_periods(values, 6, 3) == min(options)[2]


def test_shifts_are_found_and_spikes_are_not(spark):
    # Made-up traffic: host a moves from 10 to 4 requests an hour in the third week and has one spike.
    first = dt.date(2026, 5, 1)
    hours = [10 if h < 400 else 4 for h in range(672)]
    hours[100] = 90
    start = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    rows = [("a", f"{h}-{i}", start + dt.timedelta(hours=h, seconds=i)) for h, n in enumerate(hours) for i in range(n)]
    rows += rows[:50] + [("b", "x", start), ("c", "late", start + dt.timedelta(days=40))]
    found = levels.level_shifts(spark.createDataFrame(rows, "host string, line_hash string, ts timestamp"), first, 4).collect()
    a = sorted((r for r in found if r.host == "a"), key=lambda r: r.started_at)
    naive = start.replace(tzinfo=None)
    # Against the typical week, traffic was higher first and lower afterwards.
    assert [(r.started_at, r.ended_at) for r in a][-1][1] == naive + dt.timedelta(hours=672)
    assert any(abs((r.started_at - naive).total_seconds() / 3600 - 400) <= 1 for r in a)
    assert not any(90 <= (r.started_at - naive).total_seconds() / 3600 <= 110 for r in a)
    assert sum(r.requests for r in a) == sum(hours)
    assert [(r.requests, r.level) for r in found if r.host == "b"] == [(1, 0.0)] and not [r for r in found if r.host == "c"]


def _groups(paths: dict[str, set[str]]) -> set[tuple]:
    paths = {c: p for c, p in paths.items() if len(p) >= 3}
    closest, group = Counter(), {c: c for c in paths}
    links = []
    for a, b in itertools.combinations(sorted(paths), 2):
        likeness = len(paths[a] & paths[b]) / len(paths[a] | paths[b])
        closest[a], closest[b] = max(closest[a], likeness), max(closest[b], likeness)
        if likeness >= 0.5:
            links.append((a, b))
    for _ in range(len(paths)):
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
        if not changed:
            break
    sizes = Counter(group.values())
    return {(g, c, sizes[g], len(paths[c]), closest[c]) for c, g in group.items() if sizes[g] > 1}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_probing_groups_equal_all_pairs(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    paths = {}
    statement = "SELECT DISTINCT remote_ip, split_part(path, '?', 1) FROM request_log WHERE status = 404 AND path IS NOT NULL"
    for client, path in duck_rows(tables_dir, statement)[1]:
        paths.setdefault(client, set()).add(path)
    assert set(map(tuple, reports.clients_probing_together(spark, tables_dir).collect())) == _groups(paths)


def test_probing_groups_of_made_up_clients(spark):
    rng = random.Random(6)
    clients = {f"c{i:03d}": {f"/p{min(int(rng.expovariate(0.12)), 60)}" for _ in range(rng.randint(1, 12))} for i in range(300)}
    clients |= {f"same{i}": {"/x", "/y", "/z"} for i in range(40)}
    rows = [(c, dt.datetime(2026, 5, 1), "h", p + "?q", 404, 1) for c, paths in clients.items() for p in paths]
    found = probing.clients_probing_together(spark.createDataFrame(rows, REQUESTS))
    expected = _groups(clients)
    assert set(map(tuple, found.collect())) == expected and len(expected) > 50
    assert math.isclose(found.agg(F.min("closest")).first()[0], min(r[4] for r in expected))


def test_pairs_of_one_missing_path_are_found_by_several_tasks(spark):
    # Made-up clients that share one path and have two of their own, or three that are alike.
    sets = {f"c{i:02d}": {"/shared", f"/a{i}", f"/b{i}"} for i in range(40)} | {f"d{i}": {"/shared", "/x", f"/y{i}"} for i in range(3)}
    rows = [(owner, path, len(paths)) for owner, paths in sets.items() for path in paths]
    frame = spark.createDataFrame(rows, "owner string, path string, n bigint")
    assert {(r.a, r.b) for r in probing._candidates(frame, 0.5).collect()} == {("d0", "d1"), ("d0", "d2"), ("d1", "d2")}
    same = spark.createDataFrame([(f"e{i:02d}", "/only", 1) for i in range(40)], frame.schema)
    found = probing._candidates(same, 0.5).withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 40 * 39 // 2 and len({r.task for r in found}) > 2
