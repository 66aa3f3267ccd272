"""Baselines and behaviour models."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from accesslens.functions import parse as P
from accesslens.jobs import models
from accesslens.jobs import reference_sql as sql
from accesslens.operators.parse import parse_lines
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_baseline_anomalies_match_sql(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    n = assert_same_rows(models.traffic_baseline_anomalies(spark, tables_dir), tables_dir,
                         sql.BASELINE_ANOMALIES_SQL)
    assert n == 28 * 24


def _hour_counts(spark, folder):
    """Requests by (host, hour), counted in Python, and the hours of the request table."""
    lines = spark.read.parquet(f"{folder}/access_lines.parquet").select(
        F.substring_index("log_file", "/", 1).alias("host"), P.strip_cr(F.col("line")).alias("line"))
    records = {tuple(r) for r in parse_lines(lines, keep=["host"]).select("host", "line_hash", "ts").collect()}

    def hour(ts):
        return ts.replace(minute=0, second=0, microsecond=0)

    table = spark.read.parquet(f"{folder}/request_log.parquet").select("ts").collect()
    return Counter((host, hour(ts)) for host, _, ts in records), Counter(hour(r.ts) for r in table)


def _forecast(counts, table, last):
    """(forecast, scatter) by host and hour of day for the day after ``last``."""
    by_day = [defaultdict(Counter), defaultdict(Counter)]
    for (_, ts), n in counts.items():
        by_day[0][ts.date()][ts.hour] += n
    for ts, n in table.items():
        by_day[1][ts.date()][ts.hour] += n
    days = {d: max((s[d] for s in by_day if d in s), key=lambda c: c.total())
            for d in {*by_day[0], *by_day[1]} if d <= last}
    total = sum(c.total() for c in days.values())
    of_hour = [24 * sum(c[h] for c in days.values()) / total for h in range(24)]
    shares = defaultdict(list)
    for week in range(60):
        dates = [last - dt.timedelta(days=7 * week + back) for back in range(7)]
        if all(d in days for d in dates):
            for back, d in enumerate(dates):
                shares[back].append(7 * days[d].total() / sum(days[x].total() for x in dates))
    of_day = [sum(shares[b]) / len(shares[b]) if shares[b] else 1.0 for b in range(7)]
    out = {}
    for host in {h for h, _ in counts}:
        seen = {(b, h): counts.get((host, dt.datetime.combine(last - dt.timedelta(days=b), dt.time(h))), 0)
                for b in range(7) for h in range(24)}
        level = sum(seen.values()) / 168
        due = {(b, h): level * of_day[b] * of_hour[h] for b, h in seen}
        errors = [(seen[k] - due[k]) ** 2 / due[k] for k in seen if due[k] > 0]
        for h in range(24):
            out[host, h] = due[6, h], sum(errors) / len(errors) if errors else 0.0
    return out, len(days)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_forecast_matches_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = {(r["host"], r["hour_bucket"]): r for r in models.hourly_traffic_forecast(spark, folder).collect()}
    counts, table = _hour_counts(spark, folder)
    last = max(ts for _, ts in counts).date()
    due, days = _forecast(counts, table, last)
    assert len(got) == len(due)
    for (host, hour), (mean, scatter) in due.items():
        row = got[host, f"{last + dt.timedelta(days=1)} {hour:02d}:00:00"]
        width = 3 * (scatter * mean) ** 0.5
        assert (row["forecast"], row["lower"], row["upper"]) == pytest.approx((mean, max(0.0, mean - width), mean + width))
        assert row["history_days"] == days


def test_forecast_beats_the_mean_of_the_same_hour(spark, sf001):
    counts, table = _hour_counts(spark, sf001)
    last = max(ts for _, ts in counts).date()
    ours = plain = 0.0
    for ahead in range(1, 11):
        day = last - dt.timedelta(days=ahead)
        for (host, hour), (mean, _) in _forecast(counts, table, day)[0].items():
            at = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(hour))
            week = [counts.get((host, at - dt.timedelta(days=back)), 0) for back in range(1, 8)]
            ours += (mean - counts.get((host, at), 0)) ** 2
            plain += (sum(week) / 7 - counts.get((host, at), 0)) ** 2
    assert ours < 0.95 * plain


def test_clusters_cover_each_client_once_and_repeat(spark, sf001):
    a = models.client_behavior_clusters(spark, sf001)
    rows = a.collect()
    clients = spark.read.parquet(f"{sf001}/request_log.parquet").select("remote_ip").distinct().count()
    assert len(rows) == clients == len({r["remote_ip"] for r in rows})
    assert {r["cluster"] for r in rows} <= {0, 1, 2, 3}
    again = {r["remote_ip"]: r["cluster"] for r in models.client_behavior_clusters(spark, sf001).collect()}
    assert again == {r["remote_ip"]: r["cluster"] for r in rows}
    sizes = {}
    for r in rows:
        sizes[r["cluster"]] = sizes.get(r["cluster"], 0) + 1
    assert all(r["cluster_size"] == sizes[r["cluster"]] for r in rows)


def test_bot_model_ranks_held_out_clients_better_than_chance(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F

    from accesslens.operators import clients

    feats = clients.client_features(spark.read.parquet(f"{sf001}/request_log.parquet")).cache()
    fold = F.pmod(F.xxhash64("remote_ip"), F.lit(10))
    _, model = clients.bot_scores(feats.where(fold < 7))
    test = feats.where(fold >= 7).withColumn(
        "label", F.when(F.col("automated_agent_share") >= 0.5, 1.0)
        .when((F.col("automated_agent_share") == 0) & (F.col("blank_agent_share") == 0), 0.0)
    ).where(F.col("label").isNotNull())
    pred = model.transform(test).withColumn("p", vector_to_array("prob")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label").evaluate(pred)
    assert auc > 0.55
    scores = models.bot_client_classifier(spark, sf001)
    assert scores.where((F.col("bot_score") < 0) | (F.col("bot_score") > 1)).count() == 0
    announced = scores.where(F.col("automated_agent_share") == 1.0)
    assert announced.where(~F.col("automated")).count() == 0
