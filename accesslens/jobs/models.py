"""Jobs: traffic baselines, forecasts and client behaviour models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import parse as P
from accesslens.operators import anomalies, clients, forecast
from accesslens.operators.parse import dedup_requests, parse_lines
from accesslens.session import checkpoint_root
from accesslens.sources.tables import LogTables

TRAIN_FIRST = dt.date(2026, 4, 17)
TRAIN_LAST = dt.date(2026, 4, 30)
SCORE_FIRST = dt.date(2026, 5, 1)
SCORE_LAST = dt.date(2026, 5, 28)


def file_requests(t: LogTables) -> DataFrame:
    """De-duplicated request rows of every file's lines, each (line_hash, ts) once."""
    lines = t.access_lines.select("log_file", P.strip_cr(F.col("line")).alias("line"))
    return dedup_requests(parse_lines(lines))


def traffic_baseline_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of the current files whose requests deviate strongly from past days."""
    t = LogTables.at(spark, tables_dir)
    return anomalies.traffic_anomalies(t.request_log, TRAIN_FIRST, TRAIN_LAST,
                                       file_requests(t), SCORE_FIRST, SCORE_LAST)


def _file_records_with_host(t: LogTables) -> DataFrame:
    """(host, line_hash, ts) of every access-log line's record, each once per host."""
    lines = t.access_lines.select(F.substring_index("log_file", "/", 1).alias("host"),
                                  P.strip_cr(F.col("line")).alias("line"))
    recs = parse_lines(lines, keep=["host"])
    return recs.select("host", "line_hash", "ts").distinct()


def hourly_traffic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day hourly request forecast per host, to plan capacity and alert thresholds.

    The weekly rhythm comes from the request table and the delivered files
    together; each host's level comes from its own files, as the request table
    does not name hosts. The forecast day follows the last day with records.
    """
    t = LogTables.at(spark, tables_dir)
    checkpoint_root(spark)
    counts = forecast.host_hourly_counts(_file_records_with_host(t)).checkpoint()
    last = counts.agg(F.max("hour_ts")).first()[0]
    if last is None:
        return spark.createDataFrame([], "host string, hour_bucket string, forecast double, "
                                         "lower double, upper double, history_days int")
    history = forecast.hourly_history(counts, t.request_log, last.date()).checkpoint()
    return forecast.forecast_next_day(counts, history, last.date())


def bot_client_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each client's likelihood of being automated, from behaviour and user agent."""
    checkpoint_root(spark)
    feats = clients.client_features(LogTables.at(spark, tables_dir).request_log).checkpoint()
    scores, _ = clients.bot_scores(feats)
    return scores


def client_behavior_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients grouped by behaviour (rates, errors, path mix, agent) with k-means."""
    checkpoint_root(spark)
    feats = clients.client_features(LogTables.at(spark, tables_dir).request_log).checkpoint()
    return clients.behaviour_clusters(feats)
