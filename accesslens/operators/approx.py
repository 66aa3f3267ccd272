"""Approximate aggregates with stated error bounds.

Distinct counts use HyperLogLog++ sketches and quantiles Greenwald-Khanna
summaries; both merge partial sketches across tasks, so memory per group is
fixed whatever the group's size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import derive
from accesslens.operators.marts import stage_requests

# Relative standard deviation of the distinct-count sketches: 1% keeps every
# estimate well inside a 5% error.
DISTINCT_RSD = 0.01
# Quantile summaries with rank error 1/accuracy of the group's size.
QUANTILE_ACCURACY = 10_000
# Counters of a frequent-items sketch; a count is off by about 3 / counters of all rows.
TRACKED_CLIENTS = 10_000


def approx_unique_clients_hourly(requests: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC hour: exact requests and an estimate of the distinct clients."""
    return (requests.groupBy(derive.hour_bucket(F.col("ts")).alias("hour_bucket"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.approx_count_distinct("remote_ip", rsd).cast("double")
                 .alias("approx_unique_ips")))


def approx_distinct_paths_daily(requests: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day: exact requests and an estimate of the distinct query-free paths."""
    return (stage_requests(requests)
            .groupBy(derive.event_date(F.col("ts")).alias("log_date"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.approx_count_distinct("path_clean", rsd).cast("double")
                 .alias("approx_distinct_paths")))


def approx_bytes_percentiles_by_path(requests: DataFrame,
                                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per query-free path with bytes: exact n and approximate p50, p95, p99 of bytes."""
    q = F.percentile_approx("bytes", [0.5, 0.95, 0.99], accuracy)
    return (stage_requests(requests).where(F.col("bytes").isNotNull())
            .groupBy("path_clean")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("path_clean", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def heavy_hitter_clients(requests: DataFrame, support: float = 0.01) -> DataFrame:
    """Per UTC day: the clients sending more than ``support`` of the day's requests.

    Clients are counted in a frequent-items sketch of ``TRACKED_CLIENTS``
    counters a day, however many clients there are; a count is off by less
    than 0.1% of the day's requests. Clients slightly below ``support``, but
    none below half of it, may be listed too.
    """
    most = math.ceil(2 / support)
    per_day = (requests.groupBy(derive.event_date(F.col("ts")).alias("log_date"))
               .agg(F.count(F.lit(1)).alias("_n"),
                    F.expr(f"approx_top_k(remote_ip, {most}, {TRACKED_CLIENTS})").alias("_top")))
    return (per_day.select("log_date", "_n", F.explode("_top").alias("_client"))
            .select("log_date", F.col("_client.item").alias("remote_ip"),
                    F.col("_client.count").alias("approx_requests"),
                    (F.col("_client.count") / F.col("_n")).alias("share"))
            .where(F.col("share") > 0.75 * support))
