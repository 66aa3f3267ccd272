"""Hourly traffic baselines learned from past days, and deviations from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import derive

Z_LIMIT = 3.0


def hour_grid(spark, first: dt.date, last: dt.date) -> DataFrame:
    """Every UTC hour of the days [first, last] as ``hour_ts`` (one row per hour)."""
    end = derive.day_start(last) + F.expr("INTERVAL 23 HOURS")
    return spark.range(1).select(F.explode(F.sequence(
        derive.day_start(first), end, F.expr("INTERVAL 1 HOUR"))).alias("hour_ts"))


def hourly_requests(requests: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Requests per UTC hour of [first, last]; hours without requests count 0."""
    start, end = derive.day_start(first), derive.day_start(last + dt.timedelta(days=1))
    counts = (requests.where((F.col("ts") >= start) & (F.col("ts") < end))
              .groupBy(F.date_trunc("hour", "ts").alias("hour_ts"))
              .agg(F.count(F.lit(1)).alias("requests")))
    return (hour_grid(requests.sparkSession, first, last)
            .join(counts, "hour_ts", "left").fillna(0, ["requests"]))


def hour_of_day_baseline(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per hour of day: mean and population standard deviation of hourly requests."""
    return (hourly_requests(history, first, last)
            .groupBy(F.hour("hour_ts").alias("hod"))
            .agg(F.avg("requests").alias("mu"), F.stddev_pop("requests").alias("sigma")))


def traffic_anomalies(history: DataFrame, train_first: dt.date, train_last: dt.date,
                      current: DataFrame, score_first: dt.date, score_last: dt.date,
                      z_limit: float = Z_LIMIT) -> DataFrame:
    """Every hour of the scoring days with its requests, expected value, z and flag.

    z = (requests - mu) / sigma of its hour of day; with sigma 0, z is 0 when
    requests equal mu and NULL otherwise. An hour is anomalous when |z|
    exceeds ``z_limit`` or z is NULL.
    """
    base = hour_of_day_baseline(history, train_first, train_last)
    scored = (hourly_requests(current, score_first, score_last)
              .withColumn("hod", F.hour("hour_ts"))
              .join(base, "hod", "left"))
    req, mu, sigma = F.col("requests"), F.col("mu"), F.col("sigma")
    z = (F.when(sigma > 0, (req - mu) / sigma)
         .when((sigma == 0) & (req == mu), F.lit(0.0)))
    return (scored.withColumn("z", z)
            .select(derive.hour_bucket(F.col("hour_ts")).alias("hour_bucket"),
                    req.cast("bigint").alias("requests"), mu.alias("expected"), "z",
                    (F.col("z").isNull() | (F.abs("z") > z_limit)).alias("anomalous")))
