"""Next-day hourly request forecasts per host.

Traffic follows a rhythm that all hosts share: the hour of the day and the day
of the week. It is learned from the whole request history, which gives far
steadier figures than one host's last days. A host's own last week only says
how much of that traffic it gets, and how widely its hours scatter around the
expected value, for alert thresholds. All steps are grouped aggregations over
hourly counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions import derive

WEEK = 7
BAND_SIGMAS = 3.0


def host_hourly_counts(records: DataFrame) -> DataFrame:
    """Requests per (host, UTC hour) from records carrying a ``host`` column."""
    return (records.groupBy("host", F.date_trunc("hour", "ts").alias("hour_ts"))
            .agg(F.count(F.lit(1)).alias("requests")))


def hourly_history(counts: DataFrame, requests: DataFrame, last_day: dt.date) -> DataFrame:
    """``day``, ``hour`` and ``n`` requests of all hosts up to ``last_day``.

    Days may be in the hosts' ``counts``, in the table of earlier ``requests``
    or in both; then the source with more requests of that day is taken.
    """
    hours = (counts.groupBy("hour_ts").agg(F.sum("requests").alias("n")).withColumn("source", F.lit(1))
             .unionByName(requests.groupBy(F.date_trunc("hour", "ts").alias("hour_ts"))
                          .agg(F.count(F.lit(1)).alias("n")).withColumn("source", F.lit(0))))
    hours = hours.select(F.to_date("hour_ts").alias("day"), F.hour("hour_ts").alias("hour"), "n", "source")
    hours = hours.where(F.col("day") <= F.lit(last_day))
    fullest = (hours.groupBy("day", "source").agg(F.sum("n").alias("total"))
               .groupBy("day").agg(F.max_by("source", F.struct("total", "source")).alias("source")))
    return hours.join(fullest, ["day", "source"]).drop("source")


def _days_back(day: str, last_day: dt.date) -> Column:
    return F.datediff(F.lit(last_day), F.col(day))


def weekly_rhythm(history: DataFrame, last_day: dt.date) -> DataFrame:
    """``back``, ``hour`` and ``factor``: an hour's requests relative to the mean hour of its week.

    ``back`` is the weekday, as days before ``last_day`` (0 to 6). Its share is
    the mean over the past weeks of which every day is known, so a change of
    the overall level does not look like a weekday; without such a week all
    days count alike.
    """
    days = (history.groupBy("day").agg(F.sum("n").alias("n"))
            .select((_days_back("day", last_day) % WEEK).alias("back"),
                    F.floor(_days_back("day", last_day) / WEEK).alias("week"), "n"))
    weeks = days.groupBy("week").agg(F.count(F.lit(1)).alias("days"), F.sum("n").alias("total")).where(F.col("days") == WEEK)
    weekdays = days.join(weeks, "week").groupBy("back").agg(F.avg(F.col("n") * WEEK / F.col("total")).alias("of_day"))
    total = history.agg(F.sum("n")).first()[0]
    hours = history.groupBy("hour").agg((F.sum("n") * 24 / F.lit(total)).alias("of_hour"))
    grid = (history.sparkSession.range(WEEK * 24)
            .selectExpr(f"cast(id % {WEEK} as int) as back", f"cast(id div {WEEK} as int) as hour"))
    return (grid.join(weekdays, "back", "left").join(hours, "hour", "left")
            .select("back", "hour", (F.coalesce("of_day", F.lit(1.0)) * F.coalesce("of_hour", F.lit(0.0))).alias("factor")))


def forecast_next_day(counts: DataFrame, history: DataFrame, last_day: dt.date,
                      band_sigmas: float = BAND_SIGMAS) -> DataFrame:
    """Forecast per host and hour of ``last_day + 1`` from ``counts`` and the ``hourly_history``.

    Columns: host, hour_bucket, forecast, lower, upper, history_days. The band
    spans ``band_sigmas`` standard deviations; the variance grows with the
    forecast, at the rate seen in the host's last week. A host without
    requests in that week is forecast none.
    """
    rhythm = weekly_rhythm(history, last_day)
    recent = (counts.select("host", _days_back("hour_ts", last_day).alias("back"), F.hour("hour_ts").alias("hour"), "requests")
              .where(F.col("back").between(0, WEEK - 1)))
    levels = (counts.select("host").distinct()
              .join(recent.groupBy("host").agg((F.sum("requests") / (WEEK * 24)).alias("level")), "host", "left")
              .fillna(0.0, ["level"]))
    expected = (levels.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(WEEK - 1))))
                .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
                .join(F.broadcast(rhythm), ["back", "hour"])  # 168 rows
                .withColumn("expected", F.col("level") * F.col("factor")))
    errors = expected.join(recent, ["host", "back", "hour"], "left").fillna(0, ["requests"])
    scatter = (errors.where("expected > 0").groupBy("host")
               .agg(F.avg(F.pow(F.col("requests") - F.col("expected"), 2) / F.col("expected")).alias("scatter")))
    # The day after the last one has the weekday of six days before it.
    coming = expected.where(F.col("back") == WEEK - 1).join(scatter, "host", "left")
    days = history.select("day").distinct().count()
    width = band_sigmas * F.sqrt(F.coalesce("scatter", F.lit(0.0)) * F.col("expected"))
    hour_ts = derive.day_start(last_day + dt.timedelta(days=1)) + F.make_dt_interval(hours=F.col("hour"))
    return coming.select(
        "host", derive.hour_bucket(hour_ts).alias("hour_bucket"), F.col("expected").alias("forecast"),
        F.greatest(F.lit(0.0), F.col("expected") - width).alias("lower"),
        (F.col("expected") + width).alias("upper"), F.lit(days).alias("history_days"))
