"""Traffic, client and error reports over request rows.

Every report groups by keys with map-side partial aggregation first, so a
hot client or path is combined inside each task before any shuffle. Daily
shares join a per-day total that has one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions import derive
from accesslens.operators.marts import stage_requests, traffic_aggregates


def _log_date() -> Column:
    return derive.event_date(F.col("ts")).alias("log_date")


def with_share(counts: DataFrame, by: list[str], count_col: str = "requests") -> DataFrame:
    """Adds share = count / total of the ``by`` group (one total row per group)."""
    totals = counts.groupBy(*by).agg(F.sum(count_col).alias("_total"))
    return (counts.join(totals, by)
            .withColumn("share", F.col(count_col) / F.col("_total"))
            .drop("_total"))


def daily_traffic_summary(requests: DataFrame) -> DataFrame:
    """Per UTC day: requests, exact unique_ips, bytes, 4xx, 5xx and the 5xx percentage."""
    return (requests.groupBy(_log_date()).agg(*traffic_aggregates())
            .select("log_date", "requests", "unique_ips", "total_bytes", "errors_4xx",
                    "errors_5xx", "error_5xx_pct"))


def status_mix_daily(requests: DataFrame) -> DataFrame:
    """Per UTC day and status class (NULL its own group): requests and share of the day."""
    counts = (stage_requests(requests)
              .groupBy(_log_date(), "status_class")
              .agg(F.count(F.lit(1)).alias("requests")))
    return with_share(counts, ["log_date"]).select("log_date", "status_class", "requests", "share")


def top_error_paths(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k query-free paths with most error responses; ties by path_clean ascending."""
    status = F.col("status")
    per_path = (stage_requests(requests).where(status >= 400)
                .groupBy("path_clean")
                .agg(F.count(F.lit(1)).alias("error_count"),
                     F.count_if(derive.is_status_between(status, 400, 499)).alias("errors_4xx"),
                     F.count_if(derive.is_status_between(status, 500, 599)).alias("errors_5xx"),
                     F.count_distinct("remote_ip").alias("affected_ips")))
    order = [F.desc("error_count"), F.asc_nulls_last("path_clean")]
    top = per_path.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "path_clean", "error_count", "errors_4xx", "errors_5xx",
                    "affected_ips"))


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Requests and 5xx errors per UTC hour, with the hour as a timestamp and as text."""
    return (requests
            .groupBy(F.date_trunc("hour", "ts").alias("hour_ts"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(derive.is_status_between(F.col("status"), 500, 599)).alias("errors_5xx"))
            .withColumn("hour_bucket", derive.hour_bucket(F.col("hour_ts"))))


def peak_hours_per_day(requests: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` busiest UTC hours of each day; ties go to the earlier hour."""
    hourly = hourly_counts(requests).withColumn("log_date", F.to_date("hour_ts"))
    day = Window.partitionBy("log_date")
    ranked = (hourly
              .withColumn("rank", F.row_number().over(
                  day.orderBy(F.desc("requests"), F.asc("hour_ts"))).cast("int"))
              .withColumn("share", F.col("requests") / F.sum("requests").over(day)))
    return (ranked.where(F.col("rank") <= top)
            .select("log_date", "rank", "hour_bucket", "requests", "share"))


def bandwidth_by_path_daily(requests: DataFrame) -> DataFrame:
    """Per UTC day and query-free path: requests, total bytes and mean bytes."""
    return (stage_requests(requests)
            .groupBy(_log_date(), "path_clean")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum("bytes").alias("total_bytes"),
                 F.avg("bytes").alias("avg_bytes")))


def client_requests_daily(requests: DataFrame) -> DataFrame:
    """Per UTC day and client: requests, bytes, errors and exact distinct paths."""
    return (stage_requests(requests)
            .groupBy(_log_date(), "remote_ip")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum("bytes").alias("total_bytes"),
                 F.count_if(F.col("status") >= 400).alias("errors"),
                 F.count_distinct("path_clean").alias("distinct_paths")))


def user_agent_share_daily(requests: DataFrame) -> DataFrame:
    """Per UTC day and exact user agent (NULL its own group): requests, clients, share."""
    counts = (requests.groupBy(_log_date(), "user_agent")
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.count_distinct("remote_ip").alias("unique_ips")))
    return with_share(counts, ["log_date"]).select("log_date", "user_agent", "requests",
                                                  "unique_ips", "share")


def requests_in_day_window(requests: DataFrame, day: dt.date) -> DataFrame:
    """Rows with day 00:00 <= ts < day + 1 00:00 UTC (a half-open range)."""
    end = day + dt.timedelta(days=1)
    return requests.where((F.col("ts") >= derive.day_start(day)) & (F.col("ts") < derive.day_start(end)))


def sample_requests(requests: DataFrame, modulus: int = 100) -> DataFrame:
    """Rows whose last 4 hex digits of line_hash are divisible by ``modulus``.

    The choice depends on the row alone, so it is the same on every run and
    for every partitioning.
    """
    tail = F.conv(F.substring("line_hash", -4, 4), 16, 10).cast("int")
    return requests.where(F.pmod(tail, F.lit(modulus)) == 0)


def path_templates(requests: DataFrame) -> DataFrame:
    """Traffic per path template (all-digit path segments replaced with '{n}')."""
    status = F.col("status")
    return (stage_requests(requests)
            .groupBy(derive.path_template(F.col("path_clean")).alias("template"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_distinct("path_clean").alias("distinct_paths"),
                 F.count_if(derive.is_status_between(status, 500, 599)).alias("errors_5xx"),
                 F.sum("bytes").alias("total_bytes")))


def query_parameters(requests: DataFrame) -> DataFrame:
    """One row per (request, parameter part) of paths with a query string.

    Columns: line_hash, ts, path_clean, param, value. The query is the text
    after the first '?', split on '&'; a part's name is the text before its
    first '=' and its value the rest ('' without '='). Empty names are dropped.
    """
    with_query = requests.where(F.col("path").contains("?"))
    query = F.expr("substr(path, instr(path, '?') + 1)")
    parts = with_query.select(
        "line_hash", "ts", derive.path_clean(F.col("path")).alias("path_clean"),
        F.explode(F.split(query, "&", -1)).alias("part"))
    has_eq = F.instr("part", "=") > 0
    return (parts.select(
        "line_hash", "ts", "path_clean",
        F.substring_index("part", "=", 1).alias("param"),
        F.when(has_eq, F.expr("substr(part, instr(part, '=') + 1)")).otherwise(F.lit(""))
        .alias("value"))
        .where(F.col("param") != ""))


def query_parameter_usage(requests: DataFrame) -> DataFrame:
    """Per (path_clean, param): requests carrying the name and its exact distinct values."""
    params = query_parameters(requests)
    keys = ["path_clean", "param"]
    carried = (params.select(*keys, "line_hash", "ts").distinct()
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("requests")))
    values = (params.select(*keys, "value").distinct()
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_values")))
    return carried.join(values, keys).select(*keys, "requests", "distinct_values")


def request_bursts(requests: DataFrame, limit: int = 60) -> DataFrame:
    """(client, calendar minute) pairs with strictly more than ``limit`` requests."""
    return (requests
            .groupBy("remote_ip", F.date_trunc("minute", "ts").alias("minute"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("status") >= 400).alias("errors"))
            .where(F.col("requests") > limit))


def scanner_clients(requests: DataFrame, min_paths: int = 5) -> DataFrame:
    """Per UTC day and client with at least ``min_paths`` distinct paths answered 404."""
    not_found = F.col("status") == 404
    return (stage_requests(requests)
            .groupBy(_log_date(), "remote_ip")
            .agg(F.count_distinct(F.when(not_found, F.col("path_clean"))).alias("not_found_paths"),
                 F.count_if(not_found).alias("not_found"),
                 F.count(F.lit(1)).alias("requests"))
            .where(F.col("not_found_paths") >= min_paths))


def error_spike_hours(requests: DataFrame, min_errors: int = 10, min_rate: float = 0.05,
                      factor: float = 5.0, lookback_hours: int = 24) -> DataFrame:
    """Hours whose 5xx rate is far above the rate of the preceding ``lookback_hours``.

    Each hour's counts are sent to the hours it is a baseline for, then summed
    there, so no step needs the whole history in one task.
    """
    hourly = hourly_counts(requests)
    shifted = hourly.select(
        F.explode(F.sequence(F.lit(1), F.lit(lookback_hours))).alias("k"),
        "hour_ts", "requests", "errors_5xx")
    baseline = (shifted
                .groupBy((F.col("hour_ts") + F.make_dt_interval(hours=F.col("k"))).alias("hour_ts"))
                .agg(F.sum("errors_5xx").alias("_e"), F.sum("requests").alias("_n")))
    rate = F.col("errors_5xx") / F.col("requests")
    return (hourly.join(baseline, "hour_ts", "left")
            .withColumn("rate", rate)
            .withColumn("baseline", F.when(F.col("_n") > 0, F.col("_e") / F.col("_n")))
            .where((F.col("errors_5xx") >= min_errors) & (F.col("rate") >= min_rate)
                   & (F.col("baseline").isNull() | (F.col("rate") >= F.col("baseline") * factor)))
            .select("hour_bucket", "requests", "errors_5xx", "rate", "baseline"))


def new_clients_daily(requests: DataFrame) -> DataFrame:
    """Per UTC day: active clients, those seen for the first time, and returning ones."""
    daily = requests.select(_log_date(), "remote_ip").distinct()
    first = F.min("log_date").over(Window.partitionBy("remote_ip"))
    return (daily.withColumn("first_day", first)
            .groupBy("log_date")
            .agg(F.count(F.lit(1)).alias("active_clients"),
                 F.count_if(F.col("log_date") == F.col("first_day")).alias("new_clients"))
            .withColumn("returning_clients", F.col("active_clients") - F.col("new_clients")))


def client_retention_weekly(requests: DataFrame) -> DataFrame:
    """Cohorts by Monday of the first week seen, and active members per later week."""
    weekly = (requests
              .select("remote_ip", F.to_date(F.date_trunc("week", "ts")).alias("week"))
              .distinct())
    cohort = F.min("week").over(Window.partitionBy("remote_ip"))
    active = (weekly.withColumn("cohort_week", cohort)
              .withColumn("week_offset",
                          (F.datediff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "week_offset")
              .agg(F.count(F.lit(1)).alias("clients")))
    sizes = (active.where(F.col("week_offset") == 0)
             .select("cohort_week", F.col("clients").alias("cohort_size")))
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "clients",
                                                    "cohort_size")
