"""The staged view and the two marts built from the request table.

Both marts group rows within one UTC day, so a mart can be refreshed for
chosen days only and still equal a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions import derive


def stage_requests(requests: DataFrame) -> DataFrame:
    """Every request row plus path_clean (no query string) and status_class."""
    return requests.withColumns({
        "path_clean": derive.path_clean(F.col("path")),
        "status_class": derive.status_class(F.col("status")),
    })


def error_requests(staged: DataFrame) -> DataFrame:
    """Rows answered with status 400 or more; NULL status is excluded."""
    return staged.where(F.col("status") >= 400)


def traffic_aggregates() -> list:
    """requests, unique_ips, total_bytes, errors_5xx, errors_4xx, error_5xx_pct.

    unique_ips is exact; total_bytes ignores NULLs and is NULL when all are.
    """
    status = F.col("status")
    errors_5xx = F.count_if(derive.is_status_between(status, 500, 599))
    requests = F.count(F.lit(1))
    return [
        requests.alias("requests"),
        F.count_distinct("remote_ip").alias("unique_ips"),
        F.sum("bytes").alias("total_bytes"),
        errors_5xx.alias("errors_5xx"),
        F.count_if(derive.is_status_between(status, 400, 499)).alias("errors_4xx"),
        derive.rounded_pct(errors_5xx, requests).alias("error_5xx_pct"),
    ]


def fct_requests_hourly(requests: DataFrame) -> DataFrame:
    """Traffic per UTC hour over the given rows; hours without requests have no row."""
    return (requests
            .groupBy(derive.hour_bucket(F.col("ts")).alias("hour_bucket"))
            .agg(*traffic_aggregates()))


def fct_errors_daily(requests: DataFrame) -> DataFrame:
    """Error responses and affected clients per UTC day, query-free path and status.

    Paths group by exact text. Rows are ordered by error_count descending.
    """
    staged = stage_requests(requests)
    return (error_requests(staged)
            .groupBy(derive.event_date(F.col("ts")).alias("log_date"), "path_clean", "status")
            .agg(F.count(F.lit(1)).alias("error_count"),
                 F.count_distinct("remote_ip").alias("affected_ips"))
            .orderBy(F.desc("error_count"), "log_date", "path_clean", "status"))


def hour_bucket_day(hour_bucket_col: Column) -> Column:
    """The date of an hour_bucket text."""
    return F.to_date(F.substring(hour_bucket_col, 1, 10))
