"""Derived columns used by the staged view, the marts and the reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_BUCKET_FORMAT = "yyyy-MM-dd HH:00:00"

# Rotated access-log file name: <host>/access.log-YYYYMMDD, optionally .gz.
ACCESS_LOG_NAME_PATTERN = r"^(.*)/access\.log-(\d{8})(\.gz)?$"


def path_clean(path: Column) -> Column:
    """The path up to, not including, the first '?'; NULL stays NULL."""
    return F.substring_index(path, "?", 1)


def status_class(status: Column) -> Column:
    """Hundreds digit of the status followed by 'xx'; NULL for a NULL status."""
    return F.concat(F.floor(status / 100).cast("string"), F.lit("xx"))


def hour_bucket(ts: Column) -> Column:
    """The UTC hour of a time as text 'yyyy-MM-dd HH:00:00'."""
    return F.date_format(ts, HOUR_BUCKET_FORMAT)


def event_date(ts: Column) -> Column:
    """UTC date of a time (the session time zone is UTC)."""
    return F.to_date(ts)


def is_status_between(status: Column, low: int, high: int) -> Column:
    return (status >= low) & (status <= high)


def rounded_pct(part: Column, total: Column) -> Column:
    """part * 100 / total, rounded half up to 2 places in exact decimal arithmetic."""
    exact = part.cast("decimal(20,0)") * F.lit(100) / total.cast("decimal(20,0)")
    return F.round(exact, 2).cast("decimal(5,2)")


def file_is_access_log(log_file: Column) -> Column:
    return log_file.rlike(ACCESS_LOG_NAME_PATTERN)


def file_date(log_file: Column) -> Column:
    """Date in a rotated access-log file name; NULL for other names."""
    digits = F.regexp_extract(log_file, ACCESS_LOG_NAME_PATTERN, 2)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def file_base_name(log_file: Column) -> Column:
    """The plain file name: a trailing '.gz' removed."""
    return F.regexp_replace(log_file, r"\.gz$", "")


def file_is_plain(log_file: Column) -> Column:
    return ~log_file.endswith(".gz")


def path_template(path_clean_col: Column) -> Column:
    """Every '/'-separated segment of ASCII digits only replaced with '{n}'."""
    return F.regexp_replace(path_clean_col, r"(?<=/|^)[0-9]+(?=/|$)", "{n}")


def referer_host(referer_col: Column) -> Column:
    """Lower-case host of a scheme://host/... referer; other text unchanged."""
    host = F.regexp_extract(referer_col, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)
    has_scheme = referer_col.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://")
    return F.when(has_scheme, F.lower(host)).otherwise(referer_col)


def day_start(day: dt.date) -> Column:
    """00:00 UTC of a date, whatever the time zone of the driver's machine."""
    return F.lit(day).cast("timestamp")
