"""Reports on the landing directory and on the lines of each file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions import parse as P
from accesslens.operators.lines import pick_copies
from accesslens.operators.parse import counted_lines

# The load of date D starts at D+1 02:30 UTC and waits up to 3 hours.
LOAD_START = dt.timedelta(hours=2, minutes=30)
LOAD_WAIT = dt.timedelta(hours=3)


def _day_end(log_date: Column) -> Column:
    return F.to_timestamp(F.date_add(log_date, 1))


def _hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def wait_deadline(log_date: Column) -> Column:
    """End of the daily load's wait window for a file date: D+1 05:30 UTC."""
    minutes = int((LOAD_START + LOAD_WAIT).total_seconds() // 60)
    return _day_end(log_date) + F.make_dt_interval(mins=F.lit(minutes))


def late_file_arrivals(listing: DataFrame) -> DataFrame:
    """Listed access-log files that landed strictly after their wait deadline."""
    deadline = wait_deadline(F.col("log_date"))
    return (listing.where(F.col("modified_at") > deadline)
            .select("log_file", "host", "log_date", "modified_at",
                    _hours_between(F.col("modified_at"), deadline).alias("hours_late")))


def file_landing_lag(listing: DataFrame) -> DataFrame:
    """Per host: files, mean and max hours after the end of their day, late files."""
    lag = _hours_between(F.col("modified_at"), _day_end(F.col("log_date")))
    late = F.col("modified_at") > wait_deadline(F.col("log_date"))
    return (listing.groupBy("host")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.avg(lag).alias("mean_lag_hours"),
                 F.max(lag).alias("max_lag_hours"),
                 F.count_if(late).alias("late_files")))


def missing_log_days(log_files: DataFrame, listing: DataFrame, first: dt.date,
                     last: dt.date) -> DataFrame:
    """(host, date) pairs of [first, last] with neither a plain nor a .gz access log.

    Hosts are all hosts of the listing; each host's dates are generated from
    the range parameters, then the present pairs are removed.
    """
    days = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))
    expected = log_files.select("host").distinct().select("host", F.explode(days).alias("log_date"))
    present = listing.select("host", "log_date").distinct()
    return expected.join(present, ["host", "log_date"], "left_anti")


def redelivered_rows(access_lines: DataFrame) -> DataFrame:
    """Per file with a re-delivered line number: rows, line numbers and extra rows."""
    per_line = access_lines.groupBy("log_file", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return (per_line.groupBy("log_file")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("line_numbers"),
                 F.max("n").alias("_most"))
            .where(F.col("_most") > 1)
            .withColumn("extra_rows", F.col("rows") - F.col("line_numbers"))
            .drop("_most"))


def duplicate_lines_by_file(lines: DataFrame) -> DataFrame:
    """Per file: line numbers, distinct texts and lines repeating an earlier text.

    ``lines`` holds one row per (log_file, line_no) with the CR already removed.
    """
    return (lines.groupBy("log_file")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("line").alias("distinct_lines"))
            .withColumn("duplicate_lines", F.col("lines") - F.col("distinct_lines")))


def line_facts(access_lines: DataFrame, min_chars: int, max_line_bytes: int) -> DataFrame:
    """Per distinct (log_file, line_no): parsed flag, ts and bytes of the line.

    The facts are computed before de-duplication (every copy has the same
    text), so only the narrow fact columns are shuffled, not the lines.
    """
    line = P.strip_cr(F.col("line"))
    counted = line.isNotNull() & (F.length(line) > min_chars)
    ts = F.when(counted, P.ts_utc(line, max_line_bytes))
    facts = access_lines.select(
        "log_file", "line_no", ts.alias("ts"),
        F.when(ts.isNotNull(), P.body_bytes(line)).alias("bytes"))
    return facts.dropDuplicates(["log_file", "line_no"])


def cross_midnight_records(facts: DataFrame, files: DataFrame) -> DataFrame:
    """Per (file, UTC date of records) where the date differs from the file's date."""
    per_day = (facts.where(F.col("ts").isNotNull())
               .groupBy("log_file", F.to_date("ts").alias("event_date"))
               .agg(F.count(F.lit(1)).alias("rows")))
    return (per_day.join(files.select("log_file", "log_date"), "log_file")
            .where(F.col("event_date") != F.col("log_date"))
            .select("log_file", "log_date", "event_date", "rows"))


def host_daily_volume(facts: DataFrame, files: DataFrame) -> DataFrame:
    """Per (host, file date): lines, parsed records and their bytes; empty files give 0."""
    per_file = (facts.groupBy("log_file")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count("ts").alias("records"),
                     F.sum("bytes").alias("total_bytes")))
    return (pick_copies(files).select("log_file", "host", "log_date")
            .join(per_file, "log_file", "left")
            .groupBy("host", "log_date")
            .agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
                 F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
                 F.sum("total_bytes").alias("total_bytes")))


def referer_requests(lines: DataFrame) -> DataFrame:
    """Counted, parsed lines as (line_hash, ts, referer)."""
    line = F.col("line")
    return (counted_lines(lines)
            .select(P.line_hash(line).alias("line_hash"), P.ts_utc(line).alias("ts"),
                    P.referer(line).alias("referer"))
            .where(F.col("ts").isNotNull()))
