"""Jobs on raw log lines: reading, parsing, loss accounting and file reports."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import derive
from accesslens.functions import parse as P
from accesslens.operators import audit as A
from accesslens.operators import files as file_ops
from accesslens.operators import lines as line_ops
from accesslens.operators import parse as parse_ops
from accesslens.operators import levels, patterns, quality
from accesslens.plans.load import MissingLogFileError
from accesslens.plans.tables import AuditTable
from accesslens.session import stored, work_dir
from accesslens.sources.tables import LogTables

log = logging.getLogger(__name__)

DEFAULT_DATE = dt.date(2026, 5, 12)
RANGE_FIRST = dt.date(2026, 5, 1)
RANGE_LAST = dt.date(2026, 5, 28)


def _listing(t: LogTables) -> DataFrame:
    return line_ops.access_log_listing(t.log_files)


def listed_lines(t: LogTables, plain_wins: bool) -> DataFrame:
    """Distinct lines of every listed access-log file, with log_date from the name."""
    listing = _listing(t)
    files = line_ops.pick_copies(listing) if plain_wins else listing
    picked = line_ops.lines_of_files(t.access_lines, files, ["log_date"])
    return line_ops.distinct_lines(picked)


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct (log_file, line_no) line of every file, one trailing CR removed."""
    return line_ops.distinct_lines(LogTables.at(spark, tables_dir).access_lines)


def lines_for_dates(t: LogTables, first: dt.date, last: dt.date, require: bool) -> DataFrame:
    """Lines of each host's picked file for the dates [first, last].

    With ``require`` the job fails with MissingLogFileError when no host has
    a file for the range.
    """
    files = line_ops.files_for_dates(_listing(t), first, last)
    if require and files.limit(1).count() == 0:
        raise MissingLogFileError(f"no access-log file for {first}..{last}")
    picked = line_ops.lines_of_files(t.access_lines, files, ["log_date"])
    return line_ops.distinct_lines(picked).select("log_file", "log_date", "line_no", "line")


def read_log_lines_for_date(spark: SparkSession, tables_dir: str,
                            day: dt.date = DEFAULT_DATE) -> DataFrame:
    """Lines of every host's file for one date (plain copy wins); fails without a file."""
    return lines_for_dates(LogTables.at(spark, tables_dir), day, day, require=True)


def read_log_lines_for_range(spark: SparkSession, tables_dir: str, first: dt.date = RANGE_FIRST,
                             last: dt.date = RANGE_LAST) -> DataFrame:
    """Lines of every host's file for each date of a range; dates without files give none."""
    return lines_for_dates(LogTables.at(spark, tables_dir), first, last, require=False)


def parse_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of every line of every file, keyed by (log_file, line_no)."""
    lines = line_ops.distinct_lines(LogTables.at(spark, tables_dir).access_lines)
    return parse_ops.parse_lines(lines, keep=["log_file", "line_no"])


def file_gate(t: LogTables, max_loss_pct: float = 0.1, plain_wins: bool = False) -> DataFrame:
    """Per listed access-log file: log_date, raw, parsed, loss_pct and passed.

    Files without lines (empty files) get raw 0 and pass.
    """
    listing = _listing(t)
    files = line_ops.pick_copies(listing) if plain_wins else listing
    picked = line_ops.lines_of_files(t.access_lines, files)
    flags = quality.line_flags(picked.select("log_file", "line_no", P.strip_cr(F.col("line"))
                                             .alias("line")))
    per_file = (flags.select("log_file", "line_no", "is_short", "parsed")
                .dropDuplicates(["log_file", "line_no"])
                .groupBy("log_file")
                .agg(F.count_if(~F.col("is_short")).alias("raw"),
                     F.count_if(F.col("parsed")).alias("parsed")))
    counts = (files.select("log_file", "log_date").join(per_file, "log_file", "left")
              .fillna(0, ["raw", "parsed"]))
    return quality.loss_gate(counts, max_loss_pct).select(
        "log_file", "log_date", "raw", "parsed", "loss_pct", "passed")


def parse_loss_gate(spark: SparkSession, tables_dir: str, max_loss_pct: float = 0.1) -> DataFrame:
    """Per listed access-log file (both copies): raw and parsed lines and the 0.1% gate.

    Each file that fails gets a failed row in the audit trail, a copy of the
    landing directory's ``load_runs``.
    """
    t, started = LogTables.at(spark, tables_dir), A.now_utc()
    gate = stored(file_gate(t, max_loss_pct), "gate")
    audit = AuditTable(spark, work_dir(spark, "gate-audit")).create()
    audit.append_frame(t.load_runs)
    rows = audit.new_log()
    for g in gate.where(~F.col("passed")).orderBy("log_file").collect():
        rows.record(g["log_date"], g["log_file"], A.STEP_DQ, A.FAILED, started, raw_lines=g["raw"],
                    parsed_lines=g["parsed"], error=f"parse loss {g['loss_pct']:.3f}% > {max_loss_pct}%")
    audit.append(rows)
    return gate


def parse_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed access-log file (both copies): a 'raw' and a 'parsed' count row."""
    return quality.labelled_counts(file_gate(LogTables.at(spark, tables_dir)))


def _all_lines(t: LogTables) -> DataFrame:
    return line_ops.distinct_lines(t.access_lines)


def quarantine_unparsed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the counted lines whose timestamp does not parse, with the reason, to a table; returns it."""
    return stored(quality.quarantine(_all_lines(LogTables.at(spark, tables_dir))), "quarantine")


def parse_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: all lines split into short, no_timestamp, bad_timestamp and parsed."""
    t = LogTables.at(spark, tables_dir)
    flags = quality.line_flags(t.access_lines.select(
        "log_file", "line_no", P.strip_cr(F.col("line")).alias("line")))
    facts = (flags.select("log_file", "line_no", "is_short", "has_ts_text", "parsed")
             .dropDuplicates(["log_file", "line_no"]))
    lost = ~F.col("is_short") & ~F.col("parsed")
    return (facts.groupBy("log_file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("is_short")).alias("short"),
                 F.count_if(lost & ~F.col("has_ts_text")).alias("no_timestamp"),
                 F.count_if(lost & F.col("has_ts_text")).alias("bad_timestamp"),
                 F.count_if(F.col("parsed")).alias("parsed")))


def listed_records(t: LogTables, plain_wins: bool) -> DataFrame:
    """Parsed records of the listed access-log files, with log_file, line_no and log_date."""
    return parse_ops.parse_lines(listed_lines(t, plain_wins),
                                 keep=["log_file", "line_no", "log_date"])


def dedup_requests(spark: SparkSession, tables_dir: str, on_duplicate: str = "drop") -> DataFrame:
    """One request per (line_hash, ts) over every listed access-log file, both copies.

    The number of removed duplicates is logged; ``on_duplicate='fail'`` raises
    ValueError with it instead.
    """
    t = LogTables.at(spark, tables_dir)
    listing = _listing(t)
    lines = line_ops.lines_of_files(t.access_lines, listing).select(
        "log_file", "line_no", P.strip_cr(F.col("line")).alias("line"))
    records = parse_ops.parse_lines(lines)
    dups = parse_ops.duplicate_count(records)
    if dups and on_duplicate == "fail":
        raise parse_ops.DuplicateRecordsError(f"{dups} duplicate records")
    log.info("removed %d duplicate records", dups)
    return parse_ops.dedup_requests(records)


def conform_request_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed file (plain copy wins): records breaking width or NOT NULL rules."""
    t = LogTables.at(spark, tables_dir)
    files = line_ops.pick_copies(_listing(t)).select("log_file")
    per_file = quality.conform_report(listed_records(t, plain_wins=True))
    return (files.join(per_file, "log_file", "left")
            .fillna(0, ["rows", "wide_ip", "wide_method", "null_keys"])
            .withColumn("ok", (F.col("wide_ip") == 0) & (F.col("wide_method") == 0)
                        & (F.col("null_keys") == 0))
            .select("log_file", "rows", "wide_ip", "wide_method", "null_keys", "ok"))


def load_row_count(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DATE) -> DataFrame:
    """The number of staged records of the date's picked files, before de-duplication."""
    t = LogTables.at(spark, tables_dir)
    lines = lines_for_dates(t, day, day, require=False)
    n = parse_ops.parse_lines(lines).agg(F.count(F.lit(1)).alias("rows"))
    return n.select(F.lit(day).alias("log_date"), "rows")


def duplicate_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines that repeat the exact text of an earlier line of the file."""
    return file_ops.duplicate_lines_by_file(_all_lines(LogTables.at(spark, tables_dir)))


def redelivered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: rows delivered more than once with the same line number."""
    return file_ops.redelivered_rows(LogTables.at(spark, tables_dir).access_lines)


def cross_midnight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed access-log file (both copies): records dated off the file's date."""
    t = LogTables.at(spark, tables_dir)
    listing = _listing(t)
    lines = line_ops.lines_of_files(t.access_lines, listing)
    facts = file_ops.line_facts(lines, parse_ops.MIN_LINE_CHARS, P.MAX_LINE_BYTES)
    return file_ops.cross_midnight_records(facts, listing)


def host_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and file date: lines delivered, records parsed and bytes served."""
    t = LogTables.at(spark, tables_dir)
    listing = _listing(t)
    lines = line_ops.lines_of_files(t.access_lines, line_ops.pick_copies(listing))
    facts = file_ops.line_facts(lines, parse_ops.MIN_LINE_CHARS, P.MAX_LINE_BYTES)
    return file_ops.host_daily_volume(facts, listing)


def referer_sources_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and referring host: de-duplicated requests, from the raw lines."""
    t = LogTables.at(spark, tables_dir)
    lines = t.access_lines.select(P.strip_cr(F.col("line")).alias("line"))
    recs = file_ops.referer_requests(lines).distinct()
    return (recs.groupBy(F.to_date("ts").alias("log_date"),
                         derive.referer_host(F.col("referer")).alias("referer_host"))
            .agg(F.count(F.lit(1)).alias("requests")))


def late_file_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access-log files that landed after the load's wait window for their date."""
    return file_ops.late_file_arrivals(_listing(LogTables.at(spark, tables_dir)))


def file_landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host: how long after the end of their day access-log files land."""
    return file_ops.file_landing_lag(_listing(LogTables.at(spark, tables_dir)))


def missing_log_days(spark: SparkSession, tables_dir: str, first: dt.date = RANGE_FIRST,
                     last: dt.date = RANGE_LAST) -> DataFrame:
    """(host, date) pairs of the range without any access-log file in the listing."""
    t = LogTables.at(spark, tables_dir)
    return file_ops.missing_log_days(t.log_files, _listing(t), first, last)


def host_error_rates_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per front-end host and UTC hour: requests, 4xx and 5xx errors and the error rate.

    Built from the raw lines, since the request table has no host; a request
    counts once per host whichever copy of a file delivered it.
    """
    t = LogTables.at(spark, tables_dir)
    lines = t.access_lines.select(F.substring_index("log_file", "/", 1).alias("host"),
                                  P.strip_cr(F.col("line")).alias("line"))
    recs = (parse_ops.parse_lines(lines, keep=["host"])
            .select("host", "line_hash", "ts", "status").distinct())
    status = F.col("status")
    return (recs.groupBy("host", derive.hour_bucket(F.col("ts")).alias("hour_bucket"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(derive.is_status_between(status, 400, 499)).alias("errors_4xx"),
                 F.count_if(derive.is_status_between(status, 500, 599)).alias("errors_5xx"))
            .withColumn("error_rate",
                        (F.col("errors_4xx") + F.col("errors_5xx")) / F.col("requests")))


def request_latency_by_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and query-free path: request-time count, mean, max and
    approximate p50/p95/p99 (seconds), over lines that carry a request time.

    Requests count once per (line_hash, ts); quantiles merge fixed-size
    summaries, so a hot path needs no more memory than a quiet one.
    """
    t = LogTables.at(spark, tables_dir)
    lines = t.access_lines.select(P.strip_cr(F.col("line")).alias("line"))
    timed = (parse_ops.counted_lines(lines)
             .select(P.line_hash(F.col("line")).alias("line_hash"), P.ts_utc(F.col("line")).alias("ts"),
                     derive.path_clean(P.path(F.col("line"))).alias("path_clean"),
                     P.request_time(F.col("line")).alias("seconds"))
             .where(F.col("ts").isNotNull() & F.col("seconds").isNotNull())
             .distinct())
    q = F.percentile_approx("seconds", [0.5, 0.95, 0.99], 10_000)
    return (timed.groupBy(F.to_date("ts").alias("log_date"), "path_clean")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("seconds").alias("mean_seconds"),
                 F.max("seconds").alias("max_seconds"), q.alias("_q"))
            .select("log_date", "path_clean", "n", "mean_seconds", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"), "max_seconds"))


def host_traffic_level_shifts(spark: SparkSession, tables_dir: str, first: dt.date = RANGE_FIRST,
                              weeks: int = 4) -> DataFrame:
    """The periods in which each host's traffic kept one level."""
    host = F.substring_index("log_file", "/", 1).alias("host")
    return levels.level_shifts(parse_access_lines(spark, tables_dir).select(host, "line_hash", "ts"), first, weeks)


def unparsed_line_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counted lines that the parser drops, sorted into patterns of common words."""
    return patterns.line_patterns(quality.quarantine(_all_lines(LogTables.at(spark, tables_dir))))
