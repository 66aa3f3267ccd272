"""Jobs that write: staging, archive, request-table replacement, marts and loads.

Each job works in a fresh folder under the session's checkpoint directory:
the request table and audit trail start as copies of the landing
directory's ``request_log`` and ``load_runs``, and the job returns what it
wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.config import LoadConfig
from accesslens.jobs.lines import RANGE_FIRST, RANGE_LAST, DEFAULT_DATE
from accesslens.operators import audit as A
from accesslens.operators import lines as line_ops
from accesslens.operators import parse as parse_ops
from accesslens.operators.quality import ConformError
from accesslens.plans.load import LogLoader, file_lines, file_records, gate_files
from accesslens.plans.archive import relayout_by_hour
from accesslens.plans.privacy import erase_clients, mask_clients_before
from accesslens.plans.tables import (AuditTable, MartTables, create_log_tables, create_managed_requests, drop_days_before,
                                     seed_table)
from accesslens.session import stored, work_dir
from accesslens.sinks.parquet import write_dated
from accesslens.sources.staged import read_by_hour, read_staged
from accesslens.sources.tables import LogTables
from accesslens.sources.text import TextLogs

log = logging.getLogger(__name__)

DAILY_LOAD_DATE = dt.date(2026, 5, 6)
STALE_FIRST = dt.date(2026, 5, 1)
STALE_LAST = dt.date(2026, 5, 3)


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _loader(spark: SparkSession, tables_dir: str, name: str,
            cfg: LoadConfig | None = None, logs: TextLogs | None = None) -> LogLoader:
    t = LogTables.at(spark, tables_dir)
    root = work_dir(spark, name)
    cfg = cfg or LoadConfig(archive_root=f"{root}/archive")
    loader = LogLoader(spark, logs or t, root, cfg)
    seed_table(loader.requests, t.request_log)
    loader.audit.append_frame(t.load_runs)
    return loader


def _picked_files(t: LogTables) -> DataFrame:
    return line_ops.pick_copies(line_ops.access_log_listing(t.log_files)).select(
        "log_file", "log_date")


def stage_all(spark: SparkSession, t: LogTables, staging_root: str, cfg: LoadConfig) -> None:
    """Stages the records of every listed access-log file (plain copy wins)."""
    files = _picked_files(t)
    dates = [r["log_date"] for r in files.select("log_date").distinct().collect()]
    write_dated(file_records(file_lines(t.access_lines, files), cfg), staging_root, cfg, dates)


def parse_log_file_to_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages every listed access-log file as Parquet by file date and status.

    Returns the staged records read back and logs the raw and parsed lines of
    each file.
    """
    t, cfg = LogTables.at(spark, tables_dir), LoadConfig()
    root = f"{work_dir(spark, 'staging')}/staging"
    stage_all(spark, t, root, cfg)
    for g in gate_files(t.access_lines, _picked_files(t), cfg).select("log_file", "raw", "parsed").collect():
        log.info("%s: %d raw lines, %d parsed", *g)
    return read_staged(spark, root)


def read_staged_parquet(spark: SparkSession, tables_dir: str,
                        day: dt.date | None = None) -> DataFrame:
    """The staged tree of every access-log date read back with declared types."""
    t, cfg = LogTables.at(spark, tables_dir), LoadConfig()
    root = f"{work_dir(spark, 'staged-read')}/staging"
    stage_all(spark, t, root, cfg)
    return read_staged(spark, root, day)


def passing_files(t: LogTables, files: DataFrame, cfg: LoadConfig) -> DataFrame:
    """The files of ``files`` that pass the parse-loss gate."""
    return stored(gate_files(t.access_lines, files, cfg).where("passed").select("log_file", "log_date"), "passing")


def archive_staged_day(spark: SparkSession, tables_dir: str,
                       dates: list[dt.date] | None = None) -> DataFrame:
    """Archives the staged records of passing files under <root>/date=YYYY-MM-DD/.

    One row per archived date with the archive path and its record count;
    a 'gcs' audit row is appended per archived file.
    """
    loader = _loader(spark, tables_dir, "archive")
    t, cfg = loader.tables, loader.cfg
    files = _picked_files(t)
    if dates is not None:
        files = files.where(F.col("log_date").isin(dates))
    started = A.now_utc()
    passing = passing_files(t, files, cfg)
    records = file_records(file_lines(t.access_lines, passing), cfg)
    base = cfg.archive_base()
    archived = [r["log_date"] for r in passing.select("log_date").distinct().collect()]
    write_dated(records, base, cfg, archived)
    audit = loader.audit.new_log()
    for r in passing.collect():
        audit.record(r["log_date"], r["log_file"], A.STEP_ARCHIVE, A.SUCCESS, started,
                     gcs_path=f"{base}/date={r['log_date'].isoformat()}/")
    loader.audit.append(audit)
    counts = (read_staged(spark, base).groupBy("date").agg(F.count(F.lit(1)).alias("rows")))
    return (passing.select(F.col("log_date").alias("date")).distinct()
            .join(counts, "date", "left").fillna(0, ["rows"])
            .select(F.col("date").alias("log_date"),
                    F.concat(F.lit(f"{base}/date="), F.col("date").cast("string"), F.lit("/"))
                    .alias("archive_path"), "rows"))


def new_file_records(t: LogTables, cfg: LoadConfig) -> DataFrame:
    """De-duplicated request rows of every passing listed access-log file."""
    listing = line_ops.access_log_listing(t.log_files).select("log_file", "log_date")
    passing = passing_files(t, listing, cfg)
    lines = file_lines(t.access_lines, passing)
    return parse_ops.dedup_requests(parse_ops.parse_lines(lines, cfg.min_line_chars,
                                                          cfg.max_line_bytes))


def _replace_from_files(loader: LogLoader, days: list[dt.date]) -> LogLoader:
    """Replaces ``days`` with the records of all passing files, or none of them if a record breaks the table's rules."""
    started = A.now_utc()
    audit = loader.audit.new_log()
    try:
        rows = loader.requests.replace_days(new_file_records(loader.tables, loader.cfg), days)
        outcome = {d: {"status": A.SUCCESS, "mysql_rows": rows[d]} for d in days}
    except ConformError as err:
        outcome = {d: {"status": A.FAILED, "error": str(err)[:1000]} for d in days}
    for d, result in outcome.items():
        audit.record(d, f"request_table/event_date={d.isoformat()}", A.STEP_LOAD, started_at=started, **result)
    loader.audit.append(audit)
    return loader


def replace_day_in_request_table(spark: SparkSession, tables_dir: str,
                                 days: list[dt.date] | None = None) -> DataFrame:
    """Replaces the given days of the request table with records of the current files.

    If one of these records breaks the table's rules, the table stays as it is
    and the audit trail says why.
    """
    loader = _loader(spark, tables_dir, "replace-days")
    return _replace_from_files(loader, days or _days(STALE_FIRST, STALE_LAST)).requests.read()


def rebuild_marts(spark: SparkSession, tables_dir: str,
                  names: tuple[str, ...] = MartTables.NAMES) -> DataFrame:
    """Rebuilds the named marts in full from the request table; one row per mart."""
    t = LogTables.at(spark, tables_dir)
    root = work_dir(spark, "marts")
    marts = MartTables(spark, f"{root}/marts")
    started = A.now_utc()
    counts = marts.rebuild(t.request_log, names)
    audit = AuditTable(spark, f"{root}/load_runs").create()
    audit.append_frame(t.load_runs)
    rows = audit.new_log()
    rows.record(dt.date.today(), ",".join(names), A.STEP_MARTS, A.SUCCESS, started)
    audit.append(rows)
    return spark.createDataFrame(sorted(counts.items()), "mart string, rows bigint")


def refresh_marts_for_days(spark: SparkSession, tables_dir: str,
                           days: list[dt.date] | None = None) -> DataFrame:
    """Replaces stale days, refreshes only those days in both marts, returns the hourly mart."""
    loader = _loader(spark, tables_dir, "refresh-marts")
    days = days or _days(STALE_FIRST, STALE_LAST)
    loader.marts.rebuild(loader.requests.read())
    _replace_from_files(loader, days)
    loader.marts.refresh_days(loader.requests.read(), days)
    return loader.marts.read_hourly()


def create_log_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Creates the request and audit tables if absent, seeds them from the landing
    directory's request table and audit trail, registers them in the session
    catalog, and lists them with their partitions and rows.

    Creating them a second time leaves them as they are.
    """
    t = LogTables.at(spark, tables_dir)
    root = work_dir(spark, "create-tables")
    database = "accesslens_" + root.rsplit("-", 1)[-1]
    requests, audit = create_log_tables(spark, root, database)
    seed_table(requests, t.request_log)
    audit.append_frame(t.load_runs)
    create_log_tables(spark, root, database)
    spark.sql(f"ALTER TABLE {database}.request_log RECOVER PARTITIONS")
    parts = spark.sql(f"SHOW PARTITIONS {database}.request_log").count()
    rows = [(f"{database}.request_log", requests.path, parts,
             spark.table(f"{database}.request_log").count()),
            (f"{database}.load_runs", audit.path, 0, spark.table(f"{database}.load_runs").count())]
    return spark.createDataFrame(rows, "table string, path string, partitions bigint, rows bigint")


def expire_old_partitions(spark: SparkSession, tables_dir: str,
                          cutoff: dt.date = dt.date(2026, 4, 24)) -> DataFrame:
    """Drops request-table days before the cutoff; row counts of the remaining days."""
    table = create_managed_requests(LogTables.at(spark, tables_dir).request_log, work_dir(spark, "expire"))
    for day in drop_days_before(spark, table, cutoff):
        log.info("%s: dropped", day)
    return spark.table(table).groupBy("event_date").agg(F.count(F.lit(1)).alias("rows"))


def mask_old_client_addresses(spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2026, 4, 24),
                              key: str | None = None) -> DataFrame:
    """Masks the clients' addresses on all days before the cutoff; returns the request table afterwards."""
    loader = _loader(spark, tables_dir, "mask")
    mask_clients_before(loader.requests, cutoff, key)
    return loader.requests.read()


def erase_client_history(spark: SparkSession, clients: DataFrame, archive: str, tables_dir: str) -> DataFrame:
    """Erases the clients' records from the request table, the marts and the archive; what each day lost and kept."""
    loader = _loader(spark, tables_dir, "erase")
    loader.marts.rebuild(loader.requests.read())
    return erase_clients(spark, clients, loader.requests, loader.marts, archive, loader.cfg)


def relayout_archive_by_hour(spark: SparkSession, archive: str) -> DataFrame:
    """Rewrites the archive to one file per date and hour; returns its records with both."""
    relayout_by_hour(spark, archive)
    return read_by_hour(spark, archive)


def daily_log_load(spark: SparkSession, tables_dir: str, day: dt.date = DAILY_LOAD_DATE) -> DataFrame:
    """Loads one day's files from all hosts; returns the request table afterwards."""
    loader = _loader(spark, tables_dir, "daily-load")
    loader.load_dates(day, day, require_files=True)
    return loader.requests.read()


def backfill_log_load(spark: SparkSession, tables_dir: str, first: dt.date = RANGE_FIRST,
                      last: dt.date = RANGE_LAST) -> DataFrame:
    """Loads a range of dates in one job; returns the request table afterwards."""
    loader = _loader(spark, tables_dir, "backfill")
    loader.load_dates(first, last, require_files=False)
    return loader.requests.read()


def load_text_logs(spark: SparkSession, logs: TextLogs, tables_dir: str, first: dt.date = RANGE_FIRST,
                   last: dt.date = RANGE_LAST) -> DataFrame:
    """Loads a directory's text log files of a range of dates; returns the request table afterwards."""
    loader = _loader(spark, tables_dir, "text-load", logs=logs)
    loader.load_dates(first, last, require_files=False)
    return loader.requests.read()


def restore_requests_from_archive(spark: SparkSession, archive: str, tables_dir: str, first: dt.date = RANGE_FIRST,
                                  last: dt.date = RANGE_LAST) -> DataFrame:
    """Rebuilds a range of request-table days from archived records alone; returns the table afterwards."""
    loader = _loader(spark, tables_dir, "restore")
    for day, rows in sorted(loader.restore_days(archive, _days(first, last)).items()):
        log.info("%s: %d rows restored", day, rows)
    return loader.requests.read()


def append_audit_rows(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_DATE) -> DataFrame:
    """Appends parse and failed-gate audit rows for a date's files; returns them."""
    t, cfg = LogTables.at(spark, tables_dir), LoadConfig()
    audit = AuditTable(spark, f"{work_dir(spark, 'audit')}/load_runs").create()
    audit.append_frame(t.load_runs)
    files = line_ops.files_for_dates(line_ops.access_log_listing(t.log_files), day, day)
    started = A.now_utc()
    gate = gate_files(t.access_lines, files, cfg).collect()
    rows = audit.new_log()
    for g in gate:
        rows.record(day, g["log_file"], A.STEP_PARSE, A.SUCCESS, started,
                   raw_lines=g["raw"], parsed_lines=g["parsed"])
    for g in gate:
        if not g["passed"]:
            rows.record(day, g["log_file"], A.STEP_DQ, A.FAILED, started,
                       raw_lines=g["raw"], parsed_lines=g["parsed"],
                       error=f"parse loss {g['loss_pct']:.3f}% > {cfg.max_loss_pct}%")
    return audit.append(rows)


def reconcile_loaded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: request-table rows against the current files' records."""
    t, cfg = LogTables.at(spark, tables_dir), LoadConfig()
    table = t.request_log.select("line_hash", "ts", "event_date").withColumn("in_table", F.lit(1))
    files = (new_file_records(t, cfg).select("line_hash", "ts", "event_date")
             .withColumn("in_files", F.lit(1)))
    both = table.join(files, ["line_hash", "ts", "event_date"], "full_outer")
    return (both.groupBy("event_date")
            .agg(F.count("in_table").alias("table_rows"), F.count("in_files").alias("file_rows"),
                 F.count_if(F.col("in_table").isNull()).alias("missing"),
                 F.count_if(F.col("in_files").isNull()).alias("extra"))
            .withColumn("in_sync", (F.col("missing") == 0) & (F.col("extra") == 0)))

