"""Whole loads: parse, gate, stage, archive, replace touched days, marts, audit.

A load takes a set of rotated access-log files (one date, a date range, or
the files that just landed) and publishes the ones that pass the parse-loss
gate. Every UTC day touched by a published file is rebuilt from the
de-duplicated records of all source files dated that day, so loading dates
in any order, or twice, gives the same table.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from accesslens.config import LoadConfig
from accesslens.functions import derive
from accesslens.functions import parse as P
from accesslens.operators import audit as A
from accesslens.operators import lines as line_ops
from accesslens.operators import parse as parse_ops
from accesslens.operators import quality
from accesslens.operators.joins import join_lookup
from accesslens.plans.tables import AuditTable, MartTables, RequestTable, _exists
from accesslens.sinks.parquet import write_dated
from accesslens.sources.staged import read_staged
from accesslens.sources.tables import LogTables
from accesslens.sources.text import TextLogs

log = logging.getLogger(__name__)


class MissingLogFileError(FileNotFoundError):
    """No host has a rotated access-log file for a requested date."""


@dataclass
class LoadResult:
    """What a load did: the gate per file, touched days, archive paths, audit rows."""

    gate: list[Row] = field(default_factory=list)
    touched_days: list[dt.date] = field(default_factory=list)
    missing_dates: list[dt.date] = field(default_factory=list)
    archive_paths: dict[dt.date, str] = field(default_factory=dict)
    failed_files: list[str] = field(default_factory=list)
    loaded_rows: int = 0
    marts: dict[str, int] = field(default_factory=dict)
    audit: DataFrame | None = None


def file_lines(access_lines: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct lines (CR removed) of ``files`` (log_file, log_date)."""
    picked = line_ops.lines_of_files(access_lines, files.select("log_file", "log_date"),
                                     ["log_date"])
    return line_ops.distinct_lines(picked)


def gate_files(access_lines: DataFrame, files: DataFrame, cfg: LoadConfig, staged: DataFrame | None = None) -> DataFrame:
    """Per file of ``files`` (log_file, log_date): the loss gate and the width checks.

    Columns: log_file, log_date, raw, parsed, wide_ip, wide_method, first_ts,
    last_ts, days (the UTC dates of its records; a file spans a few), loss_pct,
    passed and ok. The line facts are computed before the
    de-duplication of re-delivered lines, so only narrow facts are shuffled.
    ``first_ts``/``last_ts`` bound the file's record times, which lets a load
    skip files that cannot hold records of the days it rebuilds. Empty files
    pass and are ok.

    With ``staged``, the records already parsed from these files, the lines are
    only counted and not parsed again.
    """
    picked = line_ops.lines_of_files(access_lines, files.select("log_file"))
    line = P.strip_cr(F.col("line"))
    counted = line.isNotNull() & (F.length(line) > cfg.min_line_chars)
    if staged is not None:
        kept = [c for c in picked.columns if c in ("log_file", "line_no")]
        raw = (line_ops.once_per_line(picked.select(*kept, counted.alias("counted")))
               .groupBy("log_file").agg(F.count_if("counted").alias("raw")))
        return _gated(files, raw.join(_staged_counts(staged), "log_file", "left"), cfg)
    ts = F.when(counted, P.ts_utc(line, cfg.max_line_bytes))
    facts = line_ops.once_per_line(picked.select(
        "log_file", *[c for c in picked.columns if c == "line_no"], counted.alias("counted"), ts.alias("ts"),
        (F.length(P.remote_ip(line)) > quality.MAX_IP_CHARS).alias("wide_ip"),
        (F.length(P.method(line)) > quality.MAX_METHOD_CHARS).alias("wide_method")))
    parsed = F.col("ts").isNotNull()
    counts = (facts.groupBy("log_file")
              .agg(F.count_if("counted").alias("raw"), F.count_if(parsed).alias("parsed"),
                   F.count_if(parsed & F.col("wide_ip")).alias("wide_ip"),
                   F.count_if(parsed & F.col("wide_method")).alias("wide_method"),
                   F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                   F.array_sort(F.collect_set(F.to_date("ts"))).alias("days")))
    return _gated(files, counts, cfg)


def _staged_counts(staged: DataFrame) -> DataFrame:
    """Per log_file of parsed records the columns of ``gate_files`` that come from records."""
    # Days are counted first: few rows are then left to collect a file's days from.
    per_day = (staged.groupBy("log_file", F.to_date("ts").alias("day"))
               .agg(F.count(F.lit(1)).alias("parsed"),
                    F.count_if(F.length("remote_ip") > quality.MAX_IP_CHARS).alias("wide_ip"),
                    F.count_if(F.length("method") > quality.MAX_METHOD_CHARS).alias("wide_method"),
                    F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    return (per_day.groupBy("log_file")
            .agg(*(F.sum(c).alias(c) for c in ("parsed", "wide_ip", "wide_method")),
                 F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
                 F.array_sort(F.collect_set("day")).alias("days")))


def _gated(files: DataFrame, counts: DataFrame, cfg: LoadConfig) -> DataFrame:
    """``files`` with their counts, the loss gate and the width checks."""
    per_file = (files.select("log_file", "log_date").join(counts, "log_file", "left")
                .fillna(0, ["raw", "parsed", "wide_ip", "wide_method"]))
    return (quality.loss_gate(per_file, cfg.max_loss_pct)
            .withColumn("ok", (F.col("wide_ip") == 0) & (F.col("wide_method") == 0)))


def file_records(lines: DataFrame, cfg: LoadConfig) -> DataFrame:
    """Parsed records of the lines with log_file and the file's date as ``date``."""
    recs = parse_ops.parse_lines(lines, cfg.min_line_chars, cfg.max_line_bytes,
                                 keep=["log_file", "log_date"])
    return recs.withColumnRenamed("log_date", "date")


class FileIndex:
    """Line statistics per file version, computed once and reused by later loads.

    A version is (log_file, size_bytes, modified_at) as listed; a file that
    lands again with another size or time is measured again. The statistics
    (raw and parsed lines, width violations, first and last record time and
    record days) let a load decide which other files can hold records of the
    days it rebuilds without reading them again. One writer at a time.
    """

    KEYS = ["log_file", "size_bytes", "modified_at", "min_chars", "max_bytes"]
    SCHEMA = ("log_file string, size_bytes bigint, modified_at timestamp, min_chars int, "
              "max_bytes bigint, raw bigint, parsed bigint, wide_ip bigint, wide_method bigint, "
              "first_ts timestamp, last_ts timestamp, days array<date>")

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        if not _exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)

    def stats(self, tables: LogTables | TextLogs, files: DataFrame, cfg: LoadConfig,
              staged: DataFrame | None = None) -> DataFrame:
        """Gate columns (as ``gate_files``) for ``files`` with log_file, log_date,
        size_bytes and modified_at; files missing from the index are measured
        and added first, from their ``staged`` records if these are given."""
        versions = files.select(
            "log_file", "log_date", "size_bytes", "modified_at",
            F.lit(cfg.min_line_chars).alias("min_chars"),
            F.lit(cfg.max_line_bytes).cast("bigint").alias("max_bytes"))
        todo = versions.join(self.read().select(*self.KEYS), self.KEYS, "left_anti")
        if todo.limit(1).count():
            fresh = gate_files(tables.lines_of(todo), todo.select("log_file", "log_date"), cfg, staged)
            (todo.join(fresh.drop("log_date"), "log_file")
             .select(*[c.split()[0] for c in self.SCHEMA.split(", ")])
             .write.mode("append").parquet(self.path))
        counts = versions.join(self.read(), self.KEYS).select(
            "log_file", "log_date", "raw", "parsed", "wide_ip", "wide_method", "first_ts",
            "last_ts", "days")
        return (quality.loss_gate(counts, cfg.max_loss_pct)
                .withColumn("ok", (F.col("wide_ip") == 0) & (F.col("wide_method") == 0)))


class ArchiveDays:
    """Which record days each date of an archive holds; a file's date and its records' days may differ.

    A load that rebuilds a few days then opens only the dates that have records
    of them. Dates that other jobs archived are not listed and always opened.
    One writer at a time.
    """

    SCHEMA = "date date, day date"

    def __init__(self, spark: SparkSession, path: str, archive: str | None):
        self.spark = spark
        self.path = path
        self.archive = archive

    def read(self) -> DataFrame:
        if not _exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(self.path)

    def add(self, days: dict[dt.date, set[dt.date]]) -> None:
        """Lists the record days of dates that are about to be archived; a date without records has none."""
        known = {tuple(r) for r in self.read().where(F.col("date").isin(list(days))).distinct().collect()}
        listed = {date for date, _ in known}
        new = {(date, day) for date, found in days.items() for day in found or {None}
               if date in listed or not _exists(self.spark, f"{self.archive}/date={date.isoformat()}")} - known
        if new:
            self.spark.createDataFrame(list(new), self.SCHEMA).coalesce(1).write.mode("append").parquet(self.path)

    def dates_without(self, days: list[dt.date]) -> list[dt.date]:
        """The listed dates that hold no record of ``days``."""
        has = F.max(F.coalesce(F.col("day").isin(days), F.lit(False)))
        return [r["date"] for r in self.read().groupBy("date").agg(has.alias("has")).where("not has").collect()]


class LogLoader:
    """Loads rotated access-log files into a request table under ``root``.

    ``root`` holds the request table, the marts, the audit table and the
    staging area; the archive lives at ``cfg.archive_base()`` when set.
    """

    def __init__(self, spark: SparkSession, tables: LogTables | TextLogs, root: str,
                 cfg: LoadConfig = LoadConfig()):
        self.spark = spark
        self.tables = tables
        self.cfg = cfg
        root = root.rstrip("/")
        self.root = root
        self.requests = RequestTable(spark, f"{root}/request_table").create()
        self.audit = AuditTable(spark, f"{root}/load_runs").create()
        self.marts = MartTables(spark, f"{root}/marts")
        self.file_index = FileIndex(spark, f"{root}/file_index")
        self.archive_days = ArchiveDays(spark, f"{root}/archive_days", cfg.archive_base())
        self.staging_root = f"{root}/staging"

    # -- choosing files -------------------------------------------------
    def listing(self) -> DataFrame:
        return line_ops.access_log_listing(self.tables.log_files)

    def files_for(self, first: dt.date, last: dt.date) -> DataFrame:
        return line_ops.files_for_dates(self.listing(), first, last)

    # -- the load -------------------------------------------------------
    def load_dates(self, first: dt.date, last: dt.date, require_files: bool) -> LoadResult:
        """Loads every host's file for each date of [first, last]."""
        files = self.files_for(first, last).select("log_file", "log_date", "size_bytes",
                                                   "modified_at")
        file_rows = files.collect()
        dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
        with_files = {r["log_date"] for r in file_rows}
        missing = [d for d in dates if d not in with_files]
        if missing:
            log.warning("no access-log file for %s", ", ".join(map(str, missing)))
        if require_files and not file_rows:
            audit = self.audit.new_log()
            audit.record(first, f"access.log-{first:%Y%m%d}", A.STEP_PARSE, A.FAILED,
                         A.now_utc(), error="missing file")
            self.audit.append(audit)
            raise MissingLogFileError(f"no access-log file for {first}")
        sources = line_ops.pick_copies(self.listing()).select(
            "log_file", "log_date", "size_bytes", "modified_at")
        result = self.load_files(files, file_rows, sources)
        result.missing_dates = missing
        return result

    def load_files(self, files: DataFrame, file_rows: list[Row], sources: DataFrame | None,
                   ) -> LoadResult:
        """Loads ``files``; touched days are rebuilt from the records of ``sources``.

        With ``sources`` None the touched days are rebuilt from the archive,
        which holds the published records of every file loaded so far.
        """
        result = LoadResult()
        if not file_rows:
            return result
        audit, started = self.audit.new_log(), A.now_utc()
        dates = sorted({r["log_date"] for r in file_rows})
        try:
            self._load(files, dates, sources, result, audit)
        except Exception as err:
            for r in file_rows:
                audit.record(r["log_date"], r["log_file"], A.STEP_LOAD, A.FAILED, started, error=str(err)[:1000])
            raise
        finally:
            result.audit = self.audit.append(audit)
            if not self.cfg.keep_staging:
                self.remove_staging(dates)
        return result

    def _load(self, files: DataFrame, dates: list[dt.date], sources: DataFrame | None, result: LoadResult,
              audit: A.AuditLog) -> None:
        """The steps of a load; each writes its rows into ``audit`` as it ends."""
        cfg, started = self.cfg, A.now_utc()

        # Parse and stage every picked file, then gate it by its staged records.
        lines = self.tables.lines_of(files)
        write_dated(file_records(file_lines(lines, files), cfg), self.staging_root, cfg, dates)
        staged = read_staged(self.spark, self.staging_root, with_file=True).where(F.col("date").isin(dates))
        if {"size_bytes", "modified_at"} <= set(files.columns):
            gate = self.file_index.stats(self.tables, files, cfg, staged).collect()
        else:
            gate = gate_files(lines, files, cfg, staged).collect()
        result.gate = gate
        for g in gate:
            audit.record(g["log_date"], g["log_file"], A.STEP_PARSE, A.SUCCESS, started,
                         raw_lines=g["raw"], parsed_lines=g["parsed"])
        for g in gate:
            if not g["passed"]:
                audit.record(g["log_date"], g["log_file"], A.STEP_DQ, A.FAILED, started,
                             raw_lines=g["raw"], parsed_lines=g["parsed"],
                             error=f"parse loss {g['loss_pct']:.3f}% > {cfg.max_loss_pct}%")
        for g in gate:
            if g["passed"] and not g["ok"]:
                audit.record(g["log_date"], g["log_file"], A.STEP_LOAD, A.FAILED, started,
                             error=f"records break table rules: wide_ip={g['wide_ip']} "
                                   f"wide_method={g['wide_method']}")
        passing = [g for g in gate if g["passed"] and g["ok"]]
        result.failed_files = [g["log_file"] for g in gate if not (g["passed"] and g["ok"])]
        if not passing:
            return
        passing_df = self.spark.createDataFrame(
            [(g["log_file"], g["log_date"]) for g in passing], "log_file string, log_date date")

        published = join_lookup(staged, passing_df.select("log_file"), on=["log_file"], how="left_semi")

        # Archive the published records of each date.
        base = cfg.archive_base()
        if base is not None:
            t0 = A.now_utc()
            archived = sorted({g["log_date"] for g in passing})
            self.archive_days.add({date: {d for g in passing if g["log_date"] == date for d in g["days"] or []}
                                   for date in archived})
            write_dated(self.with_archived_files(published, files, archived), base, cfg, archived)
            for g in passing:
                path = f"{base}/date={g['log_date'].isoformat()}/"
                result.archive_paths[g["log_date"]] = path
                audit.record(g["log_date"], g["log_file"], A.STEP_ARCHIVE, A.SUCCESS, t0,
                             gcs_path=path)

        # Replace every touched day from the records of all passing source files.
        touched = sorted({d for g in passing for d in (g["days"] or [])})
        result.touched_days = touched
        t0 = A.now_utc()
        if touched:
            if sources is None:
                source_records = self.archived_records(touched)
            else:
                own = parse_ops.as_requests(published).where(F.col("event_date").isin(touched))
                source_records = own.unionByName(
                    self.other_records(sources, touched, files))
            if cfg.on_duplicate == "fail":
                dups = parse_ops.duplicate_count(source_records)
                if dups:
                    raise parse_ops.DuplicateRecordsError(f"{dups} duplicate records")
            result.loaded_rows = sum(self.requests.replace_days(source_records, touched).values())
        for g in passing:
            audit.record(g["log_date"], g["log_file"], A.STEP_LOAD, A.SUCCESS, t0,
                         mysql_rows=g["parsed"])

        if not touched:
            return
        # Rebuild the marts from the new table.
        t0 = A.now_utc()
        if self.marts.exists():
            self.marts.refresh_days(self.requests.read(), touched, cfg.marts)
        else:
            result.marts = self.marts.rebuild(self.requests.read(), cfg.marts)
        for g in passing:
            audit.record(g["log_date"], g["log_file"], A.STEP_MARTS, A.SUCCESS, t0)

    def with_archived_files(self, published: DataFrame, files: DataFrame, dates: list[dt.date]) -> DataFrame:
        """``published`` and what the archive holds of other files of ``dates``.

        A date's archive is written as a whole, while its hosts' files may come in
        different loads. A file replaces its own earlier copy, plain or .gz.
        """
        base = self.cfg.archive_base()
        if not _exists(self.spark, base):
            return published
        new = files.select(derive.file_base_name(F.col("log_file")).alias("base_name"))
        old = (read_staged(self.spark, base, with_file=True).where(F.col("date").isin(dates))
               .withColumn("base_name", derive.file_base_name(F.col("log_file"))))
        return published.unionByName(join_lookup(old, new, ["base_name"], "left_anti").drop("base_name"))

    def other_records(self, sources: DataFrame, days: list[dt.date],
                      loaded: DataFrame) -> DataFrame:
        """Request rows dated on ``days`` from the passing files of ``sources``
        outside this load (``loaded``).

        Every such file is gated and its record times bounded from the file
        index (one narrow pass over files not seen before); only files that
        pass, conform and may hold records of ``days`` are parsed in full. A
        file that fails either check contributes nothing.
        """
        cfg = self.cfg
        others = sources.join(loaded.select("log_file"), "log_file", "left_anti")
        start, end = derive.day_start(min(days)), derive.day_start(max(days) + dt.timedelta(days=1))
        useful = (self.file_index.stats(self.tables, others, cfg)
                  .where(F.col("passed") & F.col("ok")
                         & (F.col("first_ts") < end) & (F.col("last_ts") >= start))
                  .select("log_file", "log_date"))
        records = parse_ops.parse_lines(file_lines(self.tables.lines_of(useful), useful),
                                        cfg.min_line_chars, cfg.max_line_bytes)
        return parse_ops.as_requests(records).where(F.col("event_date").isin(days))

    def archived_records(self, days: list[dt.date], archive: str | None = None) -> DataFrame:
        """Request rows dated on ``days`` from the archive of published files.

        Of this loader's own archive only the dates that may hold such records
        are opened. The time filter reaches the Parquet scan, so row groups of
        other days are skipped by their min/max statistics.
        """
        start, end = derive.day_start(min(days)), derive.day_start(max(days) + dt.timedelta(days=1))
        recs = (read_staged(self.spark, archive or self.cfg.archive_base())
                .where((F.col("ts") >= start) & (F.col("ts") < end)))
        if archive is None:
            recs = recs.where(~F.col("date").isin(self.archive_days.dates_without(days)))
        return parse_ops.as_requests(recs).where(F.col("event_date").isin(days))

    def restore_days(self, archive: str, days: list[dt.date]) -> dict[dt.date, int]:
        """Replaces ``days`` with the records that the tree at ``archive`` holds of them; rows per day.

        Records that break the request table's rules are written to
        ``<root>/set_aside`` and the others restored. Both marts are rebuilt.
        """
        records = self.archived_records(days, archive)
        fits = F.coalesce((F.length("remote_ip") <= quality.MAX_IP_CHARS) & F.col("line_hash").isNotNull()
                          & (F.coalesce(F.length("method"), F.lit(0)) <= quality.MAX_METHOD_CHARS), F.lit(False))
        records.where(~fits).write.mode("overwrite").parquet(f"{self.root}/set_aside")
        rows = self.requests.replace_days(records.where(fits), days)
        self.marts.rebuild(self.requests.read(), self.cfg.marts)
        return rows

    def remove_staging(self, dates: list[dt.date]) -> None:
        """Deletes this loader's own staging directories of ``dates``."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for d in dates:
            p = jvm.org.apache.hadoop.fs.Path(f"{self.staging_root}/date={d.isoformat()}")
            p.getFileSystem(conf).delete(p, True)

