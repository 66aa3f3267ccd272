"""The archive of published records, by status or by hour.

A load writes a date's records as ``date=D/status=S``, which gives many small
files. ``relayout_by_hour`` rewrites them as ``date=D/hour=H`` with one file an
hour (more for an hour that fills several row groups many times over).
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.config import LoadConfig
from accesslens.operators.joins import join_lookup
from accesslens.sinks.parquet import PARALLEL_DATES, STAGED_COLUMNS, _fs, prefer_micros, write_dated
from accesslens.sources.staged import dates_with, read_staged

log = logging.getLogger(__name__)

# Row groups that one file of a busy hour may hold.
GROUPS_PER_FILE = 10
COPY_PREFIX = "_by-hour-"
# A file in the copy that says that a date's folder is being replaced.
STARTED = "_replacing-"


class ArchiveChangedError(RuntimeError):
    """The new layout of a date doesn't hold as many records as the old one."""


def _write_by_hour(records: DataFrame, root: str, cfg: LoadConfig) -> None:
    """Writes ``records`` to the new folder ``root`` by date and hour, each file in one task."""
    prefer_micros(records.sparkSession)
    records = records.select(*STAGED_COLUMNS, F.hour("ts").alias("hour"))
    rows_per_file = GROUPS_PER_FILE * cfg.row_group_rows
    files = records.groupBy("date", "hour").agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("files"))
    (join_lookup(records, files, ["date", "hour"])
     .withColumn("file", F.pmod(F.xxhash64("line_hash", "ts", "log_file"), F.col("files")))
     .repartition("date", "hour", "file").drop("file", "files")
     .write.option("compression", cfg.compression).option("parquet.block.row.count.limit", cfg.row_group_rows)
     .option("maxRecordsPerFile", rows_per_file).partitionBy("date", "hour").parquet(root))


def _publish(spark: SparkSession, copy: str, root: str, cfg: LoadConfig, dates: list[dt.date]) -> None:
    """Replaces each ``<root>/date=D`` by the hours of the copy, file by file."""
    prefer_micros(spark)

    def replace(day: dt.date) -> None:
        folder = f"date={day.isoformat()}"
        mark, fs = _fs(spark, f"{copy}/{STARTED}{day.isoformat()}")
        fs.create(mark).close()
        (spark.read.parquet(f"{copy}/{folder}").write.mode("overwrite").option("compression", cfg.compression)
         .option("parquet.block.row.count.limit", cfg.row_group_rows).partitionBy("hour").parquet(f"{root}/{folder}"))

    with ThreadPoolExecutor(max_workers=PARALLEL_DATES) as pool:
        list(pool.map(replace, dates))


def _unfinished(spark: SparkSession, root: str) -> dict[str, list[dt.date]]:
    """Copies that a stopped run left behind, with the dates whose folders it had begun to replace.

    A folder that was completed later, by that run or by a new load, is whole.
    """
    path, fs = _fs(spark, f"{root}/{COPY_PREFIX}*/{STARTED}*")
    found: dict[str, list[dt.date]] = {}
    for mark in fs.globStatus(path) or []:
        day = mark.getPath().getName().removeprefix(STARTED)
        done = _fs(spark, f"{root}/date={day}/_SUCCESS")[0]
        if not fs.exists(done) or fs.getFileStatus(done).getModificationTime() < mark.getModificationTime():
            found.setdefault(mark.getPath().getParent().toString(), []).append(dt.date.fromisoformat(day))
    return found


def relayout_by_hour(spark: SparkSession, root: str, cfg: LoadConfig = LoadConfig()) -> list[dt.date]:
    """Rewrites every date of the archive that is still laid out by status; returns these dates.

    The new layout is first written to a copy beside the dates and each date's
    records are counted in both. Only then are the dates replaced, one folder
    at a time. A run that stops in between leaves the old dates or the checked
    copy; the next run publishes what is missing. A copy left by a stopped run
    is not removed: its path is logged, so that it can be deleted by hand.
    """
    root = root.rstrip("/")
    for copy, dates in _unfinished(spark, root).items():
        log.warning("publishing %d dates from %s, which can be deleted afterwards", len(dates), copy)
        _publish(spark, copy, root, cfg, dates)
    dates = dates_with(spark, root, "status")
    if not dates:
        return []
    copy = f"{root}/{COPY_PREFIX}{uuid.uuid4().hex[:12]}"
    old = read_staged(spark, root, with_file=True).where(F.col("date").isin(dates))
    _write_by_hour(old, copy, cfg)
    before, after = (dict(df.groupBy("date").count().collect()) for df in (old, read_staged(spark, copy)))
    if before != after:
        raise ArchiveChangedError(f"records per date: {before} by status, {after} by hour")
    _publish(spark, copy, root, cfg, dates)
    path, fs = _fs(spark, copy)
    fs.delete(path, True)
    return dates


def replace_dates(records: DataFrame, root: str, cfg: LoadConfig, dates: list[dt.date]) -> None:
    """Replaces the archived ``dates`` by ``records``, keeping the layout that each date has."""
    spark = records.sparkSession
    by_hour = sorted(set(dates) & set(dates_with(spark, root, "hour")))
    by_status = sorted(set(dates) - set(by_hour))
    if by_hour:
        copy = f"{root}/{COPY_PREFIX}{uuid.uuid4().hex[:12]}"
        _write_by_hour(records.where(F.col("date").isin(by_hour)), copy, cfg)
        kept = set(dates_with(spark, copy, "hour"))
        _publish(spark, copy, root, cfg, sorted(kept))
        path, fs = _fs(spark, copy)
        fs.delete(path, True)
        by_status += [d for d in by_hour if d not in kept]
    if by_status:
        write_dated(records.where(F.col("date").isin(by_status)), root, cfg, by_status)
