"""Day-partitioned tables stored as Parquet directories.

The request table is partitioned by ``event_date``; replacing a day
overwrites exactly that day's directory (an empty overwrite clears it), so
re-running a load never duplicates rows. The marts are stored partitioned by
day as well, which lets a refresh rewrite only the days that changed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from accesslens.operators import marts as mart_ops
from accesslens.operators.audit import AuditLog
from accesslens.operators.quality import ConformError, conform_by_day
from accesslens.schemas import (AUDIT, AUDIT_COLUMNS, ERRORS_MART, HOURLY_MART, REQUEST,
                                REQUEST_COLUMNS)
from accesslens.session import stored
from accesslens.sinks.parquet import prefer_micros


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def _dynamic(df: DataFrame):
    return df.write.option("partitionOverwriteMode", "dynamic").option("compression", "zstd")


@dataclass(frozen=True)
class DayTable:
    """A Parquet table at ``path`` partitioned by the date column ``day_col``."""

    spark: SparkSession
    path: str
    schema: StructType
    day_col: str

    def create(self) -> "DayTable":
        """Creates the table directory with no rows if it does not exist yet."""
        if not _exists(self.spark, self.path):
            empty = self.spark.createDataFrame([], self.schema)
            empty.write.mode("overwrite").partitionBy(self.day_col).parquet(self.path)
        return self

    def read(self) -> DataFrame:
        cols = [f.name for f in self.schema.fields]
        return self.spark.read.schema(self.schema).parquet(self.path).select(*cols)

    def overwrite_days(self, rows: DataFrame, days: list[dt.date],
                       present: set[dt.date] | None = None) -> None:
        """Makes each day of ``days`` hold exactly the rows of ``rows`` dated that day.

        Days present in ``rows`` are replaced by one dynamic-partition write;
        days without rows are cleared by an empty overwrite of their directory.
        ``present``, when known, names the days of ``days`` that have rows.
        """
        prefer_micros(self.spark)
        cols = [f.name for f in self.schema.fields]
        wanted = rows.where(F.col(self.day_col).isin(days)).select(*cols)
        if present is None:
            present = {r[0] for r in wanted.select(self.day_col).distinct().collect()}
        present = present & set(days)
        if present:
            (_dynamic(wanted.hint("rebalance", self.day_col))
             .mode("overwrite").partitionBy(self.day_col).parquet(self.path))
        data_schema = StructType([f for f in self.schema.fields if f.name != self.day_col])
        for day in sorted(set(days) - present):
            day_dir = f"{self.path}/{self.day_col}={day.isoformat()}"
            if _exists(self.spark, day_dir):
                empty = self.spark.createDataFrame([], data_schema)
                empty.write.mode("overwrite").parquet(day_dir)

    def append(self, rows: DataFrame) -> None:
        """Adds ``rows`` beside those that the table holds."""
        prefer_micros(self.spark)
        cols = [f.name for f in self.schema.fields]
        (rows.select(*cols).hint("rebalance", self.day_col).write.mode("append").option("compression", "zstd")
         .partitionBy(self.day_col).parquet(self.path))

    def replace_all(self, rows: DataFrame, count: bool = True) -> int | None:
        """Replaces the whole table with ``rows``; returns the rows written
        (None when ``count`` is false, which saves reading the table back)."""
        prefer_micros(self.spark)
        cols = [f.name for f in self.schema.fields]
        (rows.select(*cols).write.mode("overwrite").option("compression", "zstd")
         .partitionBy(self.day_col).parquet(self.path))
        return self.read().count() if count else None

    def days(self) -> list[dt.date]:
        return sorted(r[0] for r in self.read().select(self.day_col).distinct().collect())


class RequestTable(DayTable):
    """The request table: one row per (line_hash, ts), partitioned by event_date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, REQUEST, "event_date")

    def replace_days(self, records: DataFrame, days: list[dt.date]) -> dict[dt.date, int]:
        """Replaces ``days`` with the de-duplicated ``records`` dated on them.

        The records are checked against the table's width and NOT NULL rules
        first; on a violation nothing is removed. Returns the rows loaded per day.
        """
        cols = [f.name for f in self.schema.fields]
        new = records.where(F.col("event_date").isin(days)).select(*cols).distinct()
        prefer_micros(self.spark)
        staged = stored(new, "request-days")
        per_day = conform_by_day(staged).collect()
        bad = [r for r in per_day if r["wide_ip"] or r["wide_method"] or r["null_keys"]]
        if bad:
            raise ConformError("records break table rules: " + ", ".join(
                f"{r['event_date']}: wide_ip={r['wide_ip']} wide_method={r['wide_method']} "
                f"null_keys={r['null_keys']}" for r in bad))
        self.overwrite_days(staged, days, present={r["event_date"] for r in per_day})
        return dict.fromkeys(days, 0) | {r["event_date"]: r["rows"] for r in per_day}


def hourly_with_day(requests: DataFrame) -> DataFrame:
    """The hourly mart rows with their UTC date as ``hour_date``."""
    hourly = mart_ops.fct_requests_hourly(requests)
    return hourly.withColumn("hour_date", mart_ops.hour_bucket_day(F.col("hour_bucket")))


def errors_unordered(requests: DataFrame) -> DataFrame:
    staged = mart_ops.error_requests(mart_ops.stage_requests(requests))
    return (staged.groupBy(F.to_date("ts").alias("log_date"), "path_clean", "status")
            .agg(F.count(F.lit(1)).alias("error_count"),
                 F.count_distinct("remote_ip").alias("affected_ips")))


# The hourly mart as stored: its columns plus the hour's date as partition column.
HOURLY_STORED = StructType(HOURLY_MART.fields + [StructField("hour_date", DateType())])


class MartTables:
    """The hourly-traffic and daily-error marts under one root folder."""

    HOURLY = "fct_requests_hourly"
    ERRORS = "fct_errors_daily"
    NAMES = (HOURLY, ERRORS)

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.hourly = DayTable(spark, f"{self.root}/{self.HOURLY}", HOURLY_STORED, "hour_date")
        self.errors = DayTable(spark, f"{self.root}/{self.ERRORS}", ERRORS_MART, "log_date")

    # Session view over the request table that both marts read.
    STAGED_VIEW = "staged_requests"

    def rebuild(self, requests: DataFrame, names: tuple[str, ...] = NAMES) -> dict[str, int]:
        """Replaces each named mart in full; marts not named are left as they were.

        The request rows are exposed first as the session view
        ``staged_requests`` (with path_clean and status_class), which the
        marts are built from.
        """
        mart_ops.stage_requests(requests).createOrReplaceTempView(self.STAGED_VIEW)
        requests = self.spark.table(self.STAGED_VIEW).drop("path_clean", "status_class")
        out = {}
        if self.HOURLY in names:
            out[self.HOURLY] = self.hourly.replace_all(hourly_with_day(requests))
        if self.ERRORS in names:
            out[self.ERRORS] = self.errors.replace_all(errors_unordered(requests))
        return out

    def exists(self) -> bool:
        return _exists(self.spark, self.hourly.path) and _exists(self.spark, self.errors.path)

    def refresh_days(self, requests: DataFrame, days: list[dt.date],
                     names: tuple[str, ...] = NAMES) -> None:
        """Rewrites only the mart rows of ``days`` from the request table.

        Both marts group within one UTC day, so the result equals a rebuild.
        """
        day_rows = requests.where(F.col("event_date").isin(days))
        if self.HOURLY in names:
            self.hourly.overwrite_days(hourly_with_day(day_rows), days)
        if self.ERRORS in names:
            self.errors.overwrite_days(errors_unordered(day_rows), days)

    def read_hourly(self) -> DataFrame:
        return self.hourly.read().drop("hour_date")

    def read_errors(self) -> DataFrame:
        return self.errors.read().orderBy(F.desc("error_count"), "log_date", "path_clean",
                                          "status")


class AuditTable:
    """The append-only audit table of load steps."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def create(self) -> "AuditTable":
        if not _exists(self.spark, self.path):
            self.spark.createDataFrame([], AUDIT).write.mode("overwrite").parquet(self.path)
        return self

    def read(self) -> DataFrame:
        return self.spark.read.schema(AUDIT).parquet(self.path).select(*AUDIT_COLUMNS)

    def append_frame(self, rows: DataFrame) -> None:
        """Appends existing audit rows (such as an earlier trail) as they are."""
        prefer_micros(self.spark)
        rows.select(*AUDIT_COLUMNS).write.mode("append").parquet(self.path)

    def new_log(self) -> AuditLog:
        return AuditLog.after(self.read())

    def append(self, log: AuditLog) -> DataFrame:
        """Appends the collected rows; returns them as a DataFrame."""
        rows = log.to_frame(self.spark)
        if log.rows:
            prefer_micros(self.spark)
            rows.write.mode("append").parquet(self.path)
        return rows


def create_log_tables(spark: SparkSession, root: str,
                      database: str | None = None) -> tuple[RequestTable, AuditTable]:
    """Creates the day-partitioned request table and the audit table if absent.

    With ``database`` both are also registered in the session catalog as
    ``<database>.request_log`` (partitioned by event_date) and
    ``<database>.load_runs``, so they can be queried with SQL.
    """
    requests = RequestTable(spark, f"{root.rstrip('/')}/request_table")
    requests.create()
    audit = AuditTable(spark, f"{root.rstrip('/')}/load_runs").create()
    if database:
        register_tables(spark, database, f"{root.rstrip('/')}/catalog", requests, audit)
    return requests, audit


def _ddl(schema: StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def register_tables(spark: SparkSession, database: str, location: str, requests: RequestTable,
                    audit: AuditTable) -> None:
    """Registers the request and audit tables as external Parquet tables."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.request_log ({_ddl(REQUEST)}) "
              f"USING parquet PARTITIONED BY (event_date) LOCATION '{requests.path}'")
    spark.sql(f"ALTER TABLE {database}.request_log RECOVER PARTITIONS")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.load_runs ({_ddl(AUDIT)}) "
              f"USING parquet LOCATION '{audit.path}'")


def create_managed_requests(rows: DataFrame, location: str) -> str:
    """A request table that the session catalog manages, filled with ``rows``; returns its name.

    Its files belong to the catalog, which removes those of a dropped day.
    """
    spark = rows.sparkSession
    prefer_micros(spark)
    database = f"accesslens_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    (request_rows(rows).hint("rebalance", "event_date").write.option("compression", "zstd")
     .partitionBy("event_date").saveAsTable(f"{database}.requests"))
    return f"{database}.requests"


def drop_days_before(spark: SparkSession, table: str, cutoff: dt.date) -> list[dt.date]:
    """Drops the partitions of a managed table with an event_date before ``cutoff``; returns these days."""
    names = [r[0].removeprefix("event_date=") for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    old = sorted(d for d in names if d < cutoff.isoformat())
    if old:
        partitions = ", ".join(f"PARTITION (event_date = DATE '{d}')" for d in old)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {partitions}")
    return [dt.date.fromisoformat(d) for d in old]


def seed_table(table: DayTable, rows: DataFrame) -> None:
    """Fills a new table from existing rows (such as an earlier load's request table)."""
    table.replace_all(rows.select(*[f.name for f in table.schema.fields]), count=False)


def request_rows(df: DataFrame) -> DataFrame:
    return df.select(*REQUEST_COLUMNS)
