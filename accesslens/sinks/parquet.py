"""Staged and archived records as partitioned Parquet.

Layout: ``<root>/date=YYYY-MM-DD/status=NNN/part-*.parquet`` with zstd
compression and row groups of a fixed number of rows. A write replaces each
named date directory as a whole, so no status directory of an earlier run
survives and a date without records ends up empty.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.config import LoadConfig

STAGED_COLUMNS = ["remote_ip", "ts", "method", "path", "status", "bytes", "user_agent",
                  "line_hash", "log_file", "date"]

# Date directories written at the same time.
PARALLEL_DATES = 8


def prefer_micros(spark: SparkSession) -> None:
    """Write times as INT64 microseconds, which carry min/max statistics for pruning."""
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_dated(records: DataFrame, root: str, cfg: LoadConfig, dates: list[dt.date]) -> None:
    """Replaces the directories ``<root>/date=D`` of ``dates`` with the records of each D.

    Where none of these directories exists yet, one write makes them all.

    Otherwise the records are first written once to a hidden folder of this run
    under ``root`` (partitioned by date; Spark readers skip names starting with
    '_'). Each date directory is then overwritten from its own partition,
    split by status and rebalanced so that a dominant status is written by
    several tasks; several dates are written concurrently. The hidden
    folder is removed afterwards.
    """
    spark = records.sparkSession
    prefer_micros(spark)
    out = records.select(*STAGED_COLUMNS)
    folders = [_fs(spark, f"{root.rstrip('/')}/date={day.isoformat()}") for day in sorted(set(dates))]
    if not any(fs.exists(folder) for folder, fs in folders):
        (out.where(F.col("date").isin(list(dates))).hint("rebalance", "date", "status")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", cfg.compression).option("parquet.block.row.count.limit", cfg.row_group_rows)
         .partitionBy("date", "status").parquet(root))
        for folder, fs in folders:
            # Marks the date as complete, as a write of its own would.
            fs.create(folder.suffix("/_SUCCESS")).close()
        return
    incoming = f"{root.rstrip('/')}/_incoming-{uuid.uuid4().hex[:12]}"
    out.write.option("compression", cfg.compression).partitionBy("date").parquet(incoming)
    staged = spark.read.schema(out.schema).parquet(incoming)

    def replace(day: dt.date) -> None:
        part = staged.where(F.col("date") == F.lit(day)).drop("date")
        (part.hint("rebalance", "status").write.mode("overwrite")
         .option("compression", cfg.compression)
         .option("parquet.block.row.count.limit", cfg.row_group_rows)
         .partitionBy("status").parquet(f"{root.rstrip('/')}/date={day.isoformat()}"))

    with ThreadPoolExecutor(max_workers=PARALLEL_DATES) as pool:
        list(pool.map(replace, sorted(set(dates))))
    path, fs = _fs(spark, incoming)
    fs.delete(path, True)
