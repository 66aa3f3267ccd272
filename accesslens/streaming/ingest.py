"""Loading access-log files as they land in the landing directory.

The landing listing is read as a stream; each micro-batch loads the newly
landed rotated access-log files with the daily-load steps, rebuilding the
touched days from the archive of every file loaded so far. Progress lives in
the stream checkpoint and in a table of loaded files, so a restarted stream
continues with files not yet loaded and loads no file twice; a copy landing
under the other name (plain or .gz) of a loaded file adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.config import LoadConfig
from accesslens.operators import lines as line_ops
from accesslens.plans.load import LogLoader
from accesslens.plans.tables import _exists
from accesslens.schemas import LOG_FILES
from accesslens.sources.tables import LogTables
from accesslens.sources.text import TextLogs
from accesslens.streaming.sources import read_parquet_stream, run_available

LOADED_SCHEMA = "log_file string, base_name string, log_date date, batch bigint"


def ingest_text_logs(spark: SparkSession, logs: TextLogs, root: str, cfg: LoadConfig,
                     loader: LogLoader | None = None, max_files_per_trigger: int | None = None) -> LogLoader:
    """Loads the text log files that landed in a directory since the last run; files land complete."""
    return ingest_listing(spark, logs, logs.arriving(max_files_per_trigger), root, cfg, loader)


def ingest_arriving_logs(spark: SparkSession, tables: LogTables, listing_path: str, root: str,
                         cfg: LoadConfig, loader: LogLoader | None = None,
                         max_files_per_trigger: int | None = None) -> LogLoader:
    """Runs the ingest stream over everything landed so far; returns the loader."""
    stream = read_parquet_stream(spark, listing_path, LOG_FILES, max_files_per_trigger)
    return ingest_listing(spark, tables, stream, root, cfg, loader)


def ingest_listing(spark: SparkSession, tables: LogTables | TextLogs, stream: DataFrame, root: str,
                   cfg: LoadConfig, loader: LogLoader | None = None) -> LogLoader:
    """Loads the files that a stream of landing listings names; returns the loader."""
    root = root.rstrip("/")
    cfg = cfg if cfg.archive_root else LoadConfig(**{**cfg.__dict__,
                                                     "archive_root": f"{root}/archive"})
    loader = loader or LogLoader(spark, tables, root, cfg)
    loaded_path = f"{root}/loaded_files"

    def loaded() -> DataFrame:
        if not _exists(spark, loaded_path):
            return spark.createDataFrame([], LOADED_SCHEMA)
        return spark.read.schema(LOADED_SCHEMA).parquet(loaded_path)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        done = loaded()
        landed = line_ops.access_log_listing(batch)
        fresh = (landed.join(done.select("base_name"), "base_name", "left_anti")
                 .join(done.select("log_file"), "log_file", "left_anti"))
        picked = line_ops.pick_copies(fresh).select("log_file", "base_name", "log_date", "modified_at")
        rows = picked.orderBy("modified_at", "log_file").collect()
        if rows:
            files = spark.createDataFrame([(r["log_file"], r["log_date"]) for r in rows],
                                          "log_file string, log_date date")
            loader.load_files(files, rows, sources=None)
        # From the rows at hand, since listing a large directory again takes long.
        listed = [(r["log_file"], r["base_name"], r["log_date"], batch_id) for r in rows]
        (spark.createDataFrame(listed, LOADED_SCHEMA).coalesce(1)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(loaded_path))

    q = (stream.writeStream.foreachBatch(load_batch)
         .option("checkpointLocation", f"{root}/_checkpoints/ingest")
         .trigger(availableNow=True).start())
    run_available([q])
    return loader
