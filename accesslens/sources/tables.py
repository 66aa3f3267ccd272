"""The landing tables of a log directory, read as Parquet.

``access_lines`` holds the delivered lines of every log file,
``log_files`` the landing-directory listing, ``request_log`` the typed
request table of earlier loads and ``load_runs`` their audit trail.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.session import use_utc

TABLE_NAMES = ("access_lines", "log_files", "request_log", "load_runs")


@dataclass(frozen=True)
class LogTables:
    """Paths of the landing tables, ``<root>/<name>.parquet``."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "LogTables":
        use_utc(spark)
        return cls(spark, root.rstrip("/"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def access_lines(self) -> DataFrame:
        return self.read("access_lines")

    def lines_of(self, files: DataFrame) -> DataFrame:
        """The lines of ``files`` (log_file); the names reach the scan, which skips other files' row groups."""
        names = [r["log_file"] for r in files.select("log_file").distinct().collect()]
        return self.access_lines.where(F.col("log_file").isin(names))

    @property
    def log_files(self) -> DataFrame:
        return self.read("log_files")

    @property
    def request_log(self) -> DataFrame:
        return self.read("request_log")

    @property
    def load_runs(self) -> DataFrame:
        return self.read("load_runs")
