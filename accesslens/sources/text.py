"""Raw text log files in a landing directory.

Files are laid out as ``<root>/<host>/access.log-YYYYMMDD`` or the same
name plus ``.gz``; the codec follows the extension. A gzip file cannot be
split, so it is read by one task; parsing afterwards is spread over all
tasks by the shuffles that follow (de-duplication, staging).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import derive
from accesslens.functions.parse import line_hash, strip_cr
from accesslens.operators.lines import access_log_listing, files_for_dates
from accesslens.session import use_utc

FILE_PATTERN = "access.log-YYYYMMDD"
BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"


def _relative(path_col, root: str):
    """The path relative to ``root``, whatever URI scheme prefix the reader adds."""
    name = root.rstrip("/").split("://")[-1].lstrip("/")
    return F.regexp_replace(path_col, r"^.*?" + _quote(name) + "/", "")


def _quote(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?()[]{}|\\" else c for c in text)


def landing_listing(spark: SparkSession, root: str, pattern: str = "*/*") -> DataFrame:
    """The landing directory as (log_file, host, size_bytes, modified_at).

    File metadata comes from Spark's binary-file source without reading the
    contents (only path, length and time are selected).
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "false")
             .load(f"{root.rstrip('/')}/{pattern}")
             .select("path", "length", "modificationTime"))
    log_file = _relative(F.col("path"), root)
    return files.select(log_file.alias("log_file"),
                        F.substring_index(log_file, "/", 1).alias("host"),
                        F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("modified_at"))


def _names(spark: SparkSession, src: list[str], name: Callable[[Column], Column]) -> DataFrame:
    """The files at ``src`` that are not empty: ``_file``, as their lines name it, and the log_file of their path."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(src)
    return found.select(F.col("_metadata.file_path").alias("_file"), name(F.col("path")).alias("log_file"))


def _named_lines(spark: SparkSession, src: list[str], names: DataFrame, opened: Column | None = None) -> DataFrame:
    """The lines (log_file, line) of the files at ``src`` that ``names`` lists, as delivered.

    A name is worked out once per file, as that takes longer than reading a line.
    With ``opened``, a condition on ``_file``, other files are not opened.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(src, lineSep="\n")
    lines = lines.select(F.col("_metadata.file_path").alias("_file"), F.col("value").alias("line"))
    if opened is not None:
        lines = lines.where(opened)
    return lines.join(F.broadcast(names), "_file").select("log_file", "line")


def read_text_logs(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """Lines of the log files under ``root`` (or of ``paths``) as (log_file, line).

    One trailing CR is removed; plain and .gz files give the same lines.
    """
    src = paths or [root]
    names = _names(spark, src, lambda path: _relative(path, root))
    if not paths:
        names = names.where(F.col("log_file").contains("/"))
    return _named_lines(spark, src, names).withColumn("line", strip_cr(F.col("line")))


def read_dated_logs(spark: SparkSession, root: str, first: dt.date, last: dt.date) -> DataFrame:
    """Lines of every host's rotated access log for the dates [first, last].

    Per host and date the plain file is read when both plain and .gz exist.
    Columns: log_file, log_date, line.
    """
    picked = files_for_dates(access_log_listing(landing_listing(spark, root)), first, last)
    names = [r["log_file"] for r in picked.select("log_file").collect()]
    if not names:
        return spark.createDataFrame([], "log_file string, log_date date, line string")
    lines = read_text_logs(spark, root, [f"{root.rstrip('/')}/{n}" for n in names])
    return lines.select("log_file", derive.file_date(F.col("log_file")).alias("log_date"), "line")


@dataclass(frozen=True)
class TextLogs:
    """A directory of text log files that a load reads like the landing tables.

    ``pattern`` is the name of a day's file in any host's folder, with YYYY,
    MM and DD for its date; a '.gz' may follow. Other names are ignored. In
    listings and audit rows a file is called ``<host>/access.log-YYYYMMDD``
    (plus '.gz'), whatever the pattern.
    """

    spark: SparkSession
    root: str
    pattern: str = FILE_PATTERN

    def __post_init__(self):
        use_utc(self.spark)
        if any(self.pattern.count(part) != 1 for part in ("YYYY", "MM", "DD")):
            raise ValueError(f"a file name pattern has YYYY, MM and DD once each, not {self.pattern!r}")

    def _log_file(self, path: Column) -> Column:
        """The listed name of the file at ``path``; NULL if its name does not match."""
        name, groups = _quote(self.pattern), sorted(("YYYY", "MM", "DD"), key=self.pattern.index)
        for part in groups:
            name = name.replace(part, rf"(\d{{{len(part)}}})")
        year, month, day = (groups.index(part) + 2 for part in ("YYYY", "MM", "DD"))
        regex, local = rf"^(.+)/{name}(\.gz)?$", _relative(path, self.root)
        listed = f"$1/access.log-${year}${month}${day}$5"
        return F.when(local.rlike(regex), F.regexp_replace(local, regex, listed))

    def listing_of(self, files: DataFrame) -> DataFrame:
        """Found files (path, length, modificationTime) as a landing listing, with their ``path``."""
        log_file = self._log_file(F.col("path"))
        return (files.select(log_file.alias("log_file"), F.substring_index(log_file, "/", 1).alias("host"),
                             F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"), "path")
                .where(F.col("log_file").isNotNull()))

    @property
    def log_files(self) -> DataFrame:
        found = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(self.root))
        listed = self.listing_of(found.select("path", "length", "modificationTime"))
        # A scan passes over empty files, which are listed all the same.
        names = self.spark.createDataFrame([(p,) for p in found.inputFiles()], "path string")
        empty = self.listing_of(names.withColumns({"length": F.lit(0).cast("long"),
                                                   "modificationTime": F.timestamp_seconds(F.lit(0))}))
        return listed.unionByName(empty.join(listed.select("log_file"), "log_file", "left_anti"))

    def arriving(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The listing as a stream that names each file once, however late it lands."""
        reader = (self.spark.readStream.format("binaryFile").schema(BINARY_FILES)
                  .option("recursiveFileLookup", "true").option("maxFileAge", "36500d"))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return self.listing_of(reader.load(self.root))

    def lines_of(self, files: DataFrame) -> DataFrame:
        """The lines (log_file, line) of ``files`` (log_file), as delivered; only these files are opened."""
        wanted = files.select("log_file").distinct().withColumn("wanted", F.lit(True))
        names = _names(self.spark, [self.root], self._log_file).join(wanted, "log_file", "left").collect()
        found = [(r["_file"], r["log_file"]) for r in names if r["wanted"]]
        if not found:
            return self.spark.createDataFrame([], "log_file string, line string")
        others = [r["_file"] for r in names if not r["wanted"]]
        names = self.spark.createDataFrame(found, "_file string, log_file string")
        # The paths reach the scan, which passes over all other files. The shorter list is
        # given, as a plan that names every file of a large directory takes long to prepare.
        file = F.col("_file")
        opened = ~file.isin(others) if len(others) < len(found) else file.isin([path for path, _ in found])
        return _named_lines(self.spark, [self.root], names, opened)


def compare_copies(lines: DataFrame) -> DataFrame:
    """Per base file name with both a plain and a .gz copy: whether their lines agree.

    Columns: log_file (plain name), plain_lines, gz_lines, hashes (distinct
    line hashes) and same (true when both copies hold the same multiset of
    lines, compared by MD5 of each line).
    """
    # As 16 bytes a hash takes half the room of its text.
    h = lines.select(derive.file_base_name(F.col("log_file")).alias("log_file"),
                     F.col("log_file").endswith(".gz").alias("gz"),
                     F.unhex(line_hash(F.col("line"))).alias("line_hash"))
    per_hash = (h.groupBy("log_file", "line_hash")
                .agg(F.count_if(~F.col("gz")).alias("p"), F.count_if("gz").alias("g")))
    return (per_hash.groupBy("log_file")
            .agg(F.sum("p").alias("plain_lines"), F.sum("g").alias("gz_lines"),
                 F.count(F.lit(1)).alias("hashes"),
                 F.min((F.col("p") == F.col("g")).cast("int")).cast("boolean").alias("same"))
            .where((F.col("plain_lines") > 0) & (F.col("gz_lines") > 0)))
