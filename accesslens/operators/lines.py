"""Log lines: de-duplicated deliveries and the choice of files to load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import derive
from accesslens.functions.parse import strip_cr
from accesslens.operators.joins import join_lookup


def distinct_lines(access_lines: DataFrame) -> DataFrame:
    """One row per (log_file, line_no), the line without one trailing CR.

    Other columns of ``access_lines`` are kept.

    A re-delivered row repeats the whole row, so any copy is the line. Lines
    without a ``line_no`` column come straight from their files, each once.
    """
    return once_per_line(access_lines).withColumn("line", strip_cr(F.col("line")))


def once_per_line(lines: DataFrame) -> DataFrame:
    """One row per (log_file, line_no); all rows where lines have no number."""
    return lines.dropDuplicates(["log_file", "line_no"]) if "line_no" in lines.columns else lines


def access_log_listing(log_files: DataFrame) -> DataFrame:
    """Listed rotated access-log files with their date, host and copy kind.

    Columns: log_file, host, log_date, base_name, is_plain, size_bytes, modified_at.
    Error logs and other names are left out.
    """
    lf = F.col("log_file")
    return (log_files
            .where(derive.file_is_access_log(lf))
            .select("log_file", "host", derive.file_date(lf).alias("log_date"),
                    derive.file_base_name(lf).alias("base_name"),
                    derive.file_is_plain(lf).alias("is_plain"),
                    "size_bytes", "modified_at"))


def pick_copies(listing: DataFrame) -> DataFrame:
    """One file per base name: the plain copy when both plain and .gz are listed."""
    plain_names = (listing.groupBy("base_name")
                   .agg(F.max(F.col("is_plain").cast("int")).alias("_has_plain")))
    return (listing.join(plain_names, "base_name")
            .where(F.col("is_plain") | (F.col("_has_plain") == 0))
            .drop("_has_plain"))


def files_for_dates(listing: DataFrame, first: dt.date, last: dt.date,
                    plain_wins: bool = True) -> DataFrame:
    """Listed access-log files whose name date lies in [first, last]."""
    in_range = listing.where(F.col("log_date").between(F.lit(first), F.lit(last)))
    return pick_copies(in_range) if plain_wins else in_range


def lines_of_files(lines: DataFrame, files: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The lines of the given files, with the files' ``extra`` columns attached."""
    lookup = files.select("log_file", *(extra or []))
    return join_lookup(lines, lookup, on=["log_file"])
