"""Parsing of log lines into typed request records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import parse as P
from accesslens.functions.derive import event_date
from accesslens.schemas import RECORD_FIELDS, REQUEST_COLUMNS

MIN_LINE_CHARS = 10


def counted_lines(lines: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """Lines that count as raw: non-NULL and longer than ``min_chars`` characters.

    Shorter lines (empty lines, '-', blanks) are skipped and do not count as loss.
    """
    return lines.where(F.col("line").isNotNull() & (F.length("line") > min_chars))


def with_fields(lines: DataFrame, max_line_bytes: int = P.MAX_LINE_BYTES) -> DataFrame:
    """Adds the eight record columns to each line, keeping the line's other columns.

    ``ts`` is NULL where the timestamp does not parse; nothing is dropped.
    """
    line = F.col("line")
    keep = [c for c in lines.columns if c not in RECORD_FIELDS]
    return lines.select(*keep, *P.record_columns(line, max_line_bytes))


def parse_lines(lines: DataFrame, min_chars: int = MIN_LINE_CHARS,
                max_line_bytes: int = P.MAX_LINE_BYTES, keep: list[str] | None = None) -> DataFrame:
    """Typed records of the counted lines whose timestamp parses.

    Each field is searched for in the whole line on its own; only a missing
    or unparsable timestamp rejects a line. ``keep`` lists input columns
    carried along (such as log_file and line_no).
    """
    parsed = with_fields(counted_lines(lines, min_chars).select(*(keep or []), "line"), max_line_bytes)
    return parsed.where(F.col("ts").isNotNull()).select(*(keep or []), *RECORD_FIELDS)


def as_requests(records: DataFrame) -> DataFrame:
    """Records in request-table column order, with event_date the UTC date of ts."""
    return records.withColumn("event_date", event_date(F.col("ts"))).select(*REQUEST_COLUMNS)


def dedup_requests(records: DataFrame) -> DataFrame:
    """One request row per (line_hash, ts).

    Rows sharing both come from the same text, so they agree in every field;
    a re-delivered line or a line written twice collapses into one row. A
    distinct over the whole row is that de-duplication, and it runs as a
    hash aggregation (keeping the first value of string columns would fall
    back to a sort-based one).
    """
    return as_requests(records).distinct()


class DuplicateRecordsError(ValueError):
    """Records repeat a (line_hash, ts) key while duplicates are not allowed."""


def duplicate_count(records: DataFrame) -> int:
    """Number of rows a (line_hash, ts) de-duplication would remove."""
    row = (records.groupBy("line_hash", "ts").count()
           .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("dups"))
           .first())
    return int(row["dups"])
