"""Parse-loss accounting: raw and parsed counts, the loss gate and quarantine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions import parse as P
from accesslens.operators.parse import MIN_LINE_CHARS

# Reasons a counted line is set aside.
NO_TIMESTAMP = "no_timestamp"
BAD_TIMESTAMP = "bad_timestamp"


def line_flags(lines: DataFrame, min_chars: int = MIN_LINE_CHARS,
               max_line_bytes: int = P.MAX_LINE_BYTES) -> DataFrame:
    """Per line: is_short, has_ts_text and parsed flags, plus its other columns."""
    line = F.col("line")
    is_short = line.isNull() | (F.length(line) <= min_chars)
    return lines.select(
        "*",
        is_short.alias("is_short"),
        (P.timestamp_text(line) != "").alias("has_ts_text"),
        (~is_short & P.ts_utc(line, max_line_bytes).isNotNull()).alias("parsed"),
    )


def file_counts(lines: DataFrame, min_chars: int = MIN_LINE_CHARS,
                max_line_bytes: int = P.MAX_LINE_BYTES) -> DataFrame:
    """Per log_file: raw (counted lines) and parsed (of those, with a valid time).

    ``lines`` must already hold one row per (log_file, line_no).
    """
    flags = line_flags(lines.select("log_file", "line"), min_chars, max_line_bytes)
    return (flags.groupBy("log_file")
            .agg(F.count_if(~F.col("is_short")).alias("raw"),
                 F.count_if(F.col("parsed")).alias("parsed")))


def loss_gate(counts: DataFrame, max_loss_pct: float = 0.1) -> DataFrame:
    """Adds loss_pct = (raw - parsed) / raw * 100 (0 when raw is 0) and passed.

    A file fails only when its loss is strictly above ``max_loss_pct`` percent.
    """
    raw, parsed = F.col("raw"), F.col("parsed")
    loss = F.when(raw > 0, (raw - parsed).cast("double") / raw * 100).otherwise(F.lit(0.0))
    return (counts.withColumn("loss_pct", loss)
            .withColumn("passed", F.col("loss_pct") <= F.lit(float(max_loss_pct))))


def quarantine(lines: DataFrame, min_chars: int = MIN_LINE_CHARS,
               max_line_bytes: int = P.MAX_LINE_BYTES) -> DataFrame:
    """Counted lines the parser drops, with the reason, the line kept exactly."""
    flags = line_flags(lines, min_chars, max_line_bytes)
    reason = F.when(F.col("has_ts_text"), F.lit(BAD_TIMESTAMP)).otherwise(F.lit(NO_TIMESTAMP))
    return (flags.where(~F.col("is_short") & ~F.col("parsed"))
            .select("log_file", "line_no", "line", reason.alias("reason")))


def failure_reasons(lines: DataFrame, min_chars: int = MIN_LINE_CHARS,
                    max_line_bytes: int = P.MAX_LINE_BYTES) -> DataFrame:
    """Per file: lines, short, no_timestamp, bad_timestamp and parsed counts."""
    flags = line_flags(lines.select("log_file", "line"), min_chars, max_line_bytes)
    lost = ~F.col("is_short") & ~F.col("parsed")
    return (flags.groupBy("log_file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("is_short")).alias("short"),
                 F.count_if(lost & ~F.col("has_ts_text")).alias("no_timestamp"),
                 F.count_if(lost & F.col("has_ts_text")).alias("bad_timestamp"),
                 F.count_if(F.col("parsed")).alias("parsed")))


def labelled_counts(counts: DataFrame) -> DataFrame:
    """Two rows per file, kind 'raw' and kind 'parsed', with the count n."""
    return (counts.select("log_file", "raw", "parsed")
            .unpivot(["log_file"], ["raw", "parsed"], "kind", "n"))


# Width and NOT NULL rules of the request table.
MAX_IP_CHARS = 45
MAX_METHOD_CHARS = 10


def conform_report(records: DataFrame) -> DataFrame:
    """Per log_file: rows, wide_ip, wide_method, null_keys and ok.

    Characters are counted, not bytes. A file is ok when all three counts are 0.
    """
    null_keys = F.col("remote_ip").isNull() | F.col("ts").isNull() | F.col("line_hash").isNull()
    return (records.groupBy("log_file")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.length("remote_ip") > MAX_IP_CHARS).alias("wide_ip"),
                 F.count_if(F.length("method") > MAX_METHOD_CHARS).alias("wide_method"),
                 F.count_if(null_keys).alias("null_keys"))
            .withColumn("ok", (F.col("wide_ip") == 0) & (F.col("wide_method") == 0)
                        & (F.col("null_keys") == 0)))


def conform_by_day(requests: DataFrame) -> DataFrame:
    """Per event_date: rows, wide_ip, wide_method and null_keys of request rows."""
    null_keys = F.col("remote_ip").isNull() | F.col("ts").isNull() | F.col("line_hash").isNull()
    return (requests.groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.length("remote_ip") > MAX_IP_CHARS).alias("wide_ip"),
                 F.count_if(F.length("method") > MAX_METHOD_CHARS).alias("wide_method"),
                 F.count_if(null_keys).alias("null_keys")))


def breaks_rules() -> Column:
    """Whether a request row breaks the table's width or NOT NULL rules."""
    too_wide = (F.length("remote_ip") > MAX_IP_CHARS) | (F.length("method") > MAX_METHOD_CHARS)
    bad_key = F.col("remote_ip").isNull() | F.col("ts").isNull() | F.col("line_hash").isNull()
    return bad_key | F.coalesce(too_wide, F.lit(False)) | (F.length("line_hash") != 32)


class ConformError(ValueError):
    """Records break the request table's width or NOT NULL rules."""


def check_conform(records: DataFrame) -> None:
    """Raises ConformError, with the counts, when any record breaks a rule."""
    bad = (conform_report(records.withColumn("log_file", F.lit("all")))
           .where(~F.col("ok")).collect())
    if bad:
        r = bad[0]
        raise ConformError(f"records break table rules: wide_ip={r['wide_ip']} "
                           f"wide_method={r['wide_method']} null_keys={r['null_keys']}")
