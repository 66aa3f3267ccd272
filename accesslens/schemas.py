"""Fixed schemas of the tables the pipeline reads and writes."""

from pyspark.sql.types import (
    DateType, DecimalType, LongType, ShortType, StringType, StructField, StructType,
    TimestampType,
)

ACCESS_LINES = StructType([
    StructField("log_file", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

LOG_FILES = StructType([
    StructField("log_file", StringType()),
    StructField("host", StringType()),
    StructField("size_bytes", LongType()),
    StructField("modified_at", TimestampType()),
])

# Parsed request record, in the order the parser produces it.
RECORD_FIELDS = ["remote_ip", "ts", "method", "path", "status", "bytes", "user_agent", "line_hash"]

RECORD = StructType([
    StructField("remote_ip", StringType()),
    StructField("ts", TimestampType()),
    StructField("method", StringType()),
    StructField("path", StringType()),
    StructField("status", ShortType()),
    StructField("bytes", LongType()),
    StructField("user_agent", StringType()),
    StructField("line_hash", StringType()),
])

# Request table: one row per (line_hash, ts), partitioned by event_date.
REQUEST_COLUMNS = ["line_hash", "remote_ip", "ts", "method", "path", "status", "bytes",
                   "user_agent", "event_date"]

REQUEST = StructType([
    StructField("line_hash", StringType(), False),
    StructField("remote_ip", StringType(), False),
    StructField("ts", TimestampType(), False),
    StructField("method", StringType()),
    StructField("path", StringType()),
    StructField("status", ShortType()),
    StructField("bytes", LongType()),
    StructField("user_agent", StringType()),
    StructField("event_date", DateType()),
])

# Request table of all hosts: edge hosts also log their name and how long an answer took.
HOST_REQUEST = StructType(REQUEST.fields + [
    StructField("host", StringType()),
    StructField("response_ms", LongType()),
])

# Staged and archived records: the record plus the file's date.
STAGED = StructType(RECORD.fields + [StructField("date", DateType())])

AUDIT = StructType([
    StructField("id", LongType()),
    StructField("log_date", DateType()),
    StructField("filename", StringType()),
    StructField("step", StringType()),
    StructField("status", StringType()),
    StructField("raw_lines", LongType()),
    StructField("parsed_lines", LongType()),
    StructField("gcs_path", StringType()),
    StructField("mysql_rows", LongType()),
    StructField("started_at", TimestampType()),
    StructField("finished_at", TimestampType()),
    StructField("error", StringType()),
])
AUDIT_COLUMNS = [f.name for f in AUDIT.fields]

HOURLY_MART = StructType([
    StructField("hour_bucket", StringType()),
    StructField("requests", LongType()),
    StructField("unique_ips", LongType()),
    StructField("total_bytes", LongType()),
    StructField("errors_5xx", LongType()),
    StructField("errors_4xx", LongType()),
    StructField("error_5xx_pct", DecimalType(5, 2)),
])

ERRORS_MART = StructType([
    StructField("log_date", DateType()),
    StructField("path_clean", StringType()),
    StructField("status", ShortType()),
    StructField("error_count", LongType()),
    StructField("affected_ips", LongType()),
])
