"""Field extraction from combined-format access-log lines.

Every field is searched for in the whole line on its own, so a line that is
broken in one place still yields its other fields. All of it is built-in
column expressions, so parsing stays inside whole-stage code generation.

Combined log format::

    ip - user [dd/Mon/yyyy:HH:mm:ss +hhmm] "METHOD path protocol" status bytes "referer" "agent"
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the access-log fields; each takes its first match, group 1.
REMOTE_IP_PATTERN = r"^(\S+)"
TIMESTAMP_TEXT_PATTERN = r"\[([^\]]+)\]"
METHOD_PATTERN = r'"([A-Z]+) '
PATH_PATTERN = r'"[A-Z]+ (\S+)'
STATUS_PATTERN = r'" (\d{3}) '
BYTES_PATTERN = r'" \d{3} (\d+)'
USER_AGENT_PATTERN = r'"([^"]*)"\s*$'
# Referer: the first quoted field after the status and the bytes token.
REFERER_PATTERN = r'" \d{3} \S+ "([^"]*)"'
# Request time in seconds that some servers append after the agent field.
REQUEST_TIME_PATTERN = r'"\s+([0-9]+(?:\.[0-9]+)?)\s*$'

# Time format of the bracketed field: day, English month abbreviation, year,
# time and a +hhmm / -hhmm offset, e.g. 05/Mar/2025:10:00:00 +0000.
TIMESTAMP_FORMAT = "d/MMM/yyyy:HH:mm:ss Z"

# Longest line, in UTF-8 bytes, that is parsed; longer lines count as lost.
MAX_LINE_BYTES = 10_000_000


def _first(line: Column, pattern: str) -> Column:
    return F.regexp_extract(line, pattern, 1)


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def remote_ip(line: Column) -> Column:
    """Leading non-blank run of the line; '' when the line starts blank."""
    return _first(line, REMOTE_IP_PATTERN)


def timestamp_text(line: Column) -> Column:
    """Text of the first [...] field, '' when there is none."""
    return _first(line, TIMESTAMP_TEXT_PATTERN)


def ts_utc(line: Column, max_line_bytes: int = MAX_LINE_BYTES) -> Column:
    """Request time as a UTC instant; NULL when it does not parse or the line is too long."""
    parsed = F.try_to_timestamp(timestamp_text(line), F.lit(TIMESTAMP_FORMAT))
    return F.when(F.octet_length(line) <= max_line_bytes, parsed)


def method(line: Column) -> Column:
    """First run of capitals right after a double quote and before a space, else ''."""
    return _first(line, METHOD_PATTERN)


def path(line: Column) -> Column:
    """Non-blank token after the method, query string included, not decoded; else ''."""
    return _first(line, PATH_PATTERN)


def status(line: Column) -> Column:
    """Three digits after a quote and a space, followed by a space; NULL if absent."""
    return _first(line, STATUS_PATTERN).try_cast("smallint")


def body_bytes(line: Column) -> Column:
    """Digits after the status; NULL for '-', a missing field or a value beyond BIGINT."""
    return _first(line, BYTES_PATTERN).try_cast("bigint")


def user_agent(line: Column) -> Column:
    """Last quoted field with only blanks after it; NULL when empty or absent."""
    return F.nullif(_first(line, USER_AGENT_PATTERN), F.lit(""))


def line_hash(line: Column) -> Column:
    """Lower-case hex MD5 of the line's UTF-8 bytes."""
    return F.md5(line)


def referer(line: Column) -> Column:
    """Text of the first quoted field after status and bytes; NULL when absent."""
    matched = F.regexp_extract(line, REFERER_PATTERN, 0) != ""
    return F.when(matched, _first(line, REFERER_PATTERN))


def request_time(line: Column) -> Column:
    """Seconds appended after the last quoted field; NULL when the line has none."""
    matched = F.regexp_extract(line, REQUEST_TIME_PATTERN, 0) != ""
    return F.when(matched, _first(line, REQUEST_TIME_PATTERN).try_cast("double"))


def record_columns(line: Column, max_line_bytes: int = MAX_LINE_BYTES) -> list[Column]:
    """The eight record columns of a line, in the order of ``schemas.RECORD``."""
    return [
        remote_ip(line).alias("remote_ip"),
        ts_utc(line, max_line_bytes).alias("ts"),
        method(line).alias("method"),
        path(line).alias("path"),
        status(line).alias("status"),
        body_bytes(line).alias("bytes"),
        user_agent(line).alias("user_agent"),
        line_hash(line).alias("line_hash"),
    ]
