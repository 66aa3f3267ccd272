"""A plain reader of access-log lines, one character at a time, to check the library's parser against."""

from __future__ import annotations

import datetime as dt
import functools
import hashlib

import duckdb
import pyarrow as pa

MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
BLANKS = " \t\n\r\f"
SCHEMA = pa.schema([("log_file", pa.string()), ("line_no", pa.int64()), ("remote_ip", pa.string()),
                    ("ts", pa.timestamp("us")), ("method", pa.string()), ("path", pa.string()),
                    ("status", pa.int16()), ("bytes", pa.int64()), ("user_agent", pa.string()),
                    ("line_hash", pa.string()), ("has_ts_text", pa.bool_()), ("line", pa.string())])


def token(text: str) -> str:
    """The characters before the first blank."""
    end = next((i for i, c in enumerate(text) if c in BLANKS), len(text))
    return text[:end]


def leading(text: str, allowed: str) -> str:
    return text[:next((i for i, c in enumerate(text) if c not in allowed), len(text))]


def utc_time(text: str) -> dt.datetime | None:
    """``13/May/2026:08:00:00 +0200`` as naive UTC; None for anything else."""
    try:
        moment, zone = text.split(" ")
        date, hour, minute, second = moment.split(":")
        day, month, year = date.split("/")
        if len(zone) != 5 or zone[0] not in "+-" or len(year) != 4:
            return None
        shift = dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[3:]))
        local = dt.datetime(int(year), MONTHS.index(month) + 1, int(day), int(hour), int(minute), int(second))
        return local - shift if zone[0] == "+" else local + shift
    except ValueError:
        return None


def read_line(line: str) -> tuple:
    """The fields of a line in the order of ``SCHEMA``, from remote_ip to line."""
    after = line.split('"')[1:]
    method = path = ""
    status = size = None
    for rest in (line[len(line) - len('"'.join(after[i:])):] for i in range(len(after))):
        word = leading(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
        if word and not method and rest[len(word):len(word) + 1] == " ":
            method, path = word, token(rest[len(word) + 1:])
        if rest[:1] == rest[4:5] == " " and leading(rest[1:4], "0123456789") == rest[1:4]:
            status = int(rest[1:4]) if status is None else status
            digits = leading(rest[5:], "0123456789")
            size = int(digits) if digits and size is None else size
    ended = line.rstrip(BLANKS)
    agent = ended[:-1].rpartition('"')[2] if ended.endswith('"') and ended.count('"') > 1 else ""
    inside = next((part.partition("]")[0] for part in line.split("[")[1:] if "]" in part and part[0] != "]"), "")
    return (token(line), utc_time(inside), method, path, status, size if size is None or size < 1 << 63 else None,
            agent or None, hashlib.md5(line.encode()).hexdigest(), bool(inside), line)


@functools.cache
def line_fields(tables_dir: str) -> pa.Table:
    """The fields of every distinct line of more than ten characters."""
    lines = duckdb.sql(f"SELECT DISTINCT log_file, line_no, line FROM '{tables_dir}/access_lines.parquet'").fetchall()
    lines = {(file, no): line.removesuffix("\r") for file, no, line in lines}
    rows = [(*key, *read_line(line)) for key, line in lines.items() if len(line) > 10]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), SCHEMA, strict=True)],
                                schema=SCHEMA)
