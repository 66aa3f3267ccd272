"""Property: a rendered combined-format line parses back to its fields.

The records are generated (made up for the test); each example renders a
batch of lines and parses them in one Spark job.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from accesslens.operators import parse as parse_ops

MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

ip = st.one_of(
    st.tuples(*[st.integers(0, 255)] * 4).map(lambda t: ".".join(map(str, t))),
    st.just("2001:db8::1"))
when = st.datetimes(min_value=dt.datetime(2020, 1, 1), max_value=dt.datetime(2030, 12, 31)
                    ).map(lambda d: d.replace(microsecond=0))
offset = st.integers(-12 * 60, 14 * 60).map(lambda m: m - m % 15)
method = st.sampled_from(["GET", "POST", "PUT", "DELETE", "HEAD", "OPTIONS", "PATCH"])
segment = st.text("abcdefghijklmnopqrstuvwxyz0123456789-_.%", min_size=1, max_size=12)
path = st.lists(segment, min_size=1, max_size=5).map(lambda s: "/" + "/".join(s)) | st.just("/")
query = st.one_of(st.just(""), st.text("abc=&123", min_size=1, max_size=10).map(lambda q: "?" + q))
status = st.integers(100, 599)
body = st.one_of(st.integers(0, 10**12), st.none())
agent = st.text("ABCxyz/ .;()0123456789,", min_size=1, max_size=40).filter(lambda a: a.strip())
record = st.tuples(ip, when, offset, method, path, query, status, body, agent)


def render(r) -> str:
    host, t, off, m, p, q, s, b, a = r
    local = t + dt.timedelta(minutes=off)
    sign = "+" if off >= 0 else "-"
    hh, mm = divmod(abs(off), 60)
    stamp = f"{local.day:02d}/{MONTHS[local.month - 1]}/{local.year}:{local:%H:%M:%S} {sign}{hh:02d}{mm:02d}"
    return (f'{host} - - [{stamp}] "{m} {p}{q} HTTP/1.1" {s} {"-" if b is None else b} '
            f'"-" "{a}"')


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(record, min_size=20, max_size=60))
def test_render_then_parse(spark, records):
    lines = [render(r) for r in records]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = parse_ops.parse_lines(df).collect()
    assert len(got) == len(records)
    by_hash = {g["line_hash"]: g for g in got}
    for r, line in zip(records, lines):
        g = by_hash[hashlib.md5(line.encode()).hexdigest()]
        host, t, _off, m, p, q, s, b, a = r
        assert (g["remote_ip"], g["ts"], g["method"], g["path"], g["status"], g["bytes"],
                g["user_agent"]) == (host, t, m, p + q, s, b, a)
