"""The line parser and the loss gate on hand-built edge lines.

All lines are made up for the test: addresses from documentation ranges,
invented paths and agents, deliberately broken timestamps and fields.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from accesslens.operators import parse as parse_ops
from accesslens.operators import quality
from accesslens.operators.joins import join_lookup

H = '192.0.2.1 - - [05/Mar/2025:10:00:00 +0000]'
BASE = f'{H} "GET /a HTTP/1.1" 200 10 "-" "ua/1"'
T0 = dt.datetime(2025, 3, 5, 10, 0, 0)

# (line, expected fields or None when the line is dropped)
CASES = [
    (BASE, dict(remote_ip="192.0.2.1", ts=T0, method="GET", path="/a", status=200, bytes=10,
                user_agent="ua/1")),
    (BASE.replace("05/Mar/2025:10:00:00 +0000", "05/Mar/2025:01:30:00 +0200"),
     dict(ts=dt.datetime(2025, 3, 4, 23, 30))),
    (f'{H} "GET /a HTTP/1.1" 304 - "-" "ua/1"', dict(status=304, bytes=None)),
    (f'{H} "GET /a HTTP/1.1" 200 10 "-" ""', dict(user_agent=None)),
    (f'{H} "-" 400 0 "-" "-"', dict(method="", path="", status=400, bytes=0, user_agent="-")),
    (BASE.replace("05/Mar", "31/Feb"), None),
    (f'{H} "GET /a HTTP/1.1" 200 10', dict(user_agent=None)),
    (BASE + ' "198.51.100.7"', dict(user_agent="198.51.100.7")),
    (BASE + " 0.012", dict(user_agent=None)),
    ('2001:db8::1 - bob [05/Mar/2025:10:00:00 +0000] "POST /a?x=1 HTTP/2.0" 503 10 "-" "ua/1"',
     dict(remote_ip="2001:db8::1", method="POST", path="/a?x=1", status=503)),
    (BASE.replace('"ua/1"', '"ua/1 (KHTML, like Gecko)"'), dict(user_agent="ua/1 (KHTML, like Gecko)")),
    (" " + BASE, dict(remote_ip="")),
    (f'{H} "get /a HTTP/1.1" 400 10 "-" "BOT v2"',
     dict(method="BOT", path='v2"', status=400, user_agent="BOT v2")),
    (BASE.replace(" 10 ", " 99999999999999999999 "), dict(bytes=None)),
    (f'{H} "GET /a HTTP/1.1" 404', dict(status=None, bytes=None, user_agent=None)),
    (f'{H} "UPDATEREDIRECTREF /a HTTP/1.1" 405 10 "-" "ua/1"',
     dict(method="UPDATEREDIRECTREF", status=405)),
    (BASE.replace("Mar", "Mai"), None),
    (BASE.replace("[05/Mar/2025:10:00:00 +0000]", "[2025-03-05T10:00:00Z]"), None),
    (BASE.replace(" +0000", ""), None),
    (BASE.replace("[05/Mar/2025:10:00:00 +0000]", "-"), None),
    (BASE + "\r", dict(user_agent="ua/1")),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [("f", i, line) for i, (line, _) in enumerate(CASES)]
    lines = spark.createDataFrame(rows, "log_file string, line_no long, line string")
    from accesslens.operators.lines import distinct_lines
    recs = parse_ops.parse_lines(distinct_lines(lines), keep=["line_no"])
    return {r["line_no"]: r.asDict() for r in recs.collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_edge_line(parsed, i):
    line, want = CASES[i]
    if want is None:
        assert i not in parsed
        return
    got = parsed[i]
    full = dict(CASES[0][1])
    full.update(want)
    for k, v in full.items():
        assert got[k] == v, (k, got[k], v)
    import hashlib
    assert got["line_hash"] == hashlib.md5(line.removesuffix("\r").encode()).hexdigest()


def test_short_lines_are_not_counted(spark):
    rows = [("f", 1, "0123456789"), ("f", 2, "0123456789x"), ("f", 3, ""), ("f", 4, "-"),
            ("f", 5, BASE), ("f", 5, BASE), ("g", 1, "          ")]
    lines = spark.createDataFrame(rows, "log_file string, line_no long, line string")
    from accesslens.operators.lines import distinct_lines
    counts = {r["log_file"]: (r["raw"], r["parsed"])
              for r in quality.file_counts(distinct_lines(lines)).collect()}
    assert counts == {"f": (2, 1), "g": (0, 0)}
    reasons = {r["line_no"]: r["reason"] for r in quality.quarantine(distinct_lines(lines)).collect()}
    assert reasons == {2: "no_timestamp"}


@pytest.mark.parametrize("raw,parsed,passed", [(2000, 1998, True), (2000, 1997, False),
                                               (0, 0, True), (1000, 999, True)])
def test_gate_boundary(spark, raw, parsed, passed):
    counts = spark.createDataFrame([("f", raw, parsed)], "log_file string, raw long, parsed long")
    row = quality.loss_gate(counts, 0.1).first()
    assert row["passed"] is passed
    assert row["loss_pct"] == ((raw - parsed) / raw * 100 if raw else 0.0)


def test_rounding_is_half_up_in_decimal(spark):
    from accesslens.functions.derive import rounded_pct
    df = spark.createDataFrame([(23, 160), (1, 8), (2, 3)], "e long, n long")
    got = [float(r[0]) for r in df.select(rounded_pct(F.col("e"), F.col("n"))).collect()]
    assert got == [14.38, 12.5, 66.67]


def test_lookup_joins_keep_the_big_side(spark):
    big = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 1), ("c", 2)], "k string, line_no int")
    small = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    joined = join_lookup(big, small, ["k"])
    assert joined.count() == 51 and set(joined.columns) == {"k", "line_no", "v"}
    assert join_lookup(big, small.select("k"), ["k"], "left_anti").collect() == [("c", 2)]

def test_path_template_and_referer_host(spark):
    from accesslens.functions.derive import path_template, referer_host
    df = spark.createDataFrame([("/api/v2/orders/17", "https://Shop.Example.TEST/x?y"),
                                ("/item-17/42/", "-"), ("12/a", "android-app://com.example.app"),
                                ("", None)], "p string, r string")
    got = [(r[0], r[1]) for r in df.select(path_template(F.col("p")), referer_host(F.col("r"))).collect()]
    assert got == [("/api/v2/orders/{n}", "shop.example.test"), ("/item-17/{n}/", "-"),
                   ("{n}/a", "com.example.app"), ("", None)]
