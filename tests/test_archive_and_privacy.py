"""The archive by hour, dropped days, and masked and erased clients. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import ipaddress
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from accesslens.config import LoadConfig
from accesslens.functions.addresses import masked_address, same_address
from accesslens.jobs import pipeline
from accesslens.plans import archive, privacy
from accesslens.plans.tables import MartTables, RequestTable, create_managed_requests, drop_days_before
from accesslens.schemas import REQUEST
from accesslens.sinks.parquet import write_dated
from accesslens.sources.staged import read_by_hour, read_staged

SCHEMA = ("remote_ip string, ts timestamp, method string, path string, status smallint, bytes bigint, "
          "user_agent string, line_hash string, log_file string, date date")
DAYS = [dt.date(2026, 5, d) for d in (1, 2, 3)]
CLIENTS = ["192.0.2.1", "192.0.2.7", "2001:DB8::7", "2001:db8:0:0::0007", "odd name"]
ADDRESSES = ["fd4e:51:0:127::1", "FD4E:0051:0:0127:0:0:0:1", "::", "::1", "1::", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::",
             "::ffff:192.0.2.1", "1:2:3:4:5:6:192.0.2.1", "1::2::3", "1:2:3:4::5:6:7:8", "1:2:3", "12345::", ":1::", "g::1",
             ":::", "1:2:3:4:5:6:7:192.0.2.1", "::192.0.2.256", "", "-", "192.0.2.77", "192.0.2.077", "192.0.2", "1.2.3.4.5",
             "256.1.1.1", "0.0.0.0", "host:80", ":", "fe80::1:", "0:0:0::"]


def _groups(address: ipaddress.IPv6Address) -> list[str]:
    return [f"{int.from_bytes(address.packed[i:i + 2]):x}" for i in range(0, 16, 2)]


def _network(text: str) -> str:
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return ""
    if address.version == 4:
        return text.rsplit(".", 1)[0] + ".0"
    return ":".join(_groups(address)[:3]) + "::"


def _spelled_out(text: str) -> str:
    try:
        address = ipaddress.IPv6Address(text)
    except ValueError:
        return text
    return ":".join(_groups(address))


def test_addresses_in_every_spelling(spark):
    df = spark.createDataFrame([(a,) for a in ADDRESSES], "a string")
    once = masked_address(F.col("a"))
    for r in df.select("a", once.alias("m"), masked_address(once).alias("again"), same_address(F.col("a")).alias("s")).collect():
        assert (r.m, r.again, r.s) == (_network(r.a), _network(r.a), _spelled_out(r.a)), r.a


def _records(spark):
    rows = []
    for day in DAYS:
        for i in range(40):
            at = dt.datetime(day.year, day.month, day.day, i % 3 * 9, i) + dt.timedelta(days=i == 39)
            rows.append((CLIENTS[i % 5], at, "GET", "" if i % 4 else "/a?b", (200, 404, None)[i % 3], i if i % 2 else None,
                         None if i % 7 else "", f"{i:032x}", "web/access.log", day))
        rows.append(rows[-1])
    return spark.createDataFrame(rows, SCHEMA)


def _multiset(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def archived(spark, tmp_path):
    root = str(tmp_path / "archive")
    write_dated(_records(spark), root, LoadConfig(), DAYS)
    return root


def test_archive_by_hour_keeps_every_record(spark, archived):
    before = _multiset(read_staged(spark, archived))
    for expected in (DAYS, []):
        assert archive.relayout_by_hour(spark, archived) == expected
        assert _multiset(read_staged(spark, archived)) == before
    by_hour = read_by_hour(spark, archived)
    assert by_hour.where(F.col("hour") != F.hour("ts")).count() == 0
    assert dict(by_hour.dtypes)["status"] == "smallint"
    for day in DAYS:
        folders = [f for f in os.listdir(f"{archived}/date={day}") if "=" in f]
        assert sorted(folders) == ["hour=0", "hour=18", "hour=9"]
        for f in folders:
            assert len([n for n in os.listdir(f"{archived}/date={day}/{f}") if n.endswith(".parquet")]) == 1
    assert [f for f in os.listdir(archived) if f.startswith("_by-hour")] == []


def test_busy_hours_get_several_files(spark, archived, monkeypatch):
    monkeypatch.setattr(archive, "GROUPS_PER_FILE", 1)
    before = _multiset(read_staged(spark, archived))
    archive.relayout_by_hour(spark, archived, LoadConfig(row_group_rows=5))
    assert _multiset(read_staged(spark, archived)) == before
    assert len([n for n in os.listdir(f"{archived}/date={DAYS[0]}/hour=9") if n.endswith(".parquet")]) > 1


@pytest.mark.parametrize("step", ["writing the copy", "comparing", "replacing", "after one date"])
def test_stopped_relayout_loses_nothing(spark, archived, monkeypatch, step):
    before = _multiset(read_staged(spark, archived))
    write, publish = archive._write_by_hour, archive._publish

    def stop(*args):
        raise KeyboardInterrupt

    def half_written(records, root, cfg):
        write(records.where(F.col("date") == DAYS[0]), root, cfg)
        if step == "writing the copy":
            stop()

    def half_published(spark, copy, root, cfg, dates):
        publish(spark, copy, root, cfg, dates[:1])
        if step == "replacing":
            # The date's folder was emptied, but its new files never came.
            folder = f"{root}/date={dates[1]}"
            open(f"{copy}/_replacing-{dates[1]}", "w").close()
            path, fs = archive._fs(spark, folder)
            fs.delete(path, True)
        stop()

    with monkeypatch.context() as m:
        if step in ("writing the copy", "comparing"):
            m.setattr(archive, "_write_by_hour", half_written)
        else:
            m.setattr(archive, "_publish", half_published)
        with pytest.raises(archive.ArchiveChangedError if step == "comparing" else KeyboardInterrupt):
            archive.relayout_by_hour(spark, archived)
    archive.relayout_by_hour(spark, archived)
    assert _multiset(read_staged(spark, archived)) == before
    assert not [d for d in DAYS for f in os.listdir(f"{archived}/date={d}") if f.startswith("status=")]


@pytest.fixture
def requests(spark, tmp_path):
    table = RequestTable(spark, str(tmp_path / "requests")).create()
    rows = _records(spark).dropDuplicates(["line_hash", "date"]).withColumn("event_date", F.to_date("ts"))
    rows = rows.withColumn("line_hash", F.md5(F.concat("line_hash", F.col("date").cast("string"))))
    table.replace_all(rows.select(*REQUEST.names))
    return table


def test_masked_days_hold_no_address(spark, requests):
    cutoff = DAYS[1]
    before = {(r.ts, r.path, r.bytes, r.remote_ip): r for r in requests.read().collect()}
    assert privacy.mask_clients_before(requests, cutoff, "key") == DAYS[:1]
    after = requests.read().collect()
    kept = [r for r in after if r.event_date >= cutoff]
    masked = [r for r in after if r.event_date < cutoff]
    assert set(kept) == {r for r in before.values() if r.event_date >= cutoff} and masked
    assert {r.remote_ip for r in masked} == {"192.0.2.0", "2001:db8:0::", ""}
    assert not {r.line_hash for r in masked} & {r.line_hash for r in before.values()}
    assert len({r.line_hash for r in masked}) == len(masked) and all(len(r.line_hash) == 32 for r in masked)
    stored = spark.read.option("recursiveFileLookup", True).parquet(f"{requests.path}/event_date={DAYS[0]}")
    assert stored.where(~F.col("remote_ip").isin("192.0.2.0", "2001:db8:0::", "")).count() == 0
    again = privacy.mask_clients_before(requests, cutoff)
    assert again == DAYS[:1]
    assert Counter(r.remote_ip for r in requests.read().where(F.col("event_date") < cutoff).collect()) == Counter(
        r.remote_ip for r in masked)


def test_dropped_days_leave_no_folder(spark, requests, tmp_path):
    rows = requests.read()
    table = create_managed_requests(rows, str(tmp_path / "managed"))
    folder = tmp_path / "managed" / "requests"
    assert len(list(folder.glob("event_date=*"))) == 4
    assert drop_days_before(spark, table, DAYS[2]) == DAYS[:2]
    assert sorted(f.name for f in folder.glob("event_date=*")) == ["event_date=2026-05-03", "event_date=2026-05-04"]
    assert _multiset(spark.table(table).select(*rows.columns)) == _multiset(rows.where(F.col("event_date") >= DAYS[2]))
    assert drop_days_before(spark, table, DAYS[2]) == []


@pytest.mark.parametrize("by_hour", [False, True])
def test_erased_clients_are_gone_from_every_store(spark, requests, archived, tmp_path, by_hour):
    marts, cfg = MartTables(spark, str(tmp_path / "marts")), LoadConfig()
    marts.rebuild(requests.read())
    if by_hour:
        archive.relayout_by_hour(spark, archived)
    gone = {"192.0.2.7", "2001:DB8::7", "2001:db8:0:0::0007"}
    clients = spark.createDataFrame([("192.0.2.7",), ("2001:db8::7",), ("192.0.2.99",)], "remote_ip string")
    held = {"requests": requests.read(), "archive": read_staged(spark, archived)}
    rows = {name: _multiset(df) for name, df in held.items()}
    expected = {}
    for name, column in (("requests", "event_date"), ("archive", "date")):
        for r in held[name].select(column, "remote_ip").collect():
            erased, left = expected.get((name, r[0]), (0, 0))
            expected[name, r[0]] = (erased + (r.remote_ip in gone), left + (r.remote_ip not in gone))
    report = privacy.erase_clients(spark, clients, requests, marts, archived, cfg).collect()
    assert {(r.store, r.day): (r.erased, r.remaining) for r in report} == expected
    for name, now in (("requests", requests.read()), ("archive", read_staged(spark, archived))):
        place = now.columns.index("remote_ip")
        assert _multiset(now) == Counter({r: n for r, n in rows[name].items() if r[place] not in gone})
    fresh = MartTables(spark, str(tmp_path / "fresh"))
    fresh.rebuild(requests.read())
    assert _multiset(marts.read_hourly()) == _multiset(fresh.read_hourly())
    again = privacy.erase_clients(spark, clients, requests, marts, archived, cfg)
    assert again.agg(F.sum("erased")).first()[0] == 0


def test_a_record_that_breaks_the_rules_leaves_the_table_unchanged(spark, sf0001, monkeypatch):
    records = pipeline.new_file_records
    monkeypatch.setattr(pipeline, "new_file_records",
                        lambda t, cfg: records(t, cfg).withColumn("method", F.lit("MUCH-TOO-LONG")))
    before = spark.read.parquet(f"{sf0001}/request_log.parquet")
    assert _multiset(pipeline.replace_day_in_request_table(spark, sf0001)) == _multiset(before)
