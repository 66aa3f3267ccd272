"""Text log files load as they are: by name pattern, plain or gzip, at once or as they land."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest
from pyspark.sql import functions as F

from accesslens.config import LoadConfig
from accesslens.functions import parse
from accesslens.plans.load import LogLoader
from accesslens.sources.text import TextLogs, compare_copies, read_text_logs
from accesslens.streaming.ingest import ingest_text_logs

DAY = dt.date(2026, 5, 13)


def _line(ip: str, second: int, method: str = "GET", end: str = "\n") -> str:
    """A made-up request line."""
    return f'{ip} - - [13/May/2026:10:00:{second:02d} +0000] "{method} /a?b=\'1,2\' HTTP/1.1" 200 5 "-" "ünï"{end}'


def _put(root, name: str, text: str) -> None:
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    data = text.encode()
    path.write_bytes(gzip.compress(data) if name.endswith(".gz") and data else data)


@pytest.fixture
def logs(tmp_path):
    root = tmp_path / "logs"
    _put(root, "east/access.log-20260513", _line("10.0.0.1", 1) + _line("10.0.0.2", 2, end="\r\n"))
    _put(root, "west/access.log-20260513.gz", _line("10.0.0.3", 3) + _line("10.0.0.4", 4))
    _put(root, "north/access.log-20260514.gz", "")
    _put(root, "east/error.log-20260513", _line("10.0.0.9", 9))
    return root


def _clients(loader) -> list[str]:
    return sorted(r["remote_ip"] for r in loader.requests.read().collect())


def test_a_range_of_dates_loads_from_files(spark, logs, tmp_path):
    loader = LogLoader(spark, TextLogs(spark, str(logs)), str(tmp_path / "t"), LoadConfig(archive_root=str(tmp_path / "a")))
    result = loader.load_dates(DAY, DAY + dt.timedelta(days=2), require_files=False)
    assert _clients(loader) == ["10.0.0.1", "10.0.0.2", "10.0.0.3", "10.0.0.4"]
    assert result.missing_dates == [DAY + dt.timedelta(days=2)]
    assert {r["user_agent"] for r in loader.requests.read().collect()} == {"ünï"}

    want = sorted(map(tuple, loader.requests.read().collect()))
    restored = LogLoader(spark, loader.tables, str(tmp_path / "r"))
    assert restored.restore_days(loader.cfg.archive_base(), [DAY]) == {DAY: 4}
    assert sorted(map(tuple, restored.requests.read().collect())) == want
    assert restored.marts.read_hourly().count() == 1


def test_only_a_line_feed_ends_a_line(spark, logs):
    _put(logs, "south/access.log-20260513", "one\rtwo\r\r\nthree")
    text = TextLogs(spark, str(logs))
    lines = text.lines_of(text.log_files.where("host = 'south'"))
    assert sorted(r["line"] for r in lines.collect()) == ["one\rtwo\r\r", "three"]


def test_lines_keep_the_listed_name_of_a_folder_with_a_blank(spark, logs):
    _put(logs, "far east/access.log-20260513", _line("10.0.0.7", 7))
    text = TextLogs(spark, str(logs))
    lines = text.lines_of(text.log_files.where("host = 'far east'")).collect()
    assert [r["log_file"] for r in lines] == ["far east/access.log-20260513"]


def test_copies_are_compared_in_one_reading(spark, tmp_path):
    for name, lines in {"a/x": "1\n2\n2\n", "a/x.gz": "2\n1\n2\n", "b/x": "1\n", "b/x.gz": "2\n", "c/x": "1\n", "d/x.gz": "1\n",
                        "top": "1\n"}.items():
        _put(tmp_path, name, lines)
    found = compare_copies(read_text_logs(spark, str(tmp_path)))
    assert sorted(map(tuple, found.collect())) == [("a/x", 3, 3, 2, True), ("b/x", 1, 1, 2, False)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count(" text") == 1


def test_other_name_patterns(spark, tmp_path):
    _put(tmp_path, "east/web.13-05-2026.log.gz", _line("10.0.0.1", 1))
    _put(tmp_path, "east/webx13-05-2026.log", _line("10.0.0.2", 1))
    text = TextLogs(spark, str(tmp_path), "web.DD-MM-YYYY.log")
    assert [r["log_file"] for r in text.log_files.collect()] == ["east/access.log-20260513.gz"]
    assert text.lines_of(text.log_files).count() == 1
    with pytest.raises(ValueError, match="YYYY"):
        TextLogs(spark, str(tmp_path), "web.log")


def test_records_that_break_the_table_are_set_aside_in_a_restore(spark, logs, tmp_path):
    loader = LogLoader(spark, TextLogs(spark, str(logs)), str(tmp_path / "t"), LoadConfig(archive_root=str(tmp_path / "a")))
    loader.load_dates(DAY, DAY, require_files=True)
    base = loader.cfg.archive_base()
    wide = spark.read.parquet(base).limit(1).withColumn("method", F.lit("M" * 11)).drop("date", "status")
    wide.write.mode("append").parquet(f"{base}/date=2026-05-13/status=200")
    assert loader.restore_days(base, [DAY]) == {DAY: 4}
    assert spark.read.parquet(f"{loader.root}/set_aside").count() == 1


def test_files_load_once_as_they_land(spark, logs, tmp_path):
    cfg, root = LoadConfig(archive_root=str(tmp_path / "a")), str(tmp_path / "t")
    ingest_text_logs(spark, TextLogs(spark, str(logs)), root, cfg, max_files_per_trigger=1)
    _put(logs, "east/access.log-20260513.gz", _line("10.0.0.1", 1) + _line("10.0.0.2", 2))
    _put(logs, "south/access.log-20260513", _line("10.0.0.5", 5))
    loader = ingest_text_logs(spark, TextLogs(spark, str(logs)), root, cfg)
    assert _clients(loader) == [f"10.0.0.{n}" for n in range(1, 6)]


def test_a_batch_opens_only_the_archived_dates_it_needs(spark, logs, tmp_path):
    late = _line("10.0.0.6", 6)  # a record of the 13th in the file of the 14th
    _put(logs, "south/access.log-20260514", late + late.replace("13/May", "14/May"))
    _put(logs, "south/access.log-20260515", late.replace("13/May", "15/May"))
    cfg, root = LoadConfig(archive_root=str(tmp_path / "a")), str(tmp_path / "t")
    loader = ingest_text_logs(spark, TextLogs(spark, str(logs)), root, cfg)

    def clients(source, day: int) -> list[str]:
        return sorted(r["remote_ip"] for r in source.archived_records([dt.date(2026, 5, day)]).collect())

    assert loader.archive_days.dates_without([DAY]) == [dt.date(2026, 5, 15)]
    assert clients(loader, 13) == [f"10.0.0.{n}" for n in (1, 2, 3, 4, 6)]
    assert clients(loader, 14) == clients(loader, 15) == ["10.0.0.6"]

    # What another loader has archived is not listed, so it is always opened.
    other = LogLoader(spark, loader.tables, str(tmp_path / "u"), cfg)
    other.load_dates(dt.date(2026, 5, 15), dt.date(2026, 5, 15), require_files=True)
    assert other.archive_days.dates_without([DAY]) == []
    assert clients(other, 13) == clients(loader, 13)


def test_a_plan_names_the_opened_or_the_other_files_whichever_are_fewer(spark, logs):
    text = TextLogs(spark, str(logs))
    for host in ("north", "south"):
        _put(logs, f"{host}/access.log-20260515", _line("10.0.0.8", 8))

    def named(files) -> set[str]:
        lines = text.lines_of(files)
        assert lines.select("log_file").distinct().count() == files.where("size_bytes > 0").count()
        plan = lines._jdf.queryExecution().analyzed().toString()
        return {host for host in ("east", "west", "north", "south") if f"/{host}/access.log" in plan}

    assert named(text.log_files.where("host <> 'south'")) == {"south"}
    assert named(text.log_files.where("host = 'south'")) == {"south"}


def test_a_load_parses_each_line_once(spark, logs, tmp_path, monkeypatch):
    _put(logs, "south/access.log-20260513", _line("10.0.0.5", 5) + "a made-up line without a time\n")
    parsed = []
    monkeypatch.setattr(parse, "ts_utc", lambda *args, ts_utc=parse.ts_utc: parsed.append(args) or ts_utc(*args))
    cfg = LoadConfig(archive_root=str(tmp_path / "a"))
    loader = ingest_text_logs(spark, TextLogs(spark, str(logs)), str(tmp_path / "t"), cfg)
    assert len(parsed) == 1
    assert _clients(loader) == [f"10.0.0.{n}" for n in range(1, 5)]
    steps = loader.audit.read().where("filename LIKE 'south/%'").orderBy("id").collect()
    assert [(r["step"], r["raw_lines"], r["parsed_lines"]) for r in steps] == [("parse", 2, 1), ("dq", 2, 1)]
