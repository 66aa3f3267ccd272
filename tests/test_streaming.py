"""Streaming jobs: final tables against SQL, and restarts from the checkpoint."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from accesslens.config import LoadConfig
from accesslens.jobs import reference_sql as sql
from accesslens.sources.tables import LogTables
from accesslens.streaming import ingest
from tests.compare import assert_same_rows


def _split_lines(spark, tables_dir: str, parts: int) -> list[str]:
    """Writes the line table as ``parts`` Parquet files in shuffled order, repeats included."""
    out = tempfile.mkdtemp(prefix="lines-", dir=os.environ.get("TMPDIR", "/tmp"))
    lines = spark.read.parquet(f"{tables_dir}/access_lines.parquet")
    bucket = F.pmod(F.xxhash64("log_file", "line_no", F.lit(7)), F.lit(parts))
    paths = []
    for i in range(parts):
        p = f"{out}/part{i}"
        lines.where(bucket == i).coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _feed(paths: list[str], folder: str, upto: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"{i:03d}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, name), target)


def test_ingest_restart_loads_no_file_twice(spark, sf001, tmp_path):
    t = LogTables.at(spark, sf001)
    listing = t.log_files.orderBy("modified_at")
    rows = listing.collect()
    folder = tmp_path / "listing"
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], listing.schema).coalesce(1).write.parquet(str(folder / "a"))
    root = str(tmp_path / "ingest")
    cfg = LoadConfig(archive_root=f"{root}/archive")
    from accesslens.plans.load import LogLoader
    from accesslens.plans.tables import seed_table
    loader = LogLoader(spark, t, root, cfg)
    seed_table(loader.requests, t.request_log)
    src = str(tmp_path / "listing_stream")
    os.makedirs(src)
    for name in os.listdir(folder / "a"):
        if name.endswith(".parquet"):
            os.link(folder / "a" / name, os.path.join(src, "a-" + name))
    ingest.ingest_arriving_logs(spark, t, src, root, cfg, loader)
    spark.createDataFrame(rows[half:], listing.schema).coalesce(1).write.parquet(str(folder / "b"))
    for name in os.listdir(folder / "b"):
        if name.endswith(".parquet"):
            os.link(folder / "b" / name, os.path.join(src, "b-" + name))
    ingest.ingest_arriving_logs(spark, t, src, root, cfg, loader)
    ingest.ingest_arriving_logs(spark, t, src, root, cfg, loader)
    loaded = spark.read.parquet(f"{root}/loaded_files")
    assert loaded.count() == loaded.select("base_name").distinct().count()
    assert_same_rows(loader.requests.read(), sf001, sql.INGEST_SQL)
