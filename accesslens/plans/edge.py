"""Loads the requests of edge hosts, which report typed requests instead of log files.

A request is known by its number. Only requests that the table lacks are
added, so a load can be repeated after a failure, and requests may come in any
portions and order.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions import derive
from accesslens.operators import audit as A
from accesslens.operators.quality import breaks_rules
from accesslens.plans.tables import AuditTable, DayTable, MartTables
from accesslens.schemas import HOST_REQUEST
from accesslens.session import checkpointed


def edge_request_rows(timed: DataFrame) -> DataFrame:
    """One request-table row per request number; what edge hosts do not log is NULL."""
    known = {
        "line_hash": F.md5(F.col("request_id").cast("string")),
        "event_date": derive.event_date(F.col("ts")),
    } | {name: F.col(name) for name in ("remote_ip", "ts", "path", "status", "host", "response_ms")}
    return timed.distinct().select(*[
        known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in HOST_REQUEST.fields])


def _missing_from(table: DayTable, rows: DataFrame) -> DataFrame:
    """The rows that the table does not hold yet, computed once; only their days' edge requests are read."""
    days = [r[0] for r in rows.select("event_date").distinct().collect()]
    day = F.col("event_date")
    held = table.read().where(F.col("host").isNotNull() & (day.isin([d for d in days if d]) | day.isNull()))
    held = held.select(F.col("line_hash").alias("held_hash"), F.col("ts").alias("held_ts"))
    same = F.col("line_hash").eqNullSafe(F.col("held_hash")) & F.col("ts").eqNullSafe(F.col("held_ts"))
    return checkpointed(rows.join(held, same, "left_anti"))


@dataclass(frozen=True)
class EdgeLoader:
    """The request table of all hosts, the requests set aside, the marts and the audit trail under ``root``."""

    spark: SparkSession
    root: str

    @property
    def requests(self) -> DayTable:
        return DayTable(self.spark, f"{self.root}/host_requests", HOST_REQUEST, "event_date")

    @property
    def set_aside(self) -> DayTable:
        return DayTable(self.spark, f"{self.root}/requests_set_aside", HOST_REQUEST, "event_date")

    @property
    def marts(self) -> MartTables:
        return MartTables(self.spark, f"{self.root}/marts")

    @property
    def audit(self) -> AuditTable:
        return AuditTable(self.spark, f"{self.root}/load_runs")

    def create(self, requests: DataFrame, runs: DataFrame) -> EdgeLoader:
        """Starts the tables from the requests and audit trail of the hosts that write log files."""
        no_host = {name: F.lit(None).cast(HOST_REQUEST[name].dataType) for name in ("host", "response_ms")}
        self.requests.replace_all(requests.withColumns(no_host), count=False)
        self.set_aside.create()
        self.audit.create().append_frame(runs)
        return self

    def load(self, timed: DataFrame) -> int:
        """Adds the new requests of ``timed``, rebuilds the marts and notes the load; returns the rows added.

        Requests that break the table's rules are set aside before any day is changed.
        """
        started = A.now_utc()
        rows = edge_request_rows(timed).withColumn("bad", breaks_rules())
        self.set_aside.append(_missing_from(self.set_aside, rows.where("bad").drop("bad")))
        new = _missing_from(self.requests, rows.where(~F.col("bad")).drop("bad"))
        added = new.count()
        self.requests.append(new)
        self.marts.rebuild(self.requests.read())
        log = self.audit.new_log()
        log.record(dt.datetime.now(dt.timezone.utc).date(), "edge requests", A.STEP_LOAD, A.SUCCESS, started,
                   mysql_rows=added)
        self.audit.append(log)
        return added
