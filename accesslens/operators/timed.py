"""Requests with response times: slow hosts, how visits end and load at one time.

The input has one row per answered request: request_id, host, remote_ip, ts
and response_ms. Rows with the same request_id are copies of one request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60
SLOW_MS = 1000
MIN_REQUESTS = 10  # a host's hour with fewer says little about the host
MIN_HOSTS = 3      # so many hosts are needed to tell what is typical
SLOW_FACTOR = 3.0


def slowdown_incidents(timed: DataFrame, min_requests: int = MIN_REQUESTS,
                       factor: float = SLOW_FACTOR) -> DataFrame:
    """Periods in which a host answers more than ``factor`` times slower than its peers.

    A host's hour is slow when its median response time exceeds ``factor``
    times the median over all hosts of that hour; slow hours in a row form one
    incident. Columns: host, started_at, ended_at, hours, requests, worst_ms.
    """
    answered = timed.where(F.col("response_ms").isNotNull()).select(
        "request_id", "host", F.date_trunc("hour", "ts").alias("hour"), "response_ms")
    hours = (answered.dropDuplicates(["request_id"]).groupBy("host", "hour")
             .agg(F.count(F.lit(1)).alias("requests"), F.median("response_ms").alias("host_ms"))
             .where(F.col("requests") >= min_requests))
    peers = Window.partitionBy("hour")
    slow = (hours.withColumn("hosts", F.count(F.lit(1)).over(peers))
            .withColumn("typical_ms", F.median("host_ms").over(peers))
            .where((F.col("hosts") >= MIN_HOSTS) & (F.col("host_ms") > factor * F.col("typical_ms"))))
    # Hours in a row keep the same distance to their rank.
    rank = F.row_number().over(Window.partitionBy("host").orderBy("hour"))
    slow = slow.withColumn("incident", F.unix_seconds("hour") - rank * 3600)
    return (slow.groupBy("host", "incident")
            .agg(F.min("hour").alias("started_at"),
                 (F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("ended_at"),
                 F.count(F.lit(1)).alias("hours"), F.sum("requests").alias("requests"),
                 F.max("host_ms").alias("worst_ms"))
            .drop("incident"))


def visit_ends_by_host(timed: DataFrame, gap_seconds: int = GAP_SECONDS, slow_ms: int = SLOW_MS) -> DataFrame:
    """Per host: its visits, and how often a slow and a fast answer is the last of a visit.

    A visit is a client's requests on one host, each at most ``gap_seconds``
    after the one before. No visit can end inside a time slot as long as the
    gap except at the slot's last request, so each client's requests are first
    summed up per slot; that leaves a busy client few rows to put in order.
    """
    ms = F.col("response_ms")
    slot = F.floor(F.unix_micros("ts") / F.lit(gap_seconds * 1_000_000))
    slots = (timed.select("request_id", "host", "remote_ip", "ts", "response_ms").dropDuplicates(["request_id"])
             .groupBy("host", "remote_ip", slot.alias("slot"))
             .agg(F.count(F.lit(1)).alias("requests"), F.count_if(ms >= slow_ms).alias("slow"),
                  F.count_if(ms < slow_ms).alias("fast"), F.min("ts").alias("first_ts"),
                  F.max(F.struct("ts", "request_id", "response_ms")).alias("last")))
    following = F.lead("first_ts").over(Window.partitionBy("host", "remote_ip").orderBy("slot"))
    pause = F.unix_micros("following") - F.unix_micros("last.ts")
    ends = F.col("following").isNull() | (pause > gap_seconds * 1_000_000)
    last_ms = F.col("last.response_ms")
    per_host = (slots.withColumn("following", following).withColumn("ends", ends).groupBy("host")
                .agg(F.count_if("ends").alias("visits"), F.sum("requests").alias("requests"),
                     F.sum("slow").alias("slow_answers"), F.sum("fast").alias("fast_answers"),
                     F.count_if(F.col("ends") & (last_ms >= slow_ms)).alias("slow_exits"),
                     F.count_if(F.col("ends") & (last_ms < slow_ms)).alias("fast_exits")))
    return per_host.select(
        "*", F.try_divide("slow_exits", "slow_answers").alias("slow_exit_rate"),
        F.try_divide("fast_exits", "fast_answers").alias("fast_exit_rate"))


def slow_answers_before_errors(timed: DataFrame, slow_ms: int = SLOW_MS) -> DataFrame:
    """For each server error, the slow answer that came last before it on the same host.

    Only errors and slow answers are shuffled. They are searched within each
    host's minute; where a minute holds no earlier slow answer, the last one of
    the host's earlier minutes is taken, so a busy host is spread over many tasks.
    """
    is_error, is_slow = F.coalesce(F.col("status").between(500, 599), F.lit(False)), F.col("response_ms") >= slow_ms
    rows = (timed.where(is_error | is_slow)
            .select("request_id", "host", "ts", "path", "status", "response_ms").dropDuplicates(["request_id"])
            .withColumn("minute", F.date_trunc("minute", "ts"))
            .withColumn("slow", F.when(is_slow, F.struct("ts", "request_id", "path", "response_ms"))))
    minute = Window.partitionBy("host", "minute").orderBy("ts", "request_id").rowsBetween(Window.unboundedPreceding, -1)
    host = Window.partitionBy("host").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("host", "minute").agg(F.max("slow").alias("slow"))
               .select("host", "minute", F.max("slow").over(host).alias("earlier")))
    errors = rows.withColumn("last", F.max("slow").over(minute)).where(is_error)
    last = F.coalesce("last", "earlier")
    return (errors.join(earlier, ["host", "minute"]).withColumn("last", last)
            .select("request_id", "host", "ts", "path", F.col("last.request_id").alias("slow_request_id"),
                    F.col("last.ts").alias("slow_ts"), F.col("last.path").alias("slow_path"),
                    F.col("last.response_ms").alias("slow_ms"),
                    F.floor((F.unix_micros("ts") - F.unix_micros("last.ts")) / 1_000_000).alias("seconds_since")))


def peak_in_flight(timed: DataFrame) -> DataFrame:
    """Per host and hour, the most requests it had to answer at one time, and when.

    A request is in flight from ts until response_ms later, both ends included.
    Each one adds one at its start and takes one away just after its end. These
    changes are added up within each host's minute, on top of what the minutes
    before left in flight, so a busy host is spread over many tasks.
    Columns: host, hour_start, requests, peak, peak_at.
    """
    start, hour = F.unix_micros("ts"), F.unix_micros(F.date_trunc("hour", "ts"))
    after_end = start + F.col("response_ms") * 1000 + 1

    def change(at: Column, by: int, started: int) -> Column:
        return F.struct(at.alias("at"), F.lit(by).alias("by"), F.lit(started).alias("started"))

    # The start of an hour counts as a moment of its own: requests of the hour before may peak there.
    changes = F.inline(F.array(change(start, 1, 1), change(after_end, -1, 0), change(hour, 0, 0)))
    moments = (timed.where(F.col("response_ms") >= 0).select("request_id", "host", "ts", "response_ms")
               .dropDuplicates(["request_id"]).select("host", changes)
               .groupBy("host", "at").agg(F.sum("by").alias("by"), F.sum("started").alias("started"))
               .withColumn("minute", F.floor(F.col("at") / 60_000_000)))
    before = Window.partitionBy("host").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    left_over = (moments.groupBy("host", "minute").agg(F.sum("by").alias("by"))
                 .select("host", "minute", F.coalesce(F.sum("by").over(before), F.lit(0)).alias("left_over")))
    within = Window.partitionBy("host", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = (moments.withColumn("added", F.sum("by").over(within)).join(left_over, ["host", "minute"])
               .withColumn("in_flight", F.col("left_over") + F.col("added")))
    return (counted.groupBy("host", F.date_trunc("hour", F.timestamp_micros("at")).alias("hour_start"))
            .agg(F.sum("started").alias("requests"), F.max("in_flight").alias("peak"),
                 F.timestamp_micros(F.min_by("at", F.struct(-F.col("in_flight"), "at"))).alias("peak_at"))
            .where(F.col("requests") > 0))
