"""Jobs on requests with response times: slow hosts, how visits end and load at one time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslens.operators import timed
from accesslens.plans.edge import EdgeLoader
from accesslens.session import work_dir
from accesslens.sources.tables import LogTables

SLOWDOWNS_SQL = """
WITH answered AS (
  SELECT DISTINCT request_id, host, date_trunc('hour', ts) AS hour, response_ms
  FROM timed_requests WHERE response_ms IS NOT NULL),
hours AS (
  SELECT host, hour, count(*) AS n, median(response_ms) AS host_ms
  FROM answered GROUP BY host, hour HAVING count(*) >= 10),
typical AS (
  SELECT hour, median(host_ms) AS typical_ms FROM hours GROUP BY hour HAVING count(*) >= 3),
slow AS (
  SELECT hours.*, row_number() OVER (PARTITION BY host ORDER BY hour) AS k
  FROM hours JOIN typical USING (hour) WHERE host_ms > 3 * typical_ms)
SELECT host, min(hour) AS started_at, max(hour) + INTERVAL 1 HOUR AS ended_at, count(*) AS hours,
       sum(n)::BIGINT AS requests, max(host_ms) AS worst_ms
FROM slow GROUP BY host, hour - k * INTERVAL 1 HOUR
"""

VISIT_ENDS_SQL = """
WITH requests AS (
  SELECT DISTINCT request_id, host, remote_ip, ts, response_ms FROM timed_requests),
followed AS (
  SELECT *, lead(ts) OVER (PARTITION BY host, remote_ip ORDER BY ts, request_id) AS next_ts FROM requests),
marked AS (
  SELECT *, next_ts IS NULL OR next_ts > ts + INTERVAL 30 MINUTE AS ends FROM followed),
counted AS (
  SELECT host, count(*) FILTER (ends) AS visits, count(*) AS requests,
         count(*) FILTER (response_ms >= 1000) AS slow_answers,
         count(*) FILTER (response_ms < 1000) AS fast_answers,
         count(*) FILTER (ends AND response_ms >= 1000) AS slow_exits,
         count(*) FILTER (ends AND response_ms < 1000) AS fast_exits
  FROM marked GROUP BY host)
SELECT *, slow_exits / nullif(slow_answers, 0) AS slow_exit_rate,
       fast_exits / nullif(fast_answers, 0) AS fast_exit_rate
FROM counted
"""


SLOW_BEFORE_ERRORS_SQL = """
WITH requests AS (SELECT DISTINCT request_id, host, ts, path, status, response_ms FROM timed_requests),
errors AS (SELECT * FROM requests WHERE status BETWEEN 500 AND 599),
earlier AS (
  SELECT e.request_id, max(struct_pack(ts := s.ts, id := s.request_id)) AS last
  FROM errors e JOIN requests s ON s.host = e.host AND s.response_ms >= 1000
   AND (s.ts < e.ts OR s.ts = e.ts AND s.request_id < e.request_id)
  GROUP BY e.request_id)
SELECT e.request_id, e.host, e.ts, e.path, s.request_id AS slow_request_id, s.ts AS slow_ts, s.path AS slow_path,
       s.response_ms AS slow_ms, (epoch_us(e.ts) - epoch_us(s.ts)) // 1000000 AS seconds_since
FROM errors e LEFT JOIN earlier USING (request_id) LEFT JOIN requests s ON s.request_id = earlier.last.id
"""

EDGE_LOAD_SQL = """
SELECT line_hash, remote_ip, ts, method, path, status, bytes, user_agent, event_date,
       NULL::VARCHAR AS host, NULL::BIGINT AS response_ms
FROM request_log
UNION ALL
SELECT DISTINCT md5(request_id::VARCHAR), remote_ip, ts, NULL, path, status, NULL, NULL, ts::DATE, host, response_ms
FROM timed_requests WHERE length(remote_ip) <= 45
"""

PEAKS_SQL = """
WITH requests AS (
  SELECT DISTINCT request_id, host, ts, ts + response_ms * INTERVAL 1 MILLISECOND AS until
  FROM timed_requests WHERE response_ms >= 0),
hours AS (SELECT host, date_trunc('hour', ts) AS hour_start, count(*) AS requests FROM requests GROUP BY ALL),
moments AS (
  SELECT host, hour_start, hour_start AS moment FROM hours
  UNION SELECT host, date_trunc('hour', ts), ts FROM requests),
counted AS (
  SELECT m.host, m.hour_start, m.moment, count(r.request_id) AS in_flight
  FROM moments m LEFT JOIN requests r ON r.host = m.host AND r.ts <= m.moment AND r.until >= m.moment GROUP BY ALL),
best AS (
  SELECT *, row_number() OVER (PARTITION BY host, hour_start ORDER BY in_flight DESC, moment) AS k FROM counted)
SELECT host, hour_start, requests, in_flight AS peak, moment AS peak_at
FROM hours JOIN best USING (host, hour_start) WHERE k = 1
"""


def host_slowdown_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which one host answers far more slowly than its peers."""
    return timed.slowdown_incidents(LogTables.at(spark, tables_dir).read("timed_requests"))


def client_sessions_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per host, and how often they end after a slow and after a fast answer."""
    return timed.visit_ends_by_host(LogTables.at(spark, tables_dir).read("timed_requests"))


def slow_answers_before_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last slow answer before each server error of a host, to see whether slowness announces failures."""
    return timed.slow_answers_before_errors(LogTables.at(spark, tables_dir).read("timed_requests"))


def peak_requests_in_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most requests each host had to answer at one time in every hour, to size its connections and workers."""
    return timed.peak_in_flight(LogTables.at(spark, tables_dir).read("timed_requests"))


def load_edge_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds the edge hosts' requests to those of the other hosts; returns the request table afterwards."""
    t = LogTables.at(spark, tables_dir)
    loader = EdgeLoader(spark, work_dir(spark, "edge-load")).create(t.request_log, t.load_runs)
    loader.load(t.read("timed_requests"))
    return loader.requests.read()
