"""Independent SQL statements of what several jobs return, for DuckDB.

Each statement reads the landing tables as views named after them
(``request_log``, ``load_runs``, ``log_files``, ``access_lines``) and is used
by the test suite as a second computation of the job's result. Times are
converted to UTC explicitly.
"""

# Hourly traffic mart over the request table; the 5xx percentage is rounded
# half up in integer arithmetic.
HOURLY_TRAFFIC_SQL = """
SELECT strftime(timezone('UTC', ts), '%Y-%m-%d %H:00:00') AS hour_bucket,
       count(*) AS requests,
       count(DISTINCT remote_ip) AS unique_ips,
       CAST(sum(bytes) AS BIGINT) AS total_bytes,
       CAST(count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS BIGINT) AS errors_5xx,
       CAST(count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS BIGINT) AS errors_4xx,
       CAST(((count(*) FILTER (WHERE status BETWEEN 500 AND 599)) * 20000 + count(*))
            // (2 * count(*)) / 100.0 AS DECIMAL(5,2)) AS error_5xx_pct
FROM request_log
GROUP BY 1
"""

# Daily error mart: errors per UTC day, query-free path and status.
DAILY_ERRORS_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS log_date,
       split_part(path, '?', 1) AS path_clean,
       status,
       count(*) AS error_count,
       count(DISTINCT remote_ip) AS affected_ips
FROM request_log
WHERE status >= 400
GROUP BY 1, 2, 3
ORDER BY error_count DESC
"""

STAGED_REQUESTS_SQL = """
SELECT *, split_part(path, '?', 1) AS path_clean,
       CAST(status // 100 AS VARCHAR) || 'xx' AS status_class
FROM request_log
"""

ERROR_REQUESTS_SQL = """
SELECT *, split_part(path, '?', 1) AS path_clean,
       CAST(status // 100 AS VARCHAR) || 'xx' AS status_class
FROM request_log
WHERE status >= 400
"""

DAILY_TRAFFIC_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS log_date,
       count(*) AS requests,
       count(DISTINCT remote_ip) AS unique_ips,
       CAST(sum(bytes) AS BIGINT) AS total_bytes,
       CAST(count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS BIGINT) AS errors_4xx,
       CAST(count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS BIGINT) AS errors_5xx,
       CAST(((count(*) FILTER (WHERE status BETWEEN 500 AND 599)) * 20000 + count(*))
            // (2 * count(*)) / 100.0 AS DECIMAL(5,2)) AS error_5xx_pct
FROM request_log
GROUP BY 1
"""

STATUS_MIX_SQL = """
WITH c AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS log_date,
         CAST(status // 100 AS VARCHAR) || 'xx' AS status_class,
         count(*) AS requests
  FROM request_log GROUP BY 1, 2)
SELECT log_date, status_class, requests,
       requests / sum(requests) OVER (PARTITION BY log_date) AS share
FROM c
"""

TOP_ERROR_PATHS_SQL = """
WITH p AS (
  SELECT split_part(path, '?', 1) AS path_clean,
         count(*) AS error_count,
         CAST(count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS BIGINT) AS errors_4xx,
         CAST(count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS BIGINT) AS errors_5xx,
         count(DISTINCT remote_ip) AS affected_ips
  FROM request_log WHERE status >= 400 GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY error_count DESC, path_clean) AS INTEGER) AS rank,
       path_clean, error_count, errors_4xx, errors_5xx, affected_ips
FROM p
ORDER BY rank
LIMIT 10
"""

PEAK_HOURS_SQL = """
WITH h AS (
  SELECT date_trunc('hour', timezone('UTC', ts)) AS hour_ts, count(*) AS requests
  FROM request_log GROUP BY 1),
r AS (
  SELECT CAST(hour_ts AS DATE) AS log_date,
         CAST(row_number() OVER (PARTITION BY CAST(hour_ts AS DATE)
                                 ORDER BY requests DESC, hour_ts) AS INTEGER) AS rank,
         strftime(hour_ts, '%Y-%m-%d %H:00:00') AS hour_bucket, requests,
         requests / sum(requests) OVER (PARTITION BY CAST(hour_ts AS DATE)) AS share
  FROM h)
SELECT * FROM r WHERE rank <= 3
"""

BANDWIDTH_BY_PATH_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS log_date,
       split_part(path, '?', 1) AS path_clean,
       count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes,
       avg(bytes) AS avg_bytes
FROM request_log GROUP BY 1, 2
"""

CLIENT_REQUESTS_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS log_date, remote_ip,
       count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes,
       CAST(count(*) FILTER (WHERE status >= 400) AS BIGINT) AS errors,
       count(DISTINCT split_part(path, '?', 1)) AS distinct_paths
FROM request_log GROUP BY 1, 2
"""

USER_AGENT_SHARE_SQL = """
WITH c AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS log_date, user_agent,
         count(*) AS requests, count(DISTINCT remote_ip) AS unique_ips
  FROM request_log GROUP BY 1, 2)
SELECT log_date, user_agent, requests, unique_ips,
       requests / sum(requests) OVER (PARTITION BY log_date) AS share
FROM c
"""

DAY_WINDOW_SQL = """
SELECT * FROM request_log
WHERE ts >= TIMESTAMPTZ '2026-05-02 00:00:00+00' AND ts < TIMESTAMPTZ '2026-05-03 00:00:00+00'
"""

SAMPLE_SQL = """
SELECT * FROM request_log
WHERE CAST(('0x' || right(line_hash, 4)) AS INTEGER) % 100 = 0
"""

REQUEST_BURSTS_SQL = """
SELECT remote_ip, date_trunc('minute', timezone('UTC', ts)) AS minute,
       count(*) AS requests,
       CAST(count(*) FILTER (WHERE status >= 400) AS BIGINT) AS errors
FROM request_log GROUP BY 1, 2 HAVING count(*) > 60
"""

SCANNER_CLIENTS_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS log_date, remote_ip,
       count(DISTINCT CASE WHEN status = 404 THEN split_part(path, '?', 1) END) AS not_found_paths,
       CAST(count(*) FILTER (WHERE status = 404) AS BIGINT) AS not_found,
       count(*) AS requests
FROM request_log GROUP BY 1, 2
HAVING count(DISTINCT CASE WHEN status = 404 THEN split_part(path, '?', 1) END) >= 5
"""

NEW_CLIENTS_SQL = """
WITH d AS (
  SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS log_date, remote_ip FROM request_log),
f AS (SELECT remote_ip, min(log_date) AS first_day FROM d GROUP BY 1)
SELECT log_date, count(*) AS active_clients,
       CAST(count(*) FILTER (WHERE log_date = first_day) AS BIGINT) AS new_clients,
       CAST(count(*) - count(*) FILTER (WHERE log_date = first_day) AS BIGINT) AS returning_clients
FROM d JOIN f USING (remote_ip) GROUP BY 1
"""

RETENTION_SQL = """
WITH w AS (
  SELECT DISTINCT remote_ip, CAST(date_trunc('week', timezone('UTC', ts)) AS DATE) AS week
  FROM request_log),
c AS (SELECT remote_ip, min(week) AS cohort_week FROM w GROUP BY 1),
a AS (
  SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_offset,
         count(*) AS clients
  FROM w JOIN c USING (remote_ip) GROUP BY 1, 2)
SELECT a.cohort_week, a.week_offset, a.clients, s.clients AS cohort_size
FROM a JOIN a s ON s.cohort_week = a.cohort_week AND s.week_offset = 0
"""

LATEST_STEP_STATUS_SQL = """
SELECT filename, step,
       arg_max(log_date, id) AS log_date, arg_max(status, id) AS status,
       arg_max(error, id) AS error, arg_max(started_at, id) AS started_at,
       arg_max(finished_at, id) AS finished_at,
       count(*) AS attempts, CAST(count(*) FILTER (WHERE status = 'failed') AS BIGINT) AS failures
FROM load_runs GROUP BY 1, 2
"""

FILES_TO_RETRY_SQL = """
SELECT filename, arg_max(log_date, id) AS log_date, arg_max(step, id) AS last_step,
       arg_max(status, id) AS last_status, arg_max(error, id) AS last_error
FROM load_runs GROUP BY 1
HAVING count(*) FILTER (WHERE step = 'mysql' AND status = 'success') = 0
"""

STEP_DURATIONS_SQL = """
SELECT step, status, count(*) AS runs,
       avg(epoch(finished_at) - epoch(started_at)) AS mean_seconds,
       max(epoch(finished_at) - epoch(started_at)) AS max_seconds
FROM load_runs WHERE finished_at IS NOT NULL GROUP BY 1, 2
"""

AUDIT_TRAIL_SQL = """
SELECT * FROM load_runs WHERE log_date = DATE '2026-04-28' ORDER BY id
"""

# Rotated access-log files of the listing with the date in their name.
_LISTED_ACCESS_LOGS = """
  SELECT log_file, host, modified_at,
         try_strptime(regexp_extract(log_file, '/access\\.log-([0-9]{8})(\\.gz)?$', 1), '%Y%m%d')::DATE
           AS log_date
  FROM log_files
  WHERE regexp_matches(log_file, '^.*/access\\.log-[0-9]{8}(\\.gz)?$')
"""

LATE_FILES_SQL = f"""
WITH l AS ({_LISTED_ACCESS_LOGS})
SELECT log_file, host, log_date, modified_at,
       (epoch(modified_at) - epoch(CAST(log_date + 1 AS TIMESTAMP) + INTERVAL 330 MINUTE)) / 3600.0
         AS hours_late
FROM l
WHERE epoch(modified_at) > epoch(CAST(log_date + 1 AS TIMESTAMP) + INTERVAL 330 MINUTE)
"""

LANDING_LAG_SQL = f"""
WITH l AS ({_LISTED_ACCESS_LOGS})
SELECT host, count(*) AS files,
       avg((epoch(modified_at) - epoch(CAST(log_date + 1 AS TIMESTAMP))) / 3600.0) AS mean_lag_hours,
       max((epoch(modified_at) - epoch(CAST(log_date + 1 AS TIMESTAMP))) / 3600.0) AS max_lag_hours,
       CAST(count(*) FILTER (WHERE epoch(modified_at)
            > epoch(CAST(log_date + 1 AS TIMESTAMP) + INTERVAL 330 MINUTE)) AS BIGINT) AS late_files
FROM l GROUP BY 1
"""

MISSING_DAYS_SQL = f"""
WITH l AS ({_LISTED_ACCESS_LOGS}),
d AS (SELECT CAST(range AS DATE) AS log_date
      FROM range(DATE '2026-05-01', DATE '2026-05-29', INTERVAL 1 DAY)),
h AS (SELECT DISTINCT host FROM log_files)
SELECT h.host, d.log_date FROM h, d
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.host = h.host AND l.log_date = d.log_date)
"""

REDELIVERED_SQL = """
WITH c AS (SELECT log_file, line_no, count(*) AS n FROM access_lines GROUP BY 1, 2)
SELECT log_file, CAST(sum(n) AS BIGINT) AS rows, count(*) AS line_numbers,
       CAST(sum(n) - count(*) AS BIGINT) AS extra_rows
FROM c GROUP BY 1 HAVING max(n) > 1
"""

DUPLICATE_LINES_SQL = """
WITH d AS (
  SELECT DISTINCT log_file, line_no, regexp_replace(line, '\\r$', '') AS line FROM access_lines)
SELECT log_file, count(*) AS lines, count(DISTINCT line) AS distinct_lines,
       count(*) - count(DISTINCT line) AS duplicate_lines
FROM d GROUP BY 1
"""

# -- Statements over the raw lines --------------------------------------------
# The parse repeats the field patterns of the access-log format in DuckDB's
# own regular-expression engine and time parser.

# Distinct delivered lines with one trailing CR removed.
_DISTINCT_LINES = """
  SELECT DISTINCT log_file, line_no,
         CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS line
  FROM access_lines
"""

# Listed rotated access-log files; ``plain`` marks the copy chosen when a
# plain and a .gz copy are both listed.
_LISTING = """
  SELECT log_file, host,
         try_strptime(regexp_extract(log_file, '/access\\.log-([0-9]{8})(\\.gz)?$', 1),
                      '%Y%m%d')::DATE AS log_date,
         regexp_replace(log_file, '\\.gz$', '') AS base_name,
         NOT suffix(log_file, '.gz') AS is_plain
  FROM log_files
  WHERE regexp_matches(log_file, '^.*/access\\.log-[0-9]{8}(\\.gz)?$')
"""

_PICKED = f"""
  SELECT * FROM ({_LISTING}) l
  WHERE is_plain OR NOT EXISTS (
    SELECT 1 FROM ({_LISTING}) p WHERE p.base_name = l.base_name AND p.is_plain)
"""


def _fields(src: str) -> str:
    """The fields of the lines of ``src``, from the table ``line_fields`` that holds them for every line."""
    return f"""
  SELECT f.* FROM line_fields f
  WHERE (f.log_file, f.line_no) IN (SELECT (s.log_file, s.line_no) FROM ({src}) s)
"""


_PARSED_ALL = f"SELECT * FROM ({_fields(_DISTINCT_LINES)}) f WHERE ts IS NOT NULL"

PARSED_LINES_SQL = f"""
SELECT log_file, line_no, remote_ip, ts, method, path, status, bytes, user_agent, line_hash
FROM ({_PARSED_ALL}) p
"""

READ_LINES_SQL = f"SELECT log_file, line_no, line FROM ({_DISTINCT_LINES}) d"

_LINES_OF_LISTED = f"""
  SELECT d.* FROM ({_DISTINCT_LINES}) d
  WHERE d.log_file IN (SELECT log_file FROM ({_LISTING}) l)
"""

# Raw and parsed counts per listed access-log file, both copies.
_FILE_COUNTS = f"""
  SELECT l.log_file, l.log_date,
         CAST(coalesce(c.raw, 0) AS BIGINT) AS raw, CAST(coalesce(c.parsed, 0) AS BIGINT) AS parsed
  FROM ({_LISTING}) l
  LEFT JOIN (
    SELECT log_file, count(*) AS raw, count(ts) AS parsed
    FROM ({_fields(_LINES_OF_LISTED)}) f GROUP BY 1) c USING (log_file)
"""

LOSS_GATE_SQL = f"""
SELECT log_file, log_date, raw, parsed,
       CASE WHEN raw > 0 THEN CAST(raw - parsed AS DOUBLE) / raw * 100 ELSE 0.0 END AS loss_pct,
       (CASE WHEN raw > 0 THEN CAST(raw - parsed AS DOUBLE) / raw * 100 ELSE 0.0 END) <= 0.1
         AS passed
FROM ({_FILE_COUNTS}) c
"""

PARSE_COUNTS_SQL = f"""
SELECT log_file, 'raw' AS kind, raw AS n FROM ({_FILE_COUNTS}) c
UNION ALL
SELECT log_file, 'parsed', parsed FROM ({_FILE_COUNTS}) c
"""

QUARANTINE_SQL = f"""
SELECT log_file, line_no, line,
       CASE WHEN has_ts_text THEN 'bad_timestamp' ELSE 'no_timestamp' END AS reason
FROM ({_fields(_DISTINCT_LINES)}) f WHERE ts IS NULL
"""

FAILURE_REASONS_SQL = f"""
WITH d AS ({_DISTINCT_LINES}),
f AS ({_fields(_DISTINCT_LINES)})
SELECT d.log_file, count(*) AS lines,
       CAST(count(*) FILTER (WHERE length(d.line) <= 10 OR d.line IS NULL) AS BIGINT) AS short,
       CAST(count(*) FILTER (WHERE f.line_no IS NOT NULL AND f.ts IS NULL AND NOT f.has_ts_text)
            AS BIGINT) AS no_timestamp,
       CAST(count(*) FILTER (WHERE f.line_no IS NOT NULL AND f.ts IS NULL AND f.has_ts_text)
            AS BIGINT) AS bad_timestamp,
       CAST(count(*) FILTER (WHERE f.ts IS NOT NULL) AS BIGINT) AS parsed
FROM d LEFT JOIN f USING (log_file, line_no)
GROUP BY 1
"""

DEDUP_REQUESTS_SQL = f"""
SELECT DISTINCT line_hash, remote_ip, ts, method, path, status, bytes, user_agent,
       CAST(ts AS DATE) AS event_date
FROM ({_fields(_LINES_OF_LISTED)}) f WHERE ts IS NOT NULL
"""

_LINES_OF_PICKED = f"""
  SELECT d.*, p.log_date, p.host FROM ({_DISTINCT_LINES}) d
  JOIN ({_PICKED}) p USING (log_file)
"""

CONFORM_SQL = f"""
SELECT p.log_file, CAST(coalesce(count(f.line_no), 0) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE length(f.remote_ip) > 45) AS BIGINT) AS wide_ip,
       CAST(count(*) FILTER (WHERE length(f.method) > 10) AS BIGINT) AS wide_method,
       CAST(count(*) FILTER (WHERE f.line_no IS NOT NULL AND (f.remote_ip IS NULL OR f.ts IS NULL
            OR f.line_hash IS NULL)) AS BIGINT) AS null_keys,
       count(*) FILTER (WHERE length(f.remote_ip) > 45 OR length(f.method) > 10) = 0 AS ok
FROM ({_PICKED}) p
LEFT JOIN (SELECT * FROM ({_fields(_LINES_OF_PICKED)}) x WHERE ts IS NOT NULL) f
  USING (log_file)
GROUP BY 1
"""

LOAD_ROW_COUNT_SQL = f"""
SELECT DATE '2026-05-12' AS log_date, count(*) AS rows
FROM ({_fields(_LINES_OF_PICKED)}) f
WHERE ts IS NOT NULL AND f.log_file IN (
  SELECT log_file FROM ({_PICKED}) p WHERE log_date = DATE '2026-05-12')
"""

LINES_FOR_DATE_SQL = f"""
SELECT log_file, log_date, line_no, line FROM ({_LINES_OF_PICKED}) x
WHERE log_date = DATE '2026-05-12'
"""

LINES_FOR_RANGE_SQL = f"""
SELECT log_file, log_date, line_no, line FROM ({_LINES_OF_PICKED}) x
WHERE log_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-28'
"""

CROSS_MIDNIGHT_SQL = f"""
SELECT f.log_file, l.log_date, CAST(f.ts AS DATE) AS event_date, count(*) AS rows
FROM ({_fields(_LINES_OF_LISTED)}) f JOIN ({_LISTING}) l USING (log_file)
WHERE f.ts IS NOT NULL AND CAST(f.ts AS DATE) <> l.log_date
GROUP BY 1, 2, 3
"""

HOST_VOLUME_SQL = f"""
WITH per_file AS (
  SELECT d.log_file, count(*) AS lines, count(f.ts) AS records, sum(f.bytes) AS total_bytes
  FROM ({_DISTINCT_LINES}) d
  LEFT JOIN (SELECT * FROM ({_fields(_DISTINCT_LINES)}) y WHERE ts IS NOT NULL) f
    USING (log_file, line_no)
  GROUP BY 1)
SELECT p.host, p.log_date, CAST(coalesce(sum(c.lines), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(c.records), 0) AS BIGINT) AS records,
       CAST(sum(c.total_bytes) AS BIGINT) AS total_bytes
FROM ({_PICKED}) p LEFT JOIN per_file c USING (log_file)
GROUP BY 1, 2
"""

# -- Statements of whole loads ------------------------------------------------
# A picked file (plain copy wins) is loadable when its parse loss is at most
# 0.1% and none of its records is wider than the request table allows.

_GATED_PICKED = f"""
  SELECT p.log_file, p.log_date, coalesce(c.raw, 0) AS raw, coalesce(c.parsed, 0) AS parsed,
         coalesce(c.wide, 0) AS wide
  FROM ({_PICKED}) p LEFT JOIN (
    SELECT log_file, count(*) AS raw, count(ts) AS parsed,
           count(*) FILTER (WHERE ts IS NOT NULL
                            AND (length(remote_ip) > 45 OR length(method) > 10)) AS wide
    FROM ({_fields(_DISTINCT_LINES)}) f GROUP BY 1) c USING (log_file)
"""

_LOADABLE = f"""
  SELECT log_file, log_date FROM ({_GATED_PICKED}) g
  WHERE (raw = 0 OR CAST(raw - parsed AS DOUBLE) / raw * 100 <= 0.1) AND wide = 0
"""

_RECORDS = f"""
  SELECT log_file, line_hash, remote_ip, ts, method, path, status, bytes, user_agent,
         CAST(ts AS DATE) AS event_date
  FROM ({_fields(_DISTINCT_LINES)}) f WHERE ts IS NOT NULL
"""

_REQUEST_LOG_UTC = """
  SELECT line_hash, remote_ip, timezone('UTC', ts) AS ts, method, path, status, bytes,
         user_agent, event_date
  FROM request_log
"""


def _load_of_dates(first: str, last: str) -> str:
    """The request table after loading the files of dates [first, last]."""
    return f"""
WITH loadable AS ({_LOADABLE}),
recs AS (SELECT r.* FROM ({_RECORDS}) r JOIN loadable USING (log_file)),
touched AS (
  SELECT DISTINCT r.event_date FROM recs r JOIN loadable l USING (log_file)
  WHERE l.log_date BETWEEN DATE '{first}' AND DATE '{last}')
SELECT * FROM ({_REQUEST_LOG_UTC}) t WHERE event_date NOT IN (SELECT event_date FROM touched)
UNION ALL
SELECT DISTINCT line_hash, remote_ip, ts, method, path, status, bytes, user_agent, event_date
FROM recs WHERE event_date IN (SELECT event_date FROM touched)
"""


BACKFILL_SQL = _load_of_dates("2026-05-01", "2026-05-28")
DAILY_LOAD_SQL = _load_of_dates("2026-05-06", "2026-05-06")

# De-duplicated records of every listed access-log file passing the 0.1% gate.
_PASSING_RECORDS = f"""
  SELECT DISTINCT line_hash, remote_ip, ts, method, path, status, bytes, user_agent, event_date
  FROM ({_RECORDS}) r
  WHERE log_file IN (SELECT log_file FROM ({LOSS_GATE_SQL}) g WHERE passed)
"""

_REPLACED = f"""
  SELECT * FROM ({_REQUEST_LOG_UTC}) t
  WHERE event_date NOT BETWEEN DATE '2026-05-01' AND DATE '2026-05-03'
  UNION ALL
  SELECT * FROM ({_PASSING_RECORDS}) n
  WHERE event_date BETWEEN DATE '2026-05-01' AND DATE '2026-05-03'
"""

REPLACE_DAYS_SQL = f"SELECT * FROM ({_REPLACED}) r"

REFRESHED_HOURLY_SQL = HOURLY_TRAFFIC_SQL.replace("FROM request_log", f"FROM ({_REPLACED}) r")

EXPIRE_SQL = """
SELECT event_date, count(*) AS rows FROM request_log
WHERE event_date >= DATE '2026-04-24' GROUP BY 1
"""

RECONCILE_SQL = f"""
WITH t AS (SELECT line_hash, timezone('UTC', ts) AS ts, event_date FROM request_log),
f AS (SELECT line_hash, ts, event_date FROM ({_PASSING_RECORDS}) p),
b AS (
  SELECT coalesce(t.event_date, f.event_date) AS event_date,
         t.line_hash IS NOT NULL AS in_t, f.line_hash IS NOT NULL AS in_f
  FROM t FULL OUTER JOIN f
    ON t.line_hash = f.line_hash AND t.ts = f.ts AND t.event_date = f.event_date)
SELECT event_date,
       CAST(count(*) FILTER (WHERE in_t) AS BIGINT) AS table_rows,
       CAST(count(*) FILTER (WHERE in_f) AS BIGINT) AS file_rows,
       CAST(count(*) FILTER (WHERE NOT in_t) AS BIGINT) AS missing,
       CAST(count(*) FILTER (WHERE NOT in_f) AS BIGINT) AS extra,
       count(*) FILTER (WHERE NOT in_t OR NOT in_f) = 0 AS in_sync
FROM b GROUP BY 1
"""

STAGED_RECORDS_SQL = f"""
SELECT f.remote_ip, f.ts, f.method, f.path, f.status, f.bytes, f.user_agent, f.line_hash,
       p.log_date AS date
FROM ({_fields(_DISTINCT_LINES)}) f JOIN ({_PICKED}) p USING (log_file)
WHERE f.ts IS NOT NULL
"""

MART_ROWS_SQL = f"""
SELECT 'fct_errors_daily' AS mart, count(*) AS rows FROM ({DAILY_ERRORS_SQL}) e
UNION ALL
SELECT 'fct_requests_hourly', count(*) FROM ({HOURLY_TRAFFIC_SQL}) h
"""

# -- Sessions -----------------------------------------------------------------
# Each client's requests in time order; a pause of more than 30 minutes
# starts a new session.
_SESSIONIZED = """
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch(ts) - epoch(prev) > 1800 THEN 1 ELSE 0 END)
              OVER (PARTITION BY remote_ip ORDER BY ts, line_hash ROWS UNBOUNDED PRECEDING) AS sid
  FROM (
    SELECT remote_ip, timezone('UTC', ts) AS ts, line_hash, bytes,
           split_part(path, '?', 1) AS path_clean,
           lag(timezone('UTC', ts)) OVER (PARTITION BY remote_ip ORDER BY ts, line_hash) AS prev
    FROM request_log) o
"""

_SESSIONS = f"""
  SELECT remote_ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
         CAST(sum(bytes) AS BIGINT) AS total_bytes, count(DISTINCT path_clean) AS distinct_paths
  FROM ({_SESSIONIZED}) s GROUP BY remote_ip, sid
"""

SESSIONS_SQL = f"SELECT * FROM ({_SESSIONS}) s"

SESSION_SUMMARY_SQL = f"""
SELECT CAST(session_start AS DATE) AS log_date, count(*) AS sessions,
       count(DISTINCT remote_ip) AS clients, avg(requests) AS mean_requests,
       avg(epoch(session_end) - epoch(session_start)) AS mean_seconds,
       count(*) FILTER (WHERE requests = 1) / count(*) AS single_request_share
FROM ({_SESSIONS}) s GROUP BY 1
"""

TRANSITIONS_SQL = f"""
WITH t AS (
  SELECT remote_ip, sid, path_clean AS to_path,
         lag(path_clean) OVER (PARTITION BY remote_ip, sid ORDER BY ts, line_hash) AS from_path,
         row_number() OVER (PARTITION BY remote_ip, sid ORDER BY ts, line_hash) AS k
  FROM ({_SESSIONIZED}) s)
SELECT from_path, to_path, count(*) AS transitions,
       count(DISTINCT (remote_ip, sid)) AS sessions
FROM t WHERE k > 1 GROUP BY 1, 2
"""

# -- Streams ------------------------------------------------------------------
# Final tables of the streaming jobs once every line has arrived: each
# (line_hash, ts) of any file counts once.

_ALL_UNIQUE = f"""
  SELECT DISTINCT line_hash, remote_ip, ts, method, path, status, bytes, user_agent, event_date
  FROM ({_RECORDS}) r
"""

STREAM_RECORDS_SQL = f"SELECT * FROM ({_ALL_UNIQUE}) u"

STREAM_HOURLY_SQL = HOURLY_TRAFFIC_SQL.replace(
    "strftime(timezone('UTC', ts)", "strftime(ts").replace("FROM request_log", f"FROM ({_ALL_UNIQUE}) u")

STREAM_ALERTS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS window_end,
       split_part(path, '?', 1) AS path_clean,
       CAST(count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS BIGINT) AS errors_5xx,
       count(*) AS requests
FROM ({_ALL_UNIQUE}) u GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE status BETWEEN 500 AND 599) >= 5
"""

STREAM_SESSIONS_SQL = SESSIONS_SQL.replace(
    "timezone('UTC', ts)", "ts").replace("FROM request_log", f"FROM ({_ALL_UNIQUE}) u")

STREAM_PARSE_COUNTS_SQL = f"""
SELECT log_file, count(*) AS raw, count(ts) AS parsed,
       CAST(count(*) - count(ts) AS DOUBLE) / count(*) * 100 AS loss_pct
FROM ({_fields(_DISTINCT_LINES)}) f GROUP BY 1
"""

INGEST_SQL = _load_of_dates("2026-05-01", "2026-05-28")

# -- Baselines ----------------------------------------------------------------
BASELINE_ANOMALIES_SQL = f"""
WITH train_hours AS (
  SELECT h AS hour_ts FROM generate_series(TIMESTAMP '2026-04-17 00:00:00',
                                           TIMESTAMP '2026-04-30 23:00:00', INTERVAL 1 HOUR) t(h)),
train AS (
  SELECT g.hour_ts, count(r.ts) AS requests
  FROM train_hours g LEFT JOIN (SELECT timezone('UTC', ts) AS ts FROM request_log) r
    ON date_trunc('hour', r.ts) = g.hour_ts
  GROUP BY 1),
base AS (
  SELECT hour(hour_ts) AS hod, avg(requests) AS mu, stddev_pop(requests) AS sigma
  FROM train GROUP BY 1),
score_hours AS (
  SELECT h AS hour_ts FROM generate_series(TIMESTAMP '2026-05-01 00:00:00',
                                           TIMESTAMP '2026-05-28 23:00:00', INTERVAL 1 HOUR) t(h)),
cur AS (
  SELECT g.hour_ts, count(u.ts) AS requests
  FROM score_hours g LEFT JOIN ({_ALL_UNIQUE}) u ON date_trunc('hour', u.ts) = g.hour_ts
  GROUP BY 1),
z AS (
  SELECT c.hour_ts, c.requests, b.mu, b.sigma,
         CASE WHEN b.sigma > 0 THEN (c.requests - b.mu) / b.sigma
              WHEN b.sigma = 0 AND c.requests = b.mu THEN 0.0 END AS z
  FROM cur c LEFT JOIN base b ON hour(c.hour_ts) = b.hod)
SELECT strftime(hour_ts, '%Y-%m-%d %H:00:00') AS hour_bucket, requests, mu AS expected, z,
       (z IS NULL OR abs(z) > 3) AS anomalous
FROM z
"""

# -- Path, parameter, spike and referer reports --------------------------------
PATH_TEMPLATES_SQL = """
WITH s AS (SELECT split_part(path, '?', 1) AS pc, status, bytes FROM request_log)
SELECT array_to_string(list_transform(string_split(pc, '/'),
         lambda x: CASE WHEN regexp_full_match(x, '[0-9]+') THEN '{n}' ELSE x END), '/') AS template,
       count(*) AS requests, count(DISTINCT pc) AS distinct_paths,
       CAST(count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS BIGINT) AS errors_5xx,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM s GROUP BY 1
"""

QUERY_PARAMETERS_SQL = """
WITH q AS (
  SELECT line_hash, ts, split_part(path, '?', 1) AS pc, substr(path, strpos(path, '?') + 1) AS query
  FROM request_log WHERE strpos(path, '?') > 0),
p AS (SELECT line_hash, ts, pc, unnest(string_split(query, '&')) AS part FROM q),
kv AS (
  SELECT line_hash, ts, pc, split_part(part, '=', 1) AS param,
         CASE WHEN strpos(part, '=') > 0 THEN substr(part, strpos(part, '=') + 1) ELSE '' END AS val
  FROM p)
SELECT pc AS path_clean, param, count(DISTINCT (line_hash, ts)) AS requests,
       count(DISTINCT val) AS distinct_values
FROM kv WHERE param <> '' GROUP BY 1, 2
"""

ERROR_SPIKES_SQL = """
WITH h AS (
  SELECT date_trunc('hour', timezone('UTC', ts)) AS hour_ts, count(*) AS n,
         count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS e
  FROM request_log GROUP BY 1),
b AS (
  SELECT h1.hour_ts, sum(h2.e) AS se, sum(h2.n) AS sn
  FROM h h1 LEFT JOIN h h2
    ON h2.hour_ts >= h1.hour_ts - INTERVAL 24 HOUR AND h2.hour_ts < h1.hour_ts
  GROUP BY 1),
r AS (
  SELECT strftime(h.hour_ts, '%Y-%m-%d %H:00:00') AS hour_bucket, h.n AS requests,
         CAST(h.e AS BIGINT) AS errors_5xx, h.e / h.n AS rate,
         CASE WHEN b.sn > 0 THEN b.se / b.sn END AS baseline
  FROM h JOIN b USING (hour_ts))
SELECT * FROM r
WHERE errors_5xx >= 10 AND rate >= 0.05 AND (baseline IS NULL OR rate >= baseline * 5)
"""

REFERER_SOURCES_SQL = f"""
WITH l AS ({_DISTINCT_LINES}),
r AS (
  SELECT DISTINCT md5(line) AS line_hash,
         timezone('UTC', try_strptime(regexp_extract(line, '\\[([^\\]]+)\\]', 1),
                                      '%d/%b/%Y:%H:%M:%S %z')) AS ts,
         CASE WHEN regexp_matches(line, '" \\d{{3}} \\S+ "([^"]*)"')
              THEN regexp_extract(line, '" \\d{{3}} \\S+ "([^"]*)"', 1) END AS referer
  FROM l WHERE length(line) > 10)
SELECT CAST(ts AS DATE) AS log_date,
       CASE WHEN regexp_matches(referer, '^[A-Za-z][A-Za-z0-9+.\\-]*://')
            THEN lower(regexp_extract(referer, '^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1))
            ELSE referer END AS referer_host,
       count(*) AS requests
FROM r WHERE ts IS NOT NULL GROUP BY 1, 2
"""

# -- Per-host and latency reports ---------------------------------------------
HOST_ERROR_RATES_SQL = f"""
WITH r AS (
  SELECT DISTINCT split_part(log_file, '/', 1) AS host, line_hash, ts, status
  FROM ({_fields(_DISTINCT_LINES)}) f WHERE ts IS NOT NULL)
SELECT host, strftime(ts, '%Y-%m-%d %H:00:00') AS hour_bucket, count(*) AS requests,
       CAST(count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS BIGINT) AS errors_4xx,
       CAST(count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS BIGINT) AS errors_5xx,
       (count(*) FILTER (WHERE status BETWEEN 400 AND 499)
        + count(*) FILTER (WHERE status BETWEEN 500 AND 599)) / count(*) AS error_rate
FROM r GROUP BY 1, 2
"""

# -- What a cache would spare the servers -------------------------------------
CACHE_SAVINGS_SQL = """
WITH RECURSIVE answered AS MATERIALIZED (
  SELECT path, ts, line_hash, coalesce(bytes, 0) AS bytes FROM request_log
  WHERE method = 'GET' AND status = 200 AND path IS NOT NULL),
moments AS MATERIALIZED (SELECT path, ts, arg_min(bytes, line_hash) AS first_bytes FROM answered GROUP BY path, ts),
followed AS MATERIALIZED (
  SELECT m.*, n.ts AS next_ts
  FROM moments m ASOF LEFT JOIN moments n ON n.path = m.path AND n.ts >= m.ts + INTERVAL 10 MINUTE),
stored AS (
  SELECT path, min(ts) AS ts FROM moments GROUP BY path
  UNION ALL
  SELECT f.path, f.next_ts FROM stored s JOIN followed f ON f.path = s.path AND f.ts = s.ts
  WHERE f.next_ts IS NOT NULL),
asked AS (
  SELECT split_part(path, '?', 1) AS path_clean, count(*) AS requests, sum(first_bytes) AS bytes
  FROM stored JOIN moments USING (path, ts) GROUP BY 1),
total AS (
  SELECT split_part(path, '?', 1) AS path_clean, count(*) AS requests, sum(bytes) AS bytes FROM answered GROUP BY 1)
SELECT path_clean, t.requests, t.requests - a.requests AS cached_requests, t.bytes::BIGINT AS total_bytes,
       (t.bytes - a.bytes)::BIGINT AS cached_bytes, (t.requests - a.requests) / t.requests AS cached_share
FROM total t JOIN asked a USING (path_clean)
"""
