"""Request rows into a relational table over JDBC.

The table keeps the key (line_hash, ts), so appending rows that are already
there fails instead of duplicating them. Rows are inserted by column name in
batches; each Spark task writes its partition in its own transaction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators.quality import check_conform

JDBC_COLUMNS = ["line_hash", "remote_ip", "ts", "method", "path", "status", "bytes", "user_agent"]

# Request table with the width and NOT NULL rules of the load.
REQUEST_TABLE_DDL = """
CREATE TABLE {table} (
    line_hash   CHAR(32)      NOT NULL,
    remote_ip   VARCHAR(45)   NOT NULL,
    ts          TIMESTAMP     NOT NULL,
    method      VARCHAR(10),
    path        VARCHAR(32672),
    status      SMALLINT,
    bytes       BIGINT,
    user_agent  VARCHAR(32672),
    PRIMARY KEY (line_hash, ts)
)
"""


def _execute(spark: SparkSession, url: str, sql: str, params: list | None = None,
             properties: dict | None = None) -> int:
    """Runs one statement on the driver over ``java.sql.DriverManager``."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.prepareStatement(sql)
        for i, p in enumerate(params or [], start=1):
            if isinstance(p, dt.datetime):
                stmt.setTimestamp(i, jvm.java.sql.Timestamp.valueOf(p.strftime("%Y-%m-%d %H:%M:%S.%f")))
            else:
                stmt.setObject(i, p)
        n = stmt.executeUpdate()
        stmt.close()
        return n
    finally:
        conn.close()


def create_request_table(spark: SparkSession, url: str, table: str,
                         properties: dict | None = None) -> None:
    """Creates the keyed request table in the database."""
    _execute(spark, url, REQUEST_TABLE_DDL.format(table=table), properties=properties)


def append_requests(requests: DataFrame, url: str, table: str, properties: dict | None = None,
                    batch_rows: int = 200_000) -> int:
    """Appends request rows by column name in batches of ``batch_rows``; returns the count."""
    rows = requests.select(*JDBC_COLUMNS)
    (rows.write.mode("append").option("batchsize", batch_rows)
     .jdbc(url, table, properties=properties or {}))
    return rows.count()


def delete_day(spark: SparkSession, url: str, table: str, day: dt.date,
               properties: dict | None = None) -> int:
    """Deletes the rows with day <= ts < day + 1 (one statement on the driver)."""
    start = dt.datetime.combine(day, dt.time())
    return _execute(spark, url, f"DELETE FROM {table} WHERE ts >= ? AND ts < ?",
                    [start, start + dt.timedelta(days=1)], properties)


def replace_day(records: DataFrame, url: str, table: str, day: dt.date,
                properties: dict | None = None, batch_rows: int = 200_000) -> int:
    """Replaces one UTC day of the table with the de-duplicated records of that day.

    The records are checked first; the delete runs only when they conform.
    """
    start = dt.datetime.combine(day, dt.time())
    new = (records.where((F.col("ts") >= F.lit(start))
                         & (F.col("ts") < F.lit(start + dt.timedelta(days=1))))
           .select(*JDBC_COLUMNS).distinct())
    check_conform(new)
    delete_day(records.sparkSession, url, table, day, properties)
    return append_requests(new, url, table, properties, batch_rows)
