"""Reading the request table from a relational database in parallel time ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.sinks.jdbc import JDBC_COLUMNS


def read_requests(spark: SparkSession, url: str, table: str, num_partitions: int = 8,
                  properties: dict | None = None) -> DataFrame:
    """Every row of the table exactly once, read as ``num_partitions`` ranges of ts.

    The ts bounds come from one small aggregate query; Spark's range split
    gives the first range everything below its upper bound and the last
    everything from its lower bound, so no row is lost or read twice.
    ``status`` comes back as SMALLINT whatever integer type the driver reports.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN(ts) AS lo, MAX(ts) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column="ts", lowerBound=str(bounds["lo"]),
                             upperBound=str(bounds["hi"]), numPartitions=num_partitions,
                             properties=props)
    return df.select(*JDBC_COLUMNS).withColumn("status", F.col("status").cast("smallint"))
