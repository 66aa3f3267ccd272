"""Clients over ranges of days, answered from one small summary per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StructField, StructType

from accesslens.plans.tables import DayTable

# 2^14 hashes a day at most (128 kB): the standard error is below 1%.
LOG_SIZE = 14
SUMMARY = StructType([StructField("clients", BinaryType()), StructField("event_date", DateType())])


class ClientSummaries(DayTable):
    """Stored theta sketches of each day's clients."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SUMMARY, "event_date")

    def renew(self, requests: DataFrame, days: list[dt.date]) -> None:
        """Summarises ``days`` anew; the other days' summaries are neither read nor written."""
        # A sketch leaves out empty texts, which are clients too.
        client = F.concat(F.lit("="), F.col("remote_ip"))
        rows = requests.where(F.col("event_date").isin(days)).groupBy("event_date")
        self.overwrite_days(rows.agg(F.theta_sketch_agg(client, LOG_SIZE).alias("clients")), days)

    def overlaps(self) -> DataFrame:
        """For every first and last day: estimated clients of the whole range, and clients of both days."""
        daily = self.read()
        first_known = daily.agg(F.min("event_date")).first()[0]
        firsts = daily.select(F.col("event_date").alias("first_day"), F.col("clients").alias("first_clients"))
        ranges = daily.select(F.col("event_date").alias("last_day"), "clients", F.explode(
            F.sequence(F.lit(first_known).cast("date"), "event_date", F.expr("interval 1 day"))).alias("first_day"))
        so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
        whole = F.theta_sketch_estimate(F.theta_union_agg("clients", LOG_SIZE).over(so_far)).cast("double")
        both = F.theta_sketch_estimate(F.theta_intersection("first_clients", "clients")).cast("double")
        return (ranges.join(firsts, "first_day").withColumn("approx_clients", whole)
                .select("first_day", "last_day", "approx_clients",
                        F.when(F.col("first_day") == F.col("last_day"), F.col("approx_clients")).otherwise(both)
                        .alias("approx_both")))
