"""Masking and erasing clients in stored requests."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.config import LoadConfig
from accesslens.functions.addresses import masked_address, same_address
from accesslens.operators.joins import join_lookup
from accesslens.plans.archive import replace_dates
from accesslens.plans.tables import MartTables, RequestTable
from accesslens.session import stored
from accesslens.sources.staged import read_staged


def keyed_hash(text: Column, key: Column) -> Column:
    """32 hexadecimal digits that only someone with the key can compute from the text."""
    return F.left(F.sha2(F.concat(key, F.sha2(F.concat(key, text), 256)), 256), F.lit(32))


def mask_clients_before(requests: RequestTable, cutoff: dt.date, key: str | None = None) -> list[dt.date]:
    """Masks the client addresses of every day before ``cutoff``; returns these days.

    The hash of the log line would give the address away to anyone who tries
    all addresses, so it is replaced by a keyed one. Without a ``key`` a new one
    is drawn and forgotten, and nobody can link the rows to their lines again.
    The key is read from a table, which keeps it out of query plans and logs.
    """
    days = [d for d in requests.days() if d < cutoff]
    secret = requests.spark.createDataFrame([(key or secrets.token_hex(32),)], "secret string").scalar()
    old = requests.read().where(F.col("event_date") < F.lit(cutoff))
    masked = old.withColumns({"remote_ip": masked_address(F.col("remote_ip")),
                              "line_hash": keyed_hash(F.col("line_hash"), secret)})
    if days:
        requests.replace_days(masked, days)
    return days


def _split_by_client(records: DataFrame, clients: DataFrame) -> DataFrame:
    """``records`` with ``erase``: whether their client is one of ``clients`` (remote_ip), in any spelling."""
    wanted = clients.select(same_address(F.col("remote_ip")).alias("client"), F.lit(True).alias("erase")).distinct()
    marked = join_lookup(records.withColumn("client", same_address(F.col("remote_ip"))), wanted, ["client"], "left")
    return marked.withColumn("erase", F.coalesce("erase", F.lit(False))).drop("client")


def _counts(records: DataFrame, day: str) -> DataFrame:
    return records.groupBy(F.col(day).alias("day")).agg(F.count_if("erase").alias("erased"))


def erase_clients(spark: SparkSession, clients: DataFrame, requests: RequestTable, marts: MartTables,
                  archive: str, cfg: LoadConfig) -> DataFrame:
    """Removes all records of ``clients`` from the request table, the marts and the archive.

    Only days that hold such records are written again. Returns ``store``
    (requests or archive), ``day``, ``erased`` and ``remaining`` for every day
    that held records before; ``remaining`` is read back from the stores.
    """
    held = _split_by_client(requests.read(), clients)
    erased = stored(_counts(held, "event_date").withColumn("store", F.lit("requests")), "erased")
    days = [r["day"] for r in erased.where("erased > 0").collect()]
    if days:
        requests.replace_days(held.where(~F.col("erase")), days)
        marts.refresh_days(requests.read(), days)

    archived = _split_by_client(read_staged(spark, archive, with_file=True), clients)
    from_archive = stored(_counts(archived, "date").withColumn("store", F.lit("archive")), "erased")
    dates = [r["day"] for r in from_archive.where("erased > 0").collect()]
    if dates:
        replace_dates(archived.where(~F.col("erase")).drop("erase"), archive, cfg, dates)

    left = (requests.read().select(F.lit("requests").alias("store"), F.col("event_date").alias("day"))
            .unionByName(read_staged(spark, archive).select(F.lit("archive").alias("store"), F.col("date").alias("day")))
            .groupBy("store", "day").agg(F.count(F.lit(1)).alias("remaining")))
    return (erased.unionByName(from_archive).join(left, ["store", "day"], "left")
            .select("store", "day", "erased", F.coalesce("remaining", F.lit(0)).alias("remaining")))
