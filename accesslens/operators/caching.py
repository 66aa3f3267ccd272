"""What a short-lived cache in front of the servers would have answered itself."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions import derive

LIFETIME_SECONDS = 10 * 60
_MOMENT = "path string, at bigint, requests bigint, bytes bigint, first_bytes bigint"


def _mark_stored(batches: Iterator[pa.RecordBatch], lifetime: int) -> Iterator[pa.RecordBatch]:
    """Adds whether an answer was stored at each moment; moments come by path and time."""
    path, stale_at = None, 0
    for batch in batches:
        stored = []
        for p, at in zip(batch["path"].to_pylist(), batch["at"].to_pylist(), strict=True):
            is_stale = p != path or at >= stale_at
            if is_stale:
                path, stale_at = p, at + lifetime
            stored.append(is_stale)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(stored, pa.bool_())],
                                         names=[*batch.schema.names, "stored"])


def cache_savings(requests: DataFrame, lifetime_seconds: int = LIFETIME_SECONDS) -> DataFrame:
    """Per query-free path, the requests and bytes a cache would have spared the servers.

    Successful GET requests are cached by exact path. An answer serves the
    requests less than ``lifetime_seconds`` after it was stored; the next one
    is answered by the servers and stored anew. Whether an answer is stored
    depends on the one stored before, so each path is read in order of time.
    Requests of one path and moment are summed up first: log times are whole
    seconds, so even the busiest path has few moments, and none are held back.
    """
    answered = requests.where((F.col("method") == "GET") & (F.col("status") == 200) & F.col("path").isNotNull())
    size = F.coalesce("bytes", F.lit(0))
    moments = (answered.groupBy("path", F.unix_micros("ts").alias("at"))
               .agg(F.count(F.lit(1)).alias("requests"), F.sum(size).alias("bytes"),
                    F.min(F.struct("line_hash", size.alias("bytes")))["bytes"].alias("first_bytes")))
    lifetime = lifetime_seconds * 1_000_000
    marked = (moments.repartition("path").sortWithinPartitions("path", "at")
              .mapInArrow(lambda batches: _mark_stored(batches, lifetime), f"{_MOMENT}, stored boolean"))
    spared = F.col("requests") - F.col("stored").cast("int")
    spared_bytes = F.col("bytes") - F.when(F.col("stored"), F.col("first_bytes")).otherwise(0)
    return (marked.groupBy(derive.path_clean(F.col("path")).alias("path_clean"))
            .agg(F.sum("requests").alias("requests"), F.sum(spared).alias("cached_requests"),
                 F.sum("bytes").alias("total_bytes"), F.sum(spared_bytes).alias("cached_bytes"))
            .withColumn("cached_share", F.col("cached_requests") / F.col("requests")))
