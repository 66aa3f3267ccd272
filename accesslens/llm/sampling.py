"""Held-out folds and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def bounded_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, all of them where there are fewer.

    Rows are picked by a hash of ``key``, so the same rows come back on every
    run and any partitioning. Only one count per label reaches the driver.
    """
    sizes = rows.groupBy(label).count().where(F.col(label).isNotNull()).collect()
    share = F.lit(0.0)
    for value, n in sizes:
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_label / n))).otherwise(share)
    place = F.pmod(F.xxhash64(F.lit(7), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(F.col(label).isNotNull() & (place < share))
