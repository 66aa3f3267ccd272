"""Reading staged or archived record trees back with their declared types."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from accesslens.schemas import RECORD_FIELDS, STAGED

# Stored columns: the record, its source file and the two directory columns.
_STORED = StructType([f for f in STAGED.fields if f.name != "date"]
                     + [StructField("log_file", StringType()), STAGED["date"]])


def dates_with(spark: SparkSession, root: str, kind: str) -> list[dt.date]:
    """The dates under ``root`` that are split into ``kind=...`` folders."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/date=*/{kind}=*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted({dt.date.fromisoformat(f.getPath().getParent().getName().removeprefix("date=")) for f in found})


def read_staged(spark: SparkSession, root: str, day: dt.date | None = None,
                with_file: bool = False) -> DataFrame:
    """Records under ``root``; ``date`` comes back as DATE and ``status`` as SMALLINT.

    Passing the schema keeps the directory columns at their declared types
    (NULL status included) instead of inferring wider integers. With ``day``
    only that date's directory is read (a partition filter). Dates split by
    hour are read as well as dates split by status.
    """
    root = root.rstrip("/")
    layouts = [dates_with(spark, root, kind) for kind in ("status", "hour")]
    if all(layouts):
        # Spark takes only one kind of folder at a time.
        parts = [spark.read.schema(_STORED).option("basePath", root)
                 .parquet(*(f"{root}/date={d.isoformat()}" for d in dates)).select(*_STORED.names) for dates in layouts]
        df = parts[0].unionByName(parts[1])
    else:
        df = spark.read.schema(_STORED).parquet(root)
    if day is not None:
        df = df.where(F.col("date") == F.lit(day))
    cols = RECORD_FIELDS + (["log_file"] if with_file else []) + ["date"]
    return df.select(*cols).withColumn("status", F.col("status").cast("smallint"))


def read_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Records of an archive split by hour, with the ``date`` and ``hour`` of their folders."""
    stored = StructType([f for f in _STORED.fields] + [StructField("hour", IntegerType())])
    return spark.read.schema(stored).parquet(root).select(*RECORD_FIELDS, "date", "hour")
