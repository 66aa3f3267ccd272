"""Prepares a training corpus from raw documents, stage by stage.

Each stage takes what the one before kept, is written as Parquet and read
again, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm import contamination, language, lines, mixing, simhash
from accesslens.session import work_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in no known language."""
    return language.keep_known_languages(docs, language.profiles_of(docs))


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that an earlier document has, and documents of which nothing is left."""
    return lines.drop_repeated_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    groups = simhash.group_near_copies(docs, words=4, max_bits=4)
    first = groups.where("doc_id <=> component_id").select(F.col("doc_id").alias("first_of_group"))
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first_of_group"]), "left_semi")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each document's sampling rate for the target mix of good and poor text."""
    labels = mixing.quality_domains(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return mixing.add_rates(docs, labels, mixing.TARGETS)


STAGES = [
    ("language", known_languages),
    ("line_dedup", distinct_lines),
    ("near_copies", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("mixing", target_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the prepared corpus."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
