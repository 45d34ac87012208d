"""From raw documents to a training mix, in five stages.

Each stage gets what the one before it kept. All but the last return documents in their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapwright.llm import leaks, mixture, near_copies, quality, repeats
from snapwright.session import run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.of_good_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur in an earlier document, or earlier in the same one."""
    return repeats.without_repeats(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a test item."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target; ``copy`` numbers the repeats."""
    return mixture.mixed(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("leaked test items", drop_leaks),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
