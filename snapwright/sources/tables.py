"""Readers for the input tables of a data folder.

Each reader takes the folder that holds the Parquet tables; nothing here names
a particular folder. Columns are selected by the callers, so Parquet scans read
only what a query needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapwright.session import limit_read_size
from snapwright.sources.schema import RAW_SNAPSHOT


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def snapshot_log(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded snapshots as received (``order_snapshots``), with the declared schema."""
    return limit_read_size(spark).read.schema(RAW_SNAPSHOT).parquet(table_path(folder, "order_snapshots"))


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files as received: file_name, modified_at, payload."""
    return spark.read.parquet(table_path(folder, "snapshot_files"))


def order_state(spark: SparkSession, folder: str) -> DataFrame:
    """Previously published current state, one row per order."""
    return spark.read.parquet(table_path(folder, "order_state"))


def events(spark: SparkSession, folder: str) -> DataFrame:
    """The generic event table used by the example custom model."""
    return spark.read.parquet(table_path(folder, "events"))
