"""Repair quarantined records and bring them into the published tables.

Rejects are kept as they came. A replay writes those that can be repaired to one
batch of the raw log of their own. That moves them: a record is in quarantine
while the raw log doesn't have it. The batch depends on the rejects alone, so
replaying again writes the same batch, and the tables take it in without a change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.operators import processing_date
from snapwright.session import run_dir
from snapwright.sources import lake, storage
from snapwright.sources.landing import decode_records, raw_records
from snapwright.sources.lake import JSON_TIMESTAMP_FORMAT, JobLayout
from snapwright.sources.schema import SNAPSHOT_COLUMNS
from snapwright.sources.tables import snapshot_files
from snapwright.streaming.ingest import SnapshotIngest
from snapwright.streaming.tables import JobTables

#: The raw batch of repaired records; a stream's own batches count from 0.
REPLAY_BATCH = -1
#: Wire names of the quantities that some senders write as text.
QUANTITIES = ("qtd_item_pedi", "qtd_prod")
_REJECTS = "file_name string, record_no int, reason string, text string, modified_at timestamp"


def repaired(rejects: DataFrame) -> DataFrame:
    """Rejects of reason ``type`` that decode, and have an order id, once quantities in ASCII digits are read as numbers.

    Quotation marks inside a JSON text value are escaped, so the pattern finds fields only.
    """
    quoted = rf'("(?:{"|".join(QUANTITIES)})"\s*:\s*)"0*([0-9]+)"'
    records = rejects.where("reason = 'type'").select(
        "file_name", "record_no", "modified_at", F.regexp_replace("text", quoted, "$1$2").alias("text"), F.lit(True).alias("valid_json")
    )
    return decode_records(records).where(F.col("reason").isNull() & F.col("record.order_id").isNotNull())


def read_rejects(spark: SparkSession, layout: JobLayout) -> DataFrame:
    """Every record that the job has rejected, with its raw text."""
    if not storage.exists(spark, layout.rejects):
        return spark.createDataFrame([], _REJECTS)
    return spark.read.schema(_REJECTS).parquet(layout.rejects)


def _replayed(spark: SparkSession, layout: JobLayout) -> DataFrame:
    path = lake.batch_dir(layout.raw, REPLAY_BATCH)
    schema = "source_file string, record_no int, order_id string"
    rows = spark.read.schema(schema).json(path) if storage.exists(spark, path) else spark.createDataFrame([], schema)
    return rows.withColumnRenamed("source_file", "file_name")


def quarantined(spark: SparkSession, layout: JobLayout) -> DataFrame:
    """Rejected records that no replay has taken out, with their raw text."""
    return read_rejects(spark, layout).join(_replayed(spark, layout), ["file_name", "record_no"], "left_anti")


def replay_rejects(spark: SparkSession, layout: JobLayout, date: dt.date | str | None = None) -> None:
    """Take repairable records out of quarantine and refresh the job's tables. Don't replay while a micro-batch runs."""
    records = raw_records(repaired(read_rejects(spark, layout))).persist()
    try:
        count = records.count()
        if count:
            path = lake.batch_dir(layout.raw, REPLAY_BATCH)
            records.write.mode("overwrite").option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)
            tables = JobTables(spark, layout)
            tables.add_batch(REPLAY_BATCH, count, processing_date(date))
            tables.store()
    finally:
        records.unpersist()


def replay_report(spark: SparkSession, layout: JobLayout) -> DataFrame:
    """Every record the job ever rejected: whether it was repaired, and if so its order and whether it is now the winner."""
    records = repaired(read_rejects(spark, layout)).select("file_name", "record_no", "record")
    moved = _replayed(spark, layout).join(records, ["file_name", "record_no"])
    content = F.struct(*SNAPSHOT_COLUMNS)
    winners = JobTables(spark, layout).winners().select("order_id", content.alias("winner"))
    same = F.struct(*[F.col("record")[name].alias(name) for name in SNAPSHOT_COLUMNS]).eqNullSafe(F.col("winner"))
    found = moved.join(winners, "order_id", "left").select("file_name", "record_no", F.lit(True).alias("moved"), "order_id", same.alias("current"))
    return read_rejects(spark, layout).join(found, ["file_name", "record_no"], "left").select(
        "file_name", "record_no", "reason", F.coalesce("moved", F.lit(False)).alias("repaired"), "order_id", "current"
    )


def reject_replay(spark: SparkSession, folder: str, date: dt.date | str | None = None) -> DataFrame:
    """Publish the landing files' records, then repair the rejects and publish again; reports every reject."""
    layout = JobLayout(run_dir(spark, "replay"), "orders")
    SnapshotIngest(spark, layout, date=date, keep_landed=False)(snapshot_files(spark, folder), 0)
    replay_rejects(spark, layout, date)
    return replay_report(spark, layout)
