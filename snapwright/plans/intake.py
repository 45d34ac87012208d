"""Queries over the landing files themselves: decode, rejects, formats, unknown fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapwright.session import run_dir
from snapwright.sources import landing
from snapwright.sources.landing import RecordSchema
from snapwright.sources.tables import snapshot_files

# A user schema reading three header fields only (wire name, published name, type).
HEADER_ONLY_FIELDS = [
    ("txt_detl_idt_pedi_pgto", "order_id", T.StringType()),
    ("dat_atui", "updated_at", T.StringType()),
    ("stat_pedi", "order_status", T.StringType()),
]


def json_decode_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Typed nested snapshot records decoded from every landing file, wire fields renamed."""
    return landing.decoded_snapshots(snapshot_files(spark, folder))


def reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot be published: malformed, wrongly typed, or without an order id.

    They are written with their raw text to a rejects table first, so that they can be repaired and sent again.
    """
    dec = landing.decode_records(landing.split_records(snapshot_files(spark, folder)))
    rejects = run_dir(spark, "rejects")
    landing.reject_reasons(dec).write.parquet(rejects)
    return spark.read.parquet(rejects).select("file_name", "record_no", "reason")


def custom_schema_decode(spark: SparkSession, folder: str, fields=None) -> DataFrame:
    """Landing records decoded against a user-supplied schema (three header fields by default)."""
    schema = RecordSchema.from_fields(fields or HEADER_ONLY_FIELDS)
    dec = landing.decode_records(landing.split_records(snapshot_files(spark, folder)), schema)
    return dec.where(F.col("reason").isNull()).select(
        F.col("file_name").alias("source_file"),
        "record_no",
        *[F.col("record")[f.name].alias(f.name) for f in schema.published.fields],
    )


def file_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing file with its format and the records and rejects it yields."""
    return landing.file_record_counts(snapshot_files(spark, folder))


def unknown_field_report(spark: SparkSession, folder: str) -> DataFrame:
    """Field paths found in landing files that the declared schema does not know."""
    return landing.unknown_fields(snapshot_files(spark, folder))
