"""Storage layout of a job and the sinks that write it.

Every location is derived from one storage root and the job name, so two jobs
under one root never share a checkpoint, a raw log, state or a table::

    <root>/checkpoints/<job>            stream checkpoint
    <root>/landed/<job>/batch=<id>      lossless copy of every landing file
    <root>/raw/<job>/batch=<id>         decoded records, JSON Lines, one folder per batch
    <root>/rejects/<job>/batch=<id>     rejected records with their raw text
    <root>/state/<job>/                 state that the tables are computed from
    <root>/<output>/<job>/              published tables
    <root>/trusted/<job>                main output of a user's model, partitioned by processing_date

The root may be any Hadoop file system URI (``s3a://``, ``hdfs://``,
``file:/``); its credentials and endpoint come from the session's
``spark.hadoop.*`` settings, never from code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snapwright.sources.schema import (
    ORDERS_COLUMNS,
    PRODUCTS_COLUMNS,
    RAW_SNAPSHOT,
    SELLERS_COLUMNS,
    SHIPMENTS_COLUMNS,
    SNAPSHOT,
    TRUSTED_COLUMNS,
)

# Microsecond timestamps in JSON, so received_at survives a round trip.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

ANALYTICS_TABLES = ("orders", "products", "sellers", "shipments")


def _schema_of(columns: list[str], extra: dict[str, T.DataType] | None = None) -> T.StructType:
    fields = []
    for c in columns:
        if extra and c in extra:
            fields.append(T.StructField(c, extra[c], True))
        else:
            fields.append(SNAPSHOT[c] if c in SNAPSHOT.fieldNames() else _ITEM_FIELD[c])
    return T.StructType(fields)


_ITEM_FIELD = {f.name: f for f in SNAPSHOT["items"].dataType.elementType.fields}

TABLE_SCHEMAS = {
    "orders": _schema_of(ORDERS_COLUMNS),
    "shipments": _schema_of(SHIPMENTS_COLUMNS),
    "products": _schema_of(PRODUCTS_COLUMNS),
    "sellers": _schema_of(SELLERS_COLUMNS),
    "trusted": _schema_of(TRUSTED_COLUMNS, {"processing_date": T.DateType()}),
}


@dataclass(frozen=True)
class JobLayout:
    """Where one job keeps its checkpoint, logs, state and tables."""

    root: str
    job: str
    output: str = "analytics"

    def _at(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def checkpoint(self) -> str:
        return self._at("checkpoints", self.job)

    @property
    def landed(self) -> str:
        return self._at("landed", self.job)

    @property
    def raw(self) -> str:
        return self._at("raw", self.job)

    @property
    def rejects(self) -> str:
        return self._at("rejects", self.job)

    def state(self, kind: str) -> str:
        return self._at("state", self.job, kind)

    def table(self, name: str) -> str:
        if name == "trusted":
            return self._at("trusted", self.job)
        return self._at(self.output, self.job, name)


def batch_dir(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id}"


# ---------------------------------------------------------------------------
# Raw log: JSON Lines, one folder per batch id, replaced when a batch replays.


def write_raw_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one batch of records to the raw log, replacing that batch's earlier output."""
    (
        df.select(*RAW_SNAPSHOT.fieldNames())
        .write.mode("overwrite")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .json(batch_dir(base, batch_id))
    )


def read_raw_log(spark: SparkSession, base: str | list[str], schema: T.StructType | None = RAW_SNAPSHOT) -> DataFrame:
    """The whole raw log, or the given batches of it, as one batch DataFrame.

    The declared schema is used by default, so a field that is null, or a list
    that is empty, in every record keeps its type. ``schema=None`` infers the
    schema from the data instead.
    """
    reader = spark.read.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    if schema is None:
        return reader.json(base)
    return reader.schema(schema).json(base).select(*schema.fieldNames())


# ---------------------------------------------------------------------------
# Published tables.


def write_table(df: DataFrame, path: str) -> None:
    """Replace a table's contents with ``df`` (Parquet)."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, column: str = "processing_date") -> None:
    """Replace the whole table, partitioned by ``column``.

    Static overwrite: partitions not present in ``df`` are removed too, so a
    run on a later date leaves only its own date.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(column)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a published table back with its declared schema (works when it is empty)."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
