"""Streaming sources: landing files as whole texts, and snapshot logs as rows.

Landing files are read with the binary file source, so a file is one row however
it is laid out; for small files it is several times as fast as the text source.
Name and modification time come from the hidden ``_metadata`` column. Files are taken oldest modification time
first, at most ``files_per_trigger`` per micro-batch. ``maxFileAge`` is set far
beyond any real lateness: a file dated before files already read is still
read. A rewritten file keeps its name and is not read again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapwright.sources import storage

# Effectively no maximum file age (about 10,000 years).
NO_MAX_FILE_AGE = "3650000d"

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a path, as file sources report it (e.g. ``file:/...``)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def landing_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """Streaming DataFrame of landing files: file_name (relative to the folder), modified_at, payload.

    ``landing_dir`` is a folder, with all folders below it, or a pattern such as ``inbox/*.json``.
    Files named ``.gz``, ``.bz2`` or ``.zst`` are unpacked.
    """
    if files_per_trigger < 1:
        raise ValueError("files_per_trigger must be at least 1")
    return (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", NO_MAX_FILE_AGE)
        .load(landing_dir)
        .select(
            relative_name(spark, F.col("_metadata.file_path"), landing_dir).alias("file_name"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            _content().cast("string").alias("payload"),
        )
    )


def _content() -> Column:
    """A file's bytes, unpacked if its name says that it is compressed. Only compressed files pass through Python."""

    @F.udf("binary")
    def unpack(data, ending):
        import pyarrow as pa

        if data is None:
            return None
        return pa.input_stream(pa.py_buffer(bytes(data)), compression={"gz": "gzip", "zst": "zstd"}.get(ending, ending)).read()

    ending = F.regexp_extract("_metadata.file_name", r"\.(gz|bz2|zst)$", 1)
    return F.when(ending == "", F.col("content")).otherwise(unpack(F.when(ending != "", F.col("content")), ending))


def table_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_trigger: int = 1) -> DataFrame:
    """Streaming DataFrame over Parquet files appearing in a folder, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", NO_MAX_FILE_AGE)
        .option("recursiveFileLookup", True)
        .parquet(folder)
    )


def relative_name(spark: SparkSession, uri: Column, landing_dir: str) -> Column:
    """A file URI as reported by Spark, made relative to the landing folder and decoded."""
    root = _root(spark, landing_dir)
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"^([a-zA-Z][a-zA-Z0-9+.-]*:)?/*" + re.escape(root) + "/", "")


def landing_root(path: str) -> str:
    """The folder that an input path covers: the part before the first component with a wildcard."""
    plain = []
    for part in path.split("/"):
        if re.search(r"[*?\[{]", part):
            break
        plain.append(part)
    return "/".join(plain) or ("/" if path.startswith("/") else ".")


def _root(spark: SparkSession, landing_dir: str) -> str:
    return qualified(spark, landing_root(landing_dir)).split(":", 1)[-1].strip("/")


def batch_source_files(spark: SparkSession, checkpoint: str, batch_id: int, landing_dir: str) -> DataFrame:
    """(file_name, modified_at) of the files that the stream's file source assigned to one micro-batch, from its log.

    Every tenth log file is a compaction that also holds all earlier batches' entries, so Spark reads and filters it.
    """
    base = f"{checkpoint.rstrip('/')}/sources/0"
    paths = [path for path in (f"{base}/{batch_id}", f"{base}/{batch_id}.compact") if storage.exists(spark, path)]
    if not paths:
        return spark.createDataFrame([], "file_name string, modified_at timestamp")
    entry = F.from_json("value", "path string, timestamp long, batchId long")
    entries = spark.read.text(paths).where(F.col("value").startswith("{")).select(entry.alias("e")).where(F.col("e.batchId") == batch_id)
    return entries.select(
        relative_name(spark, F.col("e.path"), landing_dir).alias("file_name"), F.timestamp_millis("e.timestamp").alias("modified_at")
    )


def source_log(spark: SparkSession, checkpoint: str, landing_dir: str) -> DataFrame:
    """(file_name, batch) of every file that a landing stream has taken, from its source's log."""
    entry = F.from_json("value", "path string, batchId long")
    entries = spark.read.text(f"{checkpoint.rstrip('/')}/sources/0").where(F.col("value").startswith("{")).select(entry.alias("e"))
    return entries.select(relative_name(spark, F.col("e.path"), landing_dir).alias("file_name"), F.col("e.batchId").alias("batch")).distinct()


def with_empty_files(spark: SparkSession, files: DataFrame, checkpoint: str, batch_id: int,
                     landing_dir: str) -> DataFrame:
    """Add the batch's zero-length landing files (payload ``""``) to its rows.

    Spark's file readers skip zero-length files, so an empty landing file never
    shows up as a row of its batch, although the source counts it against
    ``maxFilesPerTrigger`` and records it in its log. Of the files without a row
    in ``files`` (which should be cached), those that still exist with no
    content are added. The driver holds no more names than there are files per trigger.
    """
    listed = batch_source_files(spark, checkpoint, batch_id, landing_dir)
    present = {row.file_name for row in files.select("file_name").collect()}
    without_row = [row for row in listed.select("file_name", F.unix_millis("modified_at").alias("millis")).collect() if row.file_name not in present]
    found = _empty_files(spark, landing_dir, [row.file_name for row in without_row])
    empty = sorted({(row.file_name, row.millis) for row in without_row if row.file_name in found})
    if not empty:
        return files
    rows = spark.createDataFrame(empty, "file_name string, millis long").select(
        "file_name", F.timestamp_millis("millis").alias("modified_at"), F.lit("").alias("payload")
    )
    return files.unionByName(rows)


def _empty_files(spark: SparkSession, landing_dir: str, names: list[str]) -> set[str]:
    """Those of the landing files that exist without content."""
    if not names:
        return set()
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = landing_root(landing_dir).rstrip("/")
    fs = path_of(root or "/").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = {name: path_of(f"{root}/{name}") for name in names}
    return {name for name, path in paths.items() if fs.exists(path) and fs.getFileStatus(path).getLen() == 0}
