"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: UTC so dates of UTC instants are right, adaptive
# execution for partition coalescing and skewed-join splitting. The last two are
# for landing files, which are small and many: Spark would list a batch of them
# with a task per file, and read them in tasks of a few files.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.files.openCostInBytes": str(32 * 1024),
}

#: Most bytes of a table's files that one task reads. Snapshots take about 13 times the room in memory, and picking the
#: latest of each order sorts all that a task has read.
MOST_READ_BYTES = 16 * 1024 * 1024


def use_required_conf(spark: SparkSession) -> SparkSession:
    """Apply the session settings the library's results depend on."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return limit_read_size(spark)


def limit_read_size(spark: SparkSession) -> SparkSession:
    """Have large files read in more tasks, so that a task's memory doesn't grow with the table. Keeps a smaller setting."""
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > MOST_READ_BYTES:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(MOST_READ_BYTES))
    return spark


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "snapwright") -> SparkSession:
    """A local session for tests and single-machine runs (no web UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none (local runs and tests), a fresh local folder
    is created and registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="snapwright-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder, unique to this call, under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
