"""Hash-bucketed, versioned state for ``foreachBatch`` jobs.

Each state table is split into ``buckets`` hash buckets of its key. A
micro-batch reads only the buckets its rows fall into, merges, and writes those
buckets as a new version (``<base>/<kind>/v=<batch id>/bucket=<b>``). A small
manifest per committed batch (``<base>/_manifest/v=<batch id>.json``) maps every
bucket of every kind to the version that holds it; untouched buckets keep
pointing at older versions. The cost of a batch therefore follows the buckets
it touches, not the size of the whole state.

Replays are idempotent: batch ``b`` reads the manifest committed before ``b``
and overwrites only folders named ``v=b``. Versions written by this process are
removed once the two newest manifests no longer refer to them.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapwright.sources import storage

BUCKET = "bucket"


def bucket_of(columns: list[str], buckets: int) -> Column:
    """Stable hash bucket of the given key columns."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets)).cast("int")


class BucketedState:
    def __init__(self, spark: SparkSession, base: str, kinds: dict[str, tuple[T.StructType, list[str]]],
                 buckets: int = 16):
        self.spark = spark
        self.base = base.rstrip("/")
        self.kinds = kinds
        self.buckets = buckets
        self._written: set[int] = set()

    # -- manifests ----------------------------------------------------------

    def _manifest_dir(self) -> str:
        return f"{self.base}/_manifest"

    def committed(self) -> list[int]:
        names = storage.child_names(self.spark, self._manifest_dir())
        return sorted(int(n[2:-5]) for n in names if n.startswith("v=") and n.endswith(".json"))

    def manifest(self, version: int | None) -> dict[str, dict[int, int]]:
        empty = {kind: {} for kind in self.kinds}
        if version is None:
            return empty
        text = storage.read_text(self.spark, f"{self._manifest_dir()}/v={version}.json")
        loaded = json.loads(text)
        if loaded.get("buckets", self.buckets) != self.buckets:
            raise ValueError(f"{self.base} is stored in {loaded['buckets']} buckets, not {self.buckets}")
        return {kind: {int(b): int(v) for b, v in loaded.get(kind, {}).items()} for kind in self.kinds}

    def previous(self, batch_id: int) -> dict[str, dict[int, int]]:
        older = [v for v in self.committed() if v < batch_id]
        return self.manifest(older[-1] if older else None)

    # -- data ---------------------------------------------------------------

    def with_bucket(self, kind: str, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, bucket_of(self.kinds[kind][1], self.buckets))

    def read(self, kind: str, manifest: dict[str, dict[int, int]], buckets: list[int] | None = None) -> DataFrame:
        """The kind's rows in the given buckets (all buckets when None), with a ``bucket`` column."""
        schema = self.kinds[kind][0]
        wanted = manifest[kind] if buckets is None else {b: manifest[kind][b] for b in buckets if b in manifest[kind]}
        out_schema = T.StructType(list(schema.fields) + [T.StructField(BUCKET, T.IntegerType())])
        if not wanted:
            return self.spark.createDataFrame([], out_schema)
        by_version: dict[int, list[int]] = {}
        for b, v in wanted.items():
            by_version.setdefault(v, []).append(b)
        parts = []
        for v, bs in sorted(by_version.items()):
            parts.append(
                self.spark.read.schema(out_schema).parquet(f"{self.base}/{kind}/v={v}")
                .where(F.col(BUCKET).isin(bs))
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def write(self, kind: str, df: DataFrame, batch_id: int, touched: list[int]) -> list[int]:
        """Write the rows of the touched buckets (``df`` has a bucket column) as version ``batch_id``.

        Reads prune a version to the buckets the manifest assigns to it, so a
        touched bucket left without rows simply reads as empty.
        """
        path = f"{self.base}/{kind}/v={batch_id}"
        df.repartition(BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(path)
        return list(touched)

    def commit(self, batch_id: int, previous: dict[str, dict[int, int]], touched: dict[str, list[int]]) -> dict:
        new = {kind: dict(previous[kind]) for kind in self.kinds}
        for kind, bs in touched.items():
            for b in bs:
                new[kind][b] = batch_id
        self._write_manifest(batch_id, new)
        self._written.add(batch_id)
        self._drop_unreferenced()
        return new

    def _write_manifest(self, batch_id: int, manifest: dict[str, dict[int, int]]) -> None:
        body = {kind: {str(b): v for b, v in sorted(m.items())} for kind, m in manifest.items()}
        storage.write_text(self.spark, f"{self._manifest_dir()}/v={batch_id}.json", json.dumps({"buckets": self.buckets, **body}))

    def _drop_unreferenced(self) -> None:
        recent = self.committed()[-2:]
        referenced = set(recent)
        for v in recent:
            for buckets in self.manifest(v).values():
                referenced |= set(buckets.values())
        for old in sorted(self._written - referenced):
            for kind in self.kinds:
                storage.delete(self.spark, f"{self.base}/{kind}/v={old}")
            self._written.discard(old)


def publish_buckets(df: DataFrame, path: str, full: bool) -> None:
    """Write a published table partitioned by bucket.

    A full publish replaces the whole table; otherwise only the partitions
    present in ``df`` are replaced (dynamic overwrite) and the rest stay.
    """
    (
        df.repartition(BUCKET).write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if full else "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )
