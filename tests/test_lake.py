"""Raw log round trips and published-table sinks."""

import datetime as dt
import tempfile

from snapwright.sources import lake
from snapwright.sources.schema import RAW_SNAPSHOT, SHIPMENTS_TYPE
from tests.rows import snap


def test_raw_log_round_trip_keeps_types_and_microseconds(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = dt.datetime(2024, 1, 2, 3, 4, 5, 123456, tzinfo=dt.timezone.utc)
    rows = [snap(order_id="O1", shipments=[], received_at=t), snap(order_id="O1", shipments=[], received_at=t),
            snap(order_id=None, items=[], received_at=t)]
    lake.write_raw_batch(spark.createDataFrame(rows, RAW_SNAPSHOT), f"{base}/raw", 0)
    back = lake.read_raw_log(spark, f"{base}/raw")
    assert back.schema["shipments"].dataType == SHIPMENTS_TYPE
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    want = sorted((tuple(r) for r in spark.createDataFrame(rows, RAW_SNAPSHOT).collect()), key=repr)
    assert got == want
    inferred = lake.read_raw_log(spark, f"{base}/raw", schema=None)
    assert inferred.schema["shipments"].dataType != SHIPMENTS_TYPE


def test_partitioned_overwrite_keeps_only_the_latest_date(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame([(1,)], "x int")
    from pyspark.sql import functions as F

    lake.write_partitioned(df.withColumn("processing_date", F.lit(dt.date(2024, 1, 1))), f"{base}/t")
    lake.write_partitioned(df.withColumn("processing_date", F.lit(dt.date(2024, 1, 2))), f"{base}/t")
    dates = {r.processing_date for r in spark.read.parquet(f"{base}/t").collect()}
    assert dates == {dt.date(2024, 1, 2)}
