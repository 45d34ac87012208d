import pytest

from snapwright.session import MOST_READ_BYTES
from snapwright.sources.schema import RAW_SNAPSHOT
from snapwright.sources.tables import snapshot_log

SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize(("before", "after"), [("128m", str(MOST_READ_BYTES)), ("1m", "1m")])
def test_tasks_read_a_bounded_part_of_the_snapshots(spark, tmp_path, before, after):
    spark.createDataFrame([], RAW_SNAPSHOT).write.parquet(f"{tmp_path}/order_snapshots.parquet")
    own = spark.conf.get(SETTING)
    spark.conf.set(SETTING, before)
    try:
        snapshot_log(spark, str(tmp_path))
        assert spark.conf.get(SETTING) == after
    finally:
        spark.conf.set(SETTING, own)
