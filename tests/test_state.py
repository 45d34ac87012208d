"""Order state merges: laws, and the replay against a batch-by-batch fold."""

import datetime as dt

from pyspark.sql import functions as F

from snapwright.plans import marketplace as m
from snapwright.plans.state import merge_state, replay_state
from snapwright.sources.schema import STATE, STATE_COLUMNS
from snapwright.sources.tables import snapshot_log
from tests.rows import shipment, snap, snapshots


def _rows(df):
    return sorted((tuple(r) for r in df.select(*STATE_COLUMNS).collect()), key=repr)


def _batches(spark):
    a = snapshots(spark, [
        snap(order_id="O1", updated_at="2024-01-01T00:00:00.000Z", status="PAID"),
        snap(order_id="O2", updated_at="2024-01-03T00:00:00.000Z", status="SENT", shipments=[shipment()]),
    ])
    b = snapshots(spark, [
        snap(order_id="O1", updated_at="2024-01-02T00:00:00.000Z", status="SENT"),
        snap(order_id="O2", updated_at="2024-01-02T00:00:00.000Z", status="PAID"),
        snap(order_id="O3", updated_at="bad", status="PAID"),
        snap(order_id=None, updated_at="2024-01-09T00:00:00.000Z"),
    ])
    return a, b


def test_merge_is_idempotent_commutative_and_associative(spark):
    a, b = _batches(spark)
    empty = spark.createDataFrame([], STATE)
    ab = merge_state(merge_state(empty, a), b)
    ba = merge_state(merge_state(empty, b), a)
    once = merge_state(empty, a.unionByName(b))
    twice = merge_state(ab, b)
    assert _rows(ab) == _rows(ba) == _rows(once) == _rows(twice)
    got = {r.order_id: r.order_status for r in ab.collect()}
    assert got == {"O1": "SENT", "O2": "SENT", "O3": "PAID"}


def test_stored_row_newer_than_the_batch_is_kept(spark):
    stored = merge_state(spark.createDataFrame([], STATE),
                         snapshots(spark, [snap(order_id="O1", updated_at="2025-01-01T00:00:00Z", status="DELIVERED")]))
    a, _ = _batches(spark)
    got = {r.order_id: r.order_status for r in merge_state(stored, a).collect()}
    assert got["O1"] == "DELIVERED"


def test_replay_equals_a_sequential_fold(spark, sf0001):
    snaps = snapshot_log(spark, sf0001).where(F.col("order_id").isNotNull())
    day = dt.timedelta(days=30)
    got = {r.order_id: r for r in replay_state(snaps, day).collect()}
    origin = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    batch_of = F.floor((F.unix_micros("received_at") - F.lit(int(origin.timestamp() * 1e6))) / F.lit(int(day.total_seconds() * 1e6)))
    keyed = snaps.withColumn("b", batch_of.cast("long"))
    batch_ids = sorted(r.b for r in keyed.select("b").distinct().collect())
    # Brute force: merge one batch at a time with the full-table winner rule, counting changes.
    state = {}
    changes = {}
    rank_rows = m.winners  # same ranking as the tables
    seen = spark.createDataFrame([], keyed.schema)
    for b in batch_ids:
        seen = seen.unionByName(keyed.where(F.col("b") == b))
        current = {r.order_id: tuple(r) for r in rank_rows(seen.drop("b")).select(*STATE_COLUMNS).collect()}
        for k, v in current.items():
            if state.get(k) != v:
                changes[k] = changes.get(k, 0) + 1
        state = current
    assert set(got) == set(state)
    for k, v in state.items():
        assert tuple(got[k])[: len(STATE_COLUMNS)] == v
        assert got[k].changes == changes[k]
