"""Current order state: merge new snapshots into stored state, and replay a log.

The merge keeps, per order, the maximum under a total order (version, then
shipment count, then canonical text). A maximum is associative, commutative
and idempotent, so merging a batch twice, merging batches in either order, or
merging their union at once all give the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwright.functions import canonical_text, list_size, parse_instant, snapshot_rank
from snapwright.functions.columns import duckdb_canonical, duckdb_instant
from snapwright.operators import latest_per_key
from snapwright.session import run_dir, use_required_conf
from snapwright.sources.schema import SNAPSHOT_COLUMNS, STATE, STATE_COLUMNS
from snapwright.sources.tables import order_state, snapshot_log

# Canonical text of a stored state row: the snapshot fields it keeps, in the
# snapshot's declared order (no items).
STATE_CANONICAL = [c for c in SNAPSHOT_COLUMNS if c in STATE_COLUMNS]


def merge_state(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """New state: per order, the winner among its stored row and its batch rows.

    Orders absent from the batch keep their stored row; rows with a null order
    id are ignored.
    """
    return _winning_rows(stored.select(*STATE_COLUMNS).unionByName(batch.select(*STATE_COLUMNS)))


def _winning_rows(rows: DataFrame) -> DataFrame:
    """One row per order: the winner among rows with the state's columns."""
    cand = rows.where(F.col("order_id").isNotNull()).withColumn("version", parse_instant("updated_at"))
    return latest_per_key(cand, ["order_id"], snapshot_rank(columns=STATE_CANONICAL)).select(*STATE_COLUMNS)


def state_changes(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """What merging ``batch`` changes: the new row of every order that is new or differs from its stored row.

    ``change`` is insert or update; an update also has the status and version text it replaces.
    Applied to the stored state, the rows give the merged state.
    """
    row = F.struct(*STATE_COLUMNS)
    new = merge_state(stored, batch).select("order_id", row.alias("new"))
    old = _winning_rows(stored.select(*STATE_COLUMNS)).select("order_id", row.alias("old"))
    changed = new.join(old, "order_id", "left").where(~F.col("new").eqNullSafe(F.col("old")))
    return changed.select(
        "order_id",
        F.when(F.col("old").isNull(), "insert").otherwise("update").alias("change"),
        *[F.col("new")[c].alias(c) for c in STATE_COLUMNS if c != "order_id"],
        F.col("old.order_status").alias("old_order_status"),
        F.col("old.updated_at").alias("old_updated_at"),
    )


def order_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """What the snapshot log changes in the stored order state, for copies that follow it."""
    use_required_conf(spark)
    return state_changes(order_state(spark, folder), snapshot_log(spark, folder))


def write_state_version(spark: SparkSession, state: DataFrame, base: str, version: str) -> DataFrame:
    """Write a new state version next to the previous ones and read it back.

    The state being read is never overwritten: it stays readable until the
    new version is complete (the writer's commit marks completion).
    """
    path = f"{base}/v={version}"
    state.write.mode("overwrite").parquet(path)
    return spark.read.schema(STATE).parquet(path)


def order_state_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the snapshot log into the stored order state; returns the new stored state."""
    use_required_conf(spark)
    merged = merge_state(order_state(spark, folder), snapshot_log(spark, folder))
    return write_state_version(spark, merged, run_dir(spark, "order-state"), "1")


# ---------------------------------------------------------------------------
# Replay of the log batch by batch.

_EPOCH = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def _rank_struct() -> Column:
    """A struct whose maximum is the winning snapshot (nulls sort lowest)."""
    return F.struct(
        F.col("version").alias("v"),
        list_size("shipments").alias("n"),
        canonical_text().alias("c"),
        F.struct(*[F.col(c) for c in STATE_COLUMNS]).alias("row"),
    )


def replay_state(snaps: DataFrame, batch_length: dt.timedelta = dt.timedelta(days=1),
                 start: dt.datetime = _EPOCH) -> DataFrame:
    """Final state of folding the log in arrival batches, with the number of state changes per order.

    Batch k holds the rows received in the k-th interval of ``batch_length``
    from ``start``. The state after batch k is the winner over every row of
    batches up to k, so the whole fold is a running maximum over each order's
    batches: one top-1 per (order, batch) with map-side reduction, then a
    window over the order's batches (at most one row per batch), instead of
    one sequential job per batch.
    """
    micros = int(batch_length.total_seconds() * 1_000_000)
    if micros <= 0:
        raise ValueError("batch_length must be positive")
    origin = int(start.timestamp() * 1_000_000)
    cand = (
        snaps.where(F.col("order_id").isNotNull())
        .select(*SNAPSHOT_COLUMNS, "received_at")
        .withColumn("version", parse_instant("updated_at"))
        .withColumn("batch", F.floor((F.unix_micros("received_at") - F.lit(origin)) / F.lit(micros)).cast("long"))
    )
    best_in_batch = latest_per_key(cand, ["order_id", "batch"], snapshot_rank())
    ranked = best_in_batch.select("order_id", "batch", _rank_struct().alias("r"))
    w = Window.partitionBy("order_id").orderBy("batch")
    running = ranked.select(
        "order_id", "batch",
        F.max("r").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))["row"].alias("state"),
    )
    changed = running.select(
        "order_id", "batch", "state",
        F.coalesce(~F.lag("state").over(w).eqNullSafe(F.col("state")), F.lit(True)).alias("changed"),
    )
    final = changed.groupBy("order_id").agg(
        F.max_by("state", "batch").alias("s"), F.sum(F.col("changed").cast("long")).alias("changes")
    )
    return final.select(*[F.col("s")[c].alias(c) for c in STATE_COLUMNS], "changes")


def batch_replay_state(spark: SparkSession, folder: str, batch_length: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Fold the snapshot log into order state one arrival day at a time; final state and change counts."""
    use_required_conf(spark)
    return replay_state(snapshot_log(spark, folder), batch_length)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views).

_STATE_SQL_COLUMNS = "order_id, customer_id, ordered_at, payment_status, order_status, updated_at, shipments"

ORDER_STATE_MERGE_SQL = f"""WITH c AS (
  SELECT {_STATE_SQL_COLUMNS} FROM order_state
  UNION ALL SELECT {_STATE_SQL_COLUMNS} FROM order_snapshots WHERE order_id IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {duckdb_instant('updated_at')} DESC NULLS LAST,
    coalesce(len(shipments), 0) DESC,
    {duckdb_canonical("order_id, customer_id, ordered_at, updated_at, payment_status, order_status, shipments")} DESC) AS rn
  FROM c)
SELECT {_STATE_SQL_COLUMNS} FROM r WHERE rn = 1"""

_VALUES = "customer_id, {0}.ordered_at, {0}.payment_status, {0}.order_status, {0}.updated_at, {0}.shipments"
ORDER_CHANGE_FEED_SQL = f"""WITH merged AS ({ORDER_STATE_MERGE_SQL})
SELECT m.order_id, CASE WHEN s.order_id IS NULL THEN 'insert' ELSE 'update' END AS change, m.{_VALUES.format("m")},
       s.order_status AS old_order_status, s.updated_at AS old_updated_at
FROM merged m LEFT JOIN order_state s ON s.order_id = m.order_id
WHERE m.order_id IS NOT NULL AND (s.order_id IS NULL OR row(m.{_VALUES.format("m")}) IS DISTINCT FROM row(s.{_VALUES.format("s")}))"""

BATCH_REPLAY_STATE_SQL = f"""WITH c AS (
  SELECT *, floor((epoch_us(received_at) - epoch_us(TIMESTAMPTZ '2023-01-01 00:00:00+00')) / 86400000000) AS batch,
         {duckdb_instant('updated_at')} AS version, coalesce(len(shipments), 0) AS n_ship,
         {duckdb_canonical("order_id, customer_id, ordered_at, updated_at, payment_status, order_status, items, shipments")} AS canon
  FROM order_snapshots WHERE order_id IS NOT NULL),
b AS (
  SELECT order_id, batch, struct_pack(v := coalesce(version, TIMESTAMP '0001-01-01'), n := n_ship, c := canon,
           row := struct_pack({_STATE_SQL_COLUMNS})) AS r
  FROM c),
per_batch AS (SELECT order_id, batch, max(r) AS r FROM b GROUP BY 1, 2),
running AS (SELECT order_id, batch, (max(r) OVER (PARTITION BY order_id ORDER BY batch ROWS UNBOUNDED PRECEDING)).row AS state
            FROM per_batch),
changed AS (SELECT order_id, batch, state,
                   coalesce(state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY batch), true) AS ch
            FROM running),
final AS (SELECT order_id, arg_max(state, batch) AS s, sum(CASE WHEN ch THEN 1 ELSE 0 END) AS changes FROM changed GROUP BY 1)
SELECT s.order_id, s.customer_id, s.ordered_at, s.payment_status, s.order_status, s.updated_at, s.shipments, changes
FROM final"""
