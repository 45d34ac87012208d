"""Analyst reports over the snapshot history and the current state of orders.

Every report is a DataFrame plan over the input tables: aggregations use
Spark's partial (map-side) aggregation, so hot orders, sellers and products are
reduced before any shuffle. Reports over an order's ordered history work on
distinct (order, version, status) entries and find neighbours with the
bucketed scans of :mod:`snapwright.operators.sequence`, so no task ever holds a
hot order's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwright.functions import (
    is_cancelled,
    line_value,
    list_size,
    normalize_status,
    parse_instant,
    snapshot_rank,
    utc_date,
)
from snapwright.functions.columns import duckdb_canonical, duckdb_instant, duckdb_status
from snapwright.operators import latest_per_key
from snapwright.operators.sequence import min_after, neighbours
from snapwright.plans.marketplace import WINNERS_CTE_SQL, candidates, winners
from snapwright.sources.schema import SNAPSHOT_COLUMNS
from snapwright.sources.tables import snapshot_log


def _keyed(snaps: DataFrame) -> DataFrame:
    return snaps.where(F.col("order_id").isNotNull())


def _content() -> Column:
    """The eight snapshot columns as one comparable value (nested lists by position)."""
    return F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS])


# ---------------------------------------------------------------------------
# Current state of orders.


def order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders per normalised (order status, payment status)."""
    win = winners(snapshot_log(spark, folder))
    return win.groupBy(
        normalize_status("order_status").alias("order_status"),
        normalize_status("payment_status").alias("payment_status"),
    ).agg(F.count(F.lit(1)).alias("orders"))


def daily_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per order date: current orders, cancellations and gross value of their lines."""
    win = winners(snapshot_log(spark, folder))
    gross = F.coalesce(
        F.aggregate("items", F.lit(0.0), lambda acc, x: acc + line_value(x["price"], x["quantity"])),
        F.lit(0.0),
    )
    return (
        win.select(
            utc_date(parse_instant("ordered_at")).alias("order_date"),
            is_cancelled().cast("long").alias("c"),
            gross.alias("g"),
        )
        .groupBy("order_date")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("c").alias("cancelled"), F.sum("g").alias("gross_value"))
    )


def _current_lines_not_cancelled(win: DataFrame) -> DataFrame:
    return win.where(~is_cancelled()).select("order_id", F.explode("items").alias("i")).select(
        "order_id",
        F.col("i.seller_id").alias("seller_id"),
        F.col("i.quantity").alias("quantity"),
        line_value(F.col("i.price"), F.col("i.quantity")).alias("value"),
    )


def seller_sales_of(win: DataFrame) -> DataFrame:
    """Per seller: distinct orders, units and revenue of current, non-cancelled lines.

    Two plain aggregations (per seller and order, then per seller) instead of a
    distinct count next to sums, which Spark would plan as an expand of every row.
    """
    lines = _current_lines_not_cancelled(win).where(F.col("seller_id").isNotNull())
    per_order = lines.groupBy("seller_id", "order_id").agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("u"), F.sum("value").alias("r")
    )
    return per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("u"), F.lit(0)).cast("long").alias("units"),
        F.sum("r").alias("revenue"),
    )


def seller_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: orders, units and revenue over current lines of orders not cancelled."""
    return seller_sales_of(winners(snapshot_log(spark, folder)))


def top_sellers_by_revenue(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n sellers with the greatest revenue (ties: smaller seller id), ranked from 1."""
    summary = seller_sales_of(winners(snapshot_log(spark, folder)))
    top = summary.orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id").asc()).limit(n)
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id").asc())
    # The window sees at most n rows (after the limit), so one partition is fine.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "seller_id", "revenue")


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: current orders, cancellations, first and last order time."""
    win = winners(snapshot_log(spark, folder)).where(F.col("customer_id").isNotNull())
    t = parse_instant("ordered_at")
    return win.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(is_cancelled().cast("long")).alias("cancelled"),
        F.min(t).alias("first_ordered_at"),
        F.max(t).alias("last_ordered_at"),
    )


def shipment_split_stats(spark: SparkSession, folder: str) -> DataFrame:
    """How current orders split across sellers and shipments."""
    win = winners(snapshot_log(spark, folder))
    seller_ids = F.filter(F.transform("items", lambda x: x["seller_id"]), lambda s: s.isNotNull())
    per_order = win.select(
        list_size(F.array_distinct(seller_ids)).cast("int").alias("sellers"),
        list_size("shipments").alias("n"),
    )
    return per_order.groupBy("sellers").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum((F.col("n") > 0).cast("long")).alias("with_shipments"),
        F.sum(F.col("n").cast("long")).alias("shipments"),
    )


def cancellation_rate_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller in current orders: orders, cancelled ones and their share."""
    win = winners(snapshot_log(spark, folder))
    per_order = win.select(
        "order_id",
        is_cancelled().cast("long").alias("c"),
        F.explode(F.array_distinct(F.filter(F.transform("items", lambda x: x["seller_id"]), lambda s: s.isNotNull()))).alias("seller_id"),
    )
    return (
        per_order.groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("c").alias("cancelled"))
        .withColumn("rate", F.col("cancelled") / F.col("orders"))
    )


def unshipped_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Per current order with shipments and product: ordered vs shipped quantity, where they differ.

    Both sides are stacked and grouped once on (order, sku); grouping treats a
    null sku as a value of its own, so no null-safe outer join is needed.
    """
    win = winners(snapshot_log(spark, folder)).where(list_size("shipments") > 0)
    ordered = win.select("order_id", F.explode("items").alias("i")).select(
        "order_id", F.col("i.sku").alias("sku"), F.coalesce("i.quantity", F.lit(0)).alias("o"), F.lit(0).cast("long").alias("s")
    )
    shipped = (
        win.select("order_id", F.explode("shipments").alias("sh"))
        .select("order_id", F.explode("sh.items").alias("i"))
        .select("order_id", F.col("i.sku").alias("sku"), F.lit(0).cast("long").alias("o"), F.coalesce("i.quantity", F.lit(0)).alias("s"))
    )
    return (
        ordered.unionByName(shipped)
        .groupBy("order_id", "sku")
        .agg(F.sum("o").cast("long").alias("ordered"), F.sum("s").cast("long").alias("shipped"))
        .where(F.col("ordered") != F.col("shipped"))
    )


def heavy_hitter_skus(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Best-selling products by units over current lines: all skus with at least ``share`` of all units.

    Units per sku come from one aggregation with map-side combining, so the
    counts are exact; the total is a scalar subquery, not a driver round trip.
    Without units in total there are no rows.
    """
    win = winners(snapshot_log(spark, folder))
    units = (
        win.select(F.explode("items").alias("i"))
        .select(F.col("i.sku").alias("sku"), F.coalesce("i.quantity", F.lit(0)).alias("q"))
        .groupBy("sku")
        .agg(F.sum("q").cast("long").alias("units_est"))
    )
    total = units.select(F.sum("units_est")).scalar()
    return units.where(F.col("sku").isNotNull() & (total > 0) & (F.col("units_est") >= F.lit(share) * total))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in the same current, non-cancelled order, and how much more often than chance has them together.

    A basket is an order's distinct skus. Pairs are made inside each basket, so only the pairs that occur are shuffled, as
    partial counts. ``lift`` compares the shared orders with what independent products would give.
    """
    baskets = winners(snapshot_log(spark, folder)).where(~is_cancelled()).select(
        F.array_sort(F.array_distinct(F.filter(F.transform("items", lambda i: i["sku"]), lambda sku: sku.isNotNull()))).alias("skus")
    ).where(F.size("skus") > 0)
    counts = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count(F.lit(1)).alias("orders"))
    later = F.expr("slice(skus, at + 2, size(skus))")
    pairs = (
        baskets.select("skus", F.posexplode("skus").alias("at", "sku_a")).select("sku_a", F.explode(later).alias("sku_b"))
        .groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("sku").alias(f"sku_{side}"), F.col("orders").alias(f"orders_{side}")), f"sku_{side}")
    total = baskets.select(F.count(F.lit(1))).scalar()
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("sku_a", "sku_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


# ---------------------------------------------------------------------------
# Snapshot history.


def _status_history(snaps: DataFrame) -> DataFrame:
    """Distinct (order, version, normalised status) entries with a valid version."""
    return (
        _keyed(snaps)
        .select("order_id", parse_instant("updated_at").alias("version"), normalize_status("order_status").alias("status"))
        .where(F.col("version").isNotNull())
        .distinct()
    )


def status_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often orders move from one status to the next across their history."""
    hist = neighbours(_status_history(snapshot_log(spark, folder)), "order_id", "version", "status", ["status"])
    return (
        hist.where(F.col("prev").isNotNull() & ~F.col("prev.status").eqNullSafe(F.col("status")))
        .groupBy(F.col("prev.status").alias("from_status"), F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def order_status_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Status history per order as validity intervals [valid_from, valid_to).

    An interval starts at every entry whose predecessor has another status;
    it ends where the next interval starts.
    """
    hist = neighbours(_status_history(snapshot_log(spark, folder)), "order_id", "version", "status", ["status"])
    starts = hist.where(F.col("prev").isNull() | ~F.col("prev.status").eqNullSafe(F.col("status"))).select(
        "order_id", "version", "status"
    )
    linked = neighbours(starts, "order_id", "version", "status", ["version"])
    return linked.select(
        "order_id", "status", F.col("version").alias("valid_from"), F.col("next.version").alias("valid_to")
    )


def delivery_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from order placement to the first snapshot showing the order delivered."""
    snaps = _keyed(snapshot_log(spark, folder))
    v = parse_instant("updated_at")
    delivered = (normalize_status("order_status") == F.lit("DELIVERED")) & v.isNotNull()
    per_order = snaps.groupBy("order_id").agg(
        F.min(F.when(delivered, v)).alias("delivered_at"),
        F.min(parse_instant("ordered_at")).alias("ordered_at"),
    )
    return per_order.where(F.col("delivered_at").isNotNull() & F.col("ordered_at").isNotNull()).select(
        "order_id", "ordered_at", "delivered_at",
        ((F.unix_micros("delivered_at") - F.unix_micros("ordered_at")) / F.lit(3_600_000_000.0)).alias("lead_hours"),
    )


def repriced_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines (order, sku, seller sku) seen with more than one price."""
    items = _keyed(snapshot_log(spark, folder)).select("order_id", F.explode("items").alias("i")).select(
        "order_id", F.col("i.sku").alias("sku"), F.col("i.seller_sku").alias("seller_sku"), F.col("i.price").alias("price")
    )
    return (
        items.groupBy("order_id", "sku", "seller_sku")
        .agg(F.count_distinct("price").alias("prices"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))
        .where(F.col("prices") > 1)
    )


def removed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines present in some snapshot of an order but missing from its winning snapshot."""
    snaps = snapshot_log(spark, folder)
    seen = (
        _keyed(snaps)
        .select("order_id", parse_instant("updated_at").alias("v"), F.explode("items").alias("i"))
        .select("order_id", F.col("i.sku").alias("sku"), F.col("i.seller_sku").alias("seller_sku"), "v")
        .groupBy("order_id", "sku", "seller_sku")
        .agg(F.max("v").alias("last_seen"))
    )
    current = (
        winners(snaps)
        .select("order_id", F.explode("items").alias("i"))
        .select("order_id", F.col("i.sku").alias("c_sku"), F.col("i.seller_sku").alias("c_seller_sku"))
        .withColumnRenamed("order_id", "c_order_id")
    )
    cond = (
        (F.col("order_id") == F.col("c_order_id"))
        & F.col("sku").eqNullSafe(F.col("c_sku"))
        & F.col("seller_sku").eqNullSafe(F.col("c_seller_sku"))
    )
    return seen.join(current, cond, "left_anti").select("order_id", "sku", "seller_sku", "last_seen")


def duplicate_snapshot_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per order with repeats: received rows, distinct contents and distinct files."""
    snaps = _keyed(snapshot_log(spark, folder))
    per_content = snaps.groupBy("order_id", _content().alias("content")).agg(F.count(F.lit(1)).alias("n"))
    counts = per_content.groupBy("order_id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("contents"))
    files = snaps.groupBy("order_id").agg(F.count_distinct("source_file").alias("files"))
    return counts.where(F.col("rows") > F.col("contents")).join(files, "order_id").select("order_id", "rows", "contents", "files")


def version_tie_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose greatest valid version is shared by snapshots with different content."""
    snaps = _keyed(snapshot_log(spark, folder)).withColumn("version", parse_instant("updated_at"))
    per_version = (
        snaps.where(F.col("version").isNotNull())
        .groupBy("order_id", "version")
        .agg(F.count_distinct(_content()).alias("contents"))
    )
    top = per_version.groupBy("order_id").agg(F.max_by(F.struct("version", "contents"), "version").alias("t"))
    return top.select("order_id", "t.version", "t.contents").where(F.col("contents") >= 2)


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots received after a newer snapshot of the same order had already arrived.

    For every (order, version) the earliest arrival among strictly newer
    versions is a suffix minimum over the order's distinct versions; rows are
    then matched back on (order, version).
    """
    snaps = _keyed(snapshot_log(spark, folder)).withColumn("version", parse_instant("updated_at")).where(
        F.col("version").isNotNull()
    )
    per_version = snaps.groupBy("order_id", "version").agg(F.min("received_at").alias("first_rx"))
    bound = min_after(per_version, "order_id", "version", "first_rx", "newer_rx")
    rows = snaps.select("order_id", "updated_at", "source_file", "received_at", "version").distinct()
    return (
        rows.join(bound.select("order_id", "version", "newer_rx"), ["order_id", "version"])
        .where(F.col("newer_rx") < F.col("received_at"))
        .select(
            "order_id", "updated_at", "source_file", "received_at",
            ((F.unix_micros("received_at") - F.unix_micros("newer_rx")) / F.lit(3_600_000_000.0)).alias("lag_hours"),
        )
    )


def seller_rename_history(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers seen under more than one exact name, with their earliest and latest names."""
    items = (
        _keyed(snapshot_log(spark, folder))
        .select(parse_instant("updated_at").alias("v"), F.explode("items").alias("i"))
        .select(F.col("i.seller_id").alias("seller_id"), F.col("i.seller_name").alias("name"), "v")
        .where(F.col("seller_id").isNotNull() & F.col("name").isNotNull())
    )
    per_name = items.groupBy("seller_id", "name").agg(F.min("v").alias("minv"), F.max("v").alias("maxv"))
    return (
        per_name.groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("names"),
            F.min(F.when(F.col("minv").isNotNull(), F.struct("minv", "name"))).alias("first"),
            F.min_by("name", F.when(F.col("maxv").isNotNull(), F.struct((-F.unix_micros("maxv")).alias("k"), "name"))).alias("last_name"),
        )
        .where(F.col("names") >= 2)
        .select("seller_id", "names", F.col("first.name").alias("first_name"), "last_name")
    )


def _latest_name(name: str, version: str) -> Column:
    """Name on the element with the greatest valid version; non-null names first, ties to the greater name."""
    return F.max(F.struct(F.col(name).isNotNull().alias("has"), F.col(version).alias("v"), F.col(name).alias("n")))["n"]


def seller_dimension_of(snaps: DataFrame) -> DataFrame:
    items = (
        _keyed(snaps)
        .select(parse_instant("updated_at").alias("v"), F.explode("items").alias("i"))
        .select("v", "i.seller_id", "i.seller_name", "i.seller_sku", "i.sku")
        .where(F.col("seller_id").isNotNull())
    )
    return items.groupBy("seller_id").agg(
        _latest_name("seller_name", "v").alias("seller_name"),
        F.max("v").alias("last_version"),
        F.count_distinct("seller_sku", "sku").alias("listings"),
    )


def seller_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per seller with its most recent name, last version and number of listings."""
    return seller_dimension_of(snapshot_log(spark, folder))


def sku_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Per marketplace sku: latest item name, number of sellers and of orders."""
    items = (
        _keyed(snapshot_log(spark, folder))
        .select("order_id", parse_instant("updated_at").alias("v"), F.explode("items").alias("i"))
        .select("order_id", "v", "i.sku", "i.item_name", "i.seller_id")
        .where(F.col("sku").isNotNull())
    )
    # Two plain aggregations each; distinct counts side by side would copy every row, names included.
    best = F.max(F.struct(F.col("item_name").isNotNull().alias("has"), F.col("v"), F.col("item_name").alias("n")))
    orders = items.groupBy("sku", "order_id").agg(best.alias("best")).groupBy("sku").agg(
        F.max("best")["n"].alias("item_name"), F.count(F.lit(1)).alias("orders")
    )
    sellers = items.select("sku", "seller_id").distinct().groupBy("sku").agg(F.count("seller_id").alias("sellers"))
    return orders.join(sellers, "sku").select("sku", "item_name", "sellers", "orders")


def seller_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller of current shipments: shipments, shipped items and units, and how many are delivered.

    A shipped item counts as delivered when its trimmed, upper-cased status is
    DELIVERED; quantities treat null as 0. Sellers are the shipments' seller
    ids (null ids left out).
    """
    win = winners(snapshot_log(spark, folder))
    ships = win.select(F.explode("shipments").alias("s")).where(F.col("s.seller_id").isNotNull())
    per_shipment = ships.select(
        F.col("s.seller_id").alias("seller_id"),
        list_size("s.items").cast("long").alias("items"),
        F.coalesce(F.aggregate("s.items", F.lit(0).cast("long"),
                               lambda acc, i: acc + F.coalesce(i["quantity"], F.lit(0))), F.lit(0)).alias("units"),
        F.coalesce(F.aggregate("s.items", F.lit(0).cast("long"), lambda acc, i: acc + F.when(
            normalize_status(i["item_status"]) == F.lit("DELIVERED"), 1).otherwise(0)), F.lit(0)).alias("delivered"),
    )
    return per_shipment.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("items").alias("shipped_items"),
        F.sum("units").alias("shipped_units"),
        F.sum("delivered").alias("delivered_items"),
    ).withColumn(
        "delivered_share",
        F.when(F.col("shipped_items") > 0, F.col("delivered_items") / F.col("shipped_items")),
    )


def order_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per order and valid version: the gross value of that version's lines and its change.

    The snapshot of a version is the winner among the order's snapshots at that
    version (same ranking as the current state). gross_value sums price *
    quantity over its items (null factors give 0); change is the difference to
    the previous valid version (null for the first). Neighbours come from the
    bucketed scan, so a hot order's history is not held by one task.
    """
    cand = winners_by_version(snapshot_log(spark, folder))
    valued = cand.select(
        "order_id",
        "version",
        list_size("items").alias("lines"),
        F.coalesce(F.aggregate("items", F.lit(0.0), lambda acc, x: acc + line_value(x["price"], x["quantity"])),
                   F.lit(0.0)).alias("gross_value"),
        F.lit(0).alias("tie"),
    )
    linked = neighbours(valued, "order_id", "version", "tie", ["gross_value"])
    return linked.select(
        "order_id", "version", F.col("lines").cast("int").alias("lines"), "gross_value",
        (F.col("gross_value") - F.col("prev.gross_value")).alias("change"),
    )


def winners_by_version(snaps: DataFrame) -> DataFrame:
    """The winning snapshot of every (order, valid version)."""
    cand = candidates(snaps).where(F.col("version").isNotNull())
    return latest_per_key(cand, ["order_id", "version"], snapshot_rank())


# ---------------------------------------------------------------------------
# Approximate aggregates.


def approx_distinct_customers_daily(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per order date over all snapshots (HyperLogLog++)."""
    snaps = _keyed(snapshot_log(spark, folder)).where(F.col("customer_id").isNotNull())
    dated = snaps.select(utc_date(parse_instant("ordered_at")).alias("order_date"), "customer_id").where(
        F.col("order_date").isNotNull()
    )
    return dated.groupBy("order_date").agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers"))


def price_quantiles_by_sku(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the paid price per product."""
    items = (
        _keyed(snapshot_log(spark, folder))
        .select(F.explode("items").alias("i"))
        .select(F.col("i.sku").alias("sku"), F.col("i.price").alias("price"))
        .where(F.col("sku").isNotNull() & F.col("price").isNotNull())
    )
    q = items.groupBy("sku").agg(
        F.count(F.lit(1)).alias("entries"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select("sku", "entries", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views).

_V = duckdb_instant("updated_at")
_O = duckdb_instant("ordered_at")
_CANCELLED = f"coalesce({duckdb_status('order_status')} = 'CANCELED', false)"
_CONTENT = "struct_pack(customer_id, ordered_at, updated_at, payment_status, order_status, items, shipments)"
_HISTORY = f"""history AS (
  SELECT DISTINCT order_id, {_V} AS version, {duckdb_status('order_status')} AS status
  FROM order_snapshots WHERE order_id IS NOT NULL AND {_V} IS NOT NULL)"""
_HISTORY_WINDOW = "WINDOW w AS (PARTITION BY order_id ORDER BY version, status NULLS FIRST)"

ORDER_STATUS_COUNTS_SQL = f"""WITH {WINNERS_CTE_SQL}
SELECT {duckdb_status('order_status')} AS order_status, {duckdb_status('payment_status')} AS payment_status, count(*) AS orders
FROM winners GROUP BY ALL"""

DAILY_ORDER_VOLUME_SQL = f"""WITH {WINNERS_CTE_SQL}
SELECT CAST({_O} AS DATE) AS order_date, count(*) AS orders,
       sum(CASE WHEN {_CANCELLED} THEN 1 ELSE 0 END) AS cancelled,
       sum(coalesce(list_sum(list_transform(items, lambda x: coalesce(x.price * x.quantity, 0.0))), 0.0)) AS gross_value
FROM winners GROUP BY 1"""

SELLER_SALES_SQL = f"""WITH {WINNERS_CTE_SQL},
lines AS (SELECT order_id, unnest(items) AS i FROM winners WHERE NOT {_CANCELLED})
SELECT i.seller_id AS seller_id, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(coalesce(i.quantity, 0)), 0) AS BIGINT) AS units,
       sum(coalesce(i.price * i.quantity, 0.0)) AS revenue
FROM lines WHERE i.seller_id IS NOT NULL GROUP BY 1"""

TOP_SELLERS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, seller_id) AS INTEGER) AS rank, seller_id, revenue
FROM ({SELLER_SALES_SQL}) ORDER BY revenue DESC NULLS LAST, seller_id LIMIT 10"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""WITH {WINNERS_CTE_SQL}
SELECT customer_id, count(*) AS orders, sum(CASE WHEN {_CANCELLED} THEN 1 ELSE 0 END) AS cancelled,
       min({_O}) AS first_ordered_at, max({_O}) AS last_ordered_at
FROM winners WHERE customer_id IS NOT NULL GROUP BY 1"""

SHIPMENT_SPLIT_STATS_SQL = f"""WITH {WINNERS_CTE_SQL},
per_order AS (
  SELECT CAST(len(list_distinct(list_filter(list_transform(coalesce(items, []), lambda x: x.seller_id), lambda s: s IS NOT NULL))) AS INTEGER) AS sellers,
         coalesce(len(shipments), 0) AS n FROM winners)
SELECT sellers, count(*) AS orders, sum(CASE WHEN n > 0 THEN 1 ELSE 0 END) AS with_shipments, sum(n) AS shipments
FROM per_order GROUP BY 1"""

CANCELLATION_RATE_SQL = f"""WITH {WINNERS_CTE_SQL},
per_order AS (
  SELECT DISTINCT order_id, c, i.seller_id AS seller_id
  FROM (SELECT order_id, {_CANCELLED} AS c, unnest(items) AS i FROM winners) WHERE i.seller_id IS NOT NULL)
SELECT seller_id, count(*) AS orders, sum(CASE WHEN c THEN 1 ELSE 0 END) AS cancelled,
       sum(CASE WHEN c THEN 1 ELSE 0 END) / count(*) AS rate
FROM per_order GROUP BY 1"""

UNSHIPPED_QUANTITY_SQL = f"""WITH {WINNERS_CTE_SQL},
w AS (SELECT * FROM winners WHERE coalesce(len(shipments), 0) > 0),
o AS (SELECT order_id, i.sku AS sku, coalesce(i.quantity, 0) AS o, 0 AS s FROM (SELECT order_id, unnest(items) AS i FROM w)),
sh AS (SELECT order_id, unnest(sh.items) AS i FROM (SELECT order_id, unnest(shipments) AS sh FROM w)),
s AS (SELECT order_id, i.sku AS sku, 0 AS o, coalesce(i.quantity, 0) AS s FROM sh),
u AS (SELECT * FROM o UNION ALL SELECT * FROM s)
SELECT order_id, sku, CAST(sum(o) AS BIGINT) AS ordered, CAST(sum(s) AS BIGINT) AS shipped
FROM u GROUP BY ALL HAVING sum(o) <> sum(s)"""

STATUS_TRANSITION_COUNTS_SQL = f"""WITH {_HISTORY},
steps AS (SELECT lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS n FROM history {_HISTORY_WINDOW})
SELECT from_status, to_status, count(*) AS transitions FROM steps
WHERE n > 1 AND from_status IS DISTINCT FROM to_status GROUP BY ALL"""

ORDER_STATUS_INTERVALS_SQL = f"""WITH {_HISTORY},
marked AS (SELECT order_id, status, version, row_number() OVER w AS n, lag(status) OVER w AS prev FROM history {_HISTORY_WINDOW}),
starts AS (SELECT * FROM marked WHERE n = 1 OR prev IS DISTINCT FROM status)
SELECT order_id, status, version AS valid_from,
       lead(version) OVER (PARTITION BY order_id ORDER BY version, status NULLS FIRST) AS valid_to
FROM starts"""

DELIVERY_LEAD_TIME_SQL = f"""WITH per_order AS (
  SELECT order_id,
         min(CASE WHEN {duckdb_status('order_status')} = 'DELIVERED' THEN {_V} END) AS delivered_at,
         min({_O}) AS ordered_at
  FROM order_snapshots WHERE order_id IS NOT NULL GROUP BY 1)
SELECT order_id, ordered_at, delivered_at, (epoch_us(delivered_at) - epoch_us(ordered_at)) / 3600000000.0 AS lead_hours
FROM per_order WHERE delivered_at IS NOT NULL AND ordered_at IS NOT NULL"""

REPRICED_LINES_SQL = """SELECT order_id, i.sku AS sku, i.seller_sku AS seller_sku, count(DISTINCT i.price) AS prices,
       min(i.price) AS min_price, max(i.price) AS max_price
FROM (SELECT order_id, unnest(items) AS i FROM order_snapshots WHERE order_id IS NOT NULL)
GROUP BY 1, 2, 3 HAVING count(DISTINCT i.price) > 1"""

REMOVED_LINES_SQL = f"""WITH {WINNERS_CTE_SQL},
seen AS (SELECT order_id, i.sku AS sku, i.seller_sku AS seller_sku, max(v) AS last_seen
         FROM (SELECT order_id, {_V} AS v, unnest(items) AS i FROM order_snapshots WHERE order_id IS NOT NULL) GROUP BY 1, 2, 3),
cur AS (SELECT order_id, i.sku AS sku, i.seller_sku AS seller_sku FROM (SELECT order_id, unnest(items) AS i FROM winners))
SELECT * FROM seen s WHERE NOT EXISTS (
  SELECT 1 FROM cur c WHERE c.order_id = s.order_id AND c.sku IS NOT DISTINCT FROM s.sku
    AND c.seller_sku IS NOT DISTINCT FROM s.seller_sku)"""

DUPLICATE_SNAPSHOT_REPORT_SQL = f"""SELECT order_id, count(*) AS rows, count(DISTINCT {_CONTENT}) AS contents,
       count(DISTINCT source_file) AS files
FROM order_snapshots WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > count(DISTINCT {_CONTENT})"""

VERSION_TIE_REPORT_SQL = f"""WITH c AS (SELECT order_id, {_V} AS version, {_CONTENT} AS content FROM order_snapshots WHERE order_id IS NOT NULL),
top AS (SELECT order_id, max(version) AS version FROM c GROUP BY 1)
SELECT c.order_id, c.version, count(DISTINCT c.content) AS contents
FROM c JOIN top ON c.order_id = top.order_id AND c.version = top.version
GROUP BY 1, 2 HAVING count(DISTINCT c.content) >= 2"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH r AS (
  SELECT order_id, updated_at, source_file, received_at, {_V} AS version
  FROM order_snapshots WHERE order_id IS NOT NULL AND {_V} IS NOT NULL),
a AS (SELECT DISTINCT * FROM r)
SELECT a.order_id, a.updated_at, a.source_file, a.received_at,
       (epoch_us(a.received_at) - epoch_us(min(b.received_at))) / 3600000000.0 AS lag_hours
FROM a JOIN r b ON a.order_id = b.order_id AND b.version > a.version
GROUP BY a.order_id, a.updated_at, a.source_file, a.received_at
HAVING min(b.received_at) < a.received_at"""

SELLER_RENAME_HISTORY_SQL = f"""WITH e AS (
  SELECT i.seller_id AS seller_id, i.seller_name AS name, v
  FROM (SELECT {_V} AS v, unnest(items) AS i FROM order_snapshots WHERE order_id IS NOT NULL)
  WHERE i.seller_id IS NOT NULL AND i.seller_name IS NOT NULL),
n AS (SELECT seller_id, count(DISTINCT name) AS names FROM e GROUP BY 1 HAVING count(DISTINCT name) >= 2),
r AS (SELECT seller_id, name,
             row_number() OVER (PARTITION BY seller_id ORDER BY v, name) AS rf,
             row_number() OVER (PARTITION BY seller_id ORDER BY v DESC, name) AS rl
      FROM e WHERE v IS NOT NULL)
SELECT n.seller_id, n.names, f.name AS first_name, l.name AS last_name
FROM n LEFT JOIN r f ON f.seller_id = n.seller_id AND f.rf = 1
       LEFT JOIN r l ON l.seller_id = n.seller_id AND l.rl = 1"""

_LATEST_NAME = """row_number() OVER (PARTITION BY {key} ORDER BY ({name} IS NOT NULL) DESC, v DESC NULLS LAST, {name} DESC)"""

SELLER_DIMENSION_SQL = f"""WITH e AS (
  SELECT i.seller_id AS seller_id, i.seller_name AS seller_name, i.seller_sku AS seller_sku, i.sku AS sku, v
  FROM (SELECT {_V} AS v, unnest(items) AS i FROM order_snapshots WHERE order_id IS NOT NULL)
  WHERE i.seller_id IS NOT NULL),
named AS (SELECT seller_id, seller_name, {_LATEST_NAME.format(key="seller_id", name="seller_name")} AS rn FROM e),
agg AS (SELECT seller_id, max(v) AS last_version,
               count(DISTINCT CASE WHEN seller_sku IS NOT NULL AND sku IS NOT NULL THEN struct_pack(seller_sku, sku) END) AS listings
        FROM e GROUP BY 1)
SELECT a.seller_id, n.seller_name, a.last_version, a.listings
FROM agg a JOIN named n ON n.seller_id = a.seller_id AND n.rn = 1"""

SKU_CATALOG_SQL = f"""WITH e AS (
  SELECT order_id, i.sku AS sku, i.item_name AS item_name, i.seller_id AS seller_id, v
  FROM (SELECT order_id, {_V} AS v, unnest(items) AS i FROM order_snapshots WHERE order_id IS NOT NULL)
  WHERE i.sku IS NOT NULL),
named AS (SELECT sku, item_name, {_LATEST_NAME.format(key="sku", name="item_name")} AS rn FROM e),
agg AS (SELECT sku, count(DISTINCT seller_id) AS sellers, count(DISTINCT order_id) AS orders FROM e GROUP BY 1)
SELECT a.sku, n.item_name, a.sellers, a.orders FROM agg a JOIN named n ON n.sku = a.sku AND n.rn = 1"""

SELLER_DELIVERY_PERFORMANCE_SQL = f"""WITH {WINNERS_CTE_SQL},
s AS (SELECT unnest(shipments) AS s FROM winners),
per_shipment AS (
  SELECT s.seller_id AS seller_id, CAST(coalesce(len(s.items), 0) AS BIGINT) AS items,
         CAST(coalesce(list_sum(list_transform(s.items, lambda i: coalesce(i.quantity, 0))), 0) AS BIGINT) AS units,
         CAST(coalesce(list_sum(list_transform(s.items, lambda i: CASE WHEN {duckdb_status('i.item_status')} = 'DELIVERED' THEN 1 ELSE 0 END)), 0) AS BIGINT) AS delivered
  FROM s WHERE s.seller_id IS NOT NULL)
SELECT seller_id, count(*) AS shipments, sum(items) AS shipped_items, sum(units) AS shipped_units,
       sum(delivered) AS delivered_items,
       CASE WHEN sum(items) > 0 THEN sum(delivered) / sum(items) END AS delivered_share
FROM per_shipment GROUP BY 1"""

ORDER_VALUE_HISTORY_SQL = f"""WITH c AS (
  SELECT order_id, items, {_V} AS version, coalesce(len(shipments), 0) AS n_ship,
         {duckdb_canonical("order_id, customer_id, ordered_at, updated_at, payment_status, order_status, items, shipments")} AS canon
  FROM order_snapshots WHERE order_id IS NOT NULL AND {_V} IS NOT NULL),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, version ORDER BY n_ship DESC, canon DESC) AS rn FROM c) WHERE rn = 1),
v AS (SELECT order_id, version, CAST(coalesce(len(items), 0) AS INTEGER) AS lines,
             coalesce(list_sum(list_transform(items, lambda x: coalesce(x.price * x.quantity, 0.0))), 0.0) AS gross_value FROM w)
SELECT order_id, version, lines, gross_value,
       gross_value - lag(gross_value) OVER (PARTITION BY order_id ORDER BY version) AS change
FROM v"""

BOUGHT_TOGETHER_SQL = f"""WITH {WINNERS_CTE_SQL},
lines AS (SELECT order_id, unnest(items).sku AS sku FROM winners WHERE coalesce({duckdb_status('order_status')}, '') <> 'CANCELED'),
baskets AS (SELECT DISTINCT order_id, sku FROM lines WHERE sku IS NOT NULL),
counts AS (SELECT sku, count(*) AS n FROM baskets GROUP BY 1)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders, any_value(ca.n) AS orders_a, any_value(cb.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets) / (any_value(ca.n)::DOUBLE * any_value(cb.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.sku < b.sku
JOIN counts ca ON ca.sku = a.sku JOIN counts cb ON cb.sku = b.sku GROUP BY 1, 2"""
