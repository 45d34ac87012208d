"""The marketplace tables: current orders and shipments, order lines, sellers
and the wide analyst table, plus the building blocks they share.

Two intermediate results determine every default table:

* ``winners``: the winning full snapshot of every order (greatest valid version,
  then most shipment entries, then greatest canonical text). ``orders`` and
  ``shipments`` are projections of it.
* ``products``: the distinct order lines over the whole history. ``sellers`` is
  its distinct seller listings.

``trusted`` is ``products`` restricted to lines with a seller, joined once to
``winners``. Joining lines to seller listings on the seller id can only drop
lines whose seller id is null (both sides come from the same items), so it is
written as that filter: the many-to-many join would multiply every line by its
seller's listings and then need a distinct over nested rows to undo it.

Functions taking DataFrames do no I/O, so batch rebuilds and streaming runs
share them. Functions taking ``(spark, folder)`` read the tables of a data
folder and return the result lazily.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapwright.functions import list_size, parse_instant, snapshot_rank
from snapwright.functions.columns import DUCKDB_TODAY, duckdb_canonical, duckdb_instant
from snapwright.operators import (
    explode_with_position,
    flatten_items,
    flatten_sellers,
    flatten_shipped_items,
    latest_per_key,
    stamp_processing_date,
)
from snapwright.sources.schema import (
    ITEM_COLUMNS,
    ORDERS_COLUMNS,
    PRODUCTS_COLUMNS,
    SELLERS_COLUMNS,
    SHIPMENTS_COLUMNS,
    SNAPSHOT_COLUMNS,
    TRUSTED_COLUMNS,
)
from snapwright.sources.tables import snapshot_log

# ---------------------------------------------------------------------------
# Building blocks over a DataFrame of snapshots (published column names).


def candidates(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows that can win: non-null order id, with their parsed version."""
    return (
        snapshots.where(F.col("order_id").isNotNull())
        .select(*SNAPSHOT_COLUMNS)
        .withColumn("version", parse_instant("updated_at"))
    )


def winners(snapshots: DataFrame) -> DataFrame:
    """The winning snapshot of every order: snapshot columns plus ``version``."""
    return latest_per_key(candidates(snapshots), ["order_id"], snapshot_rank())


def orders(win: DataFrame) -> DataFrame:
    """Current header of every order."""
    return win.select(*ORDERS_COLUMNS)


def shipments(win: DataFrame) -> DataFrame:
    """Current shipment list of every order, unchanged and still nested."""
    return win.select(*SHIPMENTS_COLUMNS)


def products(snapshots: DataFrame) -> DataFrame:
    """Every distinct order line ever seen (order id + the ten item fields).

    A distinct over flat columns: Spark aggregates partially before the
    shuffle, so the many repeats of a line across versions, and a hot order's
    lines, are reduced map-side.
    """
    return flatten_items(snapshots.where(F.col("order_id").isNotNull())).distinct()


def sellers(lines: DataFrame) -> DataFrame:
    """Distinct seller listings of a set of lines (seller id is not a key)."""
    return lines.select(*SELLERS_COLUMNS).distinct()


def trusted(lines: DataFrame, win: DataFrame, date: dt.date | str | None = None) -> DataFrame:
    """Lines with a seller joined to their order's winning header and shipments.

    ``lines`` is distinct and the join is many-to-one, so the result is
    distinct without a second aggregation over the nested shipment column.
    """
    header = win.select(
        "order_id", "customer_id", "ordered_at", "shipments", "payment_status", "order_status", "updated_at"
    )
    joined = join_current(lines.where(F.col("seller_id").isNotNull()), header)
    return stamp_processing_date(joined, date).select(*TRUSTED_COLUMNS)


def join_current(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Lines next to the one row of ``current`` for their order.

    Adaptive execution splits the lines of a hot order only where both sides are shuffled for
    the join. Winners are already partitioned by order id; the hash as a second key has them shuffled.
    """
    key = F.xxhash64("order_id")
    return lines.withColumn("order_hash", key).join(current.withColumn("order_hash", key), ["order_id", "order_hash"]).drop("order_hash")


def current_lines(win: DataFrame, keep: list[str], with_seller: bool = False) -> DataFrame:
    """Distinct items of each order's winning snapshot, next to ``keep`` columns.

    De-duplication happens inside each winner's list (``array_distinct``): two
    rows of different orders can never be equal, so no shuffle is needed.
    """
    items = F.col("items")
    if with_seller:
        items = F.filter(items, lambda x: x["seller_id"].isNotNull())
    return win.select(*keep, F.explode(F.array_distinct(items)).alias("item")).select(
        *keep, *[F.col("item")[c].alias(c) for c in ITEM_COLUMNS]
    )


def products_current_of(win: DataFrame) -> DataFrame:
    return current_lines(win, ["order_id"]).select(*PRODUCTS_COLUMNS)


def trusted_current_of(win: DataFrame, date: dt.date | str | None = None) -> DataFrame:
    keep = ["order_id", "customer_id", "ordered_at", "shipments", "payment_status", "order_status", "updated_at"]
    return stamp_processing_date(current_lines(win, keep, with_seller=True), date).select(*TRUSTED_COLUMNS)


# ---------------------------------------------------------------------------
# Queries over a data folder.


def orders_table(spark: SparkSession, folder: str) -> DataFrame:
    """Current header of every order: the latest snapshot's customer, times and statuses."""
    return orders(winners(snapshot_log(spark, folder)))


def shipments_table(spark: SparkSession, folder: str) -> DataFrame:
    """Current shipment list of every order, still nested, from the winning snapshot."""
    return shipments(winners(snapshot_log(spark, folder)))


def products_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct order line over the whole snapshot history."""
    return products(snapshot_log(spark, folder))


def sellers_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct seller listing (id, name, seller's and marketplace's codes)."""
    snaps = snapshot_log(spark, folder).where(F.col("order_id").isNotNull())
    return flatten_sellers(snaps).distinct()


def trusted_table(spark: SparkSession, folder: str, date: dt.date | str | None = None) -> DataFrame:
    """Wide analyst table: distinct lines with a seller, current header and shipments, dated."""
    snaps = snapshot_log(spark, folder)
    return trusted(products(snaps), winners(snaps), date)


def trusted_current(spark: SparkSession, folder: str, date: dt.date | str | None = None) -> DataFrame:
    """Wide table from current lines only (the winning snapshot's items with a seller)."""
    return trusted_current_of(winners(snapshot_log(spark, folder)), date)


def products_current(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct items of every order's winning snapshot."""
    return products_current_of(winners(snapshot_log(spark, folder)))


def latest_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Winning snapshot per order: its version text and instant, and how many rows competed."""
    snaps = snapshot_log(spark, folder)
    counts = snaps.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("candidates"))
    return winners(snaps).select("order_id", "updated_at", "version").join(counts, "order_id")


def latest_shipments_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Winning shipment list per order with its number of entries."""
    return winners(snapshot_log(spark, folder)).select(
        "order_id", "shipments", list_size("shipments").cast("int").alias("shipment_count")
    )


def version_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct version text with the instant it names and whether it is valid."""
    texts = snapshot_log(spark, folder).select("updated_at").where(F.col("updated_at").isNotNull()).distinct()
    return texts.select(
        "updated_at",
        parse_instant("updated_at").alias("version"),
        parse_instant("updated_at").isNotNull().alias("valid"),
    )


def project_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The six header columns of every snapshot row, repeats and null ids included."""
    return snapshot_log(spark, folder).select(*ORDERS_COLUMNS)


def project_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Order id, nested shipment list and version text of every snapshot row."""
    return snapshot_log(spark, folder).select(*SHIPMENTS_COLUMNS)


def explode_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per item element with parent key, version text and 1-based position."""
    return explode_with_position(
        snapshot_log(spark, folder), "items", ["order_id", "updated_at"], "item_pos", "item"
    ).select("order_id", "updated_at", "item_pos", F.col("item.sku").alias("sku"), F.col("item.quantity").alias("quantity"))


def flatten_item_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Order id and the ten item fields, one row per element, before de-duplication."""
    return flatten_items(snapshot_log(spark, folder))


def flatten_seller_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The four seller fields of every item element, before de-duplication."""
    return flatten_sellers(snapshot_log(spark, folder))


def distinct_shipment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (order id, shipment list, version text); list element order is significant."""
    return snapshot_log(spark, folder).select(*SHIPMENTS_COLUMNS).distinct()


def lines_with_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that match some seller listing on seller id, each line once.

    A left semi join: a line is kept once however many listings match, and
    null seller ids never match.
    """
    snaps = snapshot_log(spark, folder)
    lines = products(snaps)
    listings = flatten_sellers(snaps.where(F.col("order_id").isNotNull())).select("seller_id")
    return lines.join(listings, "seller_id", "left_semi").select(*PRODUCTS_COLUMNS)


def lines_with_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line next to its order's current header."""
    snaps = snapshot_log(spark, folder)
    header = orders(winners(snaps)).select("order_id", "customer_id", "ordered_at", "payment_status", "order_status", "updated_at")
    return join_current(products(snaps), header).select(*PRODUCTS_COLUMNS, *ORDERS_COLUMNS[1:])


def lines_with_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line next to its order's whole current shipment list."""
    snaps = snapshot_log(spark, folder)
    ships = winners(snaps).select("order_id", "shipments")
    return join_current(products(snaps), ships).select(*PRODUCTS_COLUMNS, "shipments")


def stamped_orders(spark: SparkSession, folder: str, date: dt.date | str | None = None) -> DataFrame:
    """Current orders stamped with the run's processing date (today, UTC, by default)."""
    return stamp_processing_date(orders_table(spark, folder), date)


def current_shipped_items(spark: SparkSession, folder: str) -> DataFrame:
    """Current shipments flattened to one row per shipped item, for delivery reporting."""
    return flatten_shipped_items(winners(snapshot_log(spark, folder)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views).

_V = duckdb_instant("updated_at")
_ITEM_SQL = ", ".join(f"i.{c} AS {c}" for c in ITEM_COLUMNS)
_HEADER_SQL = "order_id, customer_id, ordered_at, payment_status, order_status, updated_at"

# Winning snapshot per order, with the same ranking as the Spark queries.
WINNERS_CTE_SQL = f"""
candidates AS (
  SELECT order_id, customer_id, ordered_at, updated_at, payment_status, order_status, items, shipments,
         {_V} AS version,
         coalesce(len(shipments), 0) AS n_ship,
         {duckdb_canonical("order_id, customer_id, ordered_at, updated_at, payment_status, order_status, items, shipments")} AS canon
  FROM order_snapshots WHERE order_id IS NOT NULL),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY version DESC NULLS LAST, n_ship DESC, canon DESC) AS rn
    FROM candidates) WHERE rn = 1),
products AS (
  SELECT DISTINCT order_id, {_ITEM_SQL}
  FROM (SELECT order_id, unnest(items) AS i FROM order_snapshots WHERE order_id IS NOT NULL))"""

ORDERS_TABLE_SQL = f"WITH {WINNERS_CTE_SQL} SELECT {_HEADER_SQL} FROM winners"
SHIPMENTS_TABLE_SQL = f"WITH {WINNERS_CTE_SQL} SELECT order_id, shipments, updated_at FROM winners"
PRODUCTS_TABLE_SQL = f"WITH {WINNERS_CTE_SQL} SELECT * FROM products"
SELLERS_TABLE_SQL = (
    "SELECT DISTINCT i.seller_id AS seller_id, i.seller_name AS seller_name, i.seller_sku AS seller_sku, i.sku AS sku "
    "FROM (SELECT unnest(items) AS i FROM order_snapshots WHERE order_id IS NOT NULL)"
)
_TRUSTED_SELECT = (
    "w.order_id, w.customer_id, w.ordered_at, p.item_name, p.offer_id, p.list_price, p.price, p.offer_discount, "
    "p.quantity, p.seller_sku, p.seller_id, p.seller_name, p.sku, w.shipments, w.payment_status, w.order_status, "
    f"w.updated_at, {DUCKDB_TODAY} AS processing_date"
)
TRUSTED_TABLE_SQL = (
    f"WITH {WINNERS_CTE_SQL} SELECT {_TRUSTED_SELECT} FROM products p JOIN winners w ON p.order_id = w.order_id "
    "WHERE p.seller_id IS NOT NULL"
)
_CURRENT_LINES = f"""current_lines AS (
  SELECT DISTINCT order_id, {_ITEM_SQL} FROM (SELECT order_id, unnest(items) AS i FROM winners))"""
PRODUCTS_CURRENT_SQL = f"WITH {WINNERS_CTE_SQL}, {_CURRENT_LINES} SELECT * FROM current_lines"
TRUSTED_CURRENT_SQL = (
    f"WITH {WINNERS_CTE_SQL}, {_CURRENT_LINES} SELECT {_TRUSTED_SELECT} FROM current_lines p "
    "JOIN winners w ON p.order_id = w.order_id WHERE p.seller_id IS NOT NULL"
)
LATEST_PER_ORDER_SQL = (
    f"WITH {WINNERS_CTE_SQL} SELECT w.order_id, w.updated_at, w.version, c.n AS candidates FROM winners w "
    "JOIN (SELECT order_id, count(*) AS n FROM order_snapshots WHERE order_id IS NOT NULL GROUP BY 1) c "
    "ON c.order_id = w.order_id"
)
LATEST_SHIPMENTS_SQL = (
    f"WITH {WINNERS_CTE_SQL} SELECT order_id, shipments, CAST(coalesce(len(shipments), 0) AS INTEGER) AS shipment_count "
    "FROM winners"
)
VERSION_ORDER_SQL = (
    f"SELECT updated_at, {_V} AS version, {_V} IS NOT NULL AS valid "
    "FROM (SELECT DISTINCT updated_at FROM order_snapshots WHERE updated_at IS NOT NULL)"
)
PROJECT_HEADERS_SQL = f"SELECT {_HEADER_SQL} FROM order_snapshots"
PROJECT_SHIPMENTS_SQL = "SELECT order_id, shipments, updated_at FROM order_snapshots"
EXPLODE_ITEMS_SQL = (
    "SELECT order_id, updated_at, CAST(item_pos AS INTEGER) AS item_pos, i.sku AS sku, i.quantity AS quantity "
    "FROM (SELECT order_id, updated_at, unnest(items) AS i, generate_subscripts(items, 1) AS item_pos FROM order_snapshots)"
)
FLATTEN_ITEMS_SQL = f"SELECT order_id, {_ITEM_SQL} FROM (SELECT order_id, unnest(items) AS i FROM order_snapshots)"
FLATTEN_SELLERS_SQL = (
    "SELECT i.seller_id AS seller_id, i.seller_name AS seller_name, i.seller_sku AS seller_sku, i.sku AS sku "
    "FROM (SELECT unnest(items) AS i FROM order_snapshots)"
)
DISTINCT_SHIPMENT_ROWS_SQL = "SELECT DISTINCT order_id, shipments, updated_at FROM order_snapshots"
LINES_WITH_SELLERS_SQL = f"WITH {WINNERS_CTE_SQL} SELECT * FROM products WHERE seller_id IS NOT NULL"
LINES_WITH_ORDERS_SQL = (
    f"WITH {WINNERS_CTE_SQL} SELECT p.*, w.customer_id, w.ordered_at, w.payment_status, w.order_status, w.updated_at "
    "FROM products p JOIN winners w ON p.order_id = w.order_id"
)
LINES_WITH_SHIPMENTS_SQL = (
    f"WITH {WINNERS_CTE_SQL} SELECT p.*, w.shipments FROM products p JOIN winners w ON p.order_id = w.order_id"
)
STAMPED_ORDERS_SQL = f"WITH {WINNERS_CTE_SQL} SELECT {_HEADER_SQL}, {DUCKDB_TODAY} AS processing_date FROM winners"
CURRENT_SHIPPED_ITEMS_SQL = f"""WITH {WINNERS_CTE_SQL},
s AS (SELECT order_id, unnest(shipments) AS sh, generate_subscripts(shipments, 1) AS shipment_no FROM winners),
t AS (SELECT order_id, shipment_no, sh, unnest(sh.items) AS it, generate_subscripts(sh.items, 1) AS item_no FROM s)
SELECT order_id, CAST(shipment_no AS INTEGER) AS shipment_no, CAST(item_no AS INTEGER) AS item_no,
       sh.delivery_type AS delivery_type, sh.seller_id AS seller_id, sh.receipt_at AS receipt_at,
       sh.shipment_status AS shipment_status, it.sku AS sku, it.seller_sku AS seller_sku,
       it.quantity AS quantity, it.item_status AS item_status
FROM t"""
