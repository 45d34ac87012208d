"""Unnesting and flattening of the item and shipment lists.

All of these use the generator forms that drop null and empty lists
(``posexplode``/``inline``, not the ``_outer`` variants), matching the rule that
an order without lines produces no line rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapwright.sources.schema import ITEM_COLUMNS, SELLERS_COLUMNS


def explode_with_position(df: DataFrame, list_col: str, keep: Sequence[str], pos: str, elem: str) -> DataFrame:
    """One row per list element with its 1-based position and the kept parent columns."""
    return df.select(*keep, F.posexplode(list_col).alias("__pos", elem)).select(
        *keep, (F.col("__pos") + 1).cast("int").alias(pos), elem
    )


def flatten_items(snapshots: DataFrame, keep: Sequence[str] = ("order_id",)) -> DataFrame:
    """The kept parent columns next to the ten item fields, one row per element."""
    return snapshots.select(*keep, F.explode("items").alias("item")).select(
        *keep, *[F.col("item")[c].alias(c) for c in ITEM_COLUMNS]
    )


def flatten_sellers(snapshots: DataFrame) -> DataFrame:
    """The four seller fields of every item element, repeats kept."""
    return snapshots.select(F.explode("items").alias("item")).select(
        *[F.col("item")[c].alias(c) for c in SELLERS_COLUMNS]
    )


def flatten_shipped_items(states: DataFrame) -> DataFrame:
    """One row per shipped item of every shipment, with both 1-based positions."""
    shipments = explode_with_position(states, "shipments", ["order_id"], "shipment_no", "s")
    return explode_with_position(
        shipments.select("order_id", "shipment_no", "s", F.col("s.items").alias("s_items")),
        "s_items",
        ["order_id", "shipment_no", "s"],
        "item_no",
        "i",
    ).select(
        "order_id",
        "shipment_no",
        "item_no",
        F.col("s.delivery_type").alias("delivery_type"),
        F.col("s.seller_id").alias("seller_id"),
        F.col("s.receipt_at").alias("receipt_at"),
        F.col("s.shipment_status").alias("shipment_status"),
        F.col("i.sku").alias("sku"),
        F.col("i.seller_sku").alias("seller_sku"),
        F.col("i.quantity").alias("quantity"),
        F.col("i.item_status").alias("item_status"),
    )
