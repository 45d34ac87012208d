"""Small hand-built snapshot rows for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from snapwright.sources.schema import RAW_SNAPSHOT


def item(sku="SKU-1", seller_id="S1", seller_name="Shop One", price=10.0, quantity=1, seller_sku=None,
         item_name="Thing", offer_id="of-1", list_price=12.0, offer_discount=0.0):
    return (item_name, offer_id, list_price, price, offer_discount, quantity, seller_id, seller_name,
            seller_sku or f"{seller_id}_{sku}", sku)


def shipment(seller_id="S1", status="SENT", items=(("SKU-1", "S1_SKU-1", 1, "SENT"),), delivery_type="STANDARD",
             receipt_at=None):
    return (delivery_type, seller_id, receipt_at, status, list(items))


def snap(order_id="O1", updated_at="2024-01-01T00:00:00.000Z", status="PAID", payment="PAID", items=None,
         shipments=None, customer_id="C1", ordered_at="2024-01-01T00:00:00.000Z", source_file="f1.json",
         received_at=None):
    received_at = received_at or dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    return (order_id, customer_id, ordered_at, updated_at, payment, status,
            [item()] if items is None else items,
            [] if shipments is None else shipments,
            source_file, received_at)


def snapshots(spark, rows):
    return spark.createDataFrame(rows, RAW_SNAPSHOT)
