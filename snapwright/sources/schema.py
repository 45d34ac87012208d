"""Declared schema of an order snapshot, on the wire and as published.

A marketplace sends one JSON document per change of an order. The wire uses
abbreviated field names; the engine decodes against the wire schema and renames
every field once, at decode time, so the rest of the library only ever sees the
published names.

Field order matters: the wire and published structs list the same fields in the
same positions, so a struct cast renames a decoded record without copying it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Wire name -> published name and type, per level, in wire order.
# Shipped item (an element of a shipment's item list).
SHIPPED_ITEM_FIELDS = [
    ("cod_prod", "sku", T.StringType()),
    ("cod_prod_venr", "seller_sku", T.StringType()),
    ("qtd_prod", "quantity", T.LongType()),
    ("stat_entg", "item_status", T.StringType()),
]

# Shipment (an element of the order's shipment list); the last field is the
# list of shipped items.
SHIPMENT_FIELDS = [
    ("cod_tipo_entg", "delivery_type", T.StringType()),
    ("cod_venr", "seller_id", T.StringType()),
    ("dat_emis_cpvt", "receipt_at", T.StringType()),
    ("nom_stat_entg", "shipment_status", T.StringType()),
]
SHIPMENT_ITEMS_WIRE = "list_item_envo"

# Ordered item (an element of the order's item list).
ITEM_FIELDS = [
    ("nom_item", "item_name", T.StringType()),
    ("cod_ofrt_ineo_requ", "offer_id", T.StringType()),
    ("vlr_oril", "list_price", T.DoubleType()),
    ("vlr_prod", "price", T.DoubleType()),
    ("vlr_prod_ofrt_desc", "offer_discount", T.DoubleType()),
    ("qtd_item_pedi", "quantity", T.LongType()),
    ("idt_venr", "seller_id", T.StringType()),
    ("nom_venr", "seller_name", T.StringType()),
    ("idt_vrne_venr", "seller_sku", T.StringType()),
    ("cod_vrne_prod", "sku", T.StringType()),
]

# Order header, followed by the two lists.
HEADER_FIELDS = [
    ("txt_detl_idt_pedi_pgto", "order_id", T.StringType()),
    ("cod_idef_clie", "customer_id", T.StringType()),
    ("dat_hor_tran", "ordered_at", T.StringType()),
    ("dat_atui", "updated_at", T.StringType()),
    ("stat_pgto", "payment_status", T.StringType()),
    ("stat_pedi", "order_status", T.StringType()),
]
ITEMS_WIRE = "list_item_pedi"
SHIPMENTS_WIRE = "list_envo"


def _struct(fields, published: bool) -> T.StructType:
    pos = 1 if published else 0
    return T.StructType([T.StructField(f[pos], f[2], True) for f in fields])


def _build(published: bool):
    shipped = _struct(SHIPPED_ITEM_FIELDS, published)
    shipment = _struct(SHIPMENT_FIELDS, published).add(
        "items" if published else SHIPMENT_ITEMS_WIRE, T.ArrayType(shipped, True), True
    )
    item = _struct(ITEM_FIELDS, published)
    snapshot = (
        _struct(HEADER_FIELDS, published)
        .add("items" if published else ITEMS_WIRE, T.ArrayType(item, True), True)
        .add("shipments" if published else SHIPMENTS_WIRE, T.ArrayType(shipment, True), True)
    )
    return shipped, shipment, item, snapshot


SHIPPED_ITEM, SHIPMENT, ITEM, SNAPSHOT = _build(published=True)
WIRE_SHIPPED_ITEM, WIRE_SHIPMENT, WIRE_ITEM, WIRE_SNAPSHOT = _build(published=False)

ITEMS_TYPE = T.ArrayType(ITEM, True)
SHIPMENTS_TYPE = T.ArrayType(SHIPMENT, True)

HEADER_COLUMNS = [f[1] for f in HEADER_FIELDS]
ITEM_COLUMNS = [f[1] for f in ITEM_FIELDS]
SNAPSHOT_COLUMNS = HEADER_COLUMNS + ["items", "shipments"]

# Columns of a published table, in order.
ORDERS_COLUMNS = ["order_id", "customer_id", "ordered_at", "payment_status", "order_status", "updated_at"]
SHIPMENTS_COLUMNS = ["order_id", "shipments", "updated_at"]
PRODUCTS_COLUMNS = ["order_id"] + ITEM_COLUMNS
SELLERS_COLUMNS = ["seller_id", "seller_name", "seller_sku", "sku"]
TRUSTED_COLUMNS = [
    "order_id", "customer_id", "ordered_at", "item_name", "offer_id", "list_price", "price",
    "offer_discount", "quantity", "seller_sku", "seller_id", "seller_name", "sku", "shipments",
    "payment_status", "order_status", "updated_at", "processing_date",
]
# The stored current state of an order: its header and its shipments.
STATE_COLUMNS = ORDERS_COLUMNS + ["shipments"]

# A snapshot as kept in the raw log: the record plus where and when it landed.
RAW_SNAPSHOT = T.StructType(
    list(SNAPSHOT.fields)
    + [T.StructField("source_file", T.StringType(), True), T.StructField("received_at", T.TimestampType(), True)]
)

STATE = T.StructType([SNAPSHOT[c] for c in ORDERS_COLUMNS] + [SNAPSHOT["shipments"]])
