"""Edge cases of the marketplace tables on small hand-built snapshots."""

import datetime as dt

from pyspark.sql import functions as F

from snapwright.functions import parse_instant
from snapwright.plans import marketplace as m
from snapwright.plans import reports
from tests.rows import item, shipment, snap, snapshots


def _orders(spark, rows):
    return {r.order_id: r for r in m.orders(m.winners(snapshots(spark, rows))).collect()}


def test_version_text_is_parsed_whatever_its_precision(spark):
    df = spark.createDataFrame(
        [(t,) for t in ["2024-01-01T10:00:33Z", "2024-01-01T10:00:33.000Z", "2024-01-01T10:00:33.5Z",
                        "2024-01-01T10:00:33.123456Z", "2024-02-30T00:00:00Z", "undefined", "15/03/2024 10:22",
                        " 2024-01-01T10:00:33Z", "2024-01-01T10:00:33.1234567Z", "", None]],
        "t string",
    )
    got = [r.v for r in df.select(parse_instant("t").alias("v")).collect()]
    base = dt.datetime(2024, 1, 1, 10, 0, 33)
    assert got[0] == got[1] == base
    assert got[2] == base + dt.timedelta(milliseconds=500)
    assert got[3] == base + dt.timedelta(microseconds=123456)
    assert got[4:] == [None] * 7


def test_latest_valid_version_wins_and_invalid_ranks_last(spark):
    rows = [
        snap(updated_at="2024-01-01T10:00:33Z", status="PAID"),
        snap(updated_at="2024-01-01T10:00:33.500Z", status="SENT"),
        snap(updated_at="undefined", status="CANCELED"),
        snap(updated_at=None, status="CANCELED"),
        snap(order_id="O2", updated_at=None, status="PRE-ORDER"),
    ]
    got = _orders(spark, rows)
    assert got["O1"].order_status == "SENT"
    assert got["O2"].order_status == "PRE-ORDER"


def test_equal_versions_pick_the_same_winner_in_any_arrival_order(spark):
    a = snap(updated_at="2024-01-01T10:00:00.000Z", status="SENT", shipments=[shipment()])
    b = snap(updated_at="2024-01-01T10:00:00.000Z", status="BILLED", shipments=[])
    c = snap(updated_at="2024-01-01T10:00:00.000Z", status="DELIVERED", shipments=[shipment(status="DELIVERED")])
    first = _orders(spark, [a, b, c])["O1"]
    second = _orders(spark, [c, b, a])["O1"]
    assert first == second
    # More shipment entries win over fewer; then the greater canonical text.
    assert first.order_status == "SENT"


def test_header_and_shipments_come_from_one_snapshot(spark):
    a = snap(updated_at="2024-01-01T10:00:00.000Z", status="SENT", shipments=[shipment(status="SENT")])
    b = snap(updated_at="2024-01-01T10:00:00.000Z", status="DELIVERED", shipments=[shipment(status="DELIVERED")])
    win = m.winners(snapshots(spark, [a, b])).collect()[0]
    assert win.shipments[0].shipment_status == win.order_status


def test_products_keep_history_and_collapse_identical_lines(spark):
    rows = [
        snap(updated_at="2024-01-01T00:00:00.000Z", items=[item(price=10.0), item(price=10.0), item(sku="SKU-2")]),
        snap(updated_at="2024-01-02T00:00:00.000Z", items=[item(price=9.0)]),
    ]
    lines = m.products(snapshots(spark, rows)).collect()
    assert sorted((r.sku, r.price) for r in lines) == [("SKU-1", 9.0), ("SKU-1", 10.0), ("SKU-2", 10.0)]
    current = m.products_current_of(m.winners(snapshots(spark, rows))).collect()
    assert [(r.sku, r.price) for r in current] == [("SKU-1", 9.0)]


def test_null_seller_is_in_products_and_sellers_but_not_trusted(spark):
    rows = [snap(items=[item(seller_id=None, seller_sku="x"), item(sku="SKU-2")])]
    snaps = snapshots(spark, rows)
    lines = m.products(snaps)
    assert lines.where(F.col("seller_id").isNull()).count() == 1
    assert m.sellers(lines).where(F.col("seller_id").isNull()).count() == 1
    trusted = m.trusted(lines, m.winners(snaps), "2024-01-01").collect()
    assert [r.sku for r in trusted] == ["SKU-2"]
    assert trusted[0].processing_date == dt.date(2024, 1, 1)


def test_orders_without_items_are_only_in_orders_and_shipments(spark):
    rows = [snap(order_id="O1", items=None), snap(order_id="O2", items=[]), snap(order_id="O3")]
    rows[0] = rows[0][:6] + (None,) + rows[0][7:]
    snaps = snapshots(spark, rows)
    win = m.winners(snaps)
    assert {r.order_id for r in m.orders(win).collect()} == {"O1", "O2", "O3"}
    assert {r.order_id for r in m.shipments(win).collect()} == {"O1", "O2", "O3"}
    assert {r.order_id for r in m.trusted(m.products(snaps), win).collect()} == {"O3"}


def test_null_order_ids_take_part_in_no_table(spark):
    snaps = snapshots(spark, [snap(order_id=None), snap(order_id="O1")])
    assert [r.order_id for r in m.orders(m.winners(snaps)).collect()] == ["O1"]
    assert {r.order_id for r in m.products(snaps).collect()} == {"O1"}


def test_stale_snapshot_never_replaces_a_newer_one(spark):
    rows = [
        snap(updated_at="2024-01-05T00:00:00.000Z", status="DELIVERED",
             received_at=dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)),
        snap(updated_at="2024-01-01T00:00:00.000Z", status="PAID", items=[item(sku="OLD")],
             received_at=dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)),
    ]
    snaps = snapshots(spark, rows)
    assert _orders(spark, rows)["O1"].order_status == "DELIVERED"
    # The late snapshot's lines still enter the history.
    assert {r.sku for r in m.products(snaps).collect()} == {"SKU-1", "OLD"}


def test_seller_rename_gives_two_listings_and_the_newest_name(spark):
    rows = [
        snap(updated_at="2024-01-01T00:00:00.000Z", items=[item(seller_name="Old Name")]),
        snap(order_id="O2", updated_at="2024-02-01T00:00:00.000Z", items=[item(seller_name="New Name")]),
        snap(order_id="O3", updated_at="2024-03-01T00:00:00.000Z", items=[item(seller_name=None)]),
    ]
    snaps = snapshots(spark, rows)
    assert m.sellers(m.products(snaps)).count() == 3
    dim = reports.seller_dimension_of(snaps).collect()
    assert [(r.seller_id, r.seller_name, r.listings) for r in dim] == [("S1", "New Name", 1)]
    assert dim[0].last_version == dt.datetime(2024, 3, 1)


def test_status_normalisation_groups_case_and_blanks(spark):
    rows = [snap(order_id="O1", status="delivered "), snap(order_id="O2", status="DELIVERED"),
            snap(order_id="O3", status=None)]
    win = m.winners(snapshots(spark, rows))
    got = {(r.s, r.n) for r in win.groupBy(F.upper(F.trim("order_status")).alias("s")).agg(F.count("*").alias("n")).collect()}
    assert got == {("DELIVERED", 2), (None, 1)}


def test_shipped_items_are_numbered_from_one(spark):
    ships = [shipment(seller_id="S1", items=[("A", "a", 1, "SENT"), ("B", "b", 2, "SENT")]),
             shipment(seller_id="S2", items=[])]
    win = m.winners(snapshots(spark, [snap(shipments=ships)]))
    from snapwright.operators import flatten_shipped_items

    got = sorted((r.shipment_no, r.item_no, r.sku) for r in flatten_shipped_items(win).collect())
    assert got == [(1, 1, "A"), (1, 2, "B")]
