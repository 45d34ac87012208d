"""Reports on small hand-built snapshots, with expected rows written by hand."""

import datetime as dt
import random
import statistics

import pytest

from snapwright.plans import reports, trends
from tests.rows import item, shipment, snap, snapshots


@pytest.fixture()
def report(spark, tmp_path):
    """Run a report over the given snapshots and return its rows as sorted tuples."""

    def run(query, rows):
        snapshots(spark, rows).write.parquet(f"{tmp_path}/order_snapshots.parquet")
        return sorted((tuple(row) for row in query(spark, str(tmp_path)).collect()), key=repr)

    return run


def _day(day, month=1):
    return f"2024-{month:02}-{day:02}T00:00:00Z"


def _at(day, month=1):
    return dt.datetime(2024, month, day)


def _received(day):
    return dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)


def test_late_arrivals_follow_a_newer_version(report):
    rows = report(reports.late_arrival_report, [
        snap(updated_at=_day(3), received_at=_received(3)),
        snap(updated_at=_day(3), received_at=_received(9)),  # the same version again is not late
        snap(updated_at=_day(1), received_at=_received(4)),
        snap(updated_at="bad", received_at=_received(5)),
        snap(None, updated_at=_day(1), received_at=_received(5)),
        snap("O2", updated_at=_day(1), received_at=_received(5)),
    ])
    assert [(r[0], r[1], r[4]) for r in rows] == [("O1", _day(1), 24.0)]


def test_status_intervals_join_equal_neighbours(report):
    rows = report(reports.order_status_intervals, [
        snap(updated_at=_day(1), status="PAID"), snap(updated_at=_day(2), status="paid "),
        snap(updated_at=_day(3), status="SENT"), snap(updated_at="bad", status="DELIVERED"),
        snap("O2", updated_at=_day(1), status=None),
    ])
    assert rows == [("O1", "PAID", _at(1), _at(3)), ("O1", "SENT", _at(3), None), ("O2", None, _at(1), None)]


def test_unshipped_quantity_compares_orders_with_shipments(report):
    sent = [shipment(items=(("A", "S1_A", 1, "SENT"),))]
    rows = report(reports.unshipped_quantity, [
        snap(items=[item(sku="A", quantity=2), item(sku="B", quantity=None)], shipments=sent),
        snap("O2", items=[item(sku="A", quantity=2)]),
        snap("O3", items=[item(sku="A", quantity=1)], shipments=sent),
    ])
    assert rows == [("O1", "A", 2, 1)]


def test_removed_lines_are_missing_from_the_winner(report):
    rows = report(reports.removed_lines, [
        snap(updated_at=_day(1), items=[item(sku="A"), item(sku="B")]), snap(updated_at=_day(2), items=[item(sku="A", price=5.0)]),
        snap(updated_at="bad", items=[item(sku="C")]),
    ])
    assert rows == [("O1", "B", "S1_B", _at(1)), ("O1", "C", "S1_C", None)]


def test_version_ties_count_different_contents_of_the_top_version(report):
    rows = report(reports.version_tie_report, [
        snap(updated_at=_day(2), status="PAID"), snap(updated_at=_day(2), status="SENT"), snap(updated_at=_day(2), status="SENT"),
        snap("O2"), snap("O2"),
        snap("O3", updated_at=_day(1), status="PAID"), snap("O3", updated_at=_day(1), status="SENT"), snap("O3", updated_at=_day(2)),
    ])
    assert rows == [("O1", _at(2), 2)]


def test_renamed_sellers_have_their_first_and_last_names(report):
    rows = report(reports.seller_rename_history, [
        snap(updated_at=_day(2), items=[item(seller_name="New")]), snap(updated_at=_day(1), items=[item(seller_name="Old")]),
        snap(updated_at="bad", items=[item(seller_name="Undated")]),
        snap("O2", items=[item(seller_id="S2"), item(seller_id="S2", seller_name=None)]),
    ])
    assert rows == [("S1", 3, "Old", "New")]


def test_sku_catalog_counts_sellers_and_orders_once(report):
    rows = report(reports.sku_catalog, [
        snap(updated_at=_day(1), items=[item(sku="A", item_name="Old"), item(sku="A", seller_id="S2", item_name=None)]),
        snap(updated_at=_day(2), items=[item(sku="A", item_name="New"), item(sku=None)]),
        snap("O2", updated_at=_day(1), items=[item(sku="A", item_name="Old"), item(sku="B", seller_id=None, item_name=None)]),
    ])
    assert rows == [("A", "New", 2, 2), ("B", None, 0, 1)]


def test_invoice_to_delivery_takes_the_first_delivered_snapshot(report):
    def sent(status, receipt_at=_day(1), seller_id="S1"):
        return [shipment(seller_id=seller_id, status=status, receipt_at=receipt_at)]

    rows = report(trends.seller_invoice_to_delivery, [
        snap(updated_at=_day(3), shipments=sent("DELIVERED")), snap(updated_at=_day(2), shipments=sent(" delivered")),
        snap(updated_at=_day(1), shipments=sent("SENT")), snap("O2", updated_at="2024-01-01T12:00:00Z", shipments=sent("DELIVERED")),
        snap("O3", updated_at=_day(9), shipments=sent("DELIVERED", None)), snap("O4", updated_at="bad", shipments=sent("DELIVERED")),
        snap("O5", updated_at=_day(9), shipments=sent("SENT", seller_id="S2")),
    ])
    assert rows == [("S1", 2, 18.0, 18.0, 24.0)]


def test_cohorts_count_customers_by_month_since_their_first_order(report):
    rows = report(trends.customer_cohorts, [
        snap("O1", customer_id="C1", ordered_at=_day(31)), snap("O2", customer_id="C1", ordered_at=_day(1, 3)),
        snap("O3", customer_id="C1", ordered_at=_day(30, 3)), snap("O4", customer_id="C2", ordered_at=_day(1), status="CANCELED"),
        snap("O5", customer_id=None), snap("O6", customer_id="C3", ordered_at="bad"),
    ])
    january = dt.date(2024, 1, 1)
    assert rows == [(january, 0, 2, 2, 1.0), (january, 2, 1, 2, 0.5)]


def test_month_ends_carry_unchanged_orders_on(report):
    rows = report(trends.month_end_order_status, [
        snap("O1", updated_at=_day(5, 1), status="PAID"), snap("O1", updated_at=_day(5, 4), status="SENT"),
        snap("O2", updated_at=_day(1, 2), status="SENT"), snap("O2", updated_at=_day(2, 2), status="PAID", items=[item(price=5.0, quantity=3)]),
        snap("O3", updated_at="bad"),
    ])
    months = {n: dt.date(2024, n, 1) for n in (1, 2, 4)}  # nothing happened in March
    assert rows == [(months[1], "PAID", 1, 10.0), (months[2], "PAID", 2, 25.0), (months[4], "PAID", 1, 15.0), (months[4], "SENT", 1, 10.0)]


def test_median_by_equals_the_median_of_each_key(spark):
    rng = random.Random(7)
    values = {key: [rng.choice([rng.uniform(-3, 3), 0.5, -2.0]) for _ in range(size)] for key, size in {"a": 1, "b": 2, "c": 99, "d": 100}.items()}
    table = spark.createDataFrame([(key, value) for key, own in values.items() for value in own], "key string, value double")
    got = {row.key: row["median"] for row in trends.median_by(table, "key", "value").collect()}
    assert got == pytest.approx({key: statistics.median(own) for key, own in values.items()})
