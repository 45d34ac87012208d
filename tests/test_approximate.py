"""Approximate reports stay within their stated error bounds (exact values from DuckDB)."""

import math

from snapwright.functions.columns import duckdb_instant
from snapwright.plans import reports
from tests.compare import duckdb_rows

_O = duckdb_instant("ordered_at")


def test_distinct_customers_within_five_percent(spark, sf001):
    got = {r.order_date: r.customers for r in reports.approx_distinct_customers_daily(spark, sf001).collect()}
    _, exact = duckdb_rows(sf001, f"""SELECT CAST({_O} AS DATE) d, count(DISTINCT customer_id) FROM order_snapshots
        WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND {_O} IS NOT NULL GROUP BY 1""")
    assert set(got) == {d for d, _ in exact}
    for d, n in exact:
        assert abs(got[d] - n) <= 0.05 * n


def test_price_quantiles_rank_within_one_percent(spark, sf001):
    got = {r.sku: r for r in reports.price_quantiles_by_sku(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, """SELECT i.sku, list_sort(list(i.price)) FROM
        (SELECT unnest(items) i FROM order_snapshots WHERE order_id IS NOT NULL)
        WHERE i.sku IS NOT NULL AND i.price IS NOT NULL GROUP BY 1""")
    assert set(got) == {s for s, _ in rows}
    for sku, prices in rows:
        n = len(prices)
        assert got[sku].entries == n
        tol = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, got[sku].p50), (0.9, got[sku].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_heavy_hitters_meet_the_bounds(spark, sf001):
    from snapwright.plans.marketplace import WINNERS_CTE_SQL

    got = {r.sku: r.units_est for r in reports.heavy_hitter_skus(spark, sf001).collect()}
    _, rows = duckdb_rows(sf001, f"""WITH {WINNERS_CTE_SQL} SELECT i.sku, sum(coalesce(i.quantity, 0))
        FROM (SELECT unnest(items) i FROM winners) GROUP BY 1""")
    units = {s: u for s, u in rows}
    total = sum(units.values())
    for sku, u in units.items():
        if sku is not None and u >= 0.01 * total:
            assert sku in got
    for sku, est in got.items():
        assert abs(est - units[sku]) <= 0.001 * total
        assert units[sku] >= 0.005 * total
