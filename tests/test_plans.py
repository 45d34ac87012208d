"""Physical plans: map-side top-1, no Python in the hot path, one join for trusted."""

from snapwright.plans import marketplace as m
from snapwright.plans import reports
from tests.rows import item, snap, snapshots


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_winner_selection_limits_before_the_shuffle(spark, sf001):
    plan = _plan(m.orders_table(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_trusted_has_one_join_and_no_python(spark, sf001):
    plan = _plan(m.trusted_table(spark, sf001))
    joins = plan.count("SortMergeJoin") + plan.count("BroadcastHashJoin") + plan.count("ShuffledHashJoin")
    assert joins == 1
    assert "Python" not in plan


def test_lines_of_a_hot_order_are_split_over_tasks(spark):
    rows = [snap("hot", items=[item(sku=f"SKU-{i}-{j}") for j in range(500)]) for i in range(40)]
    table = snapshots(spark, rows + [snap(f"O{i}") for i in range(50)])
    # Small limits, so that a few thousand lines count as many.
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        out = m.trusted(m.products(table), m.winners(table), "2024-06-01")
        assert len(out.collect()) == 20_050
        assert "skew=true" in _plan(out)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_reports_run_without_python_udfs(spark, sf001):
    for q in (reports.seller_sales_summary, reports.sku_catalog, reports.late_arrival_report,
              reports.unshipped_quantity, reports.price_quantiles_by_sku):
        assert "Python" not in _plan(q(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    plan = m.version_order(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<updated_at:string>" in plan


def test_no_canonical_text_is_sorted_or_shuffled_with_every_snapshot(spark, sf001):
    plan = _plan(m.orders_table(spark, sf001))
    before_shuffle = plan.rpartition("Exchange hashpartitioning")[2]
    assert "WindowGroupLimit" in before_shuffle
    assert "StructsToJson" in plan and "StructsToJson" not in before_shuffle
