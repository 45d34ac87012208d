"""How orders, customers and sellers develop over time.

Rows are first reduced to one per order and month, or per shipment, so windows and
joins see a history of months, never the snapshots of a hot order or seller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwright.functions import canonical_text, line_value, list_size, normalize_status, parse_instant, snapshot_rank, utc_date
from snapwright.functions.columns import duckdb_canonical, duckdb_instant, duckdb_status
from snapwright.operators import latest_per_key
from snapwright.plans.marketplace import WINNERS_CTE_SQL, candidates, winners
from snapwright.sources.tables import snapshot_log


def _month(instant: Column) -> Column:
    """First day of the instant's UTC month."""
    return F.trunc(utc_date(instant), "month")


def median_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """(key, median) of a numeric column without nulls; the mean of the two middle values for an even count.

    Values are counted per whole number first. Only those next to the middle are then put in
    order, so a key that holds most rows is not sorted in one task.
    """
    counted = df.groupBy(key, value, F.floor(value).alias("whole")).agg(F.count("*").alias("n"))
    before = Window.partitionBy(key).orderBy("whole").rowsBetween(Window.unboundedPreceding, -1)
    steps = counted.groupBy(key, "whole").agg(F.sum("n").alias("size")).select(
        key, "whole", "size",
        F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"),
        F.sum("size").over(Window.partitionBy(key)).alias("total"),
    )
    # Positions from 0 of the two middle values; equal for an odd count.
    low, high = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    middle = steps.where((F.col("before") <= high) & (F.col("before") + F.col("size") > low)).drop("size")
    inside = Window.partitionBy(key, "whole").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.join(middle, [key, "whole"]).withColumn("at", F.col("before") + F.coalesce(F.sum("n").over(inside), F.lit(0)))

    def value_at(position: Column) -> Column:
        return F.max(F.when((F.col("at") <= position) & (F.col("at") + F.col("n") > position), F.col(value)))

    return placed.groupBy(key).agg(((value_at(low) + value_at(high)) / 2).alias("median"))


def seller_invoice_to_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller, the hours from a shipment's invoice to the first snapshot that shows it delivered.

    A shipment is an order, a seller and an invoice time. Snapshots and shipments without a valid time are left out.
    """
    shown = (
        snapshot_log(spark, folder).where(F.col("order_id").isNotNull())
        .select("order_id", parse_instant("updated_at").alias("version"), F.explode("shipments").alias("s"))
        .select("order_id", "s.seller_id", "version", parse_instant(F.col("s.receipt_at")).alias("invoiced"),
                normalize_status(F.col("s.shipment_status")).alias("status"))
        .where((F.col("status") == "DELIVERED") & F.col("seller_id").isNotNull()
               & F.col("version").isNotNull() & F.col("invoiced").isNotNull())
    )
    delivered = shown.groupBy("order_id", "seller_id", "invoiced").agg(F.min("version").alias("version"))
    hours = delivered.select(
        "seller_id", ((F.unix_micros("version") - F.unix_micros("invoiced")) / F.lit(3_600_000_000.0)).alias("hours")
    )
    totals = hours.groupBy("seller_id").agg(
        F.count("*").alias("shipments"), F.avg("hours").alias("avg_hours"), F.max("hours").alias("max_hours")
    )
    return totals.join(median_by(hours, "seller_id", "hours"), "seller_id").select(
        "seller_id", "shipments", "avg_hours", F.col("median").alias("median_hours"), "max_hours"
    )


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers order again, by the month of their first order and the months since."""
    months = (
        winners(snapshot_log(spark, folder))
        .select("customer_id", _month(parse_instant("ordered_at")).alias("month"))
        .where(F.col("customer_id").isNotNull() & F.col("month").isNotNull())
        .groupBy("customer_id", "month").agg(F.count("*").alias("orders"))
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = (
        months.withColumn("cohort_month", first)
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_later"))
        .agg(F.count("*").alias("customers"), F.sum("orders").alias("orders"))
    )
    # Every customer of a cohort ordered in its first month.
    everyone = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("share", F.col("customers") / everyone)


def month_end_order_status(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and their gross value in each status at the end of every month with a snapshot.

    An order enters a status with the last snapshot of a month, and leaves it in the next month that has one.
    Running totals of these changes give every month's end without a row per order and month.
    """
    dated = candidates(snapshot_log(spark, folder)).where(F.col("version").isNotNull()).withColumn("month", _month(F.col("version")))
    value = F.aggregate("items", F.lit(0.0), lambda total, i: total + line_value(i["price"], i["quantity"]))
    ends = latest_per_key(dated, ["order_id", "month"], snapshot_rank()).select(
        "order_id", "month", normalize_status("order_status").alias("order_status"), F.coalesce(value, F.lit(0.0)).alias("value")
    )
    left = F.lead("month").over(Window.partitionBy("order_id").orderBy("month"))
    enters = F.struct("month", F.lit(1).alias("orders"), "value")
    leaves = F.struct(F.col("left").alias("month"), F.lit(-1).alias("orders"), (-F.col("value")).alias("value"))
    changes = (
        ends.withColumn("left", left)
        .select("order_status", F.explode(F.array(enters, leaves)).alias("change"))
        .where("change.month is not null")
        .groupBy("order_status", F.col("change.month").alias("month"))
        .agg(F.sum("change.orders").alias("orders"), F.sum("change.value").alias("value"))
    )
    by_month = Window.partitionBy("order_status").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changes.select(
        "order_status", "month", F.lead("month").over(by_month).alias("next"),
        F.sum("orders").over(so_far).alias("orders"), F.sum("value").over(so_far).alias("gross_value"),
    ).where("orders > 0")
    last = F.coalesce(F.add_months("next", -1), changes.select(F.max("month")).scalar())
    filled = totals.withColumn("month", F.explode(F.sequence("month", last, F.expr("INTERVAL 1 MONTH"))))
    return filled.join(changes.select("month").distinct(), "month", "left_semi").select("month", "order_status", "orders", "gross_value")


def month_close_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose state at a month's end turned out different from what had arrived when the month closed.

    A snapshot counts from the month of its version, but is known only from the month of its arrival. Running
    maxima over each order's months follow both states; only months at which one of them changes are kept, and
    the months in between are filled in where the two differ.
    """
    version = parse_instant("updated_at")
    value = F.aggregate("items", F.lit(0.0), lambda total, i: total + line_value(i["price"], i["quantity"]))
    # The greatest of these is the winning snapshot.
    state = F.struct(
        version.alias("version"), list_size("shipments").alias("entries"), canonical_text().alias("content"),
        normalize_status("order_status").alias("status"), F.coalesce(value, F.lit(0.0)).alias("value"),
    )
    dated = (
        snapshot_log(spark, folder).where(F.col("order_id").isNotNull() & version.isNotNull())
        .select("order_id", state.alias("state"), _month(version).alias("month"), _month(F.col("received_at")).alias("arrived"))
    )
    true = dated.groupBy("order_id", "month").agg(F.max("state").alias("true"))
    known = dated.groupBy("order_id", F.greatest("month", "arrived").alias("month")).agg(F.max("state").alias("known"))
    by_month = Window.partitionBy("order_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changes = true.join(known, ["order_id", "month"], "full").select(
        "order_id", "month", F.lead("month").over(by_month).alias("next"), F.max("true").over(so_far).alias("true"), F.max("known").over(so_far).alias("known")
    )
    same = F.col("true.status").eqNullSafe(F.col("known.status")) & (F.abs(F.col("true.value") - F.col("known.value")) < 0.005)
    restated = changes.where(F.col("known").isNull() | ~same).select(
        "order_id", F.col("known").isNotNull().alias("known"), F.col("known.status").alias("known_status"), F.col("known.value").alias("known_value"),
        F.col("true.status").alias("true_status"), F.col("true.value").alias("true_value"), "month", "next",
    )
    months = dated.select("month").distinct()
    last = F.least(F.add_months("next", -1), months.select(F.max("month")).scalar())
    ranges = restated.withColumn("last", last).where("month <= last")
    filled = ranges.withColumn("month", F.explode(F.expr("sequence(month, last, INTERVAL 1 MONTH)"))).drop("next", "last")
    columns = ["month", *(name for name in filled.columns if name != "month")]
    return filled.join(months, "month", "left_semi").select(columns)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the input tables registered as views).

_V = duckdb_instant("updated_at")
_O = duckdb_instant("ordered_at")

SELLER_INVOICE_TO_DELIVERY_SQL = f"""WITH e AS (
  SELECT order_id, {_V} AS v, unnest(shipments) AS s FROM order_snapshots WHERE order_id IS NOT NULL),
t AS (SELECT order_id, s.seller_id AS seller_id, v, {duckdb_instant('s.receipt_at')} AS r FROM e
      WHERE {duckdb_status('s.shipment_status')} = 'DELIVERED'),
d AS (SELECT seller_id, (epoch_us(min(v)) - epoch_us(r)) / 3600000000.0 AS h FROM t
      WHERE seller_id IS NOT NULL AND v IS NOT NULL AND r IS NOT NULL GROUP BY order_id, seller_id, r)
SELECT seller_id, count(*) AS shipments, avg(h) AS avg_hours, median(h) AS median_hours, max(h) AS max_hours
FROM d GROUP BY 1"""

CUSTOMER_COHORTS_SQL = f"""WITH {WINNERS_CTE_SQL},
o AS (SELECT customer_id, CAST(date_trunc('month', {_O}) AS DATE) AS m FROM winners
      WHERE customer_id IS NOT NULL AND {_O} IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort_month FROM o GROUP BY 1),
t AS (SELECT cohort_month, count(*) AS everyone FROM c GROUP BY 1)
SELECT cohort_month, CAST(datediff('month', cohort_month, m) AS INTEGER) AS months_later,
       count(DISTINCT customer_id) AS customers, count(*) AS orders, count(DISTINCT customer_id) / any_value(everyone) AS share
FROM o JOIN c USING (customer_id) JOIN t USING (cohort_month) GROUP BY 1, 2"""

MONTH_END_ORDER_STATUS_SQL = f"""WITH {WINNERS_CTE_SQL},
months AS (SELECT DISTINCT date_trunc('month', version) AS m FROM candidates WHERE version IS NOT NULL),
ends AS (SELECT m, order_status, items, row_number() OVER (PARTITION BY m, order_id ORDER BY version DESC, n_ship DESC, canon DESC) AS rn
         FROM months JOIN candidates ON version < m + INTERVAL 1 MONTH)
SELECT CAST(m AS DATE) AS month, {duckdb_status('order_status')} AS order_status, count(*) AS orders,
       sum(coalesce(list_sum(list_transform(items, lambda x: coalesce(x.price * x.quantity, 0.0))), 0.0)) AS gross_value
FROM ends WHERE rn = 1 GROUP BY 1, 2"""

MONTH_CLOSE_RESTATEMENTS_SQL = f"""WITH c AS (
  SELECT order_id, {_V} AS v, timezone('UTC', received_at) AS r, coalesce(len(shipments), 0) AS n_ship, {duckdb_status('order_status')} AS status,
         coalesce(list_sum(list_transform(items, lambda x: coalesce(x.price * x.quantity, 0.0))), 0.0) AS value,
         {duckdb_canonical("order_id, customer_id, ordered_at, updated_at, payment_status, order_status, items, shipments")} AS canon
  FROM order_snapshots WHERE order_id IS NOT NULL AND {_V} IS NOT NULL),
months AS (SELECT DISTINCT date_trunc('month', v) AS m FROM c),
t AS (SELECT * FROM (SELECT m, c.*, row_number() OVER (PARTITION BY m, order_id ORDER BY v DESC, n_ship DESC, canon DESC) AS rn
      FROM months JOIN c ON v < m + INTERVAL 1 MONTH) WHERE rn = 1),
k AS (SELECT * FROM (SELECT m, c.*, row_number() OVER (PARTITION BY m, order_id ORDER BY v DESC, n_ship DESC, canon DESC) AS rn
      FROM months JOIN c ON v < m + INTERVAL 1 MONTH AND r < m + INTERVAL 1 MONTH) WHERE rn = 1)
SELECT CAST(t.m AS DATE) AS month, t.order_id, k.order_id IS NOT NULL AS known, k.status AS known_status, k.value AS known_value,
       t.status AS true_status, t.value AS true_value
FROM t LEFT JOIN k ON k.m = t.m AND k.order_id = t.order_id
WHERE k.order_id IS NULL OR k.status IS DISTINCT FROM t.status OR abs(k.value - t.value) >= 0.005"""
