"""Monthly revenue along two time axes: when orders were placed, and when their rows were loaded.

Every order is a series of corrections.  Each adds what the order counts for
from then on and takes back what it counted for before.  These changes are
summed per month pair and then run up along load time, so the work grows with
the corrections, not with orders times months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.functions import TOTAL
from salesmart.operators import greatest_per_key
from salesmart.plans.dimensions import CALENDAR_END, CALENDAR_START
from salesmart.plans.marts import COUNTED_SQL, is_counted
from salesmart.plans.staging import ISO_TS_SQL, clean_orders, order_is_valid
from salesmart.sources import read_feed


def _month(c: Column) -> Column:
    return F.trunc(c, "month")


def monthly_revenue_as_known(order_feed: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Orders and revenue per order month as they were known at the end of each month.

    An order counts with its latest row loaded by then, and not at all while
    that row is invalid or its status isn't counted.  ``revenue_change`` is
    NULL for the first month in which the order month has orders, and after a
    month without any.  Orders dated outside ``start`` to ``end`` are left out.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    known = F.greatest(_month(F.col("_loaded_at").cast("date")), _month(first))
    loaded = order_feed.where(F.col("order_id").isNotNull() & (F.col("_loaded_at") < F.date_add(last, 1)))
    # Of one month's loads only the last state of an order is ever reported.
    states = greatest_per_key(loaded.withColumn("known_month", known), ["order_id", "known_month"], ["_loaded_at"])
    cleaned = clean_orders(states, F.col("known_month"), order_is_valid().alias("is_valid"))
    counts = F.col("is_valid") & is_counted() & F.col("order_date").between(first, last)
    counted = cleaned.select(
        "order_id", "known_month", F.when(counts, F.struct(_month(F.col("order_date")).alias("order_month"), "revenue")).alias("now"))
    before = F.lag("now").over(Window.partitionBy("order_id").orderBy("known_month"))
    changes = counted.withColumn("before", before).where(~F.col("now").eqNullSafe(F.col("before"))).select(
        "known_month", F.explode(F.array(F.struct(F.col("now").alias("state"), F.lit(1).alias("sign")),
                                         F.struct(F.col("before").alias("state"), F.lit(-1).alias("sign")))).alias("c")
    ).where(F.col("c.state").isNotNull()).groupBy(F.col("c.state.order_month").alias("order_month"), "known_month").agg(
        F.sum("c.sign").alias("orders"), F.sum(F.col("c.state.revenue") * F.col("c.sign")).alias("revenue"))
    # From here on there is one row for each pair of months at most.
    months = changes.groupBy("order_month").agg(F.min("known_month").alias("since")).select(
        "order_month", F.explode(F.sequence("since", _month(last), F.expr("interval 1 month"))).alias("known_month"))
    along = Window.partitionBy("order_month").orderBy("known_month")
    totals = months.join(changes, ["order_month", "known_month"], "left").select(
        "order_month", "known_month",
        F.sum(F.coalesce("orders", F.lit(0))).over(along).alias("total_orders"),
        F.sum(F.coalesce("revenue", F.lit(0))).over(along).cast(TOTAL).alias("total_revenue"))
    earlier = F.lag(F.when(F.col("total_orders") > 0, F.col("total_revenue"))).over(along)
    return totals.withColumn("revenue_change", (F.col("total_revenue") - earlier).cast(TOTAL)).where("total_orders > 0")


def monthly_revenue_as_known_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_revenue_as_known(read_feed(spark, root, "order_feed"))


# Reference SQL (DuckDB): staging done anew for every month's end.
MONTHLY_REVENUE_AS_KNOWN_SQL = f"""
WITH months AS (
    SELECT CAST(m AS DATE) AS known_month
    FROM range(DATE '{CALENDAR_START}', DATE '{CALENDAR_END}', INTERVAL 1 MONTH) AS t(m)),
known AS (
    SELECT *, row_number() OVER (
        PARTITION BY known_month, order_id
        ORDER BY _loaded_at DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, order_date DESC NULLS LAST,
                 quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount_pct DESC NULLS LAST,
                 revenue DESC NULLS LAST, order_status DESC NULLS LAST, shipping_region DESC NULLS LAST,
                 payment_method DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
    FROM months JOIN order_feed ON _loaded_at < known_month + INTERVAL 1 MONTH
    WHERE order_id IS NOT NULL),
staged AS (
    SELECT known_month, CAST({ISO_TS_SQL.format(c="order_date")} AS DATE) AS order_date,
           CAST(revenue AS DECIMAL(18,2)) AS revenue, upper(trim(order_status)) AS order_status
    FROM known
    WHERE rn = 1 AND customer_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
      AND revenue > 0),
totals AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, known_month, count(*) AS total_orders,
           CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue
    FROM staged
    WHERE {COUNTED_SQL} AND order_date BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}'
    GROUP BY ALL)
SELECT t.*, CAST(t.total_revenue - b.total_revenue AS DECIMAL(28,2)) AS revenue_change
FROM totals t LEFT JOIN totals b
    ON b.order_month = t.order_month AND b.known_month = t.known_month - INTERVAL 1 MONTH"""
