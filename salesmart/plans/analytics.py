"""Business questions over the star schema and the dimension histories.

Every question aggregates first and joins afterwards where it can, so the
large relations are combined map-side before any shuffle; the only
unpartitioned step (ranking categories) runs over the already aggregated
per-category rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import (TOTAL, money_ratio, month_index, parse_iso_timestamp, percent,
                                 price_tier)
from salesmart.operators import latest_per_key
from salesmart.plans.dimensions import (DIM_CUSTOMERS_CTE, DIM_PRODUCTS_CTE, GEOGRAPHY_CTE,
                                        calendar_cte, current_versions)
from salesmart.plans.facts import FACT_AS_OF_CTE, FACT_ORDERS_CTE
from salesmart.plans.marts import (COUNTED_SQL, MART_REVENUE_KPIS_SQL, counted_orders,
                                   in_calendar, is_counted, money_ratio_sql, percent_sql)
from salesmart.plans.staging import ISO_TS_SQL, STAGED_ORDERS_CTE

CHURN_AS_OF = "2024-12-31"
CHURN_DAYS = 90
SNAPSHOT_AT = "2024-07-01 00:00:00"
MIX_FIRST_MONTH = "2023-01"
MIX_LAST_MONTH = "2024-12"


def _margin_pct(df: DataFrame) -> DataFrame:
    return df.withColumn("gross_margin_pct",
                         percent(F.col("total_gross_margin"), F.col("total_revenue")))


def revenue_growth_by_region(mart: DataFrame, geography: DataFrame) -> DataFrame:
    """Monthly revenue per geography with the change on the immediately preceding month."""
    m = mart.select("year", "month", "geography_key", "total_revenue",
                    (F.col("year") * 12 + F.col("month")).alias("__m"))
    w = Window.partitionBy("geography_key").orderBy("__m")
    prev_m = F.lag("__m").over(w)
    with_prev = m.select("*", prev_m.alias("__pm"), F.lag("total_revenue").over(w).alias("__pr"))
    prev = F.when(F.col("__pm") == F.col("__m") - 1, F.col("__pr"))
    geo = F.broadcast(geography.select("geography_key", "region"))
    out = with_prev.withColumn("prev_revenue", prev.cast(TOTAL)).join(geo, "geography_key", "left")
    growth = percent(F.col("total_revenue") - F.col("prev_revenue"), F.col("prev_revenue"))
    return out.select("year", "month", "geography_key", "region", "total_revenue",
                      "prev_revenue", growth.alias("growth_pct"))


def _per_category(rows: DataFrame, products: DataFrame, *period: str) -> DataFrame:
    """Orders, revenue and margin per period and category; summed per product before the products are joined."""
    measures = {"total_orders": "bigint", "total_revenue": TOTAL, "total_gross_margin": TOTAL}
    per_product = rows.groupBy(*period, "product_key").agg(
        F.count("order_id").alias("total_orders"), F.sum("revenue").alias("total_revenue"),
        F.sum("gross_margin").alias("total_gross_margin"))
    prod = products.select(F.col("product_key").alias("__pk"), "category")
    return per_product.join(prod, F.col("product_key") == F.col("__pk"), "left").groupBy(*period, "category").agg(
        *(F.sum(name).cast(kind).alias(name) for name, kind in measures.items()))


def margin_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, margin and margin % per category over counted orders, ranked by margin."""
    per_cat = _per_category(counted_orders(fact), products)
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("total_gross_margin")))
    return _margin_pct(per_cat).select(
        "category", "total_revenue", "total_gross_margin", "gross_margin_pct",
        rank.cast("int").alias("margin_rank"))


def monthly_margin_by_category(fact: DataFrame, products: DataFrame,
                               calendar: DataFrame) -> DataFrame:
    """Monthly orders, revenue and margin per category over counted orders in the calendar."""
    return _margin_pct(_per_category(in_calendar(counted_orders(fact), calendar), products, "year", "month"))


def _recent_window(as_of: str, days: int):
    end = dt.date.fromisoformat(as_of)
    return end - dt.timedelta(days=days), end


def customers_at_churn_risk(stg_orders: DataFrame, customers: DataFrame,
                            as_of: str = CHURN_AS_OF, days: int = CHURN_DAYS) -> DataFrame:
    """Per current customer: last counted order on or before ``as_of`` and the risk flag."""
    start, end = _recent_window(as_of, days)
    last = (stg_orders.filter(is_counted() & (F.col("order_date") <= F.lit(end)))
            .groupBy(F.col("customer_id").alias("__c"))
            .agg(F.max("order_date").alias("last_order_date")))
    cur = current_versions(customers).select("customer_id", "segment", "is_active")
    j = cur.join(last, cur["customer_id"] == last["__c"], "left")
    risk = (~F.col("is_active")) | F.col("last_order_date").isNull() | \
        (F.col("last_order_date") <= F.lit(start))
    return j.select("customer_id", "segment", "is_active", "last_order_date",
                    risk.alias("at_risk"))


def churn_risk_by_segment(stg_orders: DataFrame, customers: DataFrame,
                          as_of: str = CHURN_AS_OF, days: int = CHURN_DAYS) -> DataFrame:
    """Per current segment: customers, those at churn risk, and their share."""
    per = customers_at_churn_risk(stg_orders, customers, as_of, days)
    agg = per.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("at_risk")).alias("at_risk_customers"))
    return agg.select("segment", "customers", "at_risk_customers",
                      percent(F.col("at_risk_customers"), F.col("customers"), unit=1)
                      .alias("at_risk_pct"))


def headline_kpis(fact: DataFrame) -> DataFrame:
    """One row: revenue, orders, order value, margin and margin % over all counted orders."""
    agg = counted_orders(fact).agg(
        F.sum("revenue").cast(TOTAL).alias("total_revenue"),
        F.count("order_id").alias("total_orders"),
        F.sum("gross_margin").cast(TOTAL).alias("total_gross_margin"))
    return agg.select(
        "total_revenue", "total_orders",
        money_ratio(F.col("total_revenue"), F.col("total_orders")).alias("avg_order_value"),
        "total_gross_margin",
        percent(F.col("total_gross_margin"), F.col("total_revenue")).alias("gross_margin_pct"))


def orders_by_region(fact: DataFrame, geography: DataFrame) -> DataFrame:
    """Counted orders and revenue per region, with one group for unmatched regions."""
    per = counted_orders(fact).groupBy("geography_key").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("revenue").cast(TOTAL).alias("total_revenue"))
    geo = F.broadcast(geography.select("geography_key", "region"))
    return per.join(geo, "geography_key", "left").select(
        "geography_key", "region", "total_orders", "total_revenue")


def revenue_by_payment_method(fact: DataFrame) -> DataFrame:
    """Counted orders, revenue and order value per staged payment method."""
    per = counted_orders(fact).groupBy("payment_method").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("revenue").cast(TOTAL).alias("total_revenue"))
    return per.withColumn("avg_order_value",
                          money_ratio(F.col("total_revenue"), F.col("total_orders")))


def orders_by_status(staged: DataFrame) -> DataFrame:
    """Orders and revenue per staged status with their shares, to size returns and cancellations."""
    per = staged.groupBy("order_status").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("revenue").cast(TOTAL).alias("total_revenue"))
    every = Window.partitionBy()  # a handful of statuses
    return per.select(
        "order_status", is_counted().alias("counted"), "total_orders", "total_revenue",
        percent(F.col("total_orders"), F.sum("total_orders").over(every), unit=1).alias("order_pct"),
        percent(F.col("total_revenue"), F.sum("total_revenue").over(every).cast(TOTAL))
        .alias("revenue_pct"))


def web_funnel_by_month(events: DataFrame, first_day: str = "2023-01-01",
                        last_day: str = "2025-12-31") -> DataFrame:
    """Sessions that reach each event type per month, and their share of the month's sessions."""
    at = parse_iso_timestamp(F.col("event_ts"))
    reached = latest_per_key(events, ["event_id"]).select(
        F.year(at).alias("year"), F.month(at).alias("month"),
        F.lower(F.trim("event_type")).alias("event_type"), "session_id", at.cast("date").alias("day")) \
        .filter(F.col("day").between(first_day, last_day) & F.col("event_type").isNotNull()
                & F.col("session_id").isNotNull()).drop("day").distinct()
    # One row per session and month: the types it reached are few.
    sessions = reached.groupBy("year", "month", "session_id").agg(
        F.collect_list("event_type").alias("types"))
    counts = sessions.select("year", "month", F.explode(F.array_append("types", F.lit(None))).alias("event_type")) \
        .groupBy("year", "month", "event_type").agg(F.count("*").alias("sessions"))
    totals = counts.withColumn("__all", F.max(F.when(F.col("event_type").isNull(), F.col("sessions")))
                               .over(Window.partitionBy("year", "month")))
    return totals.filter(F.col("event_type").isNotNull()).select(
        "year", "month", "event_type", "sessions",
        percent(F.col("sessions"), F.col("__all"), unit=1).alias("session_pct"))


def kpis_by_region_group(mart: DataFrame, geography: DataFrame) -> DataFrame:
    """Monthly mart KPIs rolled up from regions to region groups."""
    geo = F.broadcast(geography.select("geography_key", "region_group"))
    per = mart.join(geo, "geography_key", "left").groupBy("year", "month", "region_group").agg(
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.sum("total_revenue").cast(TOTAL).alias("total_revenue"),
        F.sum("total_gross_margin").cast(TOTAL).alias("total_gross_margin"),
        F.sum("total_units_sold").cast("bigint").alias("total_units_sold"))
    return _margin_pct(per)


def margin_by_segment_at_order_time(fact_as_of_wide: DataFrame) -> DataFrame:
    """Counted orders, customers, revenue and margin by the segment held at order time."""
    per = counted_orders(fact_as_of_wide).groupBy(F.col("version_segment").alias("segment")).agg(
        F.count("order_id").alias("total_orders"),
        F.count_distinct("version_customer_id").alias("customers"),
        F.sum("revenue").cast(TOTAL).alias("total_revenue"),
        F.sum("gross_margin").cast(TOTAL).alias("total_gross_margin"))
    return _margin_pct(per)


def segment_transitions(customers: DataFrame) -> DataFrame:
    """Counts of moves between consecutive versions with different segments."""
    w = Window.partitionBy("customer_id").orderBy("_valid_from")
    pairs = customers.select(F.lag("segment").over(w).alias("from_segment"),
                             F.col("segment").alias("to_segment"),
                             F.row_number().over(w).alias("__n"))
    moves = pairs.filter((F.col("__n") > 1) &
                         ~F.col("from_segment").eqNullSafe(F.col("to_segment")))
    return moves.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("transitions"))


def price_tier_history(products: DataFrame) -> DataFrame:
    """Periods each product spent in one price tier (consecutive equal tiers merge)."""
    w = Window.partitionBy("product_id").orderBy("_valid_from")
    tiers = products.select("product_id", "_valid_from",
                            price_tier(F.col("unit_price")).alias("price_tier"))
    starts = tiers.select("*", F.lag("price_tier").over(w).alias("__prev"),
                          F.row_number().over(w).alias("__n")) \
        .filter((F.col("__n") == 1) | ~F.col("price_tier").eqNullSafe(F.col("__prev")))
    return starts.select("product_id", "price_tier",
                         F.col("_valid_from").alias("period_start"),
                         F.lead("_valid_from").over(w).alias("period_end"))


def product_price_changes(products: DataFrame) -> DataFrame:
    """Every version whose price differs from the previous version's, with the change."""
    w = Window.partitionBy("product_id").orderBy("_valid_from")
    v = products.select("product_id", F.col("_valid_from").alias("changed_at"),
                        F.lag("unit_price").over(w).alias("old_price"),
                        F.col("unit_price").alias("new_price"),
                        F.row_number().over(w).alias("__n"))
    changes = v.filter((F.col("__n") > 1) & ~F.col("old_price").eqNullSafe(F.col("new_price")))
    return changes.select("product_id", "changed_at", "old_price", "new_price",
                          percent(F.col("new_price") - F.col("old_price"), F.col("old_price"))
                          .alias("change_pct"))


def dimension_snapshot_as_of(customers: DataFrame, at: str = SNAPSHOT_AT) -> DataFrame:
    """Each customer's version in force at instant ``at``; customers not yet known are absent."""
    t = F.lit(at).cast("timestamp_ntz")
    v = customers.filter((F.col("_valid_from") <= t) &
                         (F.col("_valid_to").isNull() | (F.col("_valid_to") > t)))
    return v.select("customer_id", "customer_key", "email", "full_name", "region", "segment",
                    "signup_date", "is_active", "_valid_from")


def _month_first(ym: str) -> dt.date:
    y, m = ym.split("-")
    return dt.date(int(y), int(m), 1)


def segment_mix_by_month(customers: DataFrame, first_month: str = MIX_FIRST_MONTH,
                         last_month: str = MIX_LAST_MONTH) -> DataFrame:
    """Customers per segment in force at the end of each month, and each segment's share.

    A month's instant T is the first instant of the next month.  Rather
    than testing every customer against every month, each version
    contributes +1 to its segment at the first month end it covers and -1
    after the last; a running sum per segment then gives the counts.  The
    work grows with the number of versions, not customers times months.
    """
    lo = month_index(F.lit(_month_first(first_month)))
    hi = month_index(F.lit(_month_first(last_month)))
    # Month m's instant is the start of month m + 1, so a version covers the
    # months m with valid_from <= start(m + 1) < valid_to.
    from_m = month_index(F.col("_valid_from")) - 1
    starts_on_boundary = F.col("_valid_from") == F.trunc(F.col("_valid_from"), "month") \
        .cast("timestamp_ntz")
    first_cov = F.when(starts_on_boundary, from_m).otherwise(from_m + 1)
    to_m = month_index(F.col("_valid_to")) - 1
    last_cov = F.when(F.col("_valid_to").isNull(), hi) \
        .otherwise(F.when(F.col("_valid_to") == F.trunc(F.col("_valid_to"), "month")
                          .cast("timestamp_ntz"), to_m - 1).otherwise(to_m))
    spans = customers.select("segment", F.greatest(first_cov, lo).alias("__a"),
                             F.least(last_cov, hi).alias("__b")).filter(F.col("__a") <= F.col("__b"))
    deltas = spans.select("segment", F.col("__a").alias("__m"), F.lit(1).alias("__d")).unionByName(
        spans.select("segment", (F.col("__b") + 1).alias("__m"), F.lit(-1).alias("__d")))
    per = deltas.groupBy("segment", "__m").agg(F.sum("__d").alias("__d"))
    # Every segment's months from its first change to the last month.
    grid = per.groupBy("segment").agg(F.min("__m").alias("__lo")).select(
        "segment", F.explode(F.sequence(F.col("__lo"), hi)).alias("__m"))
    g, p = grid.alias("g"), per.alias("p")
    filled = g.join(p, F.col("g.segment").eqNullSafe(F.col("p.segment"))
                    & (F.col("g.__m") == F.col("p.__m")), "left") \
        .select(F.col("g.segment").alias("segment"), F.col("g.__m").alias("__m"), "p.__d")
    w = Window.partitionBy("segment").orderBy("__m") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = filled.select("segment", "__m",
                           F.sum(F.coalesce(F.col("__d"), F.lit(0))).over(w).alias("customers")) \
        .filter(F.col("customers") > 0)
    totals = counts.groupBy("__m").agg(F.sum("customers").alias("__all"))
    out = counts.join(totals, "__m")
    return out.select(
        (F.floor(F.col("__m") / 12)).cast("int").alias("year"),
        (F.col("__m") % 12 + 1).cast("int").alias("month"),
        "segment", F.col("customers").cast("bigint").alias("customers"),
        percent(F.col("customers"), F.col("__all"), unit=1).alias("share_pct"))


def scd2_load_audit(customer_feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer load: members brought, and how many were new, changed or unchanged."""
    loads = customer_feed.groupBy("_loaded_at").agg(
        F.count_distinct("customer_id").alias("loaded_members"))
    first = F.min("_valid_from").over(Window.partitionBy("customer_id"))
    opened = customers.select(F.col("_valid_from").alias("_loaded_at"),
                              (F.col("_valid_from") == first).alias("__first"))
    per = opened.groupBy("_loaded_at").agg(
        F.count_if(F.col("__first")).alias("new_members"),
        F.count_if(~F.col("__first")).alias("changed_members"))
    j = loads.join(per, "_loaded_at", "left")
    new = F.coalesce(F.col("new_members"), F.lit(0))
    changed = F.coalesce(F.col("changed_members"), F.lit(0))
    return j.select("_loaded_at", "loaded_members", new.alias("new_members"),
                    changed.alias("changed_members"),
                    (F.col("loaded_members") - new - changed).alias("unchanged_members"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), written independently of the DataFrame code.

def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


REVENUE_GROWTH_BY_REGION_SQL = "WITH mart AS (" + MART_REVENUE_KPIS_SQL + ")," + GEOGRAPHY_CTE + f"""
SELECT m.year, m.month, m.geography_key, g.region, m.total_revenue, p.total_revenue AS prev_revenue,
       {percent_sql('m.total_revenue - p.total_revenue', 'p.total_revenue')} AS growth_pct
FROM mart m
LEFT JOIN mart p ON p.geography_key IS NOT DISTINCT FROM m.geography_key
     AND p.year * 12 + p.month = m.year * 12 + m.month - 1
LEFT JOIN dim_geography g ON g.geography_key = m.geography_key"""

MARGIN_BY_CATEGORY_SQL = _with(FACT_ORDERS_CTE) + f""",
per AS (
    SELECT p.category, CAST(sum(f.revenue) AS DECIMAL(28,2)) AS total_revenue,
           CAST(sum(f.gross_margin) AS DECIMAL(28,2)) AS total_gross_margin
    FROM fact_orders f LEFT JOIN dim_products p ON f.product_key = p.product_key
    WHERE {COUNTED_SQL} GROUP BY p.category)
SELECT category, total_revenue, total_gross_margin,
       {percent_sql('total_gross_margin', 'total_revenue')} AS gross_margin_pct,
       CAST(rank() OVER (ORDER BY total_gross_margin DESC NULLS LAST) AS INTEGER) AS margin_rank
FROM per"""

MONTHLY_MARGIN_BY_CATEGORY_SQL = _with(FACT_ORDERS_CTE, calendar_cte()) + f""",
per AS (
    SELECT d.year, d.month, p.category, count(DISTINCT f.order_id) AS total_orders,
           CAST(sum(f.revenue) AS DECIMAL(28,2)) AS total_revenue,
           CAST(sum(f.gross_margin) AS DECIMAL(28,2)) AS total_gross_margin
    FROM fact_orders f JOIN dim_date d ON f.date_key = d.date_key
    LEFT JOIN dim_products p ON f.product_key = p.product_key
    WHERE {COUNTED_SQL} GROUP BY ALL)
SELECT *, {percent_sql('total_gross_margin', 'total_revenue')} AS gross_margin_pct FROM per"""

CUSTOMERS_AT_CHURN_RISK_CTE = STAGED_ORDERS_CTE + "," + DIM_CUSTOMERS_CTE + f""",
last_orders AS (
    SELECT customer_id, max(order_date) AS last_order_date FROM stg_orders
    WHERE {COUNTED_SQL} AND order_date <= DATE '{CHURN_AS_OF}' GROUP BY customer_id),
churn AS (
    SELECT c.customer_id, c.segment, c.is_active, l.last_order_date,
           (NOT c.is_active OR l.last_order_date IS NULL
            OR l.last_order_date <= DATE '{CHURN_AS_OF}' - INTERVAL {CHURN_DAYS} DAY) AS at_risk
    FROM dim_customers c LEFT JOIN last_orders l ON c.customer_id = l.customer_id
    WHERE c._is_current)"""

CUSTOMERS_AT_CHURN_RISK_SQL = ("WITH " + CUSTOMERS_AT_CHURN_RISK_CTE +
                               "\nSELECT customer_id, segment, is_active, "
                               "CAST(last_order_date AS DATE) AS last_order_date, at_risk FROM churn")

CHURN_RISK_BY_SEGMENT_SQL = "WITH " + CUSTOMERS_AT_CHURN_RISK_CTE + f""",
per AS (SELECT segment, count(*) AS customers, count(*) FILTER (WHERE at_risk) AS at_risk_customers
        FROM churn GROUP BY segment)
SELECT segment, customers, at_risk_customers,
       {percent_sql('at_risk_customers', 'customers', 1)} AS at_risk_pct FROM per"""

HEADLINE_KPIS_SQL = _with(FACT_ORDERS_CTE) + f""",
t AS (SELECT CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue,
             count(DISTINCT order_id) AS total_orders,
             CAST(sum(gross_margin) AS DECIMAL(28,2)) AS total_gross_margin
      FROM fact_orders WHERE {COUNTED_SQL})
SELECT total_revenue, total_orders, {money_ratio_sql('total_revenue', 'total_orders')} AS avg_order_value,
       total_gross_margin, {percent_sql('total_gross_margin', 'total_revenue')} AS gross_margin_pct
FROM t"""

ORDERS_BY_REGION_SQL = _with(FACT_ORDERS_CTE) + f"""
SELECT f.geography_key, g.region, count(DISTINCT f.order_id) AS total_orders,
       CAST(sum(f.revenue) AS DECIMAL(28,2)) AS total_revenue
FROM fact_orders f LEFT JOIN dim_geography g ON f.geography_key = g.geography_key
WHERE {COUNTED_SQL} GROUP BY ALL"""

REVENUE_BY_PAYMENT_METHOD_SQL = _with(FACT_ORDERS_CTE) + f""",
per AS (SELECT payment_method, count(DISTINCT order_id) AS total_orders,
               CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue
        FROM fact_orders WHERE {COUNTED_SQL} GROUP BY payment_method)
SELECT *, {money_ratio_sql('total_revenue', 'total_orders')} AS avg_order_value FROM per"""

ORDERS_BY_STATUS_SQL = "WITH " + STAGED_ORDERS_CTE + f""",
per AS (SELECT order_status, count(*) AS total_orders,
               CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue
        FROM stg_orders GROUP BY order_status),
total AS (SELECT CAST(sum(total_orders) AS BIGINT) AS n, CAST(sum(total_revenue) AS DECIMAL(28,2)) AS r FROM per)
SELECT order_status, coalesce(order_status NOT IN ('RETURNED', 'CANCELLED'), false) AS counted,
       total_orders, total_revenue, {percent_sql('total_orders', 'n', 1)} AS order_pct,
       {percent_sql('total_revenue', 'r')} AS revenue_pct
FROM per, total"""

WEB_FUNNEL_BY_MONTH_SQL = f"""
WITH latest AS (
    SELECT *, {ISO_TS_SQL.format(c='event_ts')} AS happened_at FROM web_event_feed
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _loaded_at DESC NULLS LAST,
        customer_id DESC NULLS LAST, product_id DESC NULLS LAST, event_type DESC NULLS LAST,
        event_ts DESC NULLS LAST, session_id DESC NULLS LAST, device DESC NULLS LAST,
        page_url DESC NULLS LAST, _source_file DESC NULLS LAST) = 1),
reached AS (
    SELECT CAST(year(happened_at) AS INT) AS year, CAST(month(happened_at) AS INT) AS month,
           lower(trim(event_type)) AS event_type, session_id
    FROM latest WHERE CAST(happened_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
      AND event_type IS NOT NULL AND session_id IS NOT NULL),
months AS (SELECT year, month, count(DISTINCT session_id) AS n FROM reached GROUP BY year, month),
per AS (SELECT year, month, event_type, count(DISTINCT session_id) AS sessions
        FROM reached GROUP BY year, month, event_type)
SELECT year, month, event_type, sessions, {percent_sql('sessions', 'n', 1)} AS session_pct
FROM per JOIN months USING (year, month)"""

KPIS_BY_REGION_GROUP_SQL = "WITH mart AS (" + MART_REVENUE_KPIS_SQL + ")," + GEOGRAPHY_CTE + f""",
per AS (SELECT m.year, m.month, g.region_group, CAST(sum(m.total_orders) AS BIGINT) AS total_orders,
               CAST(sum(m.total_revenue) AS DECIMAL(28,2)) AS total_revenue,
               CAST(sum(m.total_gross_margin) AS DECIMAL(28,2)) AS total_gross_margin,
               CAST(sum(m.total_units_sold) AS BIGINT) AS total_units_sold
        FROM mart m LEFT JOIN dim_geography g ON m.geography_key = g.geography_key GROUP BY ALL)
SELECT *, {percent_sql('total_gross_margin', 'total_revenue')} AS gross_margin_pct FROM per"""

MARGIN_BY_SEGMENT_AT_ORDER_TIME_SQL = _with(FACT_AS_OF_CTE) + f""",
per AS (SELECT version_segment AS segment, count(DISTINCT order_id) AS total_orders,
               count(DISTINCT version_customer_id) AS customers,
               CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue,
               CAST(sum(gross_margin) AS DECIMAL(28,2)) AS total_gross_margin
        FROM fact_as_of_wide WHERE {COUNTED_SQL} GROUP BY version_segment)
SELECT *, {percent_sql('total_gross_margin', 'total_revenue')} AS gross_margin_pct FROM per"""

SEGMENT_TRANSITIONS_SQL = _with(DIM_CUSTOMERS_CTE) + """
SELECT from_segment, to_segment, count(*) AS transitions FROM (
    SELECT lag(segment) OVER (PARTITION BY customer_id ORDER BY _valid_from) AS from_segment,
           segment AS to_segment,
           row_number() OVER (PARTITION BY customer_id ORDER BY _valid_from) AS n
    FROM dim_customers)
WHERE n > 1 AND from_segment IS DISTINCT FROM to_segment GROUP BY ALL"""

TIER_SQL = ("CASE WHEN {p} < 30 THEN 'Budget' WHEN {p} < 150 THEN 'Mid' "
            "WHEN {p} >= 150 THEN 'Premium' END")

PRICE_TIER_HISTORY_SQL = _with(DIM_PRODUCTS_CTE) + f""",
tiers AS (SELECT product_id, _valid_from, {TIER_SQL.format(p='unit_price')} AS price_tier
          FROM dim_products),
starts AS (SELECT *, lag(price_tier) OVER (PARTITION BY product_id ORDER BY _valid_from) AS prev,
                  row_number() OVER (PARTITION BY product_id ORDER BY _valid_from) AS n FROM tiers)
SELECT product_id, price_tier, _valid_from AS period_start,
       lead(_valid_from) OVER (PARTITION BY product_id ORDER BY _valid_from) AS period_end
FROM starts WHERE n = 1 OR price_tier IS DISTINCT FROM prev"""

PRODUCT_PRICE_CHANGES_SQL = _with(DIM_PRODUCTS_CTE) + f"""
SELECT product_id, changed_at, old_price, new_price,
       {percent_sql('new_price - old_price', 'old_price')} AS change_pct
FROM (SELECT product_id, _valid_from AS changed_at,
             lag(unit_price) OVER (PARTITION BY product_id ORDER BY _valid_from) AS old_price,
             unit_price AS new_price,
             row_number() OVER (PARTITION BY product_id ORDER BY _valid_from) AS n
      FROM dim_products)
WHERE n > 1 AND old_price IS DISTINCT FROM new_price"""

DIMENSION_SNAPSHOT_AS_OF_SQL = _with(DIM_CUSTOMERS_CTE) + f"""
SELECT customer_id, customer_key, email, full_name, region, segment, signup_date, is_active,
       _valid_from
FROM dim_customers
WHERE _valid_from <= TIMESTAMP '{SNAPSHOT_AT}'
  AND (_valid_to IS NULL OR _valid_to > TIMESTAMP '{SNAPSHOT_AT}')"""

SEGMENT_MIX_BY_MONTH_SQL = _with(DIM_CUSTOMERS_CTE) + f""",
months AS (SELECT m AS month_start, m + INTERVAL 1 MONTH AS t
           FROM range(DATE '{MIX_FIRST_MONTH}-01', DATE '{MIX_LAST_MONTH}-01' + INTERVAL 1 DAY,
                      INTERVAL 1 MONTH) AS r(m)),
per AS (SELECT CAST(year(month_start) AS INTEGER) AS year, CAST(month(month_start) AS INTEGER) AS month,
               c.segment, count(*) AS customers
        FROM months JOIN dim_customers c ON c._valid_from <= months.t
             AND (c._valid_to IS NULL OR c._valid_to > months.t)
        GROUP BY ALL)
SELECT year, month, segment, customers,
       {percent_sql('customers', 'sum(customers) OVER (PARTITION BY year, month)', 1)} AS share_pct
FROM per"""

SCD2_LOAD_AUDIT_SQL = _with(DIM_CUSTOMERS_CTE) + """,
loads AS (SELECT _loaded_at, count(DISTINCT customer_id) AS loaded_members
          FROM customer_feed GROUP BY _loaded_at),
opened AS (SELECT _valid_from,
                  count(*) FILTER (WHERE _valid_from = first_from) AS new_members,
                  count(*) FILTER (WHERE _valid_from <> first_from) AS changed_members
           FROM (SELECT *, min(_valid_from) OVER (PARTITION BY customer_id) AS first_from
                 FROM dim_customers) GROUP BY _valid_from)
SELECT l._loaded_at, l.loaded_members, coalesce(o.new_members, 0) AS new_members,
       coalesce(o.changed_members, 0) AS changed_members,
       l.loaded_members - coalesce(o.new_members, 0) - coalesce(o.changed_members, 0)
           AS unchanged_members
FROM loads l LEFT JOIN opened o ON o._valid_from = l._loaded_at"""
