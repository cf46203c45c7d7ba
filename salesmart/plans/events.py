"""Web events in the star schema, and what they say about products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import date_key, date_of, fill_marker, parse_iso_timestamp, percent, trim_lower
from salesmart.operators import latest_per_key
from salesmart.plans.build import StarBuild
from salesmart.plans.dimensions import DIM_CUSTOMERS_CTE, DIM_PRODUCTS_CTE, current_versions
from salesmart.plans.facts import splittable
from salesmart.plans.marts import COUNTED_SQL, counted_orders, percent_sql
from salesmart.plans.staging import ISO_TS_SQL, STAGED_ORDERS_CTE
from salesmart.sources import Warehouse, read_feed

EVENT_FACT_COLUMNS = [
    "event_id", "customer_id", "product_id", "customer_key", "product_key", "date_key",
    "event_ts", "event_type", "session_id", "device", "page_url", "_loaded_at",
]


def fact_web_events(event_feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per event, from its latest delivery, with current customer and product keys.

    Repeated and redelivered events count once, and none is dropped: anonymous
    visitors and pages without a product have NULL keys, and a missing
    product id reads ``UNKNOWN``.
    """
    at = parse_iso_timestamp(F.col("event_ts"))
    events = latest_per_key(event_feed, ["event_id"]).select(
        "event_id", "customer_id", fill_marker(F.col("product_id")).alias("product_id"),
        date_key(date_of(at)).alias("date_key"), at.alias("event_ts"),
        trim_lower(F.col("event_type")).alias("event_type"), "session_id",
        trim_lower(F.col("device")).alias("device"), "page_url",
        F.col("_loaded_at").cast("timestamp_ntz").alias("_loaded_at"))
    cust = current_versions(customers).select(splittable("customer_id").alias("__c_id"), "customer_key")
    prod = current_versions(products).select(splittable("product_id").alias("__p_id"), "product_key")
    return events.join(cust, F.col("customer_id") == F.col("__c_id"), "left") \
        .join(prod, F.col("product_id") == F.col("__p_id"), "left").select(*EVENT_FACT_COLUMNS)


def product_interest_and_sales(event_feed: DataFrame, stg_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sessions that viewed each catalogue product or put it in the cart, and its counted orders.

    Both relations are summed per product before they meet the catalogue, so a
    product that holds a large share of the events is combined map-side.
    """
    kind = trim_lower(F.col("event_type"))
    sessions = latest_per_key(event_feed, ["event_id"]).filter(
        F.col("product_id").isNotNull() & F.col("session_id").isNotNull()
        & kind.isin("page_view", "add_to_cart")).groupBy("product_id", "session_id").agg(
        F.max((kind == "page_view").cast("int")).alias("viewed"),
        F.max((kind == "add_to_cart").cast("int")).alias("carted"))
    interest = sessions.groupBy("product_id").agg(
        F.sum("viewed").alias("viewing_sessions"), F.sum("carted").alias("cart_sessions"))
    sales = counted_orders(stg_orders).groupBy("product_id").agg(F.count("*").alias("total_orders"))
    counts = ["viewing_sessions", "cart_sessions", "total_orders"]
    joined = current_versions(products).select("product_id", "product_name", "category") \
        .join(interest, "product_id", "left").join(sales, "product_id", "left").fillna(0, counts)
    return joined.select("product_id", "product_name", "category", *counts,
                         percent(F.col("total_orders"), F.col("viewing_sessions"), unit=1)
                         .alias("orders_per_100_views"))


def fact_web_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the event fact from the feed tables below ``root``."""
    build = StarBuild.from_feeds(spark, root)
    fact = fact_web_events(read_feed(spark, root, "web_event_feed"), build.dim_customers, build.dim_products)
    return Warehouse(spark).overwrite(fact, "analytics", "fact_web_events")


def product_interest_and_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Find products that are seen but not bought, from the feed tables below ``root``."""
    build = StarBuild.from_feeds(spark, root)
    return product_interest_and_sales(read_feed(spark, root, "web_event_feed"), build.stg_orders, build.dim_products)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), written independently of the DataFrame code.

LATEST_EVENTS_CTE = """
latest_events AS (
    SELECT * FROM web_event_feed WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _loaded_at DESC NULLS LAST,
        customer_id DESC NULLS LAST, product_id DESC NULLS LAST, event_type DESC NULLS LAST,
        event_ts DESC NULLS LAST, session_id DESC NULLS LAST, device DESC NULLS LAST,
        page_url DESC NULLS LAST, _source_file DESC NULLS LAST) = 1)"""

FACT_WEB_EVENTS_SQL = "WITH " + ",".join([LATEST_EVENTS_CTE, DIM_CUSTOMERS_CTE, DIM_PRODUCTS_CTE]) + f""",
timed AS (SELECT *, {ISO_TS_SQL.format(c='event_ts')} AS happened_at FROM latest_events)
SELECT e.event_id, e.customer_id, coalesce(e.product_id, 'UNKNOWN') AS product_id, c.customer_key, p.product_key,
       CAST(strftime(happened_at, '%Y%m%d') AS INTEGER) AS date_key, happened_at AS event_ts,
       lower(trim(e.event_type)) AS event_type, e.session_id, lower(trim(e.device)) AS device, e.page_url, e._loaded_at
FROM timed e
LEFT JOIN dim_customers c ON c._is_current AND c.customer_id = e.customer_id
LEFT JOIN dim_products p ON p._is_current AND p.product_id = coalesce(e.product_id, 'UNKNOWN')"""

PRODUCT_INTEREST_AND_SALES_SQL = "WITH " + ",".join([LATEST_EVENTS_CTE, STAGED_ORDERS_CTE, DIM_PRODUCTS_CTE]) + f""",
per AS (
    SELECT product_id, product_name, category,
           (SELECT count(DISTINCT session_id) FROM latest_events e
            WHERE e.product_id = p.product_id AND lower(trim(event_type)) = 'page_view') AS viewing_sessions,
           (SELECT count(DISTINCT session_id) FROM latest_events e
            WHERE e.product_id = p.product_id AND lower(trim(event_type)) = 'add_to_cart') AS cart_sessions,
           (SELECT count(*) FROM stg_orders o WHERE o.product_id = p.product_id AND {COUNTED_SQL}) AS total_orders
    FROM dim_products p WHERE _is_current)
SELECT *, {percent_sql('total_orders', 'viewing_sessions', 1)} AS orders_per_100_views FROM per"""
