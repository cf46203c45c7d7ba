"""Staging: the latest raw row per key, validated after the choice, cleaned.

Validity filters run *after* the latest row is chosen: when an order's
newest row is invalid the order is dropped, and its older rows never come
back.  The filters therefore must not be pushed below the choice, and they
are not: only the key's own NULL test is (it cannot change any choice).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import (date_key, date_of, full_name, parse_iso_timestamp, title_case,
                                 to_money, to_rate, trim_lower, trim_upper)
from salesmart.operators import latest_per_key

STAGED_ORDER_COLUMNS = [
    "order_id", "customer_id", "product_id", "order_date", "date_key", "quantity",
    "unit_price", "discount_pct", "revenue", "order_status", "shipping_region",
    "payment_method", "_loaded_at",
]


def order_is_valid(customer_id="customer_id", product_id="product_id",
                   revenue="revenue", quantity="quantity"):
    """Staging's rule for a usable order row: ids present, positive revenue and quantity."""
    return (F.col(customer_id).isNotNull() & F.col(product_id).isNotNull()
            & (F.col(revenue) > 0) & (F.col(quantity) > 0))


def clean_orders(latest: DataFrame, *others: Column) -> DataFrame:
    """Typed, normalised order columns of raw order rows, followed by ``others``."""
    order_date = date_of(parse_iso_timestamp(F.col("order_date")))
    return latest.select(
        "order_id", "customer_id", "product_id",
        order_date.alias("order_date"),
        date_key(order_date).alias("date_key"),
        F.col("quantity").cast("int").alias("quantity"),
        to_money(F.col("unit_price")).alias("unit_price"),
        F.coalesce(to_rate(F.col("discount_pct")), F.lit(0).cast("decimal(5,4)"))
         .alias("discount_pct"),
        to_money(F.col("revenue")).alias("revenue"),
        trim_upper(F.col("order_status")).alias("order_status"),
        trim_upper(F.col("shipping_region")).alias("shipping_region"),
        trim_lower(F.col("payment_method")).alias("payment_method"),
        F.col("_loaded_at").cast("timestamp_ntz").alias("_loaded_at"), *others)


def stg_orders(order_feed: DataFrame) -> DataFrame:
    """Staged orders: one row per order_id, from its latest raw row when that row is valid."""
    latest = latest_per_key(order_feed, ["order_id"])
    return clean_orders(latest.filter(order_is_valid()))


def clean_customers(rows: DataFrame) -> DataFrame:
    """Normalised customer columns: codes trimmed, names and segment title-cased."""
    first = title_case(F.col("first_name"))
    last = title_case(F.col("last_name"))
    return rows.select(
        "customer_id",
        trim_lower(F.col("email")).alias("email"),
        first.alias("first_name"), last.alias("last_name"),
        full_name(first, last).alias("full_name"),
        trim_upper(F.col("region")).alias("region"),
        title_case(F.col("segment")).alias("segment"),
        date_of(parse_iso_timestamp(F.col("signup_date").cast("string"))).alias("signup_date"),
        F.coalesce(F.col("is_active"), F.lit(False)).alias("is_active"),
        F.col("_loaded_at").cast("timestamp_ntz").alias("_loaded_at"))


def latest_customers(customer_feed: DataFrame) -> DataFrame:
    """The latest raw row of every customer, before any validity rule."""
    return latest_per_key(customer_feed, ["customer_id"])


def stg_customers(customer_feed: DataFrame) -> DataFrame:
    """Staged customers: the latest raw row per customer, dropped when its email is NULL."""
    latest = latest_customers(customer_feed)
    return clean_customers(latest.filter(F.col("email").isNotNull()))


# Reference SQL (DuckDB) for the staged relations, written independently of
# the DataFrame code above: ranked windows instead of struct maxima.
TITLE_CASE_SQL = (
    "CASE WHEN {c} IS NOT NULL THEN array_to_string(list_transform("
    "regexp_extract_all(lower(trim({c})), '([^ \\-]+|[ \\-]+)', 1), "
    "lambda t: upper(t[1]) || t[2:]), '') END")

ISO_TS_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{2}}:\\d{{2}}:\\d{{2}}"
    "(\\.\\d{{1,9}})?)?') THEN try_cast({c} AS TIMESTAMP) END")

LATEST_ORDER_ROWS_CTE = """
latest_order_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY _loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST,
                     product_id DESC NULLS LAST, order_date DESC NULLS LAST,
                     quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
                     discount_pct DESC NULLS LAST, revenue DESC NULLS LAST,
                     order_status DESC NULLS LAST, shipping_region DESC NULLS LAST,
                     payment_method DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
        FROM order_feed WHERE order_id IS NOT NULL)
    WHERE rn = 1)"""

STAGED_ORDERS_CTE = LATEST_ORDER_ROWS_CTE + """,
stg_orders AS (
    SELECT order_id, customer_id, product_id, od AS order_date,
           CAST(year(od) * 10000 + month(od) * 100 + day(od) AS INTEGER) AS date_key,
           quantity,
           CAST(unit_price AS DECIMAL(18,2)) AS unit_price,
           COALESCE(CAST(discount_pct AS DECIMAL(5,4)), 0) AS discount_pct,
           CAST(revenue AS DECIMAL(18,2)) AS revenue,
           upper(trim(order_status)) AS order_status,
           upper(trim(shipping_region)) AS shipping_region,
           lower(trim(payment_method)) AS payment_method,
           _loaded_at
    FROM (SELECT *, CAST(""" + ISO_TS_SQL.format(c="order_date") + """ AS DATE) AS od
          FROM latest_order_rows)
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
      AND revenue > 0 AND quantity > 0)"""

STAGED_ORDERS_SQL = "WITH " + STAGED_ORDERS_CTE + "\nSELECT * FROM stg_orders"

LATEST_CUSTOMER_ROWS_CTE = """
latest_customer_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY _loaded_at DESC NULLS LAST, email DESC NULLS LAST,
                     first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                     region DESC NULLS LAST, segment DESC NULLS LAST,
                     signup_date DESC NULLS LAST, is_active DESC NULLS LAST,
                     _source_file DESC NULLS LAST) AS rn
        FROM customer_feed WHERE customer_id IS NOT NULL)
    WHERE rn = 1)"""


def clean_customers_sql(source: str) -> str:
    """SELECT of the cleaned customer columns over ``source`` (reference SQL)."""
    first = TITLE_CASE_SQL.format(c="first_name")
    last = TITLE_CASE_SQL.format(c="last_name")
    return f"""
    SELECT customer_id, lower(trim(email)) AS email,
           {first} AS first_name, {last} AS last_name,
           ({first}) || ' ' || ({last}) AS full_name,
           upper(trim(region)) AS region,
           {TITLE_CASE_SQL.format(c="segment")} AS segment,
           CAST({ISO_TS_SQL.format(c="signup_date")} AS DATE) AS signup_date,
           COALESCE(is_active, false) AS is_active, _loaded_at
    FROM {source}"""


STAGED_CUSTOMERS_CTE = LATEST_CUSTOMER_ROWS_CTE + """,
stg_customers AS (""" + clean_customers_sql(
    "latest_customer_rows WHERE email IS NOT NULL") + ")"

STAGED_CUSTOMERS_SQL = "WITH " + STAGED_CUSTOMERS_CTE + "\nSELECT * FROM stg_customers"
