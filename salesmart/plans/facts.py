"""The order fact: staged orders resolved to dimension keys, with a gross margin.

Customer and product dimensions grow with the business, so they are joined
by shuffle on their natural key (see :func:`splittable`); adaptive execution
turns a join into a broadcast only when the measured size of a side is small,
and splits a hot customer or product across tasks.  Geography and calendar
have a fixed size and are broadcast outright.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import COGS_RATE, gross_margin, start_of_day
from salesmart.operators import as_of_condition, with_effective_from
from salesmart.plans.dimensions import (DIM_CUSTOMERS_CTE, DIM_PRODUCTS_CTE, GEOGRAPHY_CTE,
                                        current_versions)
from salesmart.plans.staging import STAGED_ORDERS_CTE

FACT_COLUMNS = [
    "order_id", "customer_key", "product_key", "date_key", "geography_key", "quantity",
    "unit_price", "discount_pct", "revenue", "gross_margin", "order_status",
    "payment_method", "_loaded_at",
]


def splittable(key: str) -> Column:
    """A dimension's natural key for a join whose hot keys are spread over several tasks.

    Versions come out of windows that have already placed them by this key.
    Joined on it directly, they would stay where they are, and adaptive
    execution only splits a join that shuffles both sides.  A computed key has
    no known placing, so the versions, the smaller side, are shuffled for the join:
    a hot member's rows are then split, and its few versions copied to each part.
    """
    return F.concat(F.col(key), F.lit(""))


def _with_geography(orders: DataFrame, geography: DataFrame) -> DataFrame:
    geo = F.broadcast(geography.select(F.upper("region").alias("__geo_region"),
                                       "geography_key"))
    return orders.join(geo, orders["shipping_region"] == geo["__geo_region"], "left")


def fact_orders(stg: DataFrame, customers: DataFrame, products: DataFrame,
                geography: DataFrame, cogs_rate: float = COGS_RATE) -> DataFrame:
    """One row per staged order with current customer, product and geography keys.

    The margin uses the current product version's price, so a later price
    change restates it (see :func:`fact_orders_as_of` for the other choice).
    """
    cust = current_versions(customers).select(
        splittable("customer_id").alias("__c_id"), "customer_key")
    prod = current_versions(products).select(
        splittable("product_id").alias("__p_id"), "product_key",
        F.col("unit_price").alias("__cost_price"))
    joined = (stg.join(cust, stg["customer_id"] == cust["__c_id"], "left")
                 .join(prod, F.col("product_id") == prod["__p_id"], "left"))
    joined = _with_geography(joined, geography)
    return joined.select(
        *[gross_margin(F.col("revenue"), F.col("__cost_price"), F.col("quantity"), cogs_rate)
          .alias(c) if c == "gross_margin" else F.col(c) for c in FACT_COLUMNS])


def resolve_as_of(stg: DataFrame, customers: DataFrame, products: DataFrame,
                  geography: DataFrame, cogs_rate: float = COGS_RATE) -> DataFrame:
    """Staged orders resolved to the versions in force at the start of their order day.

    Besides the fact columns it carries ``customer_id`` and ``segment`` of
    the chosen customer version (NULL when none), for questions about the
    customer's state when the order was placed.
    """
    t = start_of_day(F.col("order_date"))
    cust = with_effective_from(customers, "customer_id").select(
        splittable("customer_id").alias("__c_id"), "customer_key",
        F.col("segment").alias("__segment"),
        F.col("__eff_from").alias("__c_from"), F.col("_valid_to").alias("__c_to"))
    prod = with_effective_from(products, "product_id").select(
        splittable("product_id").alias("__p_id"), "product_key",
        F.col("unit_price").alias("__cost_price"),
        F.col("__eff_from").alias("__p_from"), F.col("_valid_to").alias("__p_to"))
    orders = stg.withColumn("__t", t)
    c_cond = ((orders["customer_id"] == cust["__c_id"]) & (cust["__c_from"] <= orders["__t"])
              & (cust["__c_to"].isNull() | (orders["__t"] < cust["__c_to"])))
    joined = orders.join(cust, c_cond, "left")
    p_cond = ((joined["product_id"] == prod["__p_id"]) & (prod["__p_from"] <= joined["__t"])
              & (prod["__p_to"].isNull() | (joined["__t"] < prod["__p_to"])))
    joined = _with_geography(joined.join(prod, p_cond, "left"), geography)
    return joined.select(
        *[gross_margin(F.col("revenue"), F.col("__cost_price"), F.col("quantity"), cogs_rate)
          .alias(c) if c == "gross_margin" else F.col(c) for c in FACT_COLUMNS],
        F.when(F.col("customer_key").isNotNull(), F.col("customer_id")).alias("version_customer_id"),
        F.col("__segment").alias("version_segment"))


def fact_orders_as_of(stg: DataFrame, customers: DataFrame, products: DataFrame,
                      geography: DataFrame, cogs_rate: float = COGS_RATE) -> DataFrame:
    """Order fact with the customer and product versions in force when each order was placed."""
    return resolve_as_of(stg, customers, products, geography, cogs_rate).select(*FACT_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

STAR_CTES = ",".join([STAGED_ORDERS_CTE, DIM_CUSTOMERS_CTE, DIM_PRODUCTS_CTE, GEOGRAPHY_CTE])

FACT_ORDERS_CTE = STAR_CTES + """,
fact_orders AS (
    SELECT o.order_id, c.customer_key, p.product_key, o.date_key, g.geography_key,
           o.quantity, o.unit_price, o.discount_pct, o.revenue,
           CAST(round(o.revenue - p.unit_price * 0.40 * o.quantity, 2) AS DECIMAL(18,2))
               AS gross_margin,
           o.order_status, o.payment_method, o._loaded_at
    FROM stg_orders o
    LEFT JOIN (SELECT * FROM dim_customers WHERE _is_current) c ON o.customer_id = c.customer_id
    LEFT JOIN (SELECT * FROM dim_products WHERE _is_current) p ON o.product_id = p.product_id
    LEFT JOIN dim_geography g ON o.shipping_region = upper(g.region))"""

FACT_ORDERS_SQL = "WITH " + FACT_ORDERS_CTE + "\nSELECT * FROM fact_orders"

FACT_AS_OF_CTE = STAR_CTES + """,
cust_eff AS (
    SELECT *, CASE WHEN _valid_from = min(_valid_from) OVER (PARTITION BY customer_id)
                   THEN TIMESTAMP '0001-01-01 00:00:00' ELSE _valid_from END AS eff_from
    FROM dim_customers),
prod_eff AS (
    SELECT *, CASE WHEN _valid_from = min(_valid_from) OVER (PARTITION BY product_id)
                   THEN TIMESTAMP '0001-01-01 00:00:00' ELSE _valid_from END AS eff_from
    FROM dim_products),
fact_as_of_wide AS (
    SELECT o.order_id, c.customer_key, p.product_key, o.date_key, g.geography_key,
           o.quantity, o.unit_price, o.discount_pct, o.revenue,
           CAST(round(o.revenue - p.unit_price * 0.40 * o.quantity, 2) AS DECIMAL(18,2))
               AS gross_margin,
           o.order_status, o.payment_method, o._loaded_at,
           c.customer_id AS version_customer_id, c.segment AS version_segment
    FROM stg_orders o
    LEFT JOIN cust_eff c ON o.customer_id = c.customer_id
        AND c.eff_from <= CAST(o.order_date AS TIMESTAMP)
        AND (c._valid_to IS NULL OR CAST(o.order_date AS TIMESTAMP) < c._valid_to)
    LEFT JOIN prod_eff p ON o.product_id = p.product_id
        AND p.eff_from <= CAST(o.order_date AS TIMESTAMP)
        AND (p._valid_to IS NULL OR CAST(o.order_date AS TIMESTAMP) < p._valid_to)
    LEFT JOIN dim_geography g ON o.shipping_region = upper(g.region))"""

FACT_ORDERS_AS_OF_SQL = ("WITH " + FACT_AS_OF_CTE + "\nSELECT " + ", ".join(FACT_COLUMNS)
                         + " FROM fact_as_of_wide")
