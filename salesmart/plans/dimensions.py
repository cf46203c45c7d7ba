"""Dimensions: calendar, geography, and Type 2 customers and products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from salesmart.functions import (date_key_formatted, day_of_week, parse_true_flag, title_case,
                                 to_money, trim_lower, trim_upper, full_name, date_of,
                                 parse_iso_timestamp)
from salesmart.operators import greatest_per_key, scd2_history, version_key
from salesmart.operators.keys import KEY_TIMESTAMP_FORMAT
from salesmart.plans.staging import LATEST_CUSTOMER_ROWS_CTE, ISO_TS_SQL, clean_customers_sql

# Calendar range the marts report on by default.
CALENDAR_START = "2023-01-01"
CALENDAR_END = "2025-12-31"

# The shop's four regions: key, region, region group, time zone.
GEOGRAPHY_ROWS = [
    (1, "North America", "Americas", "America/New_York"),
    (2, "Latin America", "Americas", "America/Sao_Paulo"),
    (3, "Europe", "EMEA", "Europe/London"),
    (4, "Asia Pacific", "APAC", "Asia/Singapore"),
]

GEOGRAPHY_SCHEMA = StructType([
    StructField("geography_key", IntegerType(), False),
    StructField("region", StringType(), False),
    StructField("region_group", StringType(), True),
    StructField("timezone", StringType(), True),
])

CUSTOMER_TRACKED = ["email", "full_name", "region", "segment", "signup_date", "is_active"]
CUSTOMER_COLUMNS = ["customer_id", *CUSTOMER_TRACKED]
PRODUCT_TRACKED = ["product_name", "category", "sub_category", "unit_price", "price_tier",
                   "in_stock", "supplier_id"]
PRODUCT_COLUMNS = ["product_id", *PRODUCT_TRACKED]


def dim_date(spark: SparkSession, start: str = CALENDAR_START,
             end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive.

    Its size is fixed by the range, not by the data, so joins may broadcast it.
    """
    first = dt.date.fromisoformat(start)
    days = (dt.date.fromisoformat(end) - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    return spark.range(days).select(d.alias("full_date")).select(
        date_key_formatted(F.col("full_date")).alias("date_key"),
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.date_format("full_date", "MMM").alias("month_name"),
        F.weekofyear("full_date").alias("week_of_year"),
        day_of_week(F.col("full_date")).alias("day_of_week"),
        F.date_format("full_date", "EEE").alias("day_name"),
        day_of_week(F.col("full_date")).isin(0, 6).alias("is_weekend"),
        F.lit(False).alias("is_holiday"))


def dim_geography(spark: SparkSession, rows=None) -> DataFrame:
    """The geography seed: four regions with group and time zone (fixed size)."""
    return spark.createDataFrame(rows or GEOGRAPHY_ROWS, GEOGRAPHY_SCHEMA)


def customer_loads(customer_feed: DataFrame) -> DataFrame:
    """One cleaned row per (customer_id, _loaded_at): the greatest raw row of that load."""
    # Partitioned by member once: the per-load choice and the history windows
    # both cluster on customer_id, so this is the build's only shuffle.
    per_load = greatest_per_key(customer_feed.repartition("customer_id"),
                                ["customer_id", "_loaded_at"])
    first = title_case(F.col("first_name"))
    last = title_case(F.col("last_name"))
    return per_load.select(
        "customer_id",
        trim_lower(F.col("email")).alias("email"),
        full_name(first, last).alias("full_name"),
        trim_upper(F.col("region")).alias("region"),
        title_case(F.col("segment")).alias("segment"),
        date_of(parse_iso_timestamp(F.col("signup_date"))).alias("signup_date"),
        F.coalesce(F.col("is_active"), F.lit(False)).alias("is_active"),
        F.col("_loaded_at").cast("timestamp_ntz").alias("_loaded_at"))


def product_loads(product_feed: DataFrame) -> DataFrame:
    """One cleaned row per (product_id, _loaded_at): the greatest raw row of that load."""
    per_load = greatest_per_key(product_feed.repartition("product_id"),
                                ["product_id", "_loaded_at"])
    return per_load.select(
        "product_id", "product_name", "category", "sub_category",
        to_money(F.col("unit_price")).alias("unit_price"),
        "price_tier",
        parse_true_flag(F.col("in_stock")).alias("in_stock"),
        "supplier_id",
        F.col("_loaded_at").cast("timestamp_ntz").alias("_loaded_at"))


def dim_customers(customer_feed: DataFrame) -> DataFrame:
    """Type 2 customer dimension from every customer load."""
    return scd2_history(customer_loads(customer_feed), "customer_id", CUSTOMER_TRACKED,
                        "_loaded_at", "customer_key", CUSTOMER_COLUMNS + ["_loaded_at"])


def dim_products(product_feed: DataFrame) -> DataFrame:
    """Type 2 product dimension from every product load."""
    return scd2_history(product_loads(product_feed), "product_id", PRODUCT_TRACKED,
                        "_loaded_at", "product_key", PRODUCT_COLUMNS + ["_loaded_at"])


def current_versions(dim: DataFrame) -> DataFrame:
    """The current version of every member."""
    return dim.filter(F.col("_is_current"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), written independently of the DataFrame code.

GEOGRAPHY_CTE = """
dim_geography AS (
    SELECT * FROM (VALUES
        (1, 'North America', 'Americas', 'America/New_York'),
        (2, 'Latin America', 'Americas', 'America/Sao_Paulo'),
        (3, 'Europe', 'EMEA', 'Europe/London'),
        (4, 'Asia Pacific', 'APAC', 'Asia/Singapore'))
        AS g(geography_key, region, region_group, timezone))"""


def calendar_cte(start: str = CALENDAR_START, end: str = CALENDAR_END) -> str:
    """dim_date as a DuckDB CTE over ``[start, end]``."""
    return f"""
dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
           CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
           CAST(month(d) AS INTEGER) AS month, strftime(d, '%b') AS month_name
    FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d))"""


def key_sql(natural: str, valid_from: str) -> str:
    """The version key in DuckDB: first 64 bits of the MD5, as a signed BIGINT."""
    h = f"CAST('0x' || substr(md5({natural} || '|' || strftime({valid_from}, " \
        f"'%Y-%m-%d %H:%M:%S.%f')), 1, 16) AS UBIGINT)"
    return (f"CAST(CASE WHEN {h} >= 9223372036854775808 "
            f"THEN CAST({h} AS HUGEINT) - 18446744073709551616 ELSE {h} END AS BIGINT)")


def _history_sql(loads: str, key: str, tracked: list[str], columns: list[str],
                 key_name: str) -> str:
    changed = " OR ".join(f"{c} IS DISTINCT FROM prev_{c}" for c in tracked)
    lags = ", ".join(f"lag({c}) OVER (PARTITION BY {key} ORDER BY _loaded_at) AS prev_{c}"
                     for c in tracked)
    cols = ", ".join(columns)
    return f"""
    SELECT {key_sql(key, '_loaded_at')} AS {key_name}, {cols},
           _loaded_at AS _valid_from,
           lead(_loaded_at) OVER (PARTITION BY {key} ORDER BY _loaded_at) AS _valid_to,
           lead(_loaded_at) OVER (PARTITION BY {key} ORDER BY _loaded_at) IS NULL AS _is_current
    FROM (SELECT *, {lags},
                 row_number() OVER (PARTITION BY {key} ORDER BY _loaded_at) AS n
          FROM {loads})
    WHERE n = 1 OR {changed}"""


def customer_loads_cte(source: str = "customer_feed") -> str:
    return """
customer_load_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id, _loaded_at
            ORDER BY email DESC NULLS LAST, first_name DESC NULLS LAST,
                     last_name DESC NULLS LAST, region DESC NULLS LAST,
                     segment DESC NULLS LAST, signup_date DESC NULLS LAST,
                     is_active DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
        FROM """ + source + """)
    WHERE rn = 1),
customer_loads AS (""" + clean_customers_sql("customer_load_rows") + ")"


def dim_customers_cte(source: str = "customer_feed") -> str:
    return customer_loads_cte(source) + """,
dim_customers AS (""" + _history_sql("customer_loads", "customer_id", CUSTOMER_TRACKED,
                                     CUSTOMER_COLUMNS, "customer_key") + ")"


DIM_CUSTOMERS_CTE = dim_customers_cte()

DIM_CUSTOMERS_SQL = "WITH " + DIM_CUSTOMERS_CTE + "\nSELECT * FROM dim_customers"

def product_loads_cte(source: str = "product_feed") -> str:
    return """
product_load_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_id, _loaded_at
            ORDER BY product_name DESC NULLS LAST, category DESC NULLS LAST,
                     sub_category DESC NULLS LAST, unit_price DESC NULLS LAST,
                     price_tier DESC NULLS LAST, in_stock DESC NULLS LAST,
                     supplier_id DESC NULLS LAST, _source_file DESC NULLS LAST) AS rn
        FROM """ + source + """)
    WHERE rn = 1),
product_loads AS (
    SELECT product_id, product_name, category, sub_category,
           CAST(unit_price AS DECIMAL(18,2)) AS unit_price, price_tier,
           COALESCE(lower(in_stock) = 'true', false) AS in_stock, supplier_id, _loaded_at
    FROM product_load_rows)"""

def dim_products_cte(source: str = "product_feed") -> str:
    return product_loads_cte(source) + """,
dim_products AS (""" + _history_sql("product_loads", "product_id", PRODUCT_TRACKED,
                                    PRODUCT_COLUMNS, "product_key") + ")"


DIM_PRODUCTS_CTE = dim_products_cte()

DIM_PRODUCTS_SQL = "WITH " + DIM_PRODUCTS_CTE + "\nSELECT * FROM dim_products"
