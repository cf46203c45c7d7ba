"""Raw-layer load rules for the four feeds (the batch ingest job's transforms).

Each takes the rows read from landing files (the file columns plus
``_source_file``) and the load time, and returns rows in the raw table's
layout.  Ingest filters *before* it deduplicates, unlike staging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.functions import fill_marker, parse_iso_timestamp, parse_true_flag
from salesmart.operators import greatest_per_key
from salesmart.schemas import (RAW_CUSTOMERS_SCHEMA, RAW_ORDERS_SCHEMA, RAW_PRODUCTS_SCHEMA,
                               RAW_WEB_EVENTS_SCHEMA)


def _stamp(df: DataFrame, loaded_at: Column) -> DataFrame:
    """Add the load time; it is constant within a file, so it never decides a duplicate."""
    return df.withColumn("_loaded_at", loaded_at.cast("timestamp_ntz"))


def conform(df: DataFrame, schema: StructType, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Fit rows to a table's layout by column name, casting each column.

    A column that ``df`` lacks gets its default, or NULL; further columns are left out.
    """
    missing = {f.name: F.lit(None) for f in schema.fields if f.name not in df.columns} | {
        name: value for name, value in (defaults or {}).items() if name not in df.columns}
    return df.select(*[missing.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])


# The raw order layout with order_date still text: duplicates are compared on the file's text.
_TEXT_DATE_ORDERS = StructType([StructField(f.name, StringType(), True) if f.name == "order_date"
                                else f for f in RAW_ORDERS_SCHEMA.fields])


def ingest_orders(files: DataFrame, loaded_at: Column) -> DataFrame:
    """Order rows with an id and positive revenue, date parsed, one row per (order, file)."""
    kept = _stamp(files, loaded_at).filter(F.col("order_id").isNotNull()
                                           & (F.col("revenue") > 0))
    one = greatest_per_key(conform(kept, _TEXT_DATE_ORDERS), ["order_id", "_source_file"], mostly_unique=True)
    parsed = one.withColumn("order_date", parse_iso_timestamp(F.col("order_date")))
    return conform(parsed, RAW_ORDERS_SCHEMA)


def ingest_products(files: DataFrame, loaded_at: Column) -> DataFrame:
    """Product rows with an id, stock flag parsed, one row per (product, file)."""
    kept = _stamp(files, loaded_at).filter(F.col("product_id").isNotNull()) \
        .withColumn("in_stock", parse_true_flag(F.col("in_stock")))
    return greatest_per_key(conform(kept, RAW_PRODUCTS_SCHEMA), ["product_id", "_source_file"], mostly_unique=True)


def ingest_customers(files: DataFrame, loaded_at: Column) -> DataFrame:
    """Customer records with an id, signup time parsed, one record per (customer, file)."""
    kept = _stamp(files, loaded_at).filter(F.col("customer_id").isNotNull()) \
        .withColumn("signup_date", parse_iso_timestamp(F.col("signup_date").cast("string")))
    return greatest_per_key(conform(kept, RAW_CUSTOMERS_SCHEMA), ["customer_id", "_source_file"], mostly_unique=True)


def ingest_web_events(files: DataFrame, loaded_at: Column) -> DataFrame:
    """Event records with an id, time parsed, product marker filled, one per (event, file)."""
    kept = _stamp(files, loaded_at).filter(F.col("event_id").isNotNull()) \
        .withColumn("event_ts", parse_iso_timestamp(F.col("event_ts").cast("string"))) \
        .withColumn("product_id", fill_marker(F.col("product_id")))
    return greatest_per_key(conform(kept, RAW_WEB_EVENTS_SCHEMA), ["event_id", "_source_file"], mostly_unique=True)
