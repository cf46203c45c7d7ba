"""Schemas of the landing files and raw tables, with their declared limits."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Order files: 11 header CSV columns; order_date stays text until parsed.
ORDER_FILE_SCHEMA = _schema(
    ("order_id", StringType()), ("customer_id", StringType()), ("product_id", StringType()),
    ("order_date", StringType()), ("quantity", IntegerType()), ("unit_price", DoubleType()),
    ("discount_pct", DoubleType()), ("revenue", DoubleType()), ("order_status", StringType()),
    ("shipping_region", StringType()), ("payment_method", StringType()),
)

# Product files: 8 header CSV columns; in_stock arrives as text.
PRODUCT_FILE_SCHEMA = _schema(
    ("product_id", StringType()), ("product_name", StringType()), ("category", StringType()),
    ("sub_category", StringType()), ("unit_price", DoubleType()), ("price_tier", StringType()),
    ("in_stock", StringType()), ("supplier_id", StringType()),
)

# Customer JSON records: 8 flat fields.
CUSTOMER_FILE_SCHEMA = _schema(
    ("customer_id", StringType()), ("email", StringType()), ("first_name", StringType()),
    ("last_name", StringType()), ("region", StringType()), ("segment", StringType()),
    ("signup_date", StringType()), ("is_active", BooleanType()),
)

# Web event JSON records: 8 flat fields.
WEB_EVENT_FILE_SCHEMA = _schema(
    ("event_id", StringType()), ("customer_id", StringType()), ("product_id", StringType()),
    ("event_type", StringType()), ("event_ts", StringType()), ("session_id", StringType()),
    ("device", StringType()), ("page_url", StringType()),
)

LOADED_AT = "_loaded_at"
SOURCE_FILE = "_source_file"

# Raw tables: the file columns with parsed types, then the load stamp.
RAW_ORDERS_SCHEMA = _schema(
    *[(f.name, TimestampNTZType() if f.name == "order_date" else f.dataType)
      for f in ORDER_FILE_SCHEMA.fields],
    (LOADED_AT, TimestampNTZType()), (SOURCE_FILE, StringType()),
)
RAW_PRODUCTS_SCHEMA = _schema(
    *[(f.name, BooleanType() if f.name == "in_stock" else f.dataType)
      for f in PRODUCT_FILE_SCHEMA.fields],
    (LOADED_AT, TimestampNTZType()), (SOURCE_FILE, StringType()),
)
RAW_CUSTOMERS_SCHEMA = _schema(
    *[(f.name, TimestampNTZType() if f.name == "signup_date" else f.dataType)
      for f in CUSTOMER_FILE_SCHEMA.fields],
    (LOADED_AT, TimestampNTZType()), (SOURCE_FILE, StringType()),
)
RAW_WEB_EVENTS_SCHEMA = _schema(
    *[(f.name, TimestampNTZType() if f.name == "event_ts" else f.dataType)
      for f in WEB_EVENT_FILE_SCHEMA.fields],
    (LOADED_AT, TimestampNTZType()), (SOURCE_FILE, StringType()),
)

# Raw table names in the raw layer, and the feed folder each loads from.
RAW_TABLES = {
    "orders": "RAW_ORDERS",
    "products": "RAW_PRODUCTS",
    "customers": "RAW_CUSTOMERS",
    "events": "RAW_WEB_EVENTS",
}

# Quarantines of the raw layer: JSON records and order CSV lines that could not be loaded.
REJECTED_RECORDS = "REJECTED_RECORDS"
REJECTED_ORDER_LINES = "REJECTED_ORDER_LINES"

# The key every raw feed must carry (rows without it are never loaded).
REQUIRED_COLUMNS = {
    "order_feed": ["order_id"],
    "product_feed": ["product_id"],
    "customer_feed": ["customer_id"],
    "web_event_feed": ["event_id"],
}

# Declared VARCHAR limits of the raw tables, in characters.
MAX_LENGTHS = {
    "order_feed": {"order_id": 20, "customer_id": 20, "product_id": 20, "order_status": 20,
                   "shipping_region": 50, "payment_method": 30},
    "product_feed": {"product_id": 20, "product_name": 200, "category": 50,
                     "sub_category": 100, "price_tier": 20, "supplier_id": 20},
    "customer_feed": {"customer_id": 20, "email": 200, "first_name": 100, "last_name": 100,
                      "region": 50, "segment": 20},
    "web_event_feed": {"event_id": 50, "customer_id": 20, "product_id": 20, "event_type": 30,
                       "session_id": 20, "device": 20, "page_url": 500},
}
