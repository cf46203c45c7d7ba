"""Reading the raw feed tables of a data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = ("order_feed", "product_feed", "customer_feed", "web_event_feed", "order_csv_lines")


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def feed_relation(root: str, name: str) -> str:
    """The same table as a relation for SQL text."""
    return f"parquet.`{root.rstrip('/')}/{name}.parquet`"
