"""Whole-model runs: rebuild, data-quality report, layer reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import TOTAL
from salesmart.plans import quality, rollups
from salesmart.plans.build import StarBuild
from salesmart.plans.ingest import ingest_web_events
from salesmart.plans.marts import counted_orders, in_calendar, sort_by_period
from salesmart.plans.staging import latest_customers
from salesmart.sources import Warehouse, read_feed


def model_build_run(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild staging views, dimensions, fact and mart from the raw feed tables of ``root``."""
    wh = warehouse or Warehouse(spark)
    build = StarBuild.from_feeds(spark, root).materialize(wh)
    return sort_by_period(build.mart_revenue_kpis)


def build_from_raw(warehouse: Warehouse) -> DataFrame:
    """Rebuild the model from the warehouse's own raw tables, with all that was loaded or streamed into them."""
    return sort_by_period(StarBuild.from_raw(warehouse).materialize(warehouse).mart_revenue_kpis)


def kpis_by_period_and_area(spark: SparkSession, root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the model and roll its monthly KPIs up to quarters, years, region groups and the whole shop."""
    build = StarBuild.from_feeds(spark, root).materialize(warehouse or Warehouse(spark))
    return rollups.kpis_by_period_and_area(build.mart_revenue_kpis, build.customer_activity, build.dim_geography)


def _count(df: DataFrame, check: str, scope=None) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(check).alias("check_name"), F.lit(scope).cast("string").alias("scope"),
        "violations")


def data_quality_report(spark: SparkSession, root: str,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """A violation count for every check, all run over one stored build; written as a table."""
    wh = warehouse or Warehouse(spark)
    build = StarBuild.from_feeds(spark, root).materialize(wh)
    feeds = {name: read_feed(spark, root, name)
             for name in ("order_feed", "product_feed", "customer_feed", "web_event_feed")}
    required = quality.check_required_columns(feeds).groupBy("table_name").agg(
        F.sum("violations").cast("bigint").alias("violations")).select(
        F.lit("check_required_columns").alias("check_name"),
        F.col("table_name").alias("scope"), "violations")
    events = ingest_web_events(feeds["web_event_feed"], F.col("_loaded_at"))
    parts = [
        required,
        _count(quality.check_unique_keys(build), "check_unique_keys"),
        _count(quality.check_fact_references(build), "check_fact_references"),
        _count(quality.check_event_references(events, build.dim_customers, build.dim_products),
               "check_event_references"),
        _count(quality.check_emails(latest_customers(feeds["customer_feed"])), "check_emails"),
        _count(quality.check_scd2_validity(build.dim_customers, build.dim_products),
               "check_scd2_validity"),
        _count(quality.check_revenue_consistency(build.stg_orders), "check_revenue_consistency"),
        _count(quality.check_price_tier_consistency(feeds["product_feed"]),
               "check_price_tier_consistency"),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return wh.overwrite(report.coalesce(1), "analytics", "data_quality_report")


class ReconciliationError(AssertionError):
    """Raised when the layers disagree."""


def _side(df: DataFrame, check: str, side: str, value) -> DataFrame:
    return df.agg(value.cast(TOTAL).alias("value")).select(
        F.lit(check).alias("check"), F.lit(side).alias("side"), "value")


def reconcile_layers(spark: SparkSession, root: str, fail: bool = True,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Row counts and revenue compared between raw, staging, fact and mart.

    Each side is a one-row aggregate; the sides are stacked and paired by
    check name, so no join is needed.  With ``fail`` the run raises when any
    check disagrees (a four-row result is read back for that).
    """
    wh = warehouse or Warehouse(spark)
    build = StarBuild.from_feeds(spark, root).materialize(wh)
    raw = read_feed(spark, root, "order_feed")
    dropped = quality.orders_dropped_by_staging(raw)
    in_cal = in_calendar(counted_orders(build.fact_orders), build.dim_date)
    sides = [
        _side(raw, "raw_orders_vs_staged", "left", F.count_distinct("order_id")),
        _side(build.stg_orders.select(F.lit(1).alias("x"))
              .unionByName(dropped.select(F.lit(1).alias("x"))),
              "raw_orders_vs_staged", "right", F.count(F.lit(1))),
        _side(build.stg_orders, "staged_vs_fact_rows", "left", F.count(F.lit(1))),
        _side(build.fact_orders, "staged_vs_fact_rows", "right", F.count(F.lit(1))),
        _side(in_cal, "fact_vs_mart_revenue", "left", F.coalesce(F.sum("revenue"), F.lit(0))),
        _side(build.mart_revenue_kpis, "fact_vs_mart_revenue", "right",
              F.coalesce(F.sum("total_revenue"), F.lit(0))),
        _side(in_cal, "fact_vs_mart_orders", "left", F.count_distinct("order_id")),
        _side(build.mart_revenue_kpis, "fact_vs_mart_orders", "right",
              F.coalesce(F.sum("total_orders"), F.lit(0))),
    ]
    stacked = sides[0]
    for s in sides[1:]:
        stacked = stacked.unionByName(s)
    paired = stacked.groupBy("check").agg(
        F.max(F.when(F.col("side") == "left", F.col("value"))).alias("left_value"),
        F.max(F.when(F.col("side") == "right", F.col("value"))).alias("right_value"))
    result = paired.withColumn("ok", F.col("left_value").eqNullSafe(F.col("right_value")))
    stored = wh.overwrite(result.coalesce(1), "analytics", "reconcile_layers")
    if fail:
        bad = [r["check"] for r in stored.filter(~F.col("ok")).select("check").collect()]
        if bad:
            raise ReconciliationError(f"layers disagree on: {', '.join(bad)}")
    return stored
