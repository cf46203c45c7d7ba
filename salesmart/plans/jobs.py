"""Entry points: each takes a session and a data root holding the raw feed tables.

A job reads ``<root>/<feed>.parquet``, runs one question or build step, and
returns its result as a DataFrame.  Jobs whose result is a stored table
write it to the warehouse below the shared folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import analytics, history, model, quality
from salesmart.plans.build import StarBuild
from salesmart.plans.ingest import ingest_web_events
from salesmart.plans.marts import sort_by_period
from salesmart.plans.staging import latest_customers
from salesmart.sources import Warehouse, read_feed


def _build(spark: SparkSession, root: str) -> StarBuild:
    return StarBuild.from_feeds(spark, root)


def stg_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).publish_staging(Warehouse(spark)).stg_orders


def stg_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return _build(spark, root).publish_staging(Warehouse(spark)).stg_customers


def dim_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark).overwrite(_build(spark, root).dim_customers, "analytics",
                                      "dim_customers")


def dim_products_job(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark).overwrite(_build(spark, root).dim_products, "analytics",
                                      "dim_products")


def fact_orders_job(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark).overwrite(_build(spark, root).fact_orders, "analytics", "fact_orders")


def fact_orders_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark).overwrite(_build(spark, root).fact_orders_as_of, "analytics",
                                      "fact_orders_as_of")


def _mart(spark: SparkSession, mart: DataFrame, name: str) -> DataFrame:
    written = Warehouse(spark).overwrite(mart.coalesce(1), "analytics", name)
    return sort_by_period(written)


def mart_revenue_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, _build(spark, root).mart_revenue_kpis, "mart_revenue_kpis")


def mart_revenue_kpis_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    return _mart(spark, _build(spark, root).mart_revenue_kpis_as_of, "mart_revenue_kpis_as_of")


def revenue_growth_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return analytics.revenue_growth_by_region(b.mart_revenue_kpis, b.dim_geography)


def margin_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return analytics.margin_by_category(b.fact_orders, b.dim_products)


def monthly_margin_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return analytics.monthly_margin_by_category(b.fact_orders, b.dim_products, b.dim_date)


def churn_risk_by_segment_job(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return analytics.churn_risk_by_segment(b.stg_orders, b.dim_customers)


def customers_at_churn_risk_job(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return analytics.customers_at_churn_risk(b.stg_orders, b.dim_customers)


def headline_kpis_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.headline_kpis(_build(spark, root).fact_orders)


def orders_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return analytics.orders_by_region(b.fact_orders, b.dim_geography)


def orders_by_status_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.orders_by_status(_build(spark, root).stg_orders)


def web_funnel_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.web_funnel_by_month(read_feed(spark, root, "web_event_feed"))


def revenue_by_payment_method_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_by_payment_method(_build(spark, root).fact_orders)


def kpis_by_region_group_job(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return analytics.kpis_by_region_group(b.mart_revenue_kpis, b.dim_geography)


def margin_by_segment_at_order_time_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.margin_by_segment_at_order_time(_build(spark, root).fact_as_of_wide)


def segment_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.segment_transitions(_build(spark, root).dim_customers)


def price_tier_history_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_tier_history(_build(spark, root).dim_products)


def product_price_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.product_price_changes(_build(spark, root).dim_products)


def dimension_snapshot_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.dimension_snapshot_as_of(_build(spark, root).dim_customers)


def segment_mix_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return analytics.segment_mix_by_month(_build(spark, root).dim_customers)


def scd2_load_audit_job(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return analytics.scd2_load_audit(b.customers, b.dim_customers)


def _feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_feed(spark, root, name)
            for name in ("order_feed", "product_feed", "customer_feed", "web_event_feed")}


def check_required_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_required_columns(_feeds(spark, root))


def check_unique_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique_keys(_build(spark, root))


def check_fact_references_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_fact_references(_build(spark, root))


def ingested_web_events(spark: SparkSession, root: str) -> DataFrame:
    """The web event feed under the batch ingest rules, each landing file one load."""
    feed = read_feed(spark, root, "web_event_feed")
    return ingest_web_events(feed, F.col("_loaded_at"))


def check_event_references_job(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return quality.check_event_references(ingested_web_events(spark, root), b.dim_customers,
                                          b.dim_products)


def check_emails_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_emails(latest_customers(read_feed(spark, root, "customer_feed")))


def check_scd2_validity_job(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return quality.check_scd2_validity(b.dim_customers, b.dim_products)


def check_revenue_consistency_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_revenue_consistency(_build(spark, root).stg_orders)


def check_price_tier_consistency_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_price_tier_consistency(read_feed(spark, root, "product_feed"))


def unmatched_order_references_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.unmatched_order_references(_build(spark, root))


def region_alias_report_job(spark: SparkSession, root: str) -> DataFrame:
    b = _build(spark, root)
    return quality.region_alias_report(b.orders, b.dim_geography)


def orders_dropped_by_staging_job(spark: SparkSession, root: str) -> DataFrame:
    return quality.orders_dropped_by_staging(read_feed(spark, root, "order_feed"))


def model_build_run_job(spark: SparkSession, root: str) -> DataFrame:
    return model.model_build_run(spark, root)


def data_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return model.data_quality_report(spark, root)


def reconcile_layers_job(spark: SparkSession, root: str) -> DataFrame:
    return model.reconcile_layers(spark, root)


def scd2_apply_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return history.merge_next_load(spark, root, "customers")


def scd2_apply_products_job(spark: SparkSession, root: str) -> DataFrame:
    return history.merge_next_load(spark, root, "products")


def replay_customer_loads_job(spark: SparkSession, root: str) -> DataFrame:
    return history.replay_job(spark, root, "customers")


def replay_product_loads_job(spark: SparkSession, root: str) -> DataFrame:
    return history.replay_job(spark, root, "products")
