"""Every table-backed job equals its independently written DuckDB reference SQL."""

import pytest

import oracle
from salesmart.plans import analytics, dimensions, events, facts, jobs, marts, model, quality, rollups, staging

CASES = [
    (jobs.stg_orders_job, staging.STAGED_ORDERS_SQL),
    (jobs.stg_customers_job, staging.STAGED_CUSTOMERS_SQL),
    (jobs.dim_customers_job, dimensions.DIM_CUSTOMERS_SQL),
    (jobs.dim_products_job, dimensions.DIM_PRODUCTS_SQL),
    (jobs.fact_orders_job, facts.FACT_ORDERS_SQL),
    (jobs.fact_orders_as_of_job, facts.FACT_ORDERS_AS_OF_SQL),
    (jobs.mart_revenue_kpis_job, marts.MART_REVENUE_KPIS_SQL),
    (jobs.mart_revenue_kpis_as_of_job, marts.MART_REVENUE_KPIS_AS_OF_SQL),
    (jobs.revenue_growth_by_region_job, analytics.REVENUE_GROWTH_BY_REGION_SQL),
    (jobs.margin_by_category_job, analytics.MARGIN_BY_CATEGORY_SQL),
    (jobs.monthly_margin_by_category_job, analytics.MONTHLY_MARGIN_BY_CATEGORY_SQL),
    (jobs.churn_risk_by_segment_job, analytics.CHURN_RISK_BY_SEGMENT_SQL),
    (jobs.customers_at_churn_risk_job, analytics.CUSTOMERS_AT_CHURN_RISK_SQL),
    (jobs.headline_kpis_job, analytics.HEADLINE_KPIS_SQL),
    (jobs.orders_by_region_job, analytics.ORDERS_BY_REGION_SQL),
    (jobs.orders_by_status_job, analytics.ORDERS_BY_STATUS_SQL),
    (jobs.web_funnel_by_month_job, analytics.WEB_FUNNEL_BY_MONTH_SQL),
    (jobs.revenue_by_payment_method_job, analytics.REVENUE_BY_PAYMENT_METHOD_SQL),
    (jobs.kpis_by_region_group_job, analytics.KPIS_BY_REGION_GROUP_SQL),
    (jobs.margin_by_segment_at_order_time_job, analytics.MARGIN_BY_SEGMENT_AT_ORDER_TIME_SQL),
    (jobs.segment_transitions_job, analytics.SEGMENT_TRANSITIONS_SQL),
    (jobs.price_tier_history_job, analytics.PRICE_TIER_HISTORY_SQL),
    (jobs.product_price_changes_job, analytics.PRODUCT_PRICE_CHANGES_SQL),
    (jobs.dimension_snapshot_as_of_job, analytics.DIMENSION_SNAPSHOT_AS_OF_SQL),
    (jobs.segment_mix_by_month_job, analytics.SEGMENT_MIX_BY_MONTH_SQL),
    (jobs.scd2_load_audit_job, analytics.SCD2_LOAD_AUDIT_SQL),
    (jobs.check_required_columns_job, quality.CHECK_REQUIRED_COLUMNS_SQL),
    (jobs.check_emails_job, quality.CHECK_EMAILS_SQL),
    (jobs.check_scd2_validity_job, quality.CHECK_SCD2_VALIDITY_SQL),
    (jobs.check_revenue_consistency_job, quality.CHECK_REVENUE_CONSISTENCY_SQL),
    (jobs.check_price_tier_consistency_job, quality.CHECK_PRICE_TIER_CONSISTENCY_SQL),
    (jobs.unmatched_order_references_job, quality.UNMATCHED_ORDER_REFERENCES_SQL),
    (jobs.orders_dropped_by_staging_job, quality.ORDERS_DROPPED_BY_STAGING_SQL),
    (events.fact_web_events_job, events.FACT_WEB_EVENTS_SQL),
    (events.product_interest_and_sales_job, events.PRODUCT_INTEREST_AND_SALES_SQL),
    (jobs.region_alias_report_job, quality.REGION_ALIAS_REPORT_SQL),
    (model.kpis_by_period_and_area, rollups.KPIS_BY_PERIOD_AND_AREA_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, small_root, job, sql):
    assert oracle.diff(job(spark, small_root), sql, small_root) == ""


def test_odd_tables_match(spark, odd_root):
    """The copy with extra nulls, repeated rows and repeated keys gives the same answers."""
    root = odd_root
    for job, sql in CASES[:8] + CASES[-4:]:
        assert oracle.diff(job(spark, root), sql, root) == "", job.__name__
