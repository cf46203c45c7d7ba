"""Corrections, returning customers and late loads.  All orders and customers are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

import oracle
from salesmart.plans import restatements, retention
from salesmart.plans.staging import stg_orders
from test_edge_cases import ORDER_DDL, order


@pytest.mark.parametrize("job,sql", [
    (restatements.monthly_revenue_as_known_job, restatements.MONTHLY_REVENUE_AS_KNOWN_SQL),
    (retention.customer_retention_by_cohort_job, retention.CUSTOMER_RETENTION_BY_COHORT_SQL),
    ])
def test_jobs_equal_reference_sql(spark, small_root, odd_root, job, sql):
    for root in (small_root, odd_root):
        assert oracle.diff(job(spark, root), sql, root) == ""


def test_corrections_show_from_the_month_they_were_loaded(spark):
    at = lambda month, day=9: dt.datetime(2024, month, day)
    rows = [order("A", rev=10.0, at=at(1)), order("A", rev=7.0, at=at(3)), order("A", rev=8.0, at=at(3, 20)),
            order("B", rev=5.0, at=at(2)), order("B", rev=5.0, at=at(4), status="returned"),
            order("C", rev=1.0, at=at(5), date="2024-02-01"), order("C", rev=1.0, qty=0, at=at(7)),
            order("C", rev=1.0, at=at(9), date="2024-02-01"), order(None, rev=99.0, at=at(1))]
    found = restatements.monthly_revenue_as_known(spark.createDataFrame(rows, ORDER_DDL), "2024-01-01", "2024-10-31")
    got = {(r.order_month.month, r.known_month.month): (r.total_orders, r.total_revenue, r.revenue_change) for r in found.collect()}
    money = lambda orders, revenue, change: (orders, Decimal(revenue), None if change is None else Decimal(change))
    january = [money(1, 10, None), money(2, 15, 5), money(2, 13, -2), money(1, 8, -5), *[money(1, 8, 0)] * 6]
    february = {(2, 5): money(1, 1, None), (2, 6): money(1, 1, 0), (2, 9): money(1, 1, None), (2, 10): money(1, 1, 0)}
    assert got == {(1, k): v for k, v in enumerate(january, 1)} | february


def test_months_without_orders_appear_in_a_cohort(spark):
    rows = [order(f"O{i}", cust=c, date=d) for i, (c, d) in enumerate([
        ("C1", "2024-01-05"), ("C1", "2024-01-20"), ("C1", "2024-04-01"), ("C2", "2024-01-31"), ("C3", "2024-03-01"),
        ("C4", "2024-01-01"), ("C2", "2024-05-01"), ("C2", "2022-12-31")])]
    customers = spark.createDataFrame([(f"C{i}",) for i in (1, 2, 2, 3)], "customer_id string")
    found = retention.customer_retention_by_cohort(stg_orders(spark.createDataFrame(rows, ORDER_DDL)), customers, "2024-04-30")
    got = sorted((r.cohort_month.month, r.months_since, r.customers, r.active_customers, r.retention_pct) for r in found.collect())
    assert got == [(1, 0, 2, 2, 100), (1, 1, 2, 0, 0), (1, 2, 2, 0, 0), (1, 3, 2, 1, 50), (3, 0, 1, 1, 100), (3, 1, 1, 0, 0)]
