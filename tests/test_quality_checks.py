"""Key and reference checks find the faults that a small made-up build holds, and nothing else."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from salesmart.plans import model, quality
from salesmart.session import new_run_dir
from salesmart.sources import Warehouse


@pytest.fixture
def build(spark):
    """Customer key 2 and order B stand twice; orders B and C point at members that don't exist."""
    frame = spark.createDataFrame
    return SimpleNamespace(
        dim_date=frame([(20240101,), (20240102,)], "date_key int"),
        dim_geography=frame([(1, "Europe"), (2, "Asia Pacific")], "geography_key int, region string"),
        dim_customers=frame([(1, "C1", True), (2, "C2", True), (2, "C2", False)],
                            "customer_key long, customer_id string, _is_current boolean"),
        dim_products=frame([(7, "P1", True), (8, "P1", True)], "product_key long, product_id string, _is_current boolean"),
        stg_customers=frame([("C1",), ("C2",)], "customer_id string"),
        fact_orders=frame([("A", 1, 7, 20240101, 1), ("B", 9, 7, 20240102, None), ("B", 9, None, 20240102, 2),
                           ("C", None, 8, 20300101, 3)],
                          "order_id string, customer_key long, product_key long, date_key int, geography_key int"))


def test_repeated_keys_are_found(build):
    got = {tuple(r) for r in quality.check_unique_keys(build).collect()}
    assert got == {("dim_customers", "customer_key", "2", 2), ("dim_products", "product_id", "P1", 2),
                   ("fact_orders", "order_id", "B", 2)}


def test_orders_without_a_dimension_row_are_found(build):
    got = {tuple(r) for r in quality.check_fact_references(build).collect()}
    assert got == {("customer_key", 9, 2), ("date_key", 20300101, 1), ("geography_key", 3, 1)}


def test_events_of_unknown_members_are_found(spark, build):
    events = spark.createDataFrame([("C1", "P1"), ("C3", "UNKNOWN"), (None, "UNKNOWN"), ("c1", None)],
                                   "customer_id string, product_id string")
    got = {tuple(r) for r in quality.check_event_references(events, build.dim_customers, build.dim_products).collect()}
    assert got == {("product_id", "UNKNOWN", 2), ("customer_id", "C3", 1), ("customer_id", "c1", 1)}


def test_layers_agree_and_a_lost_order_is_noticed(spark, small_root, monkeypatch):
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    assert {r.ok for r in model.reconcile_layers(spark, small_root, warehouse=wh).collect()} == {True}
    dropped = quality.orders_dropped_by_staging
    monkeypatch.setattr(quality, "orders_dropped_by_staging", lambda raw: dropped(raw).filter(F.lit(False)))
    with pytest.raises(model.ReconciliationError, match="raw_orders_vs_staged"):
        model.reconcile_layers(spark, small_root, warehouse=wh)
