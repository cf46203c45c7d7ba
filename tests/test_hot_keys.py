"""Orders of one bulk buyer are split over several tasks when the fact looks up its dimensions.

All orders and customers are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from salesmart.plans import dimensions, facts
from salesmart.plans.staging import stg_orders
from test_edge_cases import ORDER_DDL, T1, order

SMALL_PARTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "5000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def small_parts(spark):
    """Settings under which a few thousand rows count as a hot key."""
    before = {k: spark.conf.get(k, None) for k in SMALL_PARTS}
    for k, v in SMALL_PARTS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("build", [facts.fact_orders, facts.fact_orders_as_of])
def test_a_bulk_buyer_is_split(spark, small_parts, build):
    rows = spark.createDataFrame([order("A")], ORDER_DDL).drop("order_id", "customer_id", "product_id")
    n = F.col("id")
    orders = spark.range(0, 20000, 1, 8).join(F.broadcast(rows)).select(
        F.concat(F.lit("O"), n).alias("order_id"),
        F.when(n % 4 > 0, "BULK").otherwise(F.concat(F.lit("C"), n % 500)).alias("customer_id"),
        F.concat(F.lit("P"), n % 300).alias("product_id"), *rows.columns)
    customers = spark.range(500).select(F.explode(F.array(F.concat(F.lit("C"), n), F.lit("BULK"))).alias("customer_id")) \
        .distinct().select("customer_id", *(F.lit(None).cast("string").alias(c) for c in (
            "email", "first_name", "last_name", "region", "segment", "signup_date")),
            F.lit(True).alias("is_active"), F.lit(T1).alias("_loaded_at"), F.lit("f").alias("_source_file"))
    products = spark.range(300).select(F.concat(F.lit("P"), n).alias("product_id"), *(
        F.lit(None).cast("string").alias(c) for c in ("product_name", "category", "sub_category")),
        F.lit(5.0).alias("unit_price"), *(F.lit(None).cast("string").alias(c) for c in (
            "price_tier", "in_stock", "supplier_id")), F.lit(T1).alias("_loaded_at"), F.lit("f").alias("_source_file"))
    fact = build(stg_orders(orders), dimensions.dim_customers(customers), dimensions.dim_products(products),
                 dimensions.dim_geography(spark))
    got = fact.collect()
    assert len(got) == 20000 and all(r.customer_key is not None and r.product_key is not None for r in got)
    assert "skew=true" in fact._jdf.queryExecution().executedPlan().toString()
