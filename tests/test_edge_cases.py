"""Hand-built rows for the rules the generated tables exercise only rarely.

All customers, e-mail addresses and orders below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions import (date_key, parse_iso_timestamp, parse_true_flag, percent,
                                 price_tier, title_case, money_ratio)
from salesmart.plans import dimensions, facts, marts, staging
from salesmart.schemas import RAW_ORDERS_SCHEMA

ORDER_COLS = ("order_id customer_id product_id order_date quantity unit_price discount_pct "
              "revenue order_status shipping_region payment_method _loaded_at _source_file")
ORDER_DDL = ("order_id string, customer_id string, product_id string, order_date string, "
             "quantity int, unit_price double, discount_pct double, revenue double, "
             "order_status string, shipping_region string, payment_method string, "
             "_loaded_at timestamp_ntz, _source_file string")
T1 = dt.datetime(2024, 1, 1, 1)
T2 = dt.datetime(2024, 2, 1, 1)


def order(oid, qty=1, rev=10.0, at=T1, status="completed", region="Europe", cust="C1",
          prod="P1", date="2024-01-05T10:00:00", price=10.0, disc=None, src="f1"):
    return (oid, cust, prod, date, qty, price, disc, rev, status, region, "card", at, src)


def test_newest_invalid_row_drops_the_order(spark):
    rows = [order("A", qty=2, rev=20.0, at=T1), order("A", qty=0, rev=20.0, at=T2)]
    stg = staging.stg_orders(spark.createDataFrame(rows, ORDER_DDL))
    assert stg.count() == 0


def test_revenue_is_judged_before_it_is_rounded(spark):
    rows = [order("A", rev=0.004), order("B", rev=0.0), order("C", rev=-1.0), order("D", rev=None)]
    got = staging.stg_orders(spark.createDataFrame(rows, ORDER_DDL)).collect()
    assert [(r.order_id, r.revenue) for r in got] == [("A", Decimal("0.00"))]


def test_ties_on_load_time_pick_the_same_row_whatever_the_partitioning(spark):
    rows = [order("A", rev=10.0, status="shipped"), order("A", rev=10.0, status="completed")]
    df = spark.createDataFrame(rows, ORDER_DDL)
    for parts in (1, 3):
        got = staging.stg_orders(df.repartition(parts)).select("order_status").collect()
        assert [r[0] for r in got] == ["SHIPPED"]


def test_scalar_rules(spark):
    df = spark.createDataFrame(
        [("True", "at-risk", "2024-02-30T10:00:00", 29.99), ("TRUE", "VIP", "junk", 30.0),
         (" true", "o'rourke", "2024-01-01", 149.99), ("1", "élodie", "2024-01-01 10:00:00.5", 150.0),
         (None, None, None, None)],
        "flag string, seg string, ts string, price double")
    got = df.select(parse_true_flag(F.col("flag")), title_case(F.col("seg")),
                    parse_iso_timestamp(F.col("ts")), price_tier(F.col("price"))).collect()
    assert [r[0] for r in got] == [True, True, False, False, False]
    assert [r[1] for r in got] == ["At-Risk", "Vip", "O'rourke", "Élodie", None]
    assert [r[2] for r in got] == [None, None, dt.datetime(2024, 1, 1),
                                   dt.datetime(2024, 1, 1, 10, 0, 0, 500000), None]
    assert [r[3] for r in got] == ["Budget", "Mid", "Mid", "Premium", None]


def test_ratios_round_half_away_from_zero_once(spark):
    df = spark.createDataFrame([(Decimal("2.01"), 2, Decimal("92.00"), Decimal("200.00")),
                                (Decimal("-0.05"), 2, Decimal("1.00"), Decimal("0.00"))],
                               "total decimal(28,2), n long, m decimal(28,2), r decimal(28,2)")
    got = df.select(money_ratio(F.col("total"), F.col("n")),
                    percent(F.col("m"), F.col("r"))).collect()
    assert got[0][0] == Decimal("1.01") and got[0][1] == Decimal("46.00")
    assert got[1][0] == Decimal("-0.03") and got[1][1] is None


def test_calendar_first_day(spark):
    row = dimensions.dim_date(spark).orderBy("date_key").first()
    assert (row.date_key, row.day_of_week, row.is_weekend, row.week_of_year, row.month_name,
            row.day_name) == (20230101, 0, True, 52, "Jan", "Sun")
    assert dimensions.dim_date(spark).count() == 1096


CUST_DDL = ("customer_id string, email string, first_name string, last_name string, "
            "region string, segment string, signup_date string, is_active boolean, "
            "_loaded_at timestamp_ntz, _source_file string")


def test_segment_loads_a_a_b_a_give_three_versions(spark):
    loads = [("C1", "a@b.co", "Ann", "Lee", "Europe", seg, "2023-01-01", True,
              dt.datetime(2024, m, 1), f"f{m}") for m, seg in
             [(1, "New"), (2, "new"), (3, "VIP"), (4, "New")]]
    dim = dimensions.dim_customers(spark.createDataFrame(loads, CUST_DDL))
    got = dim.orderBy("_valid_from").collect()
    assert [r.segment for r in got] == ["New", "Vip", "New"]
    assert [r._is_current for r in got] == [False, False, True]
    assert got[0]._valid_to == got[1]._valid_from


def test_margin_uses_current_price_and_keeps_unmatched_revenue(spark):
    orders = spark.createDataFrame(
        [order("A", qty=2, rev=180.0, price=100.0, prod="P1"),
         order("B", qty=1, rev=20.0, price=20.0, prod="PX")], ORDER_DDL)
    products = spark.createDataFrame(
        [("P1", "Lamp", "Home", "Light", 110.0, "Mid", "true", "S1", T1, "p1")],
        "product_id string, product_name string, category string, sub_category string, "
        "unit_price double, price_tier string, in_stock string, supplier_id string, "
        "_loaded_at timestamp_ntz, _source_file string")
    customers = spark.createDataFrame(
        [("C1", "a@b.co", "Ann", "Lee", "Europe", "New", "2023-01-01", True, T1, "c1")], CUST_DDL)
    fact = facts.fact_orders(staging.stg_orders(orders), dimensions.dim_customers(customers),
                             dimensions.dim_products(products), dimensions.dim_geography(spark))
    margins = {r.order_id: r.gross_margin for r in fact.collect()}
    assert margins == {"A": Decimal("92.00"), "B": None}
    mart = marts.mart_revenue_kpis(fact, dimensions.dim_date(spark)).collect()
    assert len(mart) == 1 and mart[0].geography_key == 3
    assert (mart[0].total_revenue, mart[0].total_gross_margin, mart[0].gross_margin_pct,
            mart[0].avg_order_value) == (Decimal("200.00"), Decimal("92.00"), Decimal("46.00"),
                                         Decimal("100.00"))


def test_statuses_and_dates_outside_the_mart(spark):
    rows = [order("A", status=None), order("B", status=" Returned "),
            order("C", date="2026-01-01T00:00:00"), order("D")]
    customers = spark.createDataFrame(
        [("C1", "a@b.co", "Ann", "Lee", "Europe", "New", "2023-01-01", True, T1, "c1")], CUST_DDL)
    stg = staging.stg_orders(spark.createDataFrame(rows, ORDER_DDL))
    empty_products = spark.createDataFrame([], "product_id string, product_name string, "
                                           "category string, sub_category string, unit_price double, "
                                           "price_tier string, in_stock string, supplier_id string, "
                                           "_loaded_at timestamp_ntz, _source_file string")
    fact = facts.fact_orders(stg, dimensions.dim_customers(customers),
                             dimensions.dim_products(empty_products), dimensions.dim_geography(spark))
    assert fact.count() == 4
    mart = marts.mart_revenue_kpis(fact, dimensions.dim_date(spark)).collect()
    assert [r.total_orders for r in mart] == [1]


def test_date_key(spark):
    got = spark.range(1).select(date_key(F.lit(dt.date(2024, 2, 29)))).first()[0]
    assert got == 20240229
    assert [f.name for f in RAW_ORDERS_SCHEMA.fields] == ORDER_COLS.split()
