"""KPIs per month, quarter and year for regions, region groups and the whole shop.

Orders, revenue and margin of a quarter are sums over the monthly mart, but
its customers are not: one who orders in three months is still one customer.
The build therefore stores, beside the mart, where and when each customer
ordered.  That row is an exact set, its size is bounded by the calendar and the
geography, and every coarser count comes from it without reading orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import TOTAL
from salesmart.plans.dimensions import calendar_cte
from salesmart.plans.facts import FACT_ORDERS_CTE
from salesmart.plans.marts import COUNTED_SQL, counted_orders, in_calendar

PERIODS = ("month", "quarter", "year")
CELL = ["period_type", "period_start", "area_type", "area"]


def _month_start() -> Column:
    return F.make_date(F.col("year"), F.col("month"), F.lit(1))


def _with_areas(df: DataFrame, geography: DataFrame) -> DataFrame:
    """Add region and region group; the geography has a fixed size and is broadcast."""
    return df.join(F.broadcast(geography.select("geography_key", "region", "region_group")), "geography_key", "left")


def _cells(month: Column, region: Column, region_group: Column) -> Column:
    """The nine period and area pairs that a month in a region belongs to."""
    areas = {"region": region, "region_group": region_group, "all": F.lit("All")}
    return F.array(*(
        F.struct(F.lit(period).alias("period_type"), F.trunc(month, period).alias("period_start"),
                 F.lit(kind).alias("area_type"), area.alias("area"))
        for period in PERIODS for kind, area in areas.items()))


def customer_activity(fact: DataFrame, calendar: DataFrame, geography: DataFrame) -> DataFrame:
    """One row per customer with the distinct months and regions of its counted orders."""
    rows = _with_areas(in_calendar(counted_orders(fact), calendar), geography)
    return rows.filter(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.collect_set(F.struct(_month_start().alias("month"), "region", "region_group")).alias("active"))


def kpis_by_period_and_area(mart: DataFrame, activity: DataFrame, geography: DataFrame) -> DataFrame:
    """Exact orders, customers, revenue and margin per period and area.

    ``mart`` holds the monthly KPIs per geography, ``activity`` the rows of
    :func:`customer_activity`.  Orders without a known region have a NULL area
    and count in ``All``.
    """
    sums = _with_areas(mart, geography).select(
        F.inline(_cells(_month_start(), F.col("region"), F.col("region_group"))),
        "total_orders", "total_revenue", "total_gross_margin")
    # Each customer names a cell once, so counting rows counts customers.
    cells = F.array_distinct(F.flatten(F.transform(
        "active", lambda a: _cells(a["month"], a["region"], a["region_group"]))))
    customers = activity.select(F.inline(cells)).groupBy(*CELL).agg(F.count("*").alias("unique_customers"))
    return sums.unionByName(customers, allowMissingColumns=True).groupBy(*CELL).agg(
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("unique_customers"), F.lit(0)).alias("unique_customers"),
        F.sum("total_revenue").cast(TOTAL).alias("total_revenue"),
        F.sum("total_gross_margin").cast(TOTAL).alias("total_gross_margin"))


# Reference SQL (DuckDB): every count taken from the orders themselves.
KPIS_BY_PERIOD_AND_AREA_SQL = "WITH " + FACT_ORDERS_CTE + "," + calendar_cte() + f""",
counted AS (
    SELECT f.*, d.full_date, g.region, g.region_group
    FROM fact_orders f JOIN dim_date d ON f.date_key = d.date_key
    LEFT JOIN dim_geography g ON f.geography_key = g.geography_key
    WHERE {COUNTED_SQL})
""" + "\nUNION ALL\n".join(f"""
SELECT '{period}' AS period_type, CAST(date_trunc('{period}', full_date) AS DATE) AS period_start,
       '{kind}' AS area_type, {area} AS area, count(*) AS total_orders,
       count(DISTINCT customer_key) AS unique_customers,
       CAST(sum(revenue) AS DECIMAL(28,2)) AS total_revenue,
       CAST(sum(gross_margin) AS DECIMAL(28,2)) AS total_gross_margin
FROM counted GROUP BY ALL""" for period in PERIODS
    for kind, area in (("region", "region"), ("region_group", "region_group"), ("all", "'All'")))
