"""Monthly KPI marts over counted orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import TOTAL, money_ratio, percent
from salesmart.plans.dimensions import calendar_cte
from salesmart.plans.facts import FACT_AS_OF_CTE, FACT_ORDERS_CTE

# Order statuses whose orders are not counted in any measure.
UNCOUNTED_STATUSES = ("RETURNED", "CANCELLED")

MART_COLUMNS = [
    "year", "quarter", "month", "month_name", "geography_key", "total_orders",
    "unique_customers", "total_revenue", "total_gross_margin", "avg_order_value",
    "gross_margin_pct", "total_units_sold",
]


def is_counted(status: Column | None = None) -> Column:
    """A counted order: status present and neither RETURNED nor CANCELLED."""
    s = F.col("order_status") if status is None else status
    return s.isNotNull() & ~s.isin(*UNCOUNTED_STATUSES)


def counted_orders(fact: DataFrame) -> DataFrame:
    """Fact rows that count towards revenue."""
    return fact.filter(is_counted())


def in_calendar(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows joined to their calendar day; NULL and out-of-range dates drop.

    The calendar's size is set by its date range, so it is broadcast.
    """
    cal = F.broadcast(calendar.select("date_key", "year", "quarter", "month", "month_name"))
    return fact.join(cal, "date_key", "inner")


def order_measures(total_orders: Column) -> list[Column]:
    """Revenue, margin and units sums with the two ratio KPIs derived from them."""
    return [
        total_orders.alias("total_orders"),
        F.sum("revenue").cast(TOTAL).alias("total_revenue"),
        F.sum("gross_margin").cast(TOTAL).alias("total_gross_margin"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
    ]


def with_ratios(df: DataFrame) -> DataFrame:
    """Add avg_order_value and gross_margin_pct from the summed columns."""
    return df.withColumn("avg_order_value", money_ratio(F.col("total_revenue"),
                                                        F.col("total_orders"))) \
             .withColumn("gross_margin_pct", percent(F.col("total_gross_margin"),
                                                     F.col("total_revenue")))


def mart_revenue_kpis(fact: DataFrame, calendar: DataFrame,
                      customer: str = "customer_key") -> DataFrame:
    """Month x geography KPIs over counted orders in the calendar, sorted by period.

    The fact holds one row per order_id, so total_orders is a plain count;
    only customers need a distinct count.  ``customer`` names the column
    whose distinct non-NULL values are counted as customers.
    """
    rows = in_calendar(counted_orders(fact), calendar)
    grouped = rows.groupBy("year", "quarter", "month", "month_name", "geography_key").agg(
        *order_measures(F.count("order_id")),
        F.count_distinct(F.col(customer)).alias("unique_customers"))
    return sort_by_period(with_ratios(grouped).select(*MART_COLUMNS))


def sort_by_period(df: DataFrame) -> DataFrame:
    """Rows by year, month and geography_key (NULL last)."""
    return df.orderBy("year", "month", F.asc_nulls_last("geography_key"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  Ratios use integer rounding half away from zero.

def half_away_sql(a: str, b: str) -> str:
    """DuckDB: ``a / b`` rounded half away from zero for whole numbers a, b."""
    return (f"(CASE WHEN ({b}) <> 0 THEN sign({a}) * sign({b}) * "
            f"((2 * abs(CAST({a} AS HUGEINT)) + abs(CAST({b} AS HUGEINT))) "
            f"// (2 * abs(CAST({b} AS HUGEINT)))) END)")


def money_ratio_sql(total: str, count: str) -> str:
    return f"CAST({half_away_sql(f'CAST(({total}) * 100 AS HUGEINT)', count)} / 100 AS DECIMAL(18,2))"


def percent_sql(part: str, whole: str, unit: int = 100) -> str:
    a = f"CAST(({part}) * {unit} AS HUGEINT) * 10000"
    b = f"CAST(({whole}) * {unit} AS HUGEINT)"
    return f"CAST({half_away_sql(a, b)} / 100 AS DECIMAL(18,2))"


COUNTED_SQL = "order_status IS NOT NULL AND order_status NOT IN ('RETURNED', 'CANCELLED')"


def mart_sql(fact_cte: str, fact: str, customer: str) -> str:
    return "WITH " + fact_cte + "," + calendar_cte() + f""",
mart_base AS (
    SELECT d.year, d.quarter, d.month, d.month_name, f.geography_key,
           count(DISTINCT f.order_id) AS total_orders,
           count(DISTINCT f.{customer}) AS unique_customers,
           CAST(sum(f.revenue) AS DECIMAL(28,2)) AS total_revenue,
           CAST(sum(f.gross_margin) AS DECIMAL(28,2)) AS total_gross_margin,
           CAST(sum(f.quantity) AS BIGINT) AS total_units_sold
    FROM {fact} f JOIN dim_date d ON f.date_key = d.date_key
    WHERE {COUNTED_SQL}
    GROUP BY ALL)
SELECT year, quarter, month, month_name, geography_key, total_orders, unique_customers,
       total_revenue, total_gross_margin,
       {money_ratio_sql('total_revenue', 'total_orders')} AS avg_order_value,
       {percent_sql('total_gross_margin', 'total_revenue')} AS gross_margin_pct,
       total_units_sold
FROM mart_base ORDER BY year, month, geography_key NULLS LAST"""


MART_REVENUE_KPIS_SQL = mart_sql(FACT_ORDERS_CTE, "fact_orders", "customer_key")
MART_REVENUE_KPIS_AS_OF_SQL = mart_sql(FACT_AS_OF_CTE, "fact_as_of_wide", "version_customer_id")
