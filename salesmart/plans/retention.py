"""Customer retention: who comes back in the months after a first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import percent
from salesmart.plans.build import StarBuild
from salesmart.plans.dimensions import CALENDAR_START, DIM_CUSTOMERS_CTE
from salesmart.plans.marts import COUNTED_SQL, counted_orders, percent_sql
from salesmart.plans.staging import STAGED_ORDERS_CTE

RETENTION_AS_OF = "2024-12-31"


def customer_retention_by_cohort(stg_orders: DataFrame, customers: DataFrame, as_of: str = RETENTION_AS_OF,
                                 start: str = CALENDAR_START) -> DataFrame:
    """Per month of first order and month since: the cohort's size and how many customers ordered.

    Orders are read once: each customer becomes the set of months with a
    counted order from ``start`` through ``as_of``.  Orders of customers that
    the dimension doesn't know are left out.  Months in which nobody of a
    cohort ordered have a row with 0.
    """
    # Months are numbered from the first one, so a customer's set stays small.
    since_start = F.months_between(F.trunc("order_date", "month"), F.trunc(F.lit(start), "month")).cast("int")
    last = F.months_between(F.trunc(F.lit(as_of), "month"), F.trunc(F.lit(start), "month")).cast("int")
    dated = counted_orders(stg_orders).where(F.col("order_date").between(F.lit(start).cast("date"), F.lit(as_of).cast("date")))
    active = dated.groupBy("customer_id").agg(F.collect_set(since_start).alias("months"))
    known = active.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    # Many customers share a pattern of months; each pattern is taken apart once.
    patterns = known.groupBy(F.array_sort("months").alias("months")).agg(F.count("*").alias("customers"))
    counts = patterns.select(F.element_at("months", 1).alias("cohort"), F.explode("months").alias("month"), "customers").groupBy(
        "cohort", "month").agg(F.sum("customers").alias("active"))
    cohorts = counts.where(F.col("cohort") == F.col("month")).select("cohort", F.col("active").alias("customers"))
    grid = cohorts.withColumn("month", F.explode(F.sequence("cohort", last)))
    filled = grid.join(counts, ["cohort", "month"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return filled.select(
        F.add_months(F.trunc(F.lit(start), "month"), F.col("cohort")).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"), "customers", F.col("active").alias("active_customers"),
        percent(F.col("active"), F.col("customers"), unit=1).alias("retention_pct"))


def customer_retention_by_cohort_job(spark: SparkSession, root: str) -> DataFrame:
    build = StarBuild.from_feeds(spark, root)
    return customer_retention_by_cohort(build.stg_orders, build.dim_customers)


# Reference SQL (DuckDB).
CUSTOMER_RETENTION_BY_COHORT_SQL = "WITH " + STAGED_ORDERS_CTE + "," + DIM_CUSTOMERS_CTE + f""",
active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM stg_orders
    WHERE {COUNTED_SQL} AND order_date BETWEEN DATE '{CALENDAR_START}' AND DATE '{RETENTION_AS_OF}'
      AND customer_id IN (SELECT customer_id FROM dim_customers)),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS customers FROM cohorts GROUP BY 1),
grid AS (
    SELECT cohort_month, customers, CAST(m AS DATE) AS month
    FROM sizes, range(CAST(cohort_month AS TIMESTAMP), TIMESTAMP '{RETENTION_AS_OF}', INTERVAL 1 MONTH) AS t(m)),
counted AS (
    SELECT g.cohort_month, CAST(datediff('month', g.cohort_month, g.month) AS INTEGER) AS months_since, g.customers,
           count(a.customer_id) AS active_customers
    FROM grid g LEFT JOIN (SELECT * FROM active JOIN cohorts USING (customer_id)) a
        ON a.cohort_month = g.cohort_month AND a.month = g.month
    GROUP BY ALL)
SELECT *, {percent_sql('active_customers', 'customers', 1)} AS retention_pct FROM counted"""
