"""Data-quality checks: each returns a DataFrame of violations (empty when clean)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import (TOTAL, char_length, is_malformed_email, net_revenue,
                                 price_tier, to_money, trim_lower, trim_upper)
from salesmart.operators import latest_per_key
from salesmart.plans.dimensions import (DIM_CUSTOMERS_CTE, DIM_PRODUCTS_CTE, GEOGRAPHY_CTE,
                                        calendar_cte, current_versions)
from salesmart.plans.marts import COUNTED_SQL, is_counted
from salesmart.plans.staging import (LATEST_CUSTOMER_ROWS_CTE, LATEST_ORDER_ROWS_CTE,
                                     STAGED_ORDERS_CTE, order_is_valid)
from salesmart.schemas import MAX_LENGTHS, REQUIRED_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_required_columns(feeds: dict[str, DataFrame]) -> DataFrame:
    """NULLs in required columns and over-long text, one row per (table, column, rule).

    Each table is scanned once: every rule is one conditional count in a
    single aggregate, and the counts are then unpivoted.
    """
    out = []
    for table, df in feeds.items():
        rules: list[tuple[str, str, Column]] = []
        rules += [(c, "not_null", F.count_if(F.col(c).isNull()))
                  for c in REQUIRED_COLUMNS.get(table, [])]
        rules += [(c, "max_length", F.count_if(char_length(F.col(c)) > n))
                  for c, n in MAX_LENGTHS.get(table, {}).items()]
        counts = df.agg(*[expr.alias(f"v{i}") for i, (_, _, expr) in enumerate(rules)])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                     F.col(f"v{i}").cast("bigint").alias("violations"))
            for i, (c, rule, _) in enumerate(rules)]))
        out.append(counts.select(F.lit(table).alias("table_name"), stacked.alias("r"))
                   .select("table_name", "r.column_name", "r.rule", "r.violations"))
    return _union(out)


def _repeats(df: DataFrame, relation: str, key: str) -> DataFrame:
    return (df.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("occurrences"))
              .filter(F.col("occurrences") > 1)
              .select(F.lit(relation).alias("relation"), F.lit(key).alias("key_column"),
                      F.col("__k").cast("string").alias("key_value"), "occurrences"))


def check_unique_keys(build) -> DataFrame:
    """Key values that occur more than once in the built relations."""
    return _union([
        _repeats(build.dim_date, "dim_date", "date_key"),
        _repeats(build.dim_geography, "dim_geography", "geography_key"),
        _repeats(build.dim_geography, "dim_geography", "region"),
        _repeats(build.dim_customers, "dim_customers", "customer_key"),
        _repeats(build.dim_products, "dim_products", "product_key"),
        _repeats(current_versions(build.dim_customers), "dim_customers", "customer_id"),
        _repeats(current_versions(build.dim_products), "dim_products", "product_id"),
        _repeats(build.stg_customers, "stg_customers", "customer_id"),
        _repeats(build.fact_orders, "fact_orders", "order_id"),
    ])


def _orphans(fact: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    # Count fact rows per key value first, so only distinct values meet the parent.
    per = fact.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("fact_rows"))
    parents = parent.select(F.col(parent_key).alias("__pk")).distinct()
    return per.join(parents, per[key] == parents["__pk"], "left_anti").select(
        F.lit(key).alias("key_column"), F.col(key).cast("bigint").alias("key_value"), "fact_rows")


def check_fact_references(build) -> DataFrame:
    """Non-NULL fact foreign keys with no dimension row."""
    fact = build.fact_orders
    return _union([
        _orphans(fact, "customer_key", build.dim_customers, "customer_key"),
        _orphans(fact, "product_key", build.dim_products, "product_key"),
        _orphans(fact, "date_key", build.dim_date, "date_key"),
        _orphans(fact, "geography_key", build.dim_geography, "geography_key"),
    ])


def check_event_references(events: DataFrame, customers: DataFrame,
                           products: DataFrame) -> DataFrame:
    """Event product and customer ids matching no dimension member (the marker included).

    Events are counted per id first (one account can hold a large share of
    all events), so only distinct ids are compared with the dimensions.
    """
    def orphan(col: str, dim: DataFrame) -> DataFrame:
        per = events.filter(F.col(col).isNotNull()).groupBy(col).agg(
            F.count(F.lit(1)).alias("events"))
        ids = dim.select(F.col(col).alias("__id")).distinct()
        return per.join(ids, per[col] == ids["__id"], "left_anti").select(
            F.lit(col).alias("key_column"), F.col(col).alias("key_value"), "events")
    return orphan("product_id", products).unionByName(orphan("customer_id", customers))


def check_emails(latest_customers: DataFrame) -> DataFrame:
    """Customers whose latest email is missing or malformed."""
    email = trim_lower(F.col("email"))
    problem = F.when(email.isNull(), F.lit("missing")) \
        .when(is_malformed_email(email), F.lit("malformed"))
    return latest_customers.select("customer_id", email.alias("email"),
                                   problem.alias("problem")).filter(F.col("problem").isNotNull())


def _scd2_findings(dim: DataFrame, dimension: str, key: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy("_valid_from")
    rows = dim.select(key, "_valid_from", "_valid_to", "_is_current",
                      F.lag("_valid_to").over(w).alias("__prev_to"),
                      F.row_number().over(w).alias("__n"))
    flag = rows.filter(~F.col("_is_current").eqNullSafe(F.col("_valid_to").isNull())) \
        .select(key, F.lit("current_flag").alias("problem"), "_valid_from")
    overlap = rows.filter((F.col("__n") > 1) & (F.col("__prev_to").isNull()
                                                | (F.col("__prev_to") > F.col("_valid_from")))) \
        .select(key, F.lit("overlap").alias("problem"), "_valid_from")
    gap = rows.filter((F.col("__n") > 1) & (F.col("__prev_to") < F.col("_valid_from"))) \
        .select(key, F.lit("gap").alias("problem"), "_valid_from")
    empty = rows.filter(F.col("_valid_to") <= F.col("_valid_from")) \
        .select(key, F.lit("empty_interval").alias("problem"), "_valid_from")
    current = dim.groupBy(key).agg(F.count_if(F.col("_is_current")).alias("__c")) \
        .filter(F.col("__c") != 1) \
        .select(key, F.lit("current_count").alias("problem"),
                F.lit(None).cast("timestamp_ntz").alias("_valid_from"))
    return _union([current, flag, overlap, gap, empty]).select(
        F.lit(dimension).alias("dimension"), F.col(key).alias("natural_key"), "problem",
        "_valid_from")


def check_scd2_validity(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Type 2 integrity findings of both dimensions."""
    return _scd2_findings(customers, "dim_customers", "customer_id").unionByName(
        _scd2_findings(products, "dim_products", "product_id"))


def check_revenue_consistency(stg_orders: DataFrame) -> DataFrame:
    """Staged orders whose revenue differs from price x quantity x (1 - discount)."""
    expected = net_revenue(F.col("unit_price"), F.col("quantity"), F.col("discount_pct"))
    rows = stg_orders.select("order_id", "revenue", expected.alias("expected_revenue"))
    return rows.filter(F.col("expected_revenue").isNull()
                       | (F.col("expected_revenue") != F.col("revenue"))) \
        .withColumn("difference", (F.col("revenue") - F.col("expected_revenue")).cast("decimal(18,2)"))


def check_price_tier_consistency(product_feed: DataFrame) -> DataFrame:
    """Product loads whose tier label disagrees with the tier their price implies."""
    expected = price_tier(F.col("unit_price"))
    return product_feed.select("product_id", "_loaded_at", "unit_price", "price_tier",
                               expected.alias("expected_tier")) \
        .filter(~F.trim(F.col("price_tier")).eqNullSafe(F.col("expected_tier")))


def unmatched_order_references(build) -> DataFrame:
    """Staged orders (and revenue) losing their customer, product, region or calendar match.

    The fact already resolved every reference, so one aggregate over it
    counts all four; the calendar is broadcast (its size is set by its range).
    """
    cal = F.broadcast(build.dim_date.select(F.col("date_key").alias("__dk"),
                                            F.lit(True).alias("__in_cal")))
    fact = build.fact_orders
    rows = fact.join(cal, fact["date_key"] == cal["__dk"], "left")
    lost = {
        "customer": F.col("customer_key").isNull(),
        "product": F.col("product_key").isNull(),
        "geography": F.col("geography_key").isNull(),
        "date": F.col("__in_cal").isNull(),
    }
    aggs = []
    for name, cond in lost.items():
        aggs += [F.count_if(cond).alias(f"{name}_n"),
                 F.coalesce(F.sum(F.when(cond, F.col("revenue"))), F.lit(0)).cast(TOTAL)
                 .alias(f"{name}_r")]
    counts = rows.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("reference"), F.col(f"{name}_n").alias("unmatched_orders"),
                 F.col(f"{name}_r").alias("unmatched_revenue")) for name in lost]))
    return counts.select(stacked.alias("r")).select("r.*")


def region_alias_report(order_feed: DataFrame, geography: DataFrame) -> DataFrame:
    """Spellings of shipping regions that match no geography row, with their staged orders.

    ``staged_region`` is the form that an alias has to map.  Orders without a
    region are left out, since no alias can help them.
    """
    spelled = latest_per_key(order_feed, ["order_id"]).filter(order_is_valid() & F.col("shipping_region").isNotNull()) \
        .groupBy("shipping_region").agg(
            F.count("*").alias("total_orders"), F.sum(to_money(F.col("revenue"))).cast(TOTAL).alias("total_revenue")) \
        .withColumn("staged_region", trim_upper(F.col("shipping_region")))
    known = F.broadcast(geography.select(F.upper("region").alias("staged_region")))
    return spelled.join(known, "staged_region", "left_anti").select(
        "shipping_region", "staged_region", "total_orders", "total_revenue")


def order_rules() -> list[tuple[str, Column]]:
    """Staging's validity rules in the order they are reported, each as a failure test."""
    return [
        ("missing_customer", F.col("customer_id").isNull()),
        ("missing_product", F.col("product_id").isNull()),
        ("bad_revenue", F.col("revenue").isNull() | (F.col("revenue") <= 0)),
        ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
    ]


def orders_dropped_by_staging(order_feed: DataFrame) -> DataFrame:
    """Every raw order staging drops, with the first rule its latest row fails.

    One aggregate per order finds both the latest row and whether any row of
    the order passes every rule (combined map-side before the shuffle).
    """
    others = [c for c in order_feed.columns if c not in ("order_id", "_loaded_at")]
    valid = order_is_valid()
    per = order_feed.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max(F.struct("_loaded_at", *others)).alias("__l"),
        F.max(F.coalesce(valid, F.lit(False))).alias("older_valid"))
    latest = per.select("order_id", "older_valid", "__l.*")
    rules = order_rules()
    reason = reduce(lambda acc, rule: acc.when(rule[1], F.lit(rule[0])), rules[1:],
                    F.when(rules[0][1], F.lit(rules[0][0])))
    return latest.select("order_id", reason.alias("reason"), "older_valid", "_loaded_at") \
        .filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _required_columns_sql() -> str:
    parts = []
    for table, cols in REQUIRED_COLUMNS.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
                         f"count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {table}")
    for table, cols in MAX_LENGTHS.items():
        for c, n in cols.items():
            parts.append(f"SELECT '{table}', '{c}', 'max_length', "
                         f"count(*) FILTER (WHERE length({c}) > {n}) FROM {table}")
    return "\nUNION ALL ".join(parts)


CHECK_REQUIRED_COLUMNS_SQL = _required_columns_sql()

CHECK_EMAILS_SQL = "WITH " + LATEST_CUSTOMER_ROWS_CTE + """
SELECT customer_id, email, problem FROM (
    SELECT customer_id, lower(trim(email)) AS email,
           CASE WHEN email IS NULL THEN 'missing'
                WHEN NOT regexp_full_match(lower(trim(email)), '[^@ ]+@[^@ ]+[.][^@ ]+')
                THEN 'malformed' END AS problem
    FROM latest_customer_rows)
WHERE problem IS NOT NULL"""

CHECK_REVENUE_CONSISTENCY_SQL = "WITH " + STAGED_ORDERS_CTE + """
SELECT order_id, revenue, expected_revenue,
       CAST(revenue - expected_revenue AS DECIMAL(18,2)) AS difference FROM (
    SELECT order_id, revenue,
           CAST(round(unit_price * quantity * (1 - discount_pct), 2) AS DECIMAL(18,2))
               AS expected_revenue
    FROM stg_orders)
WHERE expected_revenue IS NULL OR expected_revenue <> revenue"""

CHECK_PRICE_TIER_CONSISTENCY_SQL = """
SELECT product_id, _loaded_at, unit_price, price_tier, expected_tier FROM (
    SELECT *, CASE WHEN unit_price < 30 THEN 'Budget' WHEN unit_price < 150 THEN 'Mid'
                   WHEN unit_price >= 150 THEN 'Premium' END AS expected_tier
    FROM product_feed)
WHERE trim(price_tier) IS DISTINCT FROM expected_tier"""

ORDERS_DROPPED_BY_STAGING_SQL = "WITH " + LATEST_ORDER_ROWS_CTE + """,
valid AS (SELECT order_id, bool_or(customer_id IS NOT NULL AND product_id IS NOT NULL
                               AND revenue > 0 AND quantity > 0)
                   AS older_valid
          FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT l.order_id, r.reason, coalesce(v.older_valid, false) AS older_valid, l._loaded_at
FROM latest_order_rows l
JOIN valid v ON v.order_id = l.order_id
CROSS JOIN LATERAL (SELECT CASE
        WHEN l.customer_id IS NULL THEN 'missing_customer'
        WHEN l.product_id IS NULL THEN 'missing_product'
        WHEN l.revenue IS NULL OR NOT l.revenue > 0 THEN 'bad_revenue'
        WHEN l.quantity IS NULL OR l.quantity <= 0 THEN 'bad_quantity' END AS reason) r
WHERE r.reason IS NOT NULL"""

STAR_CTES = ",".join([STAGED_ORDERS_CTE, DIM_CUSTOMERS_CTE, DIM_PRODUCTS_CTE, GEOGRAPHY_CTE,
                      calendar_cte()])

UNMATCHED_ORDER_REFERENCES_SQL = "WITH " + STAR_CTES + """,
flags AS (
    SELECT o.revenue,
           NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c._is_current
                       AND c.customer_id = o.customer_id) AS customer,
           NOT EXISTS (SELECT 1 FROM dim_products p WHERE p._is_current
                       AND p.product_id = o.product_id) AS product,
           NOT EXISTS (SELECT 1 FROM dim_geography g WHERE upper(g.region) = o.shipping_region)
               AS geography,
           NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = o.date_key) AS date
    FROM stg_orders o)
SELECT 'customer' AS reference, count(*) FILTER (WHERE customer) AS unmatched_orders,
       CAST(coalesce(sum(revenue) FILTER (WHERE customer), 0) AS DECIMAL(28,2)) AS unmatched_revenue
FROM flags
UNION ALL SELECT 'product', count(*) FILTER (WHERE product),
       CAST(coalesce(sum(revenue) FILTER (WHERE product), 0) AS DECIMAL(28,2)) FROM flags
UNION ALL SELECT 'geography', count(*) FILTER (WHERE geography),
       CAST(coalesce(sum(revenue) FILTER (WHERE geography), 0) AS DECIMAL(28,2)) FROM flags
UNION ALL SELECT 'date', count(*) FILTER (WHERE date),
       CAST(coalesce(sum(revenue) FILTER (WHERE date), 0) AS DECIMAL(28,2)) FROM flags"""


REGION_ALIAS_REPORT_SQL = "WITH " + LATEST_ORDER_ROWS_CTE + "," + GEOGRAPHY_CTE + """
SELECT shipping_region, upper(trim(shipping_region)) AS staged_region, count(*) AS total_orders,
       CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_revenue
FROM latest_order_rows
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND revenue > 0 AND quantity > 0
  AND upper(trim(shipping_region)) NOT IN (SELECT upper(region) FROM dim_geography)
GROUP BY shipping_region"""


def _scd2_validity_sql(dim: str, key: str) -> str:
    return f"""
    SELECT '{dim}' AS dimension, {key} AS natural_key, 'current_count' AS problem,
           CAST(NULL AS TIMESTAMP) AS _valid_from
    FROM {dim} GROUP BY {key} HAVING count(*) FILTER (WHERE _is_current) <> 1
    UNION ALL
    SELECT '{dim}', {key}, problem, _valid_from FROM (
        SELECT {key}, _valid_from, _valid_to, _is_current,
               lag(_valid_to) OVER (PARTITION BY {key} ORDER BY _valid_from) AS prev_to,
               row_number() OVER (PARTITION BY {key} ORDER BY _valid_from) AS n
        FROM {dim}) r,
    LATERAL (SELECT 'current_flag' AS problem WHERE _is_current IS DISTINCT FROM (_valid_to IS NULL)
             UNION ALL SELECT 'overlap' WHERE n > 1 AND (prev_to IS NULL OR prev_to > _valid_from)
             UNION ALL SELECT 'gap' WHERE n > 1 AND prev_to < _valid_from
             UNION ALL SELECT 'empty_interval' WHERE _valid_to <= _valid_from)"""


CHECK_SCD2_VALIDITY_SQL = ("WITH " + DIM_CUSTOMERS_CTE + "," + DIM_PRODUCTS_CTE + "\n"
                           + _scd2_validity_sql("dim_customers", "customer_id")
                           + "\nUNION ALL" + _scd2_validity_sql("dim_products", "product_id"))
