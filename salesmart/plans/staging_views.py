"""The staging models as SQL views, so that any session of the catalog can query them by name.

A catalog view keeps its SQL text, which a DataFrame can't give.  Each view
here equals the function of the same name in :mod:`salesmart.plans.staging`.
``raw`` is a table name or a file relation such as ``parquet.`/path` ``.
"""

from __future__ import annotations

from salesmart.functions.temporal import ISO_DATETIME_PATTERN


def _latest(raw: str, key: str, others: str) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["_loaded_at", *others.split()])
    return (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS newest "
            f"FROM {raw} WHERE {key} IS NOT NULL) WHERE newest = 1")


def _date(column: str) -> str:
    return f"CAST(CASE WHEN {column} RLIKE r'{ISO_DATETIME_PATTERN}' THEN try_cast({column} AS TIMESTAMP_NTZ) END AS DATE)"


def _title(column: str) -> str:
    words = rf"regexp_extract_all(lower(trim({column})), r'([^ \-]+|[ \-]+)', 1)"
    return f"array_join(transform({words}, w -> concat(upper(left(w, 1)), substring(w, 2))), '')"


def stg_orders(raw: str) -> str:
    """The latest valid row of every order, cleaned."""
    latest = _latest(raw, "order_id", "customer_id product_id order_date quantity unit_price discount_pct revenue "
                                      "order_status shipping_region payment_method _source_file")
    return f"""
    SELECT order_id, customer_id, product_id, order_day AS order_date,
           year(order_day) * 10000 + month(order_day) * 100 + day(order_day) AS date_key, quantity,
           try_cast(unit_price AS DECIMAL(18,2)) AS unit_price,
           coalesce(try_cast(discount_pct AS DECIMAL(5,4)), CAST(0 AS DECIMAL(5,4))) AS discount_pct,
           try_cast(revenue AS DECIMAL(18,2)) AS revenue,
           upper(trim(order_status)) AS order_status, upper(trim(shipping_region)) AS shipping_region,
           lower(trim(payment_method)) AS payment_method, CAST(_loaded_at AS TIMESTAMP_NTZ) AS _loaded_at
    FROM (SELECT *, {_date('order_date')} AS order_day FROM ({latest}))
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND revenue > 0 AND quantity > 0"""


def stg_customers(raw: str) -> str:
    """The latest row of every customer whose email is there, cleaned."""
    latest = _latest(raw, "customer_id", "email first_name last_name region segment signup_date is_active _source_file")
    return f"""
    SELECT customer_id, lower(trim(email)) AS email, first AS first_name, last AS last_name,
           concat(first, ' ', last) AS full_name, upper(trim(region)) AS region, {_title('segment')} AS segment,
           {_date('signup_date')} AS signup_date, coalesce(is_active, false) AS is_active,
           CAST(_loaded_at AS TIMESTAMP_NTZ) AS _loaded_at
    FROM (SELECT *, {_title('first_name')} AS first, {_title('last_name')} AS last FROM ({latest}))
    WHERE email IS NOT NULL"""
