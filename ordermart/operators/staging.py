"""The staged order table: cleaned orders with customer and payment facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import money, money_out
from ordermart.functions.tiers import (
    HIGH_VALUE_THRESHOLD, MEDIUM_VALUE_THRESHOLD, value_tier)
from ordermart.operators.cleaning import (
    CLEAN_CUSTOMERS_SQL, CLEAN_ORDERS_SQL, clean_customers, clean_orders)
from ordermart.operators.joins import hot_key_salts, skew_safe_join, task_share
from ordermart.operators.payments import ORDER_PAYMENTS_SQL, order_payments

STAGED_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_customer_date", "order_estimated_delivery_date", "order_date",
    "order_month", "order_year", "delivered_on_time", "delivery_days", "approval_lag_hours",
    "customer_unique_id", "customer_city", "customer_state", "customer_zip_code",
    "order_value", "max_installments", "payment_methods_used", "primary_payment_type",
    "order_value_tier", "raw_loaded_at",
)


def stage_orders(raw_orders: DataFrame, raw_customers: DataFrame, raw_payments: DataFrame,
                 high: float = HIGH_VALUE_THRESHOLD, medium: float = MEDIUM_VALUE_THRESHOLD,
                 probe_hot_keys: bool = True, hot_share: float | None = None) -> DataFrame:
    """Cleaned orders LEFT JOIN cleaned customers LEFT JOIN per-order payments.

    A repeated customer id multiplies its orders (no deduplication); an
    order without a valid payment gets value 0 and NULL payment columns.
    Customer ids holding at least ``hot_share`` of the orders (by default
    about one shuffle task's share) are joined apart, see
    :mod:`ordermart.operators.joins`.
    """
    orders = clean_orders(raw_orders).drop("order_delivered_carrier_date")
    customers = clean_customers(raw_customers)
    salts = {}
    if probe_hot_keys:
        share = hot_share or task_share(orders.sparkSession)
        salts = hot_key_salts(orders.select("customer_id"), "customer_id", share)
    with_customers = skew_safe_join(orders, customers, "customer_id", "left", salts)
    payments = order_payments(raw_payments)
    joined = with_customers.join(payments, "order_id", "left")
    value = F.coalesce(money("total_payment_value"), F.lit(0).cast("decimal(18,2)"))
    return joined.select(
        *STAGED_COLUMNS[:STAGED_COLUMNS.index("order_value")],
        money_out(value).alias("order_value"),
        "max_installments",
        "payment_methods_used",
        "primary_payment_type",
        value_tier(value, high, medium).alias("order_value_tier"),
        "raw_loaded_at",
    )


# Reference SQL (DuckDB) for the staged orders.
STAGE_ORDERS_SQL = f"""
WITH o AS ({CLEAN_ORDERS_SQL}),
c AS ({CLEAN_CUSTOMERS_SQL}),
p AS ({ORDER_PAYMENTS_SQL}),
j AS (
  SELECT o.*, c.customer_unique_id, c.customer_city, c.customer_state, c.customer_zip_code,
         CAST(coalesce(CAST(p.total_payment_value AS DECIMAL(18,2)), 0) AS DECIMAL(18,2)) AS v,
         p.max_installments, p.payment_methods_used, p.primary_payment_type
  FROM o LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN p ON o.order_id = p.order_id
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_customer_date, order_estimated_delivery_date, order_date, order_month,
       order_year, delivered_on_time, delivery_days, approval_lag_hours, customer_unique_id,
       customer_city, customer_state, customer_zip_code, CAST(v AS DOUBLE) AS order_value,
       max_installments, payment_methods_used, primary_payment_type,
       CASE WHEN v >= 500 THEN 'HIGH_VALUE' WHEN v >= 100 THEN 'MEDIUM_VALUE'
            WHEN v > 0 THEN 'LOW_VALUE' ELSE 'ZERO_VALUE' END AS order_value_tier,
       raw_loaded_at
FROM j
"""
