"""Referential and duplicate checks between the raw, cleaned and staged tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import money, money_out
from ordermart.functions.text import trim_spaces
from ordermart.functions.times import hour_boundaries
from ordermart.operators.cleaning import clean_orders, valid_payments
from ordermart.operators.joins import hot_key_salts, skew_safe_join, task_share


def _raw_order_ids(raw_orders: DataFrame) -> DataFrame:
    """Distinct trimmed order ids of every raw row, kept or dropped by cleaning."""
    return (raw_orders.select(trim_spaces("order_id").alias("order_id"))
            .filter(F.col("order_id").isNotNull()).distinct())


def orphan_payments(raw_payments: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Valid payments whose order id never arrived, aggregated per id before the anti join."""
    per_order = valid_payments(raw_payments).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        money_out(F.sum(money("payment_value"))).alias("payment_total"))
    return per_order.join(_raw_order_ids(raw_orders), "order_id", "left_anti")


def orphan_reviews(raw_reviews: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Review rows whose trimmed order id matches no order that cleaning keeps.

    So a review is an orphan when its order never arrived, when all rows of its
    order are unusable, and when its own order id is missing or blank.
    """
    reviews = raw_reviews.select("review_id", "order_id", "review_score",
                                 trim_spaces("order_id").alias("_key"))
    ids = clean_orders(raw_orders).select(F.col("order_id").alias("_key")).distinct()
    return reviews.join(ids, "_key", "left_anti").drop("_key")


def orphan_orders(cleaned_orders: DataFrame, cleaned_customers: DataFrame,
                  hot_share: float | None = None) -> DataFrame:
    """Cleaned (order, customer) pairs whose customer id matches no cleaned customer row.

    Pairs are counted before the anti join, and hot customer ids are salted.
    """
    pairs = cleaned_orders.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("rows"))
    share = hot_share or task_share(cleaned_orders.sparkSession)
    salts = hot_key_salts(cleaned_orders.select("customer_id"), "customer_id", share)
    return skew_safe_join(pairs, cleaned_customers, "customer_id", "left_anti", salts).select(
        "order_id", "customer_id", "rows")


def duplicate_customer_ids(cleaned_customers: DataFrame, cleaned_orders: DataFrame) -> DataFrame:
    """Customer ids on several cleaned customer rows, with versions and orders affected."""
    versions = cleaned_customers.groupBy(
        "customer_id", "customer_unique_id", "customer_city", "customer_state", "customer_zip_code"
    ).agg(F.count(F.lit(1)).alias("n"))
    dupes = versions.groupBy("customer_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_versions"),
    ).filter((F.col("rows") > 1) & F.col("customer_id").isNotNull())
    orders = cleaned_orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders_affected"))
    return dupes.join(orders, "customer_id", "left").select(
        "customer_id", "rows", "distinct_versions",
        F.coalesce("orders_affected", F.lit(0)).cast("bigint").alias("orders_affected"))


def duplicate_raw_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, repeated groups and extra rows (NULL equals NULL).

    Identical rows collapse in the map-side partial aggregation, so a row
    repeated very often does not load one task.
    """
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(groups.agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_if(F.col("n") > 1).alias("repeated_groups"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows", "repeated_groups",
                 (F.col("rows") - F.col("distinct_rows")).alias("extra_rows")))
    return reduce(DataFrame.unionByName, parts)


def payment_reconciliation(payments: DataFrame, staged: DataFrame) -> DataFrame:
    """Each order's valid payment total against its staged order value."""
    staged_per_order = staged.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.min(money("order_value")).alias("_lo"),
        F.max(money("order_value")).alias("_hi"),
    )
    joined = payments.join(staged_per_order, "order_id", "left")
    rows = F.coalesce("staged_rows", F.lit(0)).cast("bigint")
    status = (F.when(rows == 0, "orphan_payment")
              .when((F.col("_lo") == F.col("_hi")) & (F.col("_lo") == money("total_payment_value")),
                    "match")
              .otherwise("mismatch"))
    return joined.select(
        "order_id", F.col("total_payment_value").alias("payments_total"),
        rows.alias("staged_rows"), money_out("_hi").alias("staged_value"), status.alias("status"))


def order_value_tiers(staged: DataFrame) -> DataFrame:
    """Rows, total and value range per value tier."""
    return staged.groupBy("order_value_tier").agg(
        F.count(F.lit(1)).alias("orders"),
        money_out(F.sum(money("order_value"))).alias("total_value"),
        F.min("order_value").alias("min_value"),
        F.max("order_value").alias("max_value"),
    )


def order_lifecycle_lags(cleaned_orders: DataFrame) -> DataFrame:
    """Per purchase month: median hour lags between order milestones, negatives apart.

    Lags count hour boundaries crossed: purchase to approval, approval to
    carrier hand-over, hand-over to delivery.  Medians use non-negative
    lags only; rows with any negative lag are counted in ``negative_lag_rows``.
    """
    lags = {
        "approval": hour_boundaries("order_purchase_timestamp", "order_approved_at"),
        "carrier": hour_boundaries("order_approved_at", "order_delivered_carrier_date"),
        "delivery": hour_boundaries("order_delivered_carrier_date", "order_delivered_customer_date"),
    }
    rows = cleaned_orders.filter(F.col("order_month").isNotNull()).select(
        "order_month", *[v.alias(k) for k, v in lags.items()])
    return rows.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("order_rows"),
        *[F.median(F.when(F.col(k) >= 0, F.col(k))).alias(f"median_{k}_hours") for k in lags],
        F.count_if(F.greatest(*[F.col(k) < 0 for k in lags])).alias("negative_lag_rows"),
    )


def order_status_by_month(cleaned_orders: DataFrame) -> DataFrame:
    """Distinct orders and rows per purchase month and normalized status."""
    return cleaned_orders.groupBy("order_month", "order_status").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("order_rows"),
    )


# Reference SQL (DuckDB).  {clean_orders}, {clean_customers}, {order_payments} and {staged}
# are the corresponding reference queries.
ORPHAN_PAYMENTS_SQL = """
SELECT trim(order_id, ' ') AS order_id, count(*) AS payment_rows,
       CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS payment_total
FROM raw_payments p
WHERE order_id IS NOT NULL AND payment_value > 0
  AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE trim(o.order_id, ' ') = trim(p.order_id, ' '))
GROUP BY 1
"""

ORPHAN_REVIEWS_SQL = """
WITH co AS ({clean_orders})
SELECT review_id, order_id, review_score FROM raw_reviews r
WHERE NOT EXISTS (SELECT 1 FROM co WHERE co.order_id = trim(r.order_id, ' '))
"""

ORPHAN_ORDERS_SQL = """
WITH co AS ({clean_orders}), cc AS ({clean_customers})
SELECT order_id, customer_id, count(*) AS rows FROM co
WHERE NOT EXISTS (SELECT 1 FROM cc WHERE cc.customer_id = co.customer_id)
GROUP BY order_id, customer_id
"""

DUPLICATE_CUSTOMER_IDS_SQL = """
WITH co AS ({clean_orders}), cc AS ({clean_customers}),
v AS (SELECT customer_id, customer_unique_id, customer_city, customer_state, customer_zip_code,
             count(*) AS n FROM cc GROUP BY ALL),
d AS (SELECT customer_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_versions
      FROM v WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING sum(n) > 1)
SELECT d.customer_id, d.rows, d.distinct_versions,
       (SELECT count(*) FROM co WHERE co.customer_id = d.customer_id) AS orders_affected
FROM d
"""

_DUP_ONE = """SELECT '{t}' AS table_name, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_groups, CAST(sum(n) AS BIGINT) - count(*) AS extra_rows
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL)"""

DUPLICATE_RAW_ROWS_SQL = "\nUNION ALL\n".join(
    _DUP_ONE.format(t=t) for t in ("raw_orders", "raw_customers", "raw_products", "raw_payments",
                                   "raw_reviews"))

PAYMENT_RECONCILIATION_SQL = """
WITH p AS ({order_payments}),
s AS (SELECT order_id, count(*) AS n, min(CAST(order_value AS DECIMAL(18,2))) AS lo,
             max(CAST(order_value AS DECIMAL(18,2))) AS hi FROM ({staged}) GROUP BY order_id)
SELECT p.order_id, p.total_payment_value AS payments_total,
       CAST(coalesce(s.n, 0) AS BIGINT) AS staged_rows, CAST(s.hi AS DOUBLE) AS staged_value,
       CASE WHEN coalesce(s.n, 0) = 0 THEN 'orphan_payment'
            WHEN s.lo = s.hi AND s.lo = CAST(p.total_payment_value AS DECIMAL(18,2)) THEN 'match'
            ELSE 'mismatch' END AS status
FROM p LEFT JOIN s ON p.order_id = s.order_id
"""

ORDER_VALUE_TIERS_SQL = """
SELECT order_value_tier, count(*) AS orders,
       CAST(sum(CAST(order_value AS DECIMAL(18,2))) AS DOUBLE) AS total_value,
       min(order_value) AS min_value, max(order_value) AS max_value
FROM ({staged}) GROUP BY order_value_tier
"""

ORDER_STATUS_BY_MONTH_SQL = """
SELECT order_month, order_status, count(DISTINCT order_id) AS orders, count(*) AS order_rows
FROM ({clean_orders}) GROUP BY order_month, order_status
"""

ORDER_LIFECYCLE_LAGS_SQL = """
WITH c AS ({clean_orders}),
l AS (
  SELECT order_month,
    date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_approved_at AS DATE)) * 24
      + hour(order_approved_at) - hour(order_purchase_timestamp) AS approval,
    date_diff('day', CAST(order_approved_at AS DATE), CAST(order_delivered_carrier_date AS DATE)) * 24
      + hour(order_delivered_carrier_date) - hour(order_approved_at) AS carrier,
    date_diff('day', CAST(order_delivered_carrier_date AS DATE),
              CAST(order_delivered_customer_date AS DATE)) * 24
      + hour(order_delivered_customer_date) - hour(order_delivered_carrier_date) AS delivery
  FROM c WHERE order_month IS NOT NULL)
SELECT order_month, count(*) AS order_rows,
       CAST(median(approval) FILTER (WHERE approval >= 0) AS DOUBLE) AS median_approval_hours,
       CAST(median(carrier) FILTER (WHERE carrier >= 0) AS DOUBLE) AS median_carrier_hours,
       CAST(median(delivery) FILTER (WHERE delivery >= 0) AS DOUBLE) AS median_delivery_hours,
       count(*) FILTER (WHERE approval < 0 OR carrier < 0 OR delivery < 0) AS negative_lag_rows
FROM l GROUP BY order_month
"""
