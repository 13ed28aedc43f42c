"""Cleaning of raw orders, customers and payments.

The raw tables keep their landed text; cleaning trims ids, normalizes the
status, drops rows that cannot be used, and parses times strictly.  Rows
are never deduplicated here: repeats are visible to the data rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import is_blank, trim_spaces
from ordermart.functions.times import (
    days_between, day_start, hour_boundaries, month_start, parse_timestamp, year_start)

# The five order time columns, in table order.
ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

RAW_ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS, "_loaded_at", "_source_file",
)


def _usable() -> Column:
    """Raw order rows cleaning keeps (NULL checks first, so Parquet can skip them)."""
    return (F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
            & F.col("order_purchase_timestamp").isNotNull()
            & ~is_blank("order_id") & ~is_blank("customer_id")
            & ~is_blank("order_purchase_timestamp"))


def drop_reason() -> Column:
    """First reason a raw order row is unusable, NULL when it is kept."""
    return (F.when(is_blank("order_id"), "order_id")
            .when(is_blank("customer_id"), "customer_id")
            .when(is_blank("order_purchase_timestamp"), "purchase_time"))


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """Trim ids, normalize status, drop unusable rows, parse times, derive facts.

    An unparseable purchase text is kept with NULL dates; it is excluded
    later by the populations that need a purchase time.
    """
    parsed = raw_orders.filter(_usable()).select(
        trim_spaces("order_id").alias("order_id"),
        trim_spaces("customer_id").alias("customer_id"),
        F.upper(trim_spaces("order_status")).alias("order_status"),
        *[parse_timestamp(c).alias(c) for c in ORDER_TIME_COLUMNS],
        F.col("_loaded_at").alias("raw_loaded_at"),
    )
    purchase = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    return parsed.select(
        "order_id", "customer_id", "order_status", *ORDER_TIME_COLUMNS,
        day_start(purchase).alias("order_date"),
        month_start(purchase).alias("order_month"),
        year_start(purchase).alias("order_year"),
        F.coalesce(delivered <= F.col("order_estimated_delivery_date"), F.lit(False))
        .alias("delivered_on_time"),
        days_between(purchase, delivered).alias("delivery_days"),
        hour_boundaries(purchase, "order_approved_at").alias("approval_lag_hours"),
        "raw_loaded_at",
    )


def unusable_orders(raw_orders: DataFrame) -> DataFrame:
    """Raw order rows that cleaning drops, unchanged, with the first reason."""
    return (raw_orders.select(*RAW_ORDER_COLUMNS, drop_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))


def unparseable_order_times(raw_orders: DataFrame) -> DataFrame:
    """Per order time column: kept rows whose present text does not parse.

    One aggregation pass computes all five counts and examples, then the
    single result row is unpivoted to one row per column.
    """
    kept = raw_orders.filter(_usable())
    aggs = []
    for c in ORDER_TIME_COLUMNS:
        bad = ~is_blank(c) & parse_timestamp(c).isNull()
        aggs.append(F.count_if(bad).alias(f"{c}__n"))
        aggs.append(F.min(F.when(bad, F.col(c))).alias(f"{c}__x"))
    wide = kept.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").cast("bigint").alias("bad_rows"),
                 F.col(f"{c}__x").alias("example_text"))
        for c in ORDER_TIME_COLUMNS])
    return wide.select(F.inline(rows))


def clean_customers(raw_customers: DataFrame, *also: str) -> DataFrame:
    """Drop NULL ids, trim text and upper-case the state; keep repeats and city case.

    The columns named in ``also`` are kept as they are.
    """
    return raw_customers.filter(F.col("customer_id").isNotNull()).select(
        trim_spaces("customer_id").alias("customer_id"),
        trim_spaces("customer_unique_id").alias("customer_unique_id"),
        trim_spaces("customer_city").alias("customer_city"),
        F.upper(trim_spaces("customer_state")).alias("customer_state"),
        trim_spaces("customer_zip_code").alias("customer_zip_code"),
        *also,
    )


def valid_payments(raw_payments: DataFrame) -> DataFrame:
    """Payment rows that count toward an order: a present order id and a positive amount."""
    return raw_payments.filter(F.col("order_id").isNotNull() & (F.col("payment_value") > 0)).select(
        trim_spaces("order_id").alias("order_id"),
        F.col("order_id").alias("raw_order_id"),
        "payment_sequential", "payment_type", "payment_installments", "payment_value",
    )


# Reference SQL (DuckDB) over the raw tables, used to test the operators above.
_TS = "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') " \
      "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"

CLEAN_ORDERS_SQL = f"""
WITH kept AS (
  SELECT trim(order_id, ' ') AS order_id, trim(customer_id, ' ') AS customer_id,
         upper(trim(order_status, ' ')) AS order_status,
         {_TS.format(c="order_purchase_timestamp")} AS order_purchase_timestamp,
         {_TS.format(c="order_approved_at")} AS order_approved_at,
         {_TS.format(c="order_delivered_carrier_date")} AS order_delivered_carrier_date,
         {_TS.format(c="order_delivered_customer_date")} AS order_delivered_customer_date,
         {_TS.format(c="order_estimated_delivery_date")} AS order_estimated_delivery_date,
         _loaded_at AS raw_loaded_at
  FROM raw_orders
  WHERE coalesce(trim(order_id, ' '), '') <> '' AND coalesce(trim(customer_id, ' '), '') <> ''
    AND coalesce(trim(order_purchase_timestamp, ' '), '') <> ''
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       CAST(date_trunc('day', order_purchase_timestamp) AS TIMESTAMP) AS order_date,
       CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS order_month,
       CAST(date_trunc('year', order_purchase_timestamp) AS TIMESTAMP) AS order_year,
       coalesce(order_delivered_customer_date <= order_estimated_delivery_date, false)
         AS delivered_on_time,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                      CAST(order_delivered_customer_date AS DATE)) AS BIGINT) AS delivery_days,
       CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE), CAST(order_approved_at AS DATE)) * 24
            + hour(order_approved_at) - hour(order_purchase_timestamp) AS BIGINT) AS approval_lag_hours,
       raw_loaded_at
FROM kept
"""

UNUSABLE_ORDERS_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN coalesce(trim(order_id, ' '), '') = '' THEN 'order_id'
                 WHEN coalesce(trim(customer_id, ' '), '') = '' THEN 'customer_id'
                 WHEN coalesce(trim(order_purchase_timestamp, ' '), '') = '' THEN 'purchase_time'
            END AS reason
  FROM raw_orders) WHERE reason IS NOT NULL
"""

CLEAN_CUSTOMERS_SQL = """
SELECT trim(customer_id, ' ') AS customer_id, trim(customer_unique_id, ' ') AS customer_unique_id,
       trim(customer_city, ' ') AS customer_city, upper(trim(customer_state, ' ')) AS customer_state,
       trim(customer_zip_code, ' ') AS customer_zip_code
FROM raw_customers WHERE customer_id IS NOT NULL
"""

VALID_PAYMENTS_SQL = """
SELECT trim(order_id, ' ') AS order_id, order_id AS raw_order_id, payment_sequential, payment_type,
       payment_installments, payment_value
FROM raw_payments WHERE order_id IS NOT NULL AND payment_value > 0
"""

UNPARSEABLE_ORDER_TIMES_SQL = """
WITH kept AS (
  SELECT * FROM raw_orders
  WHERE coalesce(trim(order_id, ' '), '') <> '' AND coalesce(trim(customer_id, ' '), '') <> ''
    AND coalesce(trim(order_purchase_timestamp, ' '), '') <> ''),
cells AS (
  SELECT name, text FROM kept
  UNPIVOT INCLUDE NULLS (text FOR name IN (order_purchase_timestamp, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date))),
bad AS (
  SELECT name, text FROM cells
  WHERE coalesce(trim(text, ' '), '') <> ''
    AND (NOT regexp_full_match(text, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
         OR try_strptime(text, '%Y-%m-%d %H:%M:%S') IS NULL)),
names(column_name) AS (VALUES ('order_purchase_timestamp'), ('order_approved_at'),
  ('order_delivered_carrier_date'), ('order_delivered_customer_date'),
  ('order_estimated_delivery_date'))
SELECT n.column_name, CAST(count(b.text) AS BIGINT) AS bad_rows, min(b.text) AS example_text
FROM names n LEFT JOIN bad b ON b.name = n.column_name GROUP BY n.column_name
"""
