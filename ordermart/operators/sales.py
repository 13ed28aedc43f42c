"""Sales and delivery summaries over delivered staged orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import money, money_out, percent_half_up, to_cents
from ordermart.functions.times import month_start, ts_literal

STATE_MONTH_KEYS = ("customer_state", "order_month", "order_year")


def delivered(staged: DataFrame) -> DataFrame:
    """Delivered staged rows, zero-value rows and NULL purchase times included."""
    return staged.filter(F.col("order_status") == "DELIVERED")


def _order_metrics() -> list:
    """Aggregates shared by the state-month and month summaries."""
    total = F.sum(money("order_value"))
    return [
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_unique_id").alias("unique_customers"),
        money_out(total).alias("total_revenue"),
        (money_out(total) / F.count(F.lit(1))).alias("avg_order_value"),
        (F.median(to_cents("order_value")) / 100.0).alias("median_order_value"),
    ]


def _delivery_metrics() -> list:
    return [
        percent_half_up(F.count_if(F.col("delivered_on_time")), F.count(F.lit(1)))
        .alias("on_time_delivery_pct"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    ]


def sales_by_state_month(staged: DataFrame) -> DataFrame:
    """Delivered orders by customer state and purchase month; NULL keys form groups.

    Every aggregate is partial-aggregation friendly (the exact median keeps
    a count per distinct cent value), so a state holding a large share of
    the orders does not funnel its rows into one task.
    """
    def tier_count(tier: str):
        return F.count_if(F.col("order_value_tier") == tier)

    return delivered(staged).groupBy(*STATE_MONTH_KEYS).agg(
        *_order_metrics(),
        tier_count("HIGH_VALUE").alias("high_value_orders"),
        tier_count("MEDIUM_VALUE").alias("medium_value_orders"),
        tier_count("LOW_VALUE").alias("low_value_orders"),
        *_delivery_metrics(),
        F.count_if(F.col("primary_payment_type") == "credit_card").alias("credit_card_orders"),
        F.count_if(F.col("primary_payment_type") == "boleto").alias("boleto_orders"),
    )


def monthly_sales_totals(staged: DataFrame) -> DataFrame:
    """Delivered orders per purchase month across all states (distinct counts per month)."""
    return delivered(staged).groupBy("order_month").agg(*_order_metrics(), *_delivery_metrics())


def state_sales_this_month(sales: DataFrame, as_of) -> DataFrame:
    """State rows of the sales summary for the month containing ``as_of``."""
    month = month_start(ts_literal(as_of))
    return sales.filter(F.col("order_month") == month).select(
        "customer_state", "total_orders", "total_revenue", "on_time_delivery_pct")


def delivery_performance_by_state(staged: DataFrame) -> DataFrame:
    """On-time share, mean delivery days and deliveries missing a time, per state."""
    return delivered(staged).groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        *_delivery_metrics(),
        F.count_if(F.col("order_delivered_customer_date").isNull()).alias("missing_delivery_time"),
    )


def approx_median_order_value(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per state and month, a group value whose rank is within about n / accuracy of n / 2."""
    return delivered(staged).groupBy(*STATE_MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.percentile_approx("order_value", 0.5, accuracy).alias("approx_median_order_value"),
    )


def approx_unique_customers(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state and month, a HyperLogLog++ estimate of distinct buying persons."""
    return delivered(staged).groupBy(*STATE_MONTH_KEYS).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.approx_count_distinct("customer_unique_id", rsd).alias("approx_unique_customers"),
    )


def payment_mix_by_month(staged: DataFrame) -> DataFrame:
    """Delivered orders per purchase month and primary payment type (NULL: no valid payment)."""
    return delivered(staged).groupBy("order_month", "primary_payment_type").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("order_rows"),
        money_out(F.sum(money("order_value"))).alias("revenue"),
        F.avg("max_installments").alias("avg_max_installments"),
    )


# Delay classes of a delivery against its promised date, in calendar days.
DELAY_BUCKETS = ("early", "on_promised_day", "late_1_3_days", "late_4_7_days", "late_8_plus_days")


def delivery_delay_profile(staged: DataFrame) -> DataFrame:
    """Delivered rows with both dates, per customer state and delay class."""
    from ordermart.functions.times import days_between
    late = days_between("order_estimated_delivery_date", "order_delivered_customer_date")
    bucket = (F.when(late < 0, DELAY_BUCKETS[0]).when(late == 0, DELAY_BUCKETS[1])
              .when(late <= 3, DELAY_BUCKETS[2]).when(late <= 7, DELAY_BUCKETS[3])
              .otherwise(DELAY_BUCKETS[4]))
    rows = delivered(staged).filter(F.col("order_delivered_customer_date").isNotNull()
                                    & F.col("order_estimated_delivery_date").isNotNull())
    return rows.groupBy("customer_state", bucket.alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg(late).alias("avg_days_vs_promise"),
    )


# Reference SQL (DuckDB).  {staged} is the staged-orders query.
SALES_BY_STATE_MONTH_SQL = """
WITH s AS ({staged}), d AS (SELECT * FROM s WHERE order_status = 'DELIVERED')
SELECT customer_state, order_month, order_year,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS unique_customers,
       CAST(sum(CAST(order_value AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       CAST(sum(CAST(order_value AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_order_value,
       median(CAST(CAST(order_value AS DECIMAL(18,2)) * 100 AS BIGINT)) / 100.0 AS median_order_value,
       CAST(count(*) FILTER (WHERE order_value_tier = 'HIGH_VALUE') AS BIGINT) AS high_value_orders,
       CAST(count(*) FILTER (WHERE order_value_tier = 'MEDIUM_VALUE') AS BIGINT) AS medium_value_orders,
       CAST(count(*) FILTER (WHERE order_value_tier = 'LOW_VALUE') AS BIGINT) AS low_value_orders,
       ((2000 * count(*) FILTER (WHERE delivered_on_time) + count(*)) // (2 * count(*))) / 10.0
         AS on_time_delivery_pct,
       avg(delivery_days) AS avg_delivery_days,
       CAST(count(*) FILTER (WHERE primary_payment_type = 'credit_card') AS BIGINT) AS credit_card_orders,
       CAST(count(*) FILTER (WHERE primary_payment_type = 'boleto') AS BIGINT) AS boleto_orders
FROM d GROUP BY customer_state, order_month, order_year
"""

_MONTH_METRICS = """count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_unique_id) AS unique_customers,
       CAST(sum(CAST(order_value AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
       CAST(sum(CAST(order_value AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_order_value,
       median(CAST(CAST(order_value AS DECIMAL(18,2)) * 100 AS BIGINT)) / 100.0 AS median_order_value,
       ((2000 * count(*) FILTER (WHERE delivered_on_time) + count(*)) // (2 * count(*))) / 10.0
         AS on_time_delivery_pct,
       avg(delivery_days) AS avg_delivery_days"""

MONTHLY_SALES_TOTALS_SQL = """
SELECT order_month, """ + _MONTH_METRICS + """
FROM ({staged}) WHERE order_status = 'DELIVERED' GROUP BY order_month
"""

STATE_SALES_THIS_MONTH_SQL = """
SELECT customer_state, total_orders, total_revenue, on_time_delivery_pct
FROM (""" + SALES_BY_STATE_MONTH_SQL + """)
WHERE order_month = date_trunc('month', TIMESTAMP '{as_of}')
"""

DELIVERY_PERFORMANCE_BY_STATE_SQL = """
SELECT customer_state, count(*) AS delivered_rows,
       ((2000 * count(*) FILTER (WHERE delivered_on_time) + count(*)) // (2 * count(*))) / 10.0
         AS on_time_delivery_pct,
       avg(delivery_days) AS avg_delivery_days,
       count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS missing_delivery_time
FROM ({staged}) WHERE order_status = 'DELIVERED' GROUP BY customer_state
"""

PAYMENT_MIX_BY_MONTH_SQL = """
SELECT order_month, primary_payment_type, count(DISTINCT order_id) AS orders, count(*) AS order_rows,
       CAST(sum(CAST(order_value AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       avg(max_installments) AS avg_max_installments
FROM ({staged}) WHERE order_status = 'DELIVERED' GROUP BY 1, 2
"""

DELIVERY_DELAY_PROFILE_SQL = """
SELECT customer_state, CASE WHEN late < 0 THEN 'early' WHEN late = 0 THEN 'on_promised_day'
         WHEN late <= 3 THEN 'late_1_3_days' WHEN late <= 7 THEN 'late_4_7_days'
         ELSE 'late_8_plus_days' END AS delay_bucket,
       count(*) AS deliveries, avg(late) AS avg_days_vs_promise
FROM (SELECT customer_state, date_diff('day', CAST(order_estimated_delivery_date AS DATE),
                                       CAST(order_delivered_customer_date AS DATE)) AS late
      FROM ({staged}) WHERE order_status = 'DELIVERED'
        AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
GROUP BY 1, 2
"""
