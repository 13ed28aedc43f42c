"""Customer cohorts: how persons who first bought in a month keep buying afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import money, money_out, percent_half_up
from ordermart.functions.times import month_start
from ordermart.operators.joins import hot_key_salts, skew_safe_join, task_share
from ordermart.operators.rfm import rfm_population


def customer_cohorts(staged: DataFrame) -> DataFrame:
    """Per first-purchase month and months since it: active persons, orders, revenue, retention.

    Population: delivered, paid staged rows with a purchase time and a
    person id.  A person's cohort is the month of their first such
    purchase.  The per-person cohort table has one row per person; joining
    it back to the order rows salts hot persons, because one person may
    hold a large share of the orders.
    """
    rows = (rfm_population(staged).filter(F.col("customer_unique_id").isNotNull())
            .select("customer_unique_id", "order_id", "order_value",
                    month_start("order_purchase_timestamp").alias("order_month")))
    firsts = rows.groupBy("customer_unique_id").agg(F.min("order_month").alias("cohort_month"))
    salts = hot_key_salts(rows.select("customer_unique_id"), "customer_unique_id",
                          task_share(rows.sparkSession))
    joined = skew_safe_join(rows, firsts, "customer_unique_id", "left", salts)
    since = F.months_between(F.col("order_month"), F.col("cohort_month")).cast("bigint")
    activity = joined.groupBy("cohort_month", since.alias("months_since_first")).agg(
        F.count_distinct("customer_unique_id").alias("active_customers"),
        F.count_distinct("order_id").alias("orders"),
        money_out(F.sum(money("order_value"))).alias("revenue"),
    )
    sizes = firsts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return activity.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_first", "cohort_size", "active_customers", "orders",
        "revenue", percent_half_up("active_customers", "cohort_size").alias("retention_pct"))


# Reference SQL (DuckDB); {staged} is the staged-orders reference query.
CUSTOMER_COHORTS_SQL = """
WITH r AS (
  SELECT customer_unique_id, order_id, order_value,
         CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS order_month
  FROM ({staged})
  WHERE order_status = 'DELIVERED' AND order_value > 0 AND order_purchase_timestamp IS NOT NULL
    AND customer_unique_id IS NOT NULL),
f AS (SELECT customer_unique_id, min(order_month) AS cohort_month FROM r GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1),
a AS (
  SELECT f.cohort_month, date_diff('month', f.cohort_month, r.order_month) AS months_since_first,
         count(DISTINCT r.customer_unique_id) AS active_customers,
         count(DISTINCT r.order_id) AS orders,
         CAST(sum(CAST(r.order_value AS DECIMAL(18,2))) AS DOUBLE) AS revenue
  FROM r JOIN f USING (customer_unique_id) GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since_first, s.cohort_size, a.active_customers, a.orders, a.revenue,
       ((2000 * a.active_customers + s.cohort_size) // (2 * s.cohort_size)) / 10.0 AS retention_pct
FROM a JOIN s USING (cohort_month)
"""
