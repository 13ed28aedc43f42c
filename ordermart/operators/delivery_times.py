"""How long deliveries take, with orders still under way counted for as long as they have been watched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.times import days_between, ts_literal


def delivery_time_curve(addressed_orders: DataFrame, as_of: str) -> DataFrame:
    """Kaplan-Meier estimate per customer state: the share of orders undelivered after each number of days.

    An order's rows count as one order: it starts with the earliest purchase
    and ends with the earliest delivery of a DELIVERED row; without such a row
    it is open until ``as_of``.  Canceled and unavailable orders, those
    delivered at an unknown time and those without a start or with a negative
    length are left out.  Orders without a state form a group of their own.
    """
    status = F.col("order_status")
    orders = addressed_orders.groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("start"),
        F.max("customer_state").alias("customer_state"),
        F.coalesce(F.bool_or(status == "DELIVERED"), F.lit(False)).alias("is_delivered"),
        F.coalesce(F.bool_or(status.isin("CANCELED", "UNAVAILABLE")), F.lit(False)).alias("is_dropped"),
        F.min(F.when(status == "DELIVERED", F.col("order_delivered_customer_date"))).alias("delivery"))
    until = F.when(F.col("is_delivered"), F.col("delivery")).otherwise(ts_literal(as_of))
    # A missing start or delivery time gives a missing length, which the last condition drops.
    lengths = (orders.filter(~F.col("is_dropped")).withColumn("days", days_between("start", until))
               .filter("days >= 0")
               .groupBy("customer_state", "days").agg(F.count(F.lit(1)).alias("orders"),
                                                      F.count_if("is_delivered").alias("delivered")))
    by_state = Window.partitionBy("customer_state")
    longer = by_state.orderBy(F.col("days").desc())
    steps = lengths.withColumn("at_risk", F.sum("orders").over(longer)).filter("delivered > 0")
    remaining = F.product(1 - F.col("delivered") / F.col("at_risk")).over(by_state.orderBy("days"))
    return steps.select("customer_state", "days", "at_risk", "delivered", remaining.alias("undelivered_share"))


# Reference SQL (DuckDB); {addressed} is the query for orders with their address.
DELIVERY_TIME_CURVE_SQL = """
WITH o AS (
  SELECT order_id, min(order_purchase_timestamp) AS s, max(customer_state) AS customer_state,
         count(*) FILTER (WHERE order_status = 'DELIVERED') > 0 AS done,
         min(order_delivered_customer_date) FILTER (WHERE order_status = 'DELIVERED') AS d
  FROM ({addressed}) GROUP BY order_id
  HAVING count(*) FILTER (WHERE order_status IN ('CANCELED', 'UNAVAILABLE')) = 0),
l AS (SELECT customer_state, done, date_diff('day', CAST(s AS DATE),
             CAST(CASE WHEN done THEN d ELSE TIMESTAMP '{as_of}' END AS DATE)) AS days FROM o),
r AS (
  SELECT e.customer_state, e.days, e.delivered,
         (SELECT count(*) FROM l WHERE l.customer_state IS NOT DISTINCT FROM e.customer_state AND l.days >= e.days)
           AS at_risk
  FROM (SELECT customer_state, days, count(*) AS delivered FROM l WHERE done AND days >= 0 GROUP BY 1, 2) e)
SELECT customer_state, days, at_risk, delivered,
       product(1 - delivered / at_risk) OVER (PARTITION BY customer_state ORDER BY days) AS undelivered_share
FROM r
"""
