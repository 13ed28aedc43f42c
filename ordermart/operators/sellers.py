"""How well each seller serves: cancellations, late deliveries and review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import is_blank, trim_spaces


def seller_scorecard(raw_order_items: DataFrame, clean_orders: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """One row per seller with an order; an order of several sellers counts in full for each.

    Repeated order and item rows change nothing; every review row from 1 to 5 counts.
    A late share needs a delivered order, a mean score a review; without one they are missing.
    """
    delivery, estimate = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    delivered = F.coalesce((F.col("order_status") == "DELIVERED") & delivery.isNotNull() & estimate.isNotNull(),
                           F.lit(False))
    orders = clean_orders.groupBy("order_id").agg(
        F.max(F.coalesce(F.col("order_status") == "CANCELED", F.lit(False))).alias("canceled"),
        F.max(delivered).alias("delivered"), F.max(delivered & (delivery > estimate)).alias("late"))
    reviews = raw_reviews.filter(F.col("review_score").between(1, 5)).groupBy(
        trim_spaces("order_id").alias("order_id")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("score"))
    sellers = raw_order_items.filter(~is_blank("seller_id")).select(
        trim_spaces("order_id").alias("order_id"), trim_spaces("seller_id").alias("seller_id")).distinct()
    return sellers.join(orders, "order_id").join(reviews, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("canceled").alias("canceled_orders"),
        F.count_if("delivered").alias("delivered_orders"),
        F.count_if("late").alias("late_orders"),
        F.try_divide(F.count_if("late"), F.count_if("delivered")).alias("late_share"),
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
        F.try_divide(F.sum("score"), F.sum("reviews")).alias("avg_review_score"))


# Reference SQL (DuckDB); {clean_orders} is the cleaned orders' query.
SELLER_SCORECARD_SQL = """
WITH co AS ({clean_orders}),
s AS (SELECT DISTINCT trim(seller_id, ' ') AS seller_id, trim(order_id, ' ') AS order_id FROM raw_order_items
      WHERE trim(seller_id, ' ') <> '' AND trim(order_id, ' ') IN (SELECT order_id FROM co)),
o AS (SELECT s.seller_id, count(DISTINCT s.order_id) AS orders,
        count(DISTINCT s.order_id) FILTER (WHERE order_status = 'CANCELED') AS canceled_orders,
        count(DISTINCT s.order_id) FILTER (WHERE order_status = 'DELIVERED'
          AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL)
          AS delivered_orders,
        count(DISTINCT s.order_id) FILTER (WHERE order_status = 'DELIVERED'
          AND order_delivered_customer_date > order_estimated_delivery_date) AS late_orders
      FROM s JOIN co ON co.order_id = s.order_id GROUP BY s.seller_id),
r AS (SELECT s.seller_id, count(*) AS reviews, avg(review_score) AS avg_review_score
      FROM s JOIN raw_reviews v ON trim(v.order_id, ' ') = s.order_id
      WHERE review_score BETWEEN 1 AND 5 GROUP BY s.seller_id)
SELECT o.*, late_orders / nullif(delivered_orders, 0) AS late_share,
       coalesce(r.reviews, 0) AS reviews, r.avg_review_score
FROM o LEFT JOIN r ON r.seller_id = o.seller_id
"""
