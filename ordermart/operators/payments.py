"""Per-order payment facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.money import money, money_out
from ordermart.operators.cleaning import valid_payments


def order_payments(raw_payments: DataFrame) -> DataFrame:
    """Aggregate valid payments per trimmed order id.

    ``primary_payment_type`` is the greatest non-NULL type among the rows
    whose value equals the largest payment of the same *untrimmed* id.
    The rows are hash-partitioned once by the trimmed id; that partitioning
    serves both the per-spelling window and the per-order aggregation, so
    the plan has a single exchange.
    """
    valid = valid_payments(raw_payments).repartition("order_id")
    largest = F.max("payment_value").over(Window.partitionBy("order_id", "raw_order_id"))
    flagged = valid.withColumn("_is_top", F.col("payment_value") == largest)
    return flagged.groupBy("order_id").agg(
        money_out(F.sum(money("payment_value"))).alias("total_payment_value"),
        F.max("payment_installments").alias("max_installments"),
        F.count_distinct("payment_type").alias("payment_methods_used"),
        F.max(F.when(F.col("_is_top"), F.col("payment_type"))).alias("primary_payment_type"),
    )


# Reference SQL (DuckDB): the largest payment of each untrimmed id as a correlated subquery.
ORDER_PAYMENTS_SQL = """
WITH v AS (
  SELECT trim(order_id, ' ') AS order_id, order_id AS raw_order_id, payment_type,
         payment_installments, payment_value
  FROM raw_payments WHERE order_id IS NOT NULL AND payment_value > 0
)
SELECT order_id,
       CAST(sum(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) AS total_payment_value,
       max(payment_installments) AS max_installments,
       CAST(count(DISTINCT payment_type) AS BIGINT) AS payment_methods_used,
       max(CASE WHEN payment_value = (SELECT max(p.payment_value) FROM raw_payments p
                                      WHERE p.order_id = v.raw_order_id)
                THEN payment_type END) AS primary_payment_type
FROM v GROUP BY order_id
"""
