"""Keep the state-by-month sales summary current while order rows stream in.

Exact medians and distinct counts are not streaming aggregates, so each
micro-batch is handled with ``foreachBatch``:

1. the batch's order rows are staged against the static customers and
   payments (both first reduced to the batch's keys by semi joins);
2. the delivered staged rows are written under partitions
   ``(_month_key, _batch)``, replacing that batch's earlier attempt, so a
   replayed batch after a restart is harmless;
3. the purchase months the batch touched are recomputed in full from the
   staged rows of those months (partition pruning reads only them) and
   replace just those months of the summary.

Late rows simply touch an older month; nothing is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions.text import trim_spaces
from ordermart.operators.sales import delivered, sales_by_state_month
from ordermart.operators.staging import stage_orders

def _month_key():
    return F.coalesce(F.date_format("order_month", "yyyy-MM"), F.lit("none"))


def _write_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))


def apply_order_batch(spark: SparkSession, batch: DataFrame, batch_id: int,
                      raw_customers: DataFrame, raw_payments: DataFrame,
                      staged_path: str, summary_path: str) -> None:
    """Stage one batch of raw order rows and refresh the months it touched."""
    order_ids = batch.select(trim_spaces("order_id").alias("_id")).distinct()
    customer_ids = batch.select(trim_spaces("customer_id").alias("_cid")).distinct()
    payments = raw_payments.join(order_ids, trim_spaces(raw_payments["order_id"]) == F.col("_id"),
                                 "left_semi")
    customers = raw_customers.join(customer_ids,
                                   trim_spaces(raw_customers["customer_id"]) == F.col("_cid"),
                                   "left_semi")
    staged = delivered(stage_orders(batch, customers, payments))
    staged = staged.withColumn("_month_key", _month_key()).withColumn("_batch", F.lit(batch_id))
    staged = staged.checkpoint(eager=True)
    if staged.isEmpty():
        return
    _write_partitions(staged, staged_path, ["_month_key", "_batch"])
    months = [r[0] for r in staged.select("_month_key").distinct().collect()]
    history = spark.read.parquet(staged_path).filter(F.col("_month_key").isin(months))
    summary = sales_by_state_month(history.drop("_batch")).withColumn("_month_key", _month_key())
    _write_partitions(summary.checkpoint(eager=True), summary_path, ["_month_key"])


def stream_state_month_sales(spark: SparkSession, orders: DataFrame, raw_customers: DataFrame,
                             raw_payments: DataFrame, staged_path: str, summary_path: str,
                             checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``summary_path`` equal to sales_by_state_month of all rows."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        apply_order_batch(spark, batch, batch_id, raw_customers, raw_payments,
                          staged_path, summary_path)

    writer = orders.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    return spark.read.parquet(summary_path).drop("_month_key")
