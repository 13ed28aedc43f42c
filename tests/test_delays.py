"""The late-delivery model ranks late orders above punctual ones and learns only from the past."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators.delays import UNKNOWN_RISK, late_delivery_risk
from ordermart.sources import raw
from tests.conftest import data_folder


def test_late_orders_rank_higher(spark):
    risk = jobs.late_delivery_risk(spark, data_folder("sf0.01")).cache()
    assert risk.count() == risk.select("order_id").distinct().count()
    assert risk.filter("late_probability IS NULL OR late_probability NOT BETWEEN 0 AND 1").isEmpty()
    known = risk.filter("late IS NOT NULL").select(
        F.col("late").cast("double").alias("label"), F.col("late_probability").alias("rawPrediction"))
    assert BinaryClassificationEvaluator().evaluate(known) >= 0.75


def test_later_deliveries_teach_nothing(spark):
    folder = data_folder("sf0.001")
    orders = jobs.clean_orders(spark, folder)
    cutoff = jobs.RISK_CUTOFF
    delivered = F.col("order_delivered_customer_date")
    swapped = orders.withColumn(
        "order_delivered_customer_date",
        F.when(delivered >= F.lit(cutoff).cast("timestamp_ntz"), F.lit("2030-01-01").cast("timestamp_ntz"))
        .otherwise(delivered))
    others = raw.raw_customers(spark, folder), raw.raw_order_items(spark, folder)
    got, want = (dict(late_delivery_risk(o, *others, cutoff).select("order_id", F.round("late_probability", 6))
                      .collect()) for o in (swapped, orders))
    assert got == want


def test_nothing_to_learn_from(spark):
    folder = data_folder("sf0.001")
    risk = late_delivery_risk(jobs.clean_orders(spark, folder), raw.raw_customers(spark, folder),
                              raw.raw_order_items(spark, folder), "2020-01-01 00:00:00")
    assert [r[0] for r in risk.select("late_probability").distinct().collect()] == [UNKNOWN_RISK]
