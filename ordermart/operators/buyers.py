"""Distinct buyers over any range of days, estimated from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.operators.rfm import rfm_population
from ordermart.sources.catalog import committed_versions, publish_tables

WINDOW_DAYS = (7, 30, 365)
TABLE = "daily_buyers"
# Sketches of 2^14 registers: a standard error below 1%, at most 16 KB a day.
SKETCH_SIZE = 14


def purchases(staged: DataFrame) -> DataFrame:
    """Delivered, paid orders of known persons, with the ``day`` of purchase."""
    return rfm_population(staged).filter(F.col("customer_unique_id") != "").select(
        F.to_date("order_purchase_timestamp").alias("day"), "customer_unique_id")


def store_days(spark: SparkSession, root: str, bought: DataFrame) -> None:
    """Summarize each day of ``bought`` under ``root``; other days stay as they are.

    A day stored before is replaced, so pass all purchases of a day.
    """
    days = bought.groupBy("day").agg(F.count(F.lit(1)).alias("purchases"),
                                     F.hll_sketch_agg("customer_unique_id", SKETCH_SIZE).alias("buyers"))
    number = len(committed_versions(spark, root))
    publish_tables(spark, root, {TABLE: days.withColumn("number", F.lit(number))})


def stored_days(spark: SparkSession, root: str) -> DataFrame:
    """The latest summary of each day: its purchases and a sketch of its buyers."""
    paths = [f"{root.rstrip('/')}/{version}/{TABLE}" for version in committed_versions(spark, root)]
    return spark.read.parquet(*paths).groupBy("day").agg(
        F.max_by(F.struct("purchases", "buyers"), "number").alias("s")).select("day", "s.*")


def active_buyers(days: DataFrame, windows: tuple[int, ...] = WINDOW_DAYS) -> DataFrame:
    """Per calendar day and window: purchases, and about how many persons made them.

    Reads one row per day, so the single sorted run that the windows slide
    over grows with the calendar, not with the orders.
    """
    calendar = days.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    every = calendar.join(days, "day", "left")

    def period(length: int):
        last = Window.orderBy("day").rowsBetween(1 - length, 0)
        return F.struct(F.lit(length).alias("window_days"), F.sum("purchases").over(last).alias("purchases"),
                        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(last)).alias("active_buyers"))

    return every.select("day", F.array(*[period(w) for w in windows]).alias("periods")).select(
        "day", F.inline("periods")).filter("purchases > 0")
