"""Predict which orders will arrive after their promised date."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import money_out
from ordermart.functions.times import days_between, ts_literal
from ordermart.operators.cleaning import clean_customers
from ordermart.operators.items import clean_items

# Promises further away than this say no more about the risk.
LONGEST_PROMISE_DAYS = 60
# Without any order to learn from, every order gets this probability.
UNKNOWN_RISK = 0.5
NUMBERS = ("promised_days", "log_promised_days", "has_promise", "purchase_hour", "items", "freight")


def order_outcomes(clean_orders: DataFrame, cutoff) -> DataFrame:
    """One row per order: purchase, promise, customer, and whether it came late.

    ``late`` covers all deliveries; ``late_before`` only those before ``cutoff``.
    """
    delivered, promised = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    known = (F.col("order_status") == "DELIVERED") & delivered.isNotNull() & promised.isNotNull()
    late = F.when(known, delivered > promised)
    return clean_orders.groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("purchased"), F.max(promised).alias("promised"),
        F.max("customer_id").alias("customer_id"), F.max(late).alias("late"),
        F.max(F.when(delivered < ts_literal(cutoff), late)).alias("late_before"))


def _known_at_purchase(orders: DataFrame, raw_customers: DataFrame, raw_order_items: DataFrame) -> DataFrame:
    """Orders with the features known when they are placed."""
    states = clean_customers(raw_customers).groupBy("customer_id").agg(
        F.max("customer_state").alias("customer_state"))
    baskets = clean_items(raw_order_items).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), money_out(F.sum("freight_value")).alias("freight"))
    days = F.least(F.greatest(F.coalesce(days_between("purchased", "promised"), F.lit(0)), F.lit(0)),
                   F.lit(LONGEST_PROMISE_DAYS)).cast("double")
    joined = orders.join(baskets, "order_id", "left").join(states, "customer_id", "left")
    return joined.select(
        "order_id", "purchased", "late", "late_before",
        days.alias("promised_days"), F.log1p(days).alias("log_promised_days"),
        F.col("promised").isNotNull().cast("double").alias("has_promise"),
        F.hour("purchased").cast("double").alias("purchase_hour"),
        F.coalesce("items", F.lit(0)).cast("double").alias("items"),
        F.coalesce("freight", F.lit(0.0)).alias("freight"),
        F.coalesce(F.nullif("customer_state", F.lit("")), F.lit("unknown")).alias("customer_state"))


def late_delivery_risk(clean_orders: DataFrame, raw_customers: DataFrame, raw_order_items: DataFrame,
                       cutoff) -> DataFrame:
    """Probability of a late arrival for every order purchased at or after ``cutoff``.

    A logistic regression learns from orders delivered before ``cutoff``
    and sees only what is known at purchase: the promised days, the hour,
    the items and their freight, and the customer's state.
    """
    features = _known_at_purchase(order_outcomes(clean_orders, cutoff), raw_customers, raw_order_items)
    # Training passes over the rows many times; they are computed once.
    features = features.filter(F.col("purchased").isNotNull()).checkpoint(eager=True)
    recent = features.filter(F.col("purchased") >= ts_literal(cutoff))
    past = (features.filter((F.col("purchased") < ts_literal(cutoff)) & F.col("late_before").isNotNull())
            .withColumn("label", F.col("late_before").cast("double")))
    if past.isEmpty():
        return recent.select("order_id", "late", F.lit(UNKNOWN_RISK).alias("late_probability"))
    model = Pipeline(stages=[
        StringIndexer(inputCol="customer_state", outputCol="state_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="state_index", outputCol="state_flags"),
        VectorAssembler(inputCols=[*NUMBERS, "state_flags"], outputCol="features"),
        LogisticRegression(regParam=1e-3, maxIter=50),
    ]).fit(past)
    return model.transform(recent).select(
        "order_id", "late", vector_to_array("probability")[1].alias("late_probability"))
