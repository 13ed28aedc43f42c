"""The mart kept up to date by batches equals the mart over all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.plans.incremental import _matching, add_batch, stored_customer_mart
from ordermart.sources import raw
from ordermart.sources.catalog import committed_versions
from tests.compare import assert_same_rows
from tests.conftest import data_folder


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_any_cut_into_batches_gives_the_whole_mart(spark, scratch, folder):
    path = data_folder(folder)
    tables = [read(spark, path) for read in (raw.raw_orders, raw.raw_customers, raw.raw_payments)]
    # Rows fall into batches by their content, so many orders, payments and customers come apart and late.
    parts = [[t.filter(F.pmod(F.xxhash64(*t.columns), F.lit(3)) == part) for t in tables] for part in range(3)]
    for name, batch in (("a", parts[0]), ("b", parts[1]), ("b", parts[1]), ("c", parts[2])):
        add_batch(spark, scratch, name, *batch)
    assert len(committed_versions(spark, scratch)) == 3
    whole = jobs.customer_mart(spark, path)
    mart = stored_customer_mart(spark, scratch, jobs.REPORT_AS_OF)
    assert mart.schema.simpleString() == whole.schema.simpleString()
    assert_same_rows(mart, [tuple(r) for r in whole.collect()])


def test_a_late_customer_moves_the_orders_of_an_unknown_one(spark, scratch):
    # Made up: the order comes first, its payment next and its customer last.
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", "2024-06-01 00:00:00", None, None, "2024-06-03 00:00:00", "2024-06-09 00:00:00")],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string").withColumn("_loaded_at", F.lit("2024-06-10").cast("timestamp_ntz"))
    payments = spark.createDataFrame([("o1", 1, "card", 1, 20.0)], "order_id string, payment_sequential int, "
                                     "payment_type string, payment_installments int, payment_value double")
    customers = spark.createDataFrame([("c1", "p1", "1", "x", "A")], "customer_id string, customer_unique_id string, "
                                      "customer_zip_code string, customer_city string, customer_state string")
    found = []
    for name, batch in (("1", (orders, customers.limit(0), payments.limit(0))),
                        ("2", (orders.limit(0), customers.limit(0), payments)),
                        ("3", (orders.limit(0), customers, payments.limit(0)))):
        add_batch(spark, scratch, name, *batch)
        found.append([(r.customer_unique_id, r.monetary_total, r.state_orders_this_month)
                      for r in stored_customer_mart(spark, scratch, "2024-06-30 12:00:00").collect()])
    assert found == [[], [(None, 20.0, None)], [("p1", 20.0, 1)]]


def test_stored_rows_are_filtered_before_they_move(spark):
    stored = spark.range(1000).select(F.when(F.col("id") > 0, F.col("id").cast("string")).alias("order_id"))
    keys = spark.createDataFrame([("7",), ("7",), (None,), ("x",)], "order_id string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As if the tables were too large to send to every task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = _matching(stored, keys, "order_id")
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted(str(r.order_id) for r in found.collect()) == ["7", "None"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Plans list the last step first.
    assert plan.index("SortMergeJoin") < plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
