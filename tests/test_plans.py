"""Plan shape of every batch job: JVM-side expressions only, no all-pairs joins."""

from __future__ import annotations

import pytest

from ordermart import jobs
from tests.conftest import data_folder

BATCH_JOBS = sorted(jobs.reference_sql()) + ["approx_median_order_value",
                                             "approx_unique_customers", "approx_rfm_scores"]
FORBIDDEN = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_or_all_pairs_join(spark, name):
    df = getattr(jobs, name)(spark, data_folder("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_filters_reach_the_scan(spark):
    df = jobs.valid_payments(spark, data_folder("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(payment_value,0.0)" in plan and "IsNotNull(order_id)" in plan


def test_staging_reads_only_needed_columns(spark):
    df = jobs.stage_orders(spark, data_folder("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "order_delivered_carrier_date" not in plan
    assert "_source_file" not in plan


def test_skew_report_excludes_prefixed_tables(spark):
    from pyspark.sql import functions as F
    from ordermart.operators.monitoring import skew_report
    t = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    out = skew_report({"orders": t, "tmp_orders": t}, {"orders": F.col("k"), "tmp_orders": F.col("k")},
                      exclude_prefix="tmp_").collect()
    assert [(r["table_name"], r["max_rows_per_slice"], r["skew_pct"]) for r in out] == [
        ("orders", 2, 50.0)]
