"""The daily refresh: size check, load, stage, mart, data tests, then publish.

Every step runs only when all earlier steps succeeded.  The mart and the
sales summary are written into a new version that stays invisible until
the data tests pass; only then is the version committed, so a failed
check leaves the published tables untouched.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import cleaning, mart, quality, sales, staging
from ordermart.plans.loading import load_raw_tables
from ordermart.session import prepare
from ordermart.sources.catalog import (
    commit_version, new_version, stage_version, write_version_table)
from ordermart.sources.landing import file_size_check

log = logging.getLogger(__name__)

STEPS = ("size", "load", "stage", "mart", "tests", "publish")
SUMMARY_SCHEMA = "step string, status string, rows bigint"
RUN_LOG_SCHEMA = ("run_id string, run_date timestamp_ntz, as_of string, "
                  "completed_steps array<string>, step_seconds map<string, double>")


def daily_refresh(spark: SparkSession, landing: dict[str, str], warehouse: str, publish_root: str,
                  as_of: str, loaded_at: str, min_mib: float = 0.1) -> DataFrame:
    """Run the refresh and return one row per step: step, status, rows."""
    prepare(spark)
    run_id = uuid.uuid4().hex
    results: dict[str, tuple[str, int | None]] = {}
    seconds: dict[str, float] = {}

    def run(step, fn):
        if any(status != "succeeded" for status, _ in results.values()):
            results[step] = ("skipped", None)
            return None
        start = time.perf_counter()
        try:
            ok, rows, value = fn()
        except Exception as exc:  # a failing step is reported, later steps are skipped
            log.error("step %s failed: %s", step, exc)
            ok, rows, value = False, None, None
        seconds[step] = round(time.perf_counter() - start, 3)
        results[step] = ("succeeded" if ok else "failed", rows)
        return value

    def size():
        check = file_size_check(spark, {"orders": landing["orders"]}, min_mib).first()
        return check["status"] == "passed", None, None

    def load():
        summary = load_raw_tables(spark, landing, warehouse, loaded_at).collect()
        return (all(r["status"] == "loaded" for r in summary),
                sum(r["loaded_rows"] for r in summary), None)

    def stage():
        raw_orders = spark.table("raw.raw_orders")
        staged = staging.stage_orders(raw_orders, spark.table("raw.raw_customers"),
                                      spark.table("raw.raw_payments"))
        staged.createOrReplaceTempView("stg_orders")
        # Rows cleaning drops are kept beside the staged orders, each with its reason.
        (cleaning.unusable_orders(raw_orders).write.mode("overwrite")
         .parquet(f"{warehouse.rstrip('/')}/staging.db/unusable_orders"))
        # Pinned once: the mart, the summary and the tests all read these rows.
        pinned = staged.checkpoint(eager=True)
        return True, pinned.count(), pinned

    run("size", size)
    run("load", load)
    staged = run("stage", stage)

    def build_mart():
        version = new_version(publish_root)
        summary = sales.sales_by_state_month(staged)
        with ThreadPoolExecutor(max_workers=1) as pool:
            # The summary is written while the customers are scored.
            summary_written = pool.submit(write_version_table, version, "sales_by_state_month",
                                          summary)
            segmented = mart.segmented_customers(staged, as_of)
            write_version_table(version, "mart_sales_analytics",
                                mart.customer_mart(segmented, summary, as_of))
            summary_written.result()
        rows = spark.read.parquet(f"{version}/mart_sales_analytics").count()
        return True, rows, version

    version = run("mart", build_mart)

    def tests():
        report = quality.evaluate_rules({
            "raw_orders": spark.table("raw.raw_orders"),
            "raw_customers": spark.table("raw.raw_customers"),
            "raw_payments": spark.table("raw.raw_payments"),
            "stg_orders": staged,
            "mart_sales_analytics": spark.read.parquet(f"{version}/mart_sales_analytics"),
        }).collect()
        failing = sum(1 for r in report if not r["passed"])
        return failing == 0, failing, None

    run("tests", tests)

    def publish():
        commit_version(spark, version)
        return True, None, None

    run("publish", publish)
    completed = [s for s in STEPS if results.get(s, ("",))[0] == "succeeded"]
    run_date = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    log.info("refresh run %s for %s on %s completed steps: %s", run_id, as_of,
             run_date.isoformat(), ", ".join(completed))
    spark.createDataFrame([(run_id, run_date, as_of, completed, seconds)], RUN_LOG_SCHEMA).write.mode(
        "append").parquet(f"{warehouse.rstrip('/')}/_runs")
    rows = [(s, *results[s]) for s in STEPS]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def publish_if_passed(spark: SparkSession, publish_root: str, tables: dict[str, DataFrame],
                      gate_passed: bool) -> str | None:
    """Publish ``tables`` as one version only when the gate passed; else write nothing visible."""
    if not gate_passed:
        return None
    version = stage_version(spark, publish_root, tables)
    commit_version(spark, version)
    return version
