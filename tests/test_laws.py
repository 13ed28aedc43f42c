"""Invariants the reports promise, checked on the sample and the odd-rows tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.sources.raw import raw_orders
from tests.conftest import data_folder

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_cleaning_partitions_raw_rows(spark, folder):
    path = data_folder(folder)
    kept = jobs.clean_orders(spark, path).count()
    dropped = jobs.unusable_orders(spark, path).count()
    assert kept + dropped == raw_orders(spark, path).count()
    assert jobs.stage_orders(spark, path).count() >= kept


@pytest.mark.parametrize("folder", FOLDERS)
def test_staging_keeps_every_valid_payment_total(spark, folder):
    statuses = {r["status"] for r in jobs.payment_reconciliation(spark, data_folder(folder))
                .select("status").distinct().collect()}
    assert "mismatch" not in statuses


@pytest.mark.parametrize("folder", FOLDERS)
def test_segment_reports_add_up(spark, folder):
    path = data_folder(folder)
    n = jobs.rfm_segments(spark, path).count()
    assert jobs.segment_counts(spark, path).agg(F.sum("customers")).first()[0] == n
    assert jobs.rfm_score_grid(spark, path).agg(F.sum("customers")).first()[0] == n
    assert jobs.segment_migration(spark, path).agg(F.sum("customers")).first()[0] == n


@pytest.mark.parametrize("folder", FOLDERS)
def test_tiers_cover_staging_and_respect_bounds(spark, folder):
    path = data_folder(folder)
    tiers = {r["order_value_tier"]: r for r in jobs.order_value_tiers(spark, path).collect()}
    assert sum(r["orders"] for r in tiers.values()) == jobs.stage_orders(spark, path).count()
    if "HIGH_VALUE" in tiers:
        assert tiers["HIGH_VALUE"]["min_value"] >= 500
    if "MEDIUM_VALUE" in tiers:
        assert 100 <= tiers["MEDIUM_VALUE"]["min_value"] and tiers["MEDIUM_VALUE"]["max_value"] < 500
    if "LOW_VALUE" in tiers:
        assert 0 < tiers["LOW_VALUE"]["min_value"] and tiers["LOW_VALUE"]["max_value"] < 100
    if "ZERO_VALUE" in tiers:
        assert tiers["ZERO_VALUE"]["min_value"] == tiers["ZERO_VALUE"]["max_value"] == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_backfill_snapshots_never_shrink(spark, folder):
    sizes = (jobs.mart_backfill(spark, data_folder(folder)).groupBy("as_of")
             .agg(F.sum("customers").alias("n")).orderBy("as_of").collect())
    counts = [r["n"] for r in sizes]
    assert len(counts) == len(jobs.BACKFILL_AS_OF) and counts == sorted(counts)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quintile_buckets_differ_by_at_most_one(spark, folder):
    scores = jobs.rfm_scores(spark, data_folder(folder))
    for col in ("recency_score", "frequency_score", "monetary_score"):
        sizes = {r[col]: r["count"] for r in scores.groupBy(col).count().collect()}
        ordered = [sizes.get(k, 0) for k in ((5, 4, 3, 2, 1) if col == "recency_score"
                                             else (1, 2, 3, 4, 5))]
        assert max(ordered) - min(ordered) <= 1 and ordered == sorted(ordered, reverse=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_unique_rule_counts_match_reports(spark, folder):
    path = data_folder(folder)
    report = {(r["relation"], r["column_name"], r["rule"]): r["failures"]
              for r in jobs.data_tests(spark, path).collect()}
    assert len(report) == 34
    assert report[("stg_orders", "order_id", "unique")] == jobs.unique_failures(spark, path).count()
    assert report[("mart_sales_analytics", "customer_unique_id", "unique")] == \
        jobs.duplicate_person_rows(spark, path).count()
