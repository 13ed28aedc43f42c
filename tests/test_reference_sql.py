"""Each job with reference SQL equals it on the sample and the odd-rows tables."""

from __future__ import annotations

import pytest

from ordermart import jobs
from tests.compare import assert_same_rows
from tests.conftest import data_folder, duck_for

REFERENCE = jobs.reference_sql()
ORDERED = {"customer_mart", "top_priority_customers", "load_audit", "skew_report",
           "slowest_queries"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference_sql(spark, name, folder):
    path = data_folder(folder)
    got = getattr(jobs, name)(spark, path)
    want = duck_for(path).execute(REFERENCE[name]).fetchall()
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_returned_order_matches(spark, name):
    path = data_folder("sf0.01")
    got = [tuple(r) for r in getattr(jobs, name)(spark, path).collect()]
    want = duck_for(path).execute(REFERENCE[name]).fetchall()
    key_cols = {"customer_mart": 3, "top_priority_customers": 4, "load_audit": 1,
                "skew_report": 1, "slowest_queries": 1}[name]
    assert [r[:key_cols] for r in got] == [tuple(r[:key_cols]) for r in want]
