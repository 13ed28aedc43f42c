"""Error bounds of the approximate reports, checked against exact brute force."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from ordermart import jobs
from tests.conftest import data_folder

KEYS = ("customer_state", "order_month", "order_year")


def _delivered(spark, folder):
    return jobs.stage_orders(spark, folder).filter("order_status = 'DELIVERED'")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_median_rank_within_bound(spark, folder):
    path = data_folder(folder)
    values = defaultdict(list)
    for r in _delivered(spark, path).select(*KEYS, "order_value").collect():
        values[tuple(r[k] for k in KEYS)].append(r["order_value"])
    got = jobs.approx_median_order_value(spark, path).collect()
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[tuple(r[k] for k in KEYS)])
        n = len(vals)
        assert r["order_rows"] == n
        m = r["approx_median_order_value"]
        assert m in vals
        lo, hi = bisect.bisect_left(vals, m) + 1, bisect.bisect_right(vals, m)
        # Some rank held by the value lies within 0.01 n + 1 of n / 2.
        assert lo - (0.01 * n + 1) <= n / 2 <= hi + (0.01 * n + 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_unique_customers_within_bound(spark, folder):
    path = data_folder(folder)
    ids = defaultdict(set)
    rows = defaultdict(int)
    for r in _delivered(spark, path).select(*KEYS, "customer_unique_id").collect():
        k = tuple(r[c] for c in KEYS)
        rows[k] += 1
        if r["customer_unique_id"] is not None:
            ids[k].add(r["customer_unique_id"])
    for r in jobs.approx_unique_customers(spark, path).collect():
        k = tuple(r[c] for c in KEYS)
        exact = len(ids[k])
        assert r["order_rows"] == rows[k]
        est = r["approx_unique_customers"]
        if exact == 0:
            assert est == 0
        elif exact < 40:
            assert abs(est - exact) <= 2
        else:
            assert abs(est - exact) <= 0.05 * exact


def test_approx_rfm_scores_follow_cutoffs(spark):
    path = data_folder("sf0.01")
    values = jobs.rfm_values(spark, path).collect()
    scores = {(r[0], r[1], r[2]): r for r in jobs.approx_rfm_scores(spark, path).collect()}
    assert len(scores) == len(values)
    n = len(values)
    for measure, score, flip in (("recency_days", "recency_score", True),
                                 ("frequency_orders", "frequency_score", False),
                                 ("monetary_total", "monetary_score", False)):
        by_value = defaultdict(set)
        for v in values:
            s = scores[(v[0], v[1], v[2])][score]
            by_value[v[measure]].add(s)
        assert all(len(s) == 1 for s in by_value.values()), "equal measures must score equal"
        # Levels never decrease as the measure grows, and each level change happens
        # at a value whose rank is near a quintile boundary.
        ordered = sorted(v[measure] for v in values)
        levels = [(6 - next(iter(by_value[x]))) if flip else next(iter(by_value[x]))
                  for x in sorted(by_value)]
        assert levels == sorted(levels)
        for j, x in enumerate(sorted(by_value)):
            if j and levels[j] != levels[j - 1]:
                below = bisect.bisect_left(ordered, x)
                assert any(abs(below - q * n / 5) <= 0.01 * n + 1 + (bisect.bisect_right(
                    ordered, sorted(by_value)[j - 1]) - bisect.bisect_left(
                    ordered, sorted(by_value)[j - 1])) for q in range(1, 5))
    for r in scores.values():
        assert r["rfm_total_score"] == r["recency_score"] + r["frequency_score"] + r["monetary_score"]
