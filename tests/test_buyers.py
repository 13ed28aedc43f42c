"""Estimated buyers of sliding periods against exact counts."""

from __future__ import annotations

import datetime as dt

from ordermart.operators.buyers import active_buyers, store_days, stored_days


def test_estimates_follow_the_exact_counts(spark, scratch):
    # Person i % 3000 buys on day i % 50 of every other ten days, so some periods are empty.
    rows = spark.range(20_000).selectExpr(
        "date_add(DATE'2024-01-01', CAST(id % 50 + 20 * (id % 50 div 10) AS INT)) AS day",
        "CAST(id * 7 % 3001 AS STRING) AS customer_unique_id")
    store_days(spark, scratch, rows.filter("day < '2024-03-01'"))
    store_days(spark, scratch, rows.filter("day >= '2024-03-01'").union(rows.filter("day >= '2024-03-01'")))
    store_days(spark, scratch, rows.filter("day >= '2024-03-01'"))
    bought = [(r.day, r.customer_unique_id) for r in rows.collect()]
    found = {(r.day, r.window_days): r for r in active_buyers(stored_days(spark, scratch), (7, 30)).collect()}
    first, last = min(bought)[0], max(bought)[0]
    for length in (7, 30):
        for n in range((last - first).days + 1):
            day = first + dt.timedelta(n)
            period = [who for when, who in bought if day - dt.timedelta(length) < when <= day]
            row = found.pop((day, length), None)
            assert (row.purchases if row else 0) == len(period)
            if row:
                exact = len(set(period))
                assert abs(row.active_buyers - exact) <= max(2, 0.05 * exact)
    assert not found
