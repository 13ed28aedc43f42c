"""Queries running at once and delivery times, on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from ordermart.operators.delivery_times import delivery_time_curve
from ordermart.operators.workload import query_load_by_hour


def _at(hour, minute=0, second=0, micro=0):
    return dt.datetime(2024, 3, 31, hour, minute, second, micro)


def _load(spark, spans):
    log = spark.createDataFrame(spans, "start_time timestamp_ntz, end_time timestamp_ntz")
    return [tuple(r) for r in query_load_by_hour(log).orderBy("hour").collect()]


def test_overlapping_queries_count_at_their_peak(spark):
    assert _load(spark, [(_at(9, 50), _at(10, 10)), (_at(10, 5), _at(10, 20))]) == [
        (_at(9), 1, _at(9, 50), 600.0), (_at(10), 2, _at(10, 5), 1500.0)]


def test_touching_unfinished_and_backward_queries(spark):
    # Made up: one query ends when the next starts, both within one second; the rest don't count.
    spans = [(_at(1, 0, 0, 5), _at(1, 0, 0, 9)), (_at(1, 0, 0, 9), _at(2)), (_at(3), None), (_at(5), _at(4)),
             (_at(6), _at(6))]
    assert _load(spark, spans) == [(_at(1), 1, _at(1, 0, 0, 5), pytest.approx(3600 - 5e-6))]


def test_open_orders_count_until_the_reporting_day(spark):
    # Made up: deliveries after 2 and 4 days and an order open for 3; the others are left out.
    day = [dt.datetime(2024, 1, d) for d in range(1, 9)]
    orders = spark.createDataFrame(
        [("a", "DELIVERED", day[0], day[2]), ("a", "SHIPPED", day[1], None), ("b", "DELIVERED", day[0], day[4]),
         ("c", "SHIPPED", day[2], None), ("d", "CANCELED", day[0], None), ("e", "DELIVERED", day[0], None),
         ("f", "SHIPPED", day[7], None), ("g", None, None, None)],
        "order_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz").selectExpr("*", "'X' AS customer_state")
    rows = delivery_time_curve(orders, "2024-01-06 12:00:00").orderBy("days").collect()
    assert [tuple(r) for r in rows] == [("X", 2, 3, 1, pytest.approx(2 / 3)), ("X", 4, 1, 1, 0.0)]
