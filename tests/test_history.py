"""The address history grows by loads and ignores loads it has already seen."""

from __future__ import annotations

import datetime as dt

from ordermart.operators.history import extend_address_history, read_address_history

SCHEMA = ("customer_id string, customer_unique_id string, customer_zip_code string, "
          "customer_city string, customer_state string, _loaded_at timestamp_ntz")


def _day(n):
    return dt.datetime(2024, 1, n)


def _rows(spark, *rows):
    return spark.createDataFrame([(i, "p", z, "city", "sp", _day(d)) for i, z, d in rows], SCHEMA)


def _periods(spark, root):
    return sorted((r["customer_id"], r["customer_zip_code"], r["valid_from"].day,
                   r["valid_to"] and r["valid_to"].day, r["is_current"])
                  for r in read_address_history(spark, root).collect())


def test_history_over_three_loads(spark, scratch):
    first = _rows(spark, ("c1", "1", 1), ("c1 ", "1", 2), ("c2", None, 1), ("c2", "5", 1), (" ", "9", 1),
                  (None, "9", 1))
    extend_address_history(spark, scratch, first)
    assert _periods(spark, scratch) == [("c1", "1", 1, None, True), ("c2", "5", 1, None, True)]
    second = _rows(spark, ("c1", "2", 3), ("c2", "5", 3), ("c1", "1", 4))
    extend_address_history(spark, scratch, second)
    expected = [("c1", "1", 1, 3, False), ("c1", "1", 4, None, True), ("c1", "2", 3, 4, False),
                ("c2", "5", 1, None, True)]
    assert _periods(spark, scratch) == expected
    for again in (second, first, first.unionByName(second)):
        extend_address_history(spark, scratch, again)
        assert _periods(spark, scratch) == expected


def test_empty_first_load(spark, scratch):
    extend_address_history(spark, scratch, _rows(spark, ("c1", "1", 1)).limit(0))
    assert _periods(spark, scratch) == []
    extend_address_history(spark, scratch, _rows(spark, ("c1", "1", 1)))
    assert _periods(spark, scratch) == [("c1", "1", 1, None, True)]


def test_late_and_equal_load_times_count(spark, scratch):
    extend_address_history(spark, scratch, _rows(spark, ("c1", "1", 1), ("c1", "1", 5), ("c1", "1", 7)))
    # Another file with the newest load time brings a new customer.
    extend_address_history(spark, scratch, _rows(spark, ("c2", "8", 7)))
    # A row that comes late splits the period it lies in; the old address returns when next seen.
    extend_address_history(spark, scratch, _rows(spark, ("c1", "2", 3), ("c3", "9", 2)))
    assert _periods(spark, scratch) == [
        ("c1", "1", 1, 3, False), ("c1", "1", 5, None, True), ("c1", "2", 3, 5, False),
        ("c2", "8", 7, None, True), ("c3", "9", 2, None, True)]
