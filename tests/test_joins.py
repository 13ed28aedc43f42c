"""Skew-safe joins return exactly the rows of the plain joins."""

from __future__ import annotations

from ordermart.operators.joins import hot_key_salts, hot_keys, skew_safe_join
from tests.compare import assert_same_rows


def _frames(spark):
    # Made-up rows: key 'h' holds most of the left side, 'd' repeats on the right.
    left = spark.createDataFrame(
        [(i, "h" if i % 4 else k) for i, k in zip(range(400), ["a", "b", "c", "d", None] * 80)],
        "id int, k string")
    right = spark.createDataFrame(
        [("h", 1), ("a", 2), ("d", 3), ("d", 4), (None, 5), ("z", 6)], "k string, v int")
    return left, right


def test_hot_keys_and_salts(spark):
    left, _ = _frames(spark)
    salts = hot_key_salts(left, "k", 0.1)
    assert hot_keys(left, "k", 0.1)[0] == "h"
    assert salts["h"] == 8  # 300 of 400 rows at 10% per bucket
    assert None not in salts


def test_salted_left_join(spark):
    left, right = _frames(spark)
    want = left.join(right, "k", "left").collect()
    got = skew_safe_join(left, right, "k", "left", {"h": 7, "d": 3})
    assert_same_rows(got, want, columns=["k", "id", "v"])


def test_salted_inner_join(spark):
    left, right = _frames(spark)
    want = left.join(right, "k", "inner").collect()
    got = skew_safe_join(left, right, "k", "inner", {"h": 5})
    assert_same_rows(got, want, columns=["k", "id", "v"])


def test_salted_anti_join(spark):
    left, right = _frames(spark)
    want = left.join(right.filter("k IS NOT NULL"), "k", "left_anti").collect()
    got = skew_safe_join(left, right, "k", "left_anti", {"h": 4, "b": 2})
    assert_same_rows(got, want, columns=["k", "id"])


def test_hot_rows_spread_over_buckets(spark):
    left, right = _frames(spark)
    salted = skew_safe_join(left, right, "k", "left", {"h": 4})
    # Each hot-key row still appears once, with its single partner.
    assert salted.filter("k = 'h'").count() == 300
    assert salted.filter("k = 'h' AND v = 1").count() == 300
