"""Hand-written edge cases for the column expressions."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import functions as F

from ordermart.functions import (
    SEGMENT_RULES, hour_boundaries, parse_timestamp, percent_half_up, segment_of, value_tier)
from ordermart.functions.times import days_between, second_boundaries


def test_strict_timestamp_parsing(spark):
    texts = ["2018-02-03 04:05:06", "2018-02-30 00:00:00", "2018-02-03T04:05:06",
             " 2018-02-03 04:05:06", "2018-02-03", "2018-02-03 04:05:06.5", "03-02-2018 04:05:06",
             "2018-02-03 24:00:00", "2018-02-03 23:59:60", "2019-02-29 10:00:00", "N/A", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got[0] == dt.datetime(2018, 2, 3, 4, 5, 6)
    assert got[1:] == [None] * (len(texts) - 1)


def test_boundary_differences(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2018, 1, 1, 23, 59), dt.datetime(2018, 1, 2, 0, 1))], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(days_between("a", "b"), hour_boundaries("a", "b"), second_boundaries("a", "b"),
                  hour_boundaries("b", "a")).first()
    assert tuple(r) == (1, 1, 120, -1)


def test_value_tiers(spark):
    values = [0.0, 0.01, 99.99, 100.0, 499.99, 500.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(value_tier("v")).collect()]
    assert got == ["ZERO_VALUE", "LOW_VALUE", "LOW_VALUE", "MEDIUM_VALUE", "MEDIUM_VALUE",
                   "HIGH_VALUE"]


def test_percent_half_up(spark):
    df = spark.createDataFrame([(1, 16), (1, 3), (2, 3), (0, 0), (5, 8)], "x long, n long")
    got = [r[0] for r in df.select(percent_half_up("x", "n")).collect()]
    assert got == [6.3, 33.3, 66.7, None, 62.5]
    got2 = [r[0] for r in df.select(percent_half_up("x", "n", 2)).collect()]
    assert got2 == [6.25, 33.33, 66.67, None, 62.5]


def test_segment_rules_cover_expected_cells(spark):
    triples = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(triples, "r int, f int, m int")
    seg = df.select(segment_of("r", "f", "m").alias("s")).groupBy("s").count().collect()
    counts = {r["s"]: r["count"] for r in seg}
    expected = dict(zip([n for n, _ in SEGMENT_RULES], [8, 22, 20, 10, 18, 8, 12, 18, 9]))
    assert counts == expected


def test_segment_examples(spark):
    df = spark.createDataFrame([(5, 2, 1), (5, 1, 5), (1, 5, 5), (1, 3, 5), (1, 2, 4)],
                               "r int, f int, m int")
    got = [r[0] for r in df.select(segment_of("r", "f", "m")).collect()]
    assert got == ["POTENTIAL_LOYALIST", "RECENT_CUSTOMER", "LOYAL_CUSTOMER", "AT_RISK",
                   "CANNOT_LOSE"]


def test_trim_keeps_tabs(spark):
    df = spark.createDataFrame([(" \tx\t ",)], "s string")
    assert df.select(F.trim("s")).first()[0] == "\tx\t"


def test_segment_priority_order(spark):
    from ordermart.functions import SEGMENT_PRIORITY, segment_priority
    names = [*SEGMENT_PRIORITY, "SOMETHING_ELSE", None]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = [r[0] for r in df.select(segment_priority("s")).collect()]
    assert got == [*SEGMENT_PRIORITY.values(), 10, 10]
    assert sorted(SEGMENT_PRIORITY, key=SEGMENT_PRIORITY.get)[:3] == [
        "CHAMPION", "CANNOT_LOSE", "AT_RISK"]
