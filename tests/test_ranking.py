"""The distributed ntile equals SQL ntile over one global order."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermart.operators.ranking import exact_ntile, exact_ntiles, numbered_in_order


@pytest.mark.parametrize("n,parts", [(1, 3), (3, 2), (5, 4), (7, 3), (11, 5), (24, 4), (1003, 7)])
def test_equals_builtin_ntile(spark, n, parts):
    rng = random.Random(n)
    rows = [(i, rng.randint(0, 3), rng.choice(["a", "b", None])) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, m int, t string")
    order = [F.col("m").asc_nulls_last(), F.col("t").asc_nulls_last(), F.col("id").asc()]
    got = {r["id"]: r["q"] for r in exact_ntile(df, 5, order, "q", partitions=parts).collect()}
    want = {r["id"]: r["q"] for r in df.select(
        "id", F.ntile(5).over(Window.orderBy(*order)).alias("q")).collect()}
    assert got == want


def test_seven_rows_bucket_sizes(spark):
    df = spark.createDataFrame([(i,) for i in range(7)], "m long")
    got = [r["q"] for r in exact_ntile(df, 5, [F.col("m")], "q").orderBy("m").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]


def test_grouped_ntile(spark):
    rows = [(g, i) for g in ("x", "y") for i in range(7 if g == "x" else 3)]
    df = spark.createDataFrame(rows, "g string, m long")
    out = exact_ntile(df, 5, [F.col("m")], "q", group_by=["g"]).orderBy("g", "m").collect()
    assert [r["q"] for r in out if r["g"] == "x"] == [1, 1, 2, 2, 3, 4, 5]
    assert [r["q"] for r in out if r["g"] == "y"] == [1, 2, 3]


def test_plan_has_no_single_partition_window(spark):
    df = spark.range(100).withColumn("m", F.col("id") % 3)
    plan = exact_ntile(df, 5, [F.col("m"), F.col("id")], "q")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "SinglePartition" not in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("n", [0, 1, 4, 7, 1003])
def test_several_measures_rank_as_builtin_ntile(spark, n):
    rng = random.Random(n)
    rows = [(i, rng.choice("xy"), rng.randint(-3, 3), rng.choice([None, 0.01, 0.02, 7.5, 1e9]), rng.choice(["a", "b", None]))
            for i in range(n)]
    df = spark.createDataFrame(rows, "id long, g string, m int, v double, t string")
    ties = [F.col("t").asc_nulls_last(), F.col("id").desc()]
    got = exact_ntiles(numbered_in_order(df, ties), 5, {"m": "q", "v": "p"}, ["g"]).select("id", "q", "p")

    def builtin(measure):
        return F.ntile(5).over(Window.partitionBy("g").orderBy(F.col(measure).asc_nulls_last(), *ties))
    want = df.select("id", builtin("m").alias("q"), builtin("v").alias("p"))
    assert sorted(got.collect()) == sorted(want.collect())
