"""How many warehouse queries ran at once, hour by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.times import hour_start

SECOND = 1_000_000
HOUR = 3600 * SECOND


def _micros_of_hour(ts: str) -> Column:
    seconds = F.minute(ts) * 60 + F.extract(F.lit("SECOND"), F.col(ts))
    return (seconds * SECOND).cast("bigint")


def query_load_by_hour(log: DataFrame) -> DataFrame:
    """Per clock hour with a running query: the peak number at once, its first moment and the total run time.

    A query runs from its start up to, not including, its end.  Unfinished
    queries and those that don't end after their start are left out.

    Starts and ends are summed per instant, then counted up within each second
    and, over at most 3,600 rows an hour, across seconds, so an hour holding
    most of the log is still shared by many tasks.
    """
    hours = F.sequence(hour_start("start_time"), hour_start("end_time"), F.expr("INTERVAL 1 HOUR"))
    pieces = log.filter(F.col("end_time") > F.col("start_time")).select(
        "start_time", "end_time", F.explode(hours).alias("hour")).select(
        "hour",
        F.when(F.col("start_time") > F.col("hour"), _micros_of_hour("start_time")).otherwise(0).alias("begin"),
        F.when(F.col("end_time") < F.col("hour") + F.expr("INTERVAL 1 HOUR"), _micros_of_hour("end_time"))
        .otherwise(HOUR).alias("end")).filter("begin < end")
    changes = pieces.select("hour", F.inline(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("begin")).alias("ran")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("ran")))))
    instants = changes.groupBy("hour", "at").agg(F.sum("change").alias("change"), F.sum("ran").alias("ran"))

    second = F.floor(F.col("at") / SECOND)
    in_second = Window.partitionBy("hour", "second").orderBy("at")
    seconds = (instants.withColumn("second", second)
               .withColumn("running", F.sum("change").over(in_second))
               .groupBy("hour", "second").agg(
                   F.sum("change").alias("change"), F.sum("ran").alias("ran"),
                   F.max(F.struct("running", (-F.col("at")).alias("earliness"))).alias("peak")))
    before = F.sum("change").over(Window.partitionBy("hour").orderBy("second")) - F.col("change")
    peaks = seconds.withColumn("peak", F.struct((before + F.col("peak.running")).alias("running"), "peak.earliness"))
    return peaks.groupBy("hour").agg(F.max("peak").alias("peak"), F.sum("ran").alias("ran")).select(
        "hour", F.col("peak.running").alias("peak_queries"),
        (F.col("hour") - F.col("peak.earliness") * F.expr("INTERVAL '0.000001' SECOND")).alias("peak_at"),
        (F.col("ran") / SECOND).alias("running_seconds"))


# Reference SQL (DuckDB): counts the running queries anew at each moment when one may have started.
QUERY_LOAD_BY_HOUR_SQL = """
WITH q AS (SELECT start_time AS s, end_time AS e FROM query_log WHERE end_time > start_time),
pieces AS (
  SELECT h AS hour, greatest(s, h) AS s, least(e, h + INTERVAL 1 HOUR) AS e
  FROM (SELECT s, e, unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e), INTERVAL 1 HOUR)) AS h
        FROM q)
  WHERE greatest(s, h) < least(e, h + INTERVAL 1 HOUR)),
moments AS (
  SELECT m.hour, m.s AS moment, count(*) AS running
  FROM (SELECT DISTINCT hour, s FROM pieces) m JOIN pieces p ON p.hour = m.hour AND p.s <= m.s AND p.e > m.s
  GROUP BY m.hour, m.s),
ran AS (SELECT hour, sum(epoch_us(e) - epoch_us(s)) / 1000000 AS running_seconds FROM pieces GROUP BY hour)
SELECT m.hour, max(running) AS peak_queries, min(moment) FILTER (WHERE running = top) AS peak_at,
       any_value(running_seconds) AS running_seconds
FROM (SELECT *, max(running) OVER (PARTITION BY hour) AS top FROM moments) m JOIN ran ON ran.hour = m.hour
GROUP BY m.hour
"""
