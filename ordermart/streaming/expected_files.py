"""Watch for daily order files: in time, late, or missing at their deadline.

The calendar of expected files and the arriving rows are two streams.  Their
outer join waits, within the watermark, for each file's first row in time; a
day that is still without one when the watermark passes its deadline comes
out unmatched, once, and is appended to the alarms.  The join's state lies in
the checkpoint, so a restart neither repeats nor forgets an alarm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# The daily run starts at 06:00 and waits two hours for its files.
DEADLINE_HOUR = 8
# How long before its deadline a day's file may come; the join remembers arrived files that long.
LONGEST_LEAD_DAYS = 400

def file_day(source_file: Column | str) -> Column:
    """The day in the name of a daily order file; NULL for other names and days that don't exist."""
    name = F.regexp_extract(source_file, r"\Aorders/orders_(\d{8})\.csv\z", 1)
    return F.try_to_date(F.nullif(name, F.lit("")), "yyyyMMdd")


def deadline(day: Column | str) -> Column:
    at = F.col(day) if isinstance(day, str) else day
    return at.cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(DEADLINE_HOUR))


def expected_days(raw_orders: DataFrame) -> DataFrame:
    """``file_day``: every calendar day from the earliest to the latest daily file, weekends included."""
    ends = raw_orders.select("_source_file").distinct().select(file_day("_source_file").alias("day")).agg(
        F.min("day").alias("first"), F.max("day").alias("last")).filter("first IS NOT NULL")
    return ends.select(F.explode(F.sequence("first", "last")).alias("file_day"))


def alarm_missing_files(expected: DataFrame, arriving: DataFrame, alarms: str, checkpoint: str) -> StreamingQuery:
    """Append each expected day whose file is absent at its deadline to the Parquet table ``alarms``.

    ``expected`` streams ``file_day``, at least one new day for every run and
    ahead of the files; ``arriving`` streams raw order rows in load order.  The
    clock is the newest load time of a daily file: a day is due once a file
    loaded after its deadline has come.
    """
    def due(day: str) -> Column:
        # Watermarks need instants: local times are read in the session's time zone throughout.
        return deadline(day).cast("timestamp")

    days = expected.select("file_day", due("file_day").alias("due")).withWatermark("due", "0 seconds")
    in_time = (arriving.select(file_day("_source_file").alias("came_day"),
                               F.col("_loaded_at").cast("timestamp").alias("came"))
               .withWatermark("came", "0 seconds").filter(F.col("came") <= due("came_day"))
               # One row per file and micro-batch is enough for the join to remember.
               .dropDuplicatesWithinWatermark(["came_day"]))
    same = F.expr(f"file_day = came_day AND came <= due AND came >= due - INTERVAL {LONGEST_LEAD_DAYS} DAYS")
    missing = (days.join(in_time, same, "leftOuter").filter(F.col("came").isNull())
               .select("file_day", deadline("file_day").alias("deadline")))
    return (missing.writeStream.format("parquet").outputMode("append").option("path", alarms)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def file_arrivals(expected: DataFrame, raw_orders: DataFrame, alarms: DataFrame) -> DataFrame:
    """One row per expected day: ``deadline``, ``arrived_at``, ``order_rows`` and ``status``.

    A day without an alarm is ``on_time``; with one it is ``late`` if its file
    came after all, else ``missing``.
    """
    files = raw_orders.groupBy("_source_file").agg(
        F.min("_loaded_at").alias("arrived_at"), F.count(F.lit(1)).alias("order_rows"),
    ).withColumn("file_day", file_day("_source_file")).filter("file_day IS NOT NULL").drop("_source_file")
    status = F.when(F.col("_alarmed").isNull(), "on_time").when(F.col("arrived_at").isNull(), "missing")
    return (expected.join(files, "file_day", "left")
            .join(alarms.select("file_day", F.lit(True).alias("_alarmed")), "file_day", "left")
            .select("file_day", deadline("file_day").alias("deadline"), "arrived_at",
                    F.coalesce("order_rows", F.lit(0)).cast("bigint").alias("order_rows"),
                    status.otherwise("late").alias("status")))


# Reference SQL (DuckDB): the report from all rows at once.
ORDER_FILE_ARRIVALS_SQL = """
WITH f AS (
  SELECT CAST(try_strptime(regexp_extract(_source_file, '^orders/orders_([0-9]{8})[.]csv$', 1), '%Y%m%d') AS DATE)
           AS file_day, min(_loaded_at) AS arrived_at, count(*) AS order_rows
  FROM raw_orders GROUP BY 1 HAVING file_day IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(min(file_day), max(file_day), INTERVAL 1 DAY)) AS DATE) AS file_day FROM f)
SELECT file_day, file_day + INTERVAL 8 HOUR AS deadline, arrived_at, coalesce(order_rows, 0) AS order_rows,
       CASE WHEN arrived_at IS NULL THEN 'missing' WHEN arrived_at <= file_day + INTERVAL 8 HOUR THEN 'on_time'
            ELSE 'late' END AS status
FROM d LEFT JOIN f USING (file_day)
"""
