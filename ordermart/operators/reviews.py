"""Reports over customer reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.times import (
    month_start, parse_day_or_timestamp, parse_timestamp, second_boundaries)


def review_response_times(raw_reviews: DataFrame) -> DataFrame:
    """Hours from a review's creation to its answer, per score and month of creation.

    Rows are first counted per waiting time, so the exact median comes from
    value counts and no group's rows meet in one task.
    """
    created = parse_day_or_timestamp("review_creation_date")
    times = raw_reviews.select(
        "review_score", month_start(created).alias("created_month"),
        second_boundaries(created, parse_timestamp("review_answer_timestamp")).alias("seconds"))
    counts = times.groupBy("review_score", "created_month", "seconds").agg(
        F.count(F.lit(1)).alias("n"))
    answered = F.sum(F.when(F.col("seconds").isNotNull(), F.col("n")))
    return counts.groupBy("review_score", "created_month").agg(
        F.sum("n").alias("reviews"),
        F.coalesce(answered, F.lit(0)).alias("answered"),
        (F.sum(F.col("seconds") * F.col("n")) / answered / 3600).alias("avg_response_hours"),
        (F.percentile("seconds", 0.5, F.col("n")) / 3600).alias("median_response_hours"),
    )


# Reference SQL (DuckDB) over the raw reviews.
REVIEW_RESPONSE_TIMES_SQL = r"""
WITH t AS (
  SELECT review_score,
         CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?')
              THEN try_cast(review_creation_date AS TIMESTAMP) END AS created,
         CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_cast(review_answer_timestamp AS TIMESTAMP) END AS answer
  FROM raw_reviews)
SELECT review_score, CAST(date_trunc('month', created) AS TIMESTAMP) AS created_month,
       count(*) AS reviews, count(answer - created) AS answered,
       avg(date_diff('second', created, answer)) / 3600 AS avg_response_hours,
       median(date_diff('second', created, answer)) / 3600 AS median_response_hours
FROM t GROUP BY ALL
"""
