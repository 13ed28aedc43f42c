"""Recency, frequency and monetary (RFM) values, scores and segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import money, money_out, percent_half_up
from ordermart.functions.segments import segment_of
from ordermart.functions.times import ts_literal
from ordermart.operators.ranking import exact_ntiles, numbered_in_order

GRAIN = ("customer_unique_id", "customer_state", "customer_city")

RFM_VALUE_COLUMNS = (
    *GRAIN, "recency_days", "frequency_orders", "monetary_total", "monetary_avg",
    "first_order_date", "last_order_date", "customer_lifespan_days",
    "on_time_delivery_rate", "avg_delivery_days", "payment_types_used",
)
SCORE_COLUMNS = ("recency_score", "frequency_score", "monetary_score", "rfm_total_score")


def rfm_population(staged: DataFrame) -> DataFrame:
    """Delivered, paid staged rows with a purchase time."""
    return staged.filter((F.col("order_status") == "DELIVERED") & (F.col("order_value") > 0)
                         & F.col("order_purchase_timestamp").isNotNull())


def rfm_values(staged: DataFrame, as_of, group_by: Sequence[str] = ()) -> DataFrame:
    """One row per (person, state, city) of the RFM population.

    ``as_of`` is timestamp text, or a Column over the ``group_by`` columns
    when several snapshots are computed at once (one group per snapshot).
    Later purchases are not dropped, so recency may be negative.
    """
    as_of_col = as_of if isinstance(as_of, Column) else ts_literal(as_of)
    total = F.sum(money("order_value"))
    out = rfm_population(staged).groupBy(*group_by, *GRAIN).agg(
        F.max("order_purchase_timestamp").alias("last_order_date"),
        F.min("order_purchase_timestamp").alias("first_order_date"),
        F.count_distinct("order_id").alias("frequency_orders"),
        total.alias("_total"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("delivered_on_time")).alias("_on_time"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.count_distinct("primary_payment_type").alias("payment_types_used"),
    )
    return out.select(
        *group_by, *GRAIN,
        F.datediff(F.to_date(as_of_col), F.to_date("last_order_date")).cast("bigint")
        .alias("recency_days"),
        "frequency_orders",
        money_out("_total").alias("monetary_total"),
        (money_out("_total") / F.col("_rows")).alias("monetary_avg"),
        "first_order_date", "last_order_date",
        F.datediff(F.to_date("last_order_date"), F.to_date("first_order_date")).cast("bigint")
        .alias("customer_lifespan_days"),
        percent_half_up("_on_time", "_rows").alias("on_time_delivery_rate"),
        "avg_delivery_days", "payment_types_used",
    )


def tie_breakers() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in GRAIN]


def rfm_scores(values: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Exact quintile scores over all rows (or within each ``group_by`` snapshot).

    Equal measures are ordered by person, state and city (NULLs last), so
    equal customers can get different scores; recency scores 6 minus its
    ascending quintile so the most recent get 5.

    The values are sorted and stored once; see :mod:`ordermart.operators.ranking`.
    """
    return scores_in_order(numbered_in_order(values, tie_breakers()), group_by).select(
        *group_by, *RFM_VALUE_COLUMNS, *SCORE_COLUMNS)


def scores_in_order(values: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Add the scores to values that are numbered in the order of the tie-breakers."""
    scored = exact_ntiles(values, 5, {"recency_days": "_r", "frequency_orders": "frequency_score",
                                      "monetary_total": "monetary_score"}, group_by)
    return scored.withColumn("recency_score", (6 - F.col("_r")).cast("bigint")).withColumn(
        "rfm_total_score",
        F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")).drop("_r")


def rfm_segments(scored: DataFrame) -> DataFrame:
    """Add ``customer_segment`` by the first matching rule."""
    return scored.withColumn(
        "customer_segment", segment_of("recency_score", "frequency_score", "monetary_score"))


def approx_rfm_scores(values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Scores from approximate quintile cut-offs; equal measures always score equal.

    One aggregation pass computes four cut-offs per measure with
    ``percentile_approx`` (rank error about n / accuracy); the twelve
    numbers are then applied to every row as literals.
    """
    fractions = [0.2, 0.4, 0.6, 0.8]
    measures = ("recency_days", "frequency_orders", "monetary_total")
    cut = values.agg(*[F.percentile_approx(m, fractions, accuracy).alias(m) for m in measures]
                     ).collect()[0]

    def level(measure: str) -> Column:
        cuts = cut[measure] or []
        below = [F.when(F.col(measure) > F.lit(c), 1).otherwise(0) for c in cuts]
        return (F.lit(1) + sum(below, F.lit(0))).cast("bigint")

    out = values.select(
        *GRAIN,
        (6 - level("recency_days")).cast("bigint").alias("recency_score"),
        level("frequency_orders").alias("frequency_score"),
        level("monetary_total").alias("monetary_score"),
    )
    return out.withColumn("rfm_total_score",
                          F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score"))


# Reference SQL (DuckDB).  {staged} is the staged-orders query, {as_of} a timestamp literal.
RFM_VALUES_SQL = """
WITH s AS ({staged}),
pop AS (SELECT * FROM s WHERE order_status = 'DELIVERED' AND order_value > 0
        AND order_purchase_timestamp IS NOT NULL)
SELECT customer_unique_id, customer_state, customer_city,
       CAST(date_diff('day', CAST(max(order_purchase_timestamp) AS DATE),
                      CAST(TIMESTAMP '{as_of}' AS DATE)) AS BIGINT) AS recency_days,
       CAST(count(DISTINCT order_id) AS BIGINT) AS frequency_orders,
       CAST(sum(CAST(order_value AS DECIMAL(18,2))) AS DOUBLE) AS monetary_total,
       CAST(sum(CAST(order_value AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS monetary_avg,
       min(order_purchase_timestamp) AS first_order_date,
       max(order_purchase_timestamp) AS last_order_date,
       CAST(date_diff('day', CAST(min(order_purchase_timestamp) AS DATE),
                      CAST(max(order_purchase_timestamp) AS DATE)) AS BIGINT) AS customer_lifespan_days,
       ((2000 * count(*) FILTER (WHERE delivered_on_time) + count(*)) // (2 * count(*))) / 10.0
         AS on_time_delivery_rate,
       avg(delivery_days) AS avg_delivery_days,
       CAST(count(DISTINCT primary_payment_type) AS BIGINT) AS payment_types_used
FROM pop GROUP BY customer_unique_id, customer_state, customer_city
"""

_TIE = "customer_unique_id ASC NULLS LAST, customer_state ASC NULLS LAST, customer_city ASC NULLS LAST"

RFM_SCORES_SQL = """
WITH v AS (""" + RFM_VALUES_SQL + """),
sc AS (
  SELECT *, CAST(6 - ntile(5) OVER (ORDER BY recency_days, """ + _TIE + """) AS BIGINT) AS recency_score,
         CAST(ntile(5) OVER (ORDER BY frequency_orders, """ + _TIE + """) AS BIGINT) AS frequency_score,
         CAST(ntile(5) OVER (ORDER BY monetary_total, """ + _TIE + """) AS BIGINT) AS monetary_score
  FROM v)
SELECT *, recency_score + frequency_score + monetary_score AS rfm_total_score FROM sc
"""

RFM_SEGMENTS_SQL = """
WITH sc AS (""" + RFM_SCORES_SQL + """)
SELECT *, CASE
  WHEN recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'CHAMPION'
  WHEN frequency_score >= 4 AND monetary_score >= 3 THEN 'LOYAL_CUSTOMER'
  WHEN recency_score >= 4 AND frequency_score BETWEEN 2 AND 3 THEN 'POTENTIAL_LOYALIST'
  WHEN recency_score >= 4 AND frequency_score <= 2 THEN 'RECENT_CUSTOMER'
  WHEN recency_score <= 2 AND frequency_score >= 3 THEN 'AT_RISK'
  WHEN recency_score <= 2 AND monetary_score >= 4 THEN 'CANNOT_LOSE'
  WHEN recency_score <= 2 AND frequency_score <= 2 THEN 'HIBERNATING'
  WHEN recency_score >= 3 AND monetary_score <= 2 THEN 'PROMISING'
  ELSE 'NEEDS_ATTENTION' END AS customer_segment
FROM sc
"""
