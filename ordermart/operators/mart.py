"""The customer RFM mart and the reports built on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.money import money, money_out
from ordermart.functions.segments import segment_of, segment_priority
from ordermart.functions.times import ts_literal
from ordermart.operators.ranking import numbered_in_order
from ordermart.operators.rfm import (
    GRAIN, rfm_population, rfm_scores, rfm_segments, rfm_values, scores_in_order, tie_breakers)
from ordermart.operators.sales import state_sales_this_month

MART_COLUMNS = (
    "customer_unique_id", "customer_state", "customer_city", "recency_days",
    "frequency_orders", "monetary_total", "monetary_avg", "recency_score", "frequency_score",
    "monetary_score", "rfm_total_score", "customer_segment", "first_order_date",
    "last_order_date", "customer_lifespan_days", "on_time_delivery_rate", "avg_delivery_days",
    "payment_types_used", "state_orders_this_month", "state_revenue_this_month",
    "state_on_time_pct",
)


def segmented_customers(staged: DataFrame, as_of) -> DataFrame:
    """rfm_values -> exact quintile scores -> segments."""
    return rfm_segments(rfm_scores(rfm_values(staged, as_of)))


def priority_order() -> list:
    """Mart order: segment priority, total score descending, then the grain (NULLs last)."""
    return [segment_priority("customer_segment").asc(), F.col("rfm_total_score").desc(),
            *[F.col(c).asc_nulls_last() for c in GRAIN]]


def customer_mart(segmented: DataFrame, sales: DataFrame, as_of) -> DataFrame:
    """Segmented customers with their state's sales in the month of ``as_of``.

    The state-month side has at most one row per state; adaptive execution
    broadcasts it once its measured size is known.  A NULL state never
    matches.  Rows come back in segment-priority order.
    """
    state = state_sales_this_month(sales, as_of).select(
        "customer_state",
        F.col("total_orders").alias("state_orders_this_month"),
        F.col("total_revenue").alias("state_revenue_this_month"),
        F.col("on_time_delivery_pct").alias("state_on_time_pct"),
    ).filter(F.col("customer_state").isNotNull())
    joined = segmented.join(state, "customer_state", "left")
    return joined.select(*MART_COLUMNS).orderBy(*priority_order())


def top_priority_customers(mart: DataFrame, k: int = 100) -> DataFrame:
    """The first k mart rows in priority order, numbered from 1.

    ``orderBy(...).limit(k)`` runs as a distributed top-k; the row
    numbering then touches only k rows.
    """
    top = mart.select(
        *GRAIN, "customer_segment",
        segment_priority("customer_segment").alias("segment_priority"),
        "rfm_total_score", "monetary_total",
    ).orderBy(*priority_order()).limit(k)
    numbered = top.withColumn(
        "position", F.row_number().over(Window.orderBy(*priority_order())).cast("bigint"))
    return numbered.select(
        "position", *GRAIN, "customer_segment", "segment_priority", "rfm_total_score",
        "monetary_total").orderBy("position")


def segment_counts(segmented: DataFrame) -> DataFrame:
    """Customers, spend and mean total score per state and segment."""
    return segmented.groupBy("customer_state", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        money_out(F.sum(money("monetary_total"))).alias("monetary_total"),
        F.avg("rfm_total_score").alias("avg_rfm_total_score"),
    )


def rfm_score_grid(segmented: DataFrame) -> DataFrame:
    """Customers per score triple, with the triple's segment."""
    return segmented.groupBy("recency_score", "frequency_score", "monetary_score").agg(
        F.count(F.lit(1)).alias("customers")
    ).select("recency_score", "frequency_score", "monetary_score",
             segment_of("recency_score", "frequency_score", "monetary_score")
             .alias("customer_segment"), "customers")


def duplicate_person_rows(mart: DataFrame) -> DataFrame:
    """Persons with more than one mart row (orders carrying different states or cities)."""
    return mart.filter(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("mart_rows"),
        F.count_distinct("customer_state").alias("distinct_states"),
        F.sum("frequency_orders").cast("bigint").alias("total_orders"),
    ).filter(F.col("mart_rows") > 1)


def purchase_periods(staged: DataFrame, as_of_dates: Sequence[str]) -> DataFrame:
    """One row per person, state and city with ``periods``: what was bought up to each date since the one before.

    A period has its number, the orders not seen in an earlier one, their
    exact value and the last purchase time.  Purchases after the last date are left out.
    """
    time = F.col("order_purchase_timestamp")
    number = sum([F.when(time > ts_literal(d), 1).otherwise(0) for d in as_of_dates], F.lit(0))
    bought = rfm_population(staged).select(
        *GRAIN, "order_id", number.alias("period"), money("order_value").alias("value"), time.alias("time")
    ).filter(F.col("period") < len(as_of_dates))
    # An order with several rows counts from its first period on.
    rows_of_order = Window.partitionBy("order_id", *GRAIN).orderBy("period")
    per_period = (bought.withColumn("new", F.when(F.row_number().over(rows_of_order) == 1, 1).otherwise(0))
                  .groupBy(*GRAIN, "period")
                  .agg(F.sum("new").alias("orders"), F.sum("value").alias("value"), F.max("time").alias("last")))
    return per_period.repartitionByRange(*tie_breakers()).groupBy(*GRAIN).agg(
        F.collect_list(F.struct("period", "orders", "value", "last")).alias("periods"))


def segments_by_snapshot(staged: DataFrame, as_of_dates: Sequence[str]) -> DataFrame:
    """Recency, frequency, spend, scores and segment at several dates, quintiles within each.

    Each snapshot sees only the history known at its date.  Customers are
    stored once, with what they bought between the dates, and fan out to
    the dates only where they are read.
    """
    dates = sorted(as_of_dates)
    stored = numbered_in_order(purchase_periods(staged, dates), tie_breakers())
    snapshots = F.array(*[F.struct(F.lit(i).alias("number"), ts_literal(d).alias("as_of"))
                          for i, d in enumerate(dates)])
    known = stored.select("*", F.inline(snapshots)).withColumn(
        "known", F.expr("filter(periods, p -> p.period <= number)")).filter(F.size("known") > 0)
    values = known.select(
        "as_of", *GRAIN, "_position",
        F.datediff(F.to_date("as_of"), F.to_date(F.array_max("known.last"))).cast("bigint").alias("recency_days"),
        F.expr("aggregate(known.orders, 0L, (a, b) -> a + b)").alias("frequency_orders"),
        money_out(F.expr("aggregate(known.value, CAST(0 AS DECIMAL(28, 2)), "
                         "(a, b) -> CAST(a + b AS DECIMAL(28, 2)))")).alias("monetary_total"))
    return rfm_segments(scores_in_order(values, ["as_of"])).drop("_position")


def segment_migration(staged: DataFrame, from_as_of: str, to_as_of: str) -> DataFrame:
    """How rows moved between segments from one snapshot to the next.

    The earlier snapshot's segment is NULL when the grain was absent then.
    Both snapshots are scored in one pass; the pairing is a null-safe
    left join on the grain.
    """
    snaps = segments_by_snapshot(staged, [from_as_of, to_as_of]).select(
        "as_of", *GRAIN, "customer_segment")
    a = snaps.filter(F.col("as_of") == ts_literal(from_as_of)).select(
        *[F.col(c).alias(f"a_{c}") for c in GRAIN], F.col("customer_segment").alias("from_segment"))
    b = snaps.filter(F.col("as_of") == ts_literal(to_as_of)).select(
        *GRAIN, F.col("customer_segment").alias("to_segment"))
    cond = [b[c].eqNullSafe(a[f"a_{c}"]) for c in GRAIN]
    return b.join(a, cond, "left").groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers"))


def mart_backfill(staged: DataFrame, as_of_dates: Sequence[str]) -> DataFrame:
    """Segment sizes and mean spend for each past as-of date."""
    return segments_by_snapshot(staged, as_of_dates).groupBy("as_of", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("monetary_total").alias("avg_monetary_total"),
    )


# Reference SQL (DuckDB); {segments} is the rfm_segments reference query and
# {sales} the sales_by_state_month one.
_PRIORITY_SQL = """CASE customer_segment WHEN 'CHAMPION' THEN 1 WHEN 'CANNOT_LOSE' THEN 2
  WHEN 'AT_RISK' THEN 3 WHEN 'LOYAL_CUSTOMER' THEN 4 WHEN 'POTENTIAL_LOYALIST' THEN 5
  WHEN 'RECENT_CUSTOMER' THEN 6 WHEN 'PROMISING' THEN 7 WHEN 'NEEDS_ATTENTION' THEN 8
  WHEN 'HIBERNATING' THEN 9 ELSE 10 END"""

_MART_ORDER = ("segment_priority, rfm_total_score DESC, customer_unique_id NULLS LAST, "
               "customer_state NULLS LAST, customer_city NULLS LAST")

CUSTOMER_MART_SQL = """
WITH seg AS ({segments}),
st AS (SELECT customer_state, total_orders, total_revenue, on_time_delivery_pct FROM ({sales})
       WHERE order_month = date_trunc('month', TIMESTAMP '{as_of}') AND customer_state IS NOT NULL)
SELECT seg.customer_unique_id, seg.customer_state, customer_city, recency_days, frequency_orders,
       monetary_total, monetary_avg, recency_score, frequency_score, monetary_score,
       rfm_total_score, customer_segment, first_order_date, last_order_date,
       customer_lifespan_days, on_time_delivery_rate, avg_delivery_days, payment_types_used,
       st.total_orders AS state_orders_this_month, st.total_revenue AS state_revenue_this_month,
       st.on_time_delivery_pct AS state_on_time_pct
FROM (SELECT *, """ + _PRIORITY_SQL + """ AS segment_priority FROM seg) seg
LEFT JOIN st ON seg.customer_state = st.customer_state
ORDER BY """ + _MART_ORDER + """
"""

TOP_PRIORITY_CUSTOMERS_SQL = """
SELECT row_number() OVER (ORDER BY """ + _MART_ORDER + """) AS position,
       customer_unique_id, customer_state, customer_city, customer_segment,
       CAST(segment_priority AS INTEGER) AS segment_priority, rfm_total_score, monetary_total
FROM (SELECT *, """ + _PRIORITY_SQL + """ AS segment_priority FROM ({segments}))
ORDER BY position LIMIT {k}
"""

SEGMENT_COUNTS_SQL = """
SELECT customer_state, customer_segment, count(*) AS customers,
       CAST(sum(CAST(monetary_total AS DECIMAL(18,2))) AS DOUBLE) AS monetary_total,
       avg(rfm_total_score) AS avg_rfm_total_score
FROM ({segments}) GROUP BY customer_state, customer_segment
"""

RFM_SCORE_GRID_SQL = """
SELECT recency_score, frequency_score, monetary_score, any_value(customer_segment) AS customer_segment,
       count(*) AS customers
FROM ({segments}) GROUP BY recency_score, frequency_score, monetary_score
"""

DUPLICATE_PERSON_ROWS_SQL = """
SELECT customer_unique_id, count(*) AS mart_rows, count(DISTINCT customer_state) AS distinct_states,
       CAST(sum(frequency_orders) AS BIGINT) AS total_orders
FROM ({segments}) WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id HAVING count(*) > 1
"""

# Snapshot segments: {staged} is the staged-orders reference query, {dates} a VALUES list
# of as-of timestamps.
SNAPSHOT_SEGMENTS_SQL = """
WITH s AS ({staged}), d(as_of) AS (VALUES {dates}),
pop AS (SELECT d.as_of, s.* FROM s JOIN d ON s.order_purchase_timestamp <= d.as_of
        WHERE order_status = 'DELIVERED' AND order_value > 0),
v AS (
  SELECT as_of, customer_unique_id, customer_state, customer_city,
         date_diff('day', CAST(max(order_purchase_timestamp) AS DATE), CAST(as_of AS DATE)) AS recency_days,
         count(DISTINCT order_id) AS frequency_orders,
         CAST(sum(CAST(order_value AS DECIMAL(18,2))) AS DOUBLE) AS monetary_total
  FROM pop GROUP BY as_of, customer_unique_id, customer_state, customer_city),
sc AS (
  SELECT *,
    6 - ntile(5) OVER (PARTITION BY as_of ORDER BY recency_days, customer_unique_id NULLS LAST,
                       customer_state NULLS LAST, customer_city NULLS LAST) AS r,
    ntile(5) OVER (PARTITION BY as_of ORDER BY frequency_orders, customer_unique_id NULLS LAST,
                   customer_state NULLS LAST, customer_city NULLS LAST) AS f,
    ntile(5) OVER (PARTITION BY as_of ORDER BY monetary_total, customer_unique_id NULLS LAST,
                   customer_state NULLS LAST, customer_city NULLS LAST) AS m
  FROM v)
SELECT *, CASE
  WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'CHAMPION'
  WHEN f >= 4 AND m >= 3 THEN 'LOYAL_CUSTOMER'
  WHEN r >= 4 AND f BETWEEN 2 AND 3 THEN 'POTENTIAL_LOYALIST'
  WHEN r >= 4 AND f <= 2 THEN 'RECENT_CUSTOMER'
  WHEN r <= 2 AND f >= 3 THEN 'AT_RISK'
  WHEN r <= 2 AND m >= 4 THEN 'CANNOT_LOSE'
  WHEN r <= 2 AND f <= 2 THEN 'HIBERNATING'
  WHEN r >= 3 AND m <= 2 THEN 'PROMISING'
  ELSE 'NEEDS_ATTENTION' END AS customer_segment
FROM sc
"""

MART_BACKFILL_SQL = """
SELECT as_of, customer_segment, count(*) AS customers, avg(monetary_total) AS avg_monetary_total
FROM (""" + SNAPSHOT_SEGMENTS_SQL + """) GROUP BY as_of, customer_segment
"""

SEGMENT_MIGRATION_SQL = """
WITH snaps AS (""" + SNAPSHOT_SEGMENTS_SQL + """),
a AS (SELECT * FROM snaps WHERE as_of = TIMESTAMP '{from_as_of}'),
b AS (SELECT * FROM snaps WHERE as_of = TIMESTAMP '{to_as_of}')
SELECT a.customer_segment AS from_segment, b.customer_segment AS to_segment, count(*) AS customers
FROM b LEFT JOIN a ON b.customer_unique_id IS NOT DISTINCT FROM a.customer_unique_id
  AND b.customer_state IS NOT DISTINCT FROM a.customer_state
  AND b.customer_city IS NOT DISTINCT FROM a.customer_city
GROUP BY 1, 2
"""
