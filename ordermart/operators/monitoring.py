"""Load, layout and workload monitoring reports over any tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import percent_half_up
from ordermart.functions.times import second_boundaries, ts_literal

# Distribution key of each raw table, as the skew report slices it.
RAW_TABLE_KEYS = {
    "raw_orders": "customer_id",
    "raw_customers": "customer_id",
    "raw_payments": "order_id",
    "raw_reviews": "order_id",
    "raw_products": "product_id",
}


def load_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and latest load time per table, ordered by table name."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"), F.max("_loaded_at").alias("last_load"))
             .select(F.lit(name).alias("table_name"), "row_count", "last_load")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name")


def skew_report(tables: dict[str, DataFrame], slices: dict[str, Column | str],
                exclude_prefix: str | None = None) -> DataFrame:
    """How evenly each table spreads over its slice expression (a key, a hash bucket, a file).

    Per table: total rows, distinct slices (NULL is one slice), largest and
    smallest slice, and 100 * (max - min) / max rounded half up to one
    decimal.  Ordered by skew descending, then table name.  Tables whose
    name starts with ``exclude_prefix`` (e.g. scratch tables) are left out.
    """
    parts = []
    for name, df in tables.items():
        if exclude_prefix and name.startswith(exclude_prefix):
            continue
        s = slices[name]
        s = F.col(s) if isinstance(s, str) else s
        per_slice = df.groupBy(s.alias("_slice")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_slice.agg(
            F.sum("n").cast("bigint").alias("total_rows"),
            F.count(F.lit(1)).alias("slices"),
            F.max("n").alias("max_rows_per_slice"),
            F.min("n").alias("min_rows_per_slice"),
        ).select(F.lit(name).alias("table_name"), "total_rows", "slices", "max_rows_per_slice",
                 "min_rows_per_slice"))
    out = reduce(DataFrame.unionByName, parts)
    out = out.withColumn("skew_pct", percent_half_up(
        F.col("max_rows_per_slice") - F.col("min_rows_per_slice"), "max_rows_per_slice"))
    return out.orderBy(F.col("skew_pct").desc_nulls_last(), "table_name")


def slowest_queries(log: DataFrame, as_of, k: int = 20) -> DataFrame:
    """The k longest queries started at or after one day before ``as_of``, longest first.

    Runs as a distributed top-k (``TakeOrderedAndProject``).
    """
    since = ts_literal(as_of) - F.expr("INTERVAL 1 DAY")
    recent = log.filter(F.col("start_time") >= since).select(
        "query_id", F.trim("query_text").alias("query_text"), "start_time", "end_time",
        second_boundaries("start_time", "end_time").alias("duration_seconds"))
    return recent.orderBy(F.col("duration_seconds").desc_nulls_last(), F.col("query_id").asc()
                          ).limit(k)


# Reference SQL (DuckDB).
LOAD_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, max(_loaded_at) AS last_load FROM {t}"
    for t in sorted(RAW_TABLE_KEYS)) + "\nORDER BY table_name"

SKEW_REPORT_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST(sum(n) AS BIGINT) AS total_rows, count(*) AS slices,
       max(n) AS max_rows_per_slice, min(n) AS min_rows_per_slice,
       CASE WHEN max(n) > 0 THEN ((2000 * (max(n) - min(n)) + max(n)) // (2 * max(n))) / 10.0 END
         AS skew_pct
FROM (SELECT count(*) AS n FROM {t} GROUP BY trim({k}, ' '))"""
    for t, k in RAW_TABLE_KEYS.items()) + ") ORDER BY skew_pct DESC NULLS LAST, table_name"

SLOWEST_QUERIES_SQL = """
SELECT query_id, trim(query_text, ' ') AS query_text, start_time, end_time,
       date_diff('second', date_trunc('second', start_time), date_trunc('second', end_time))
         AS duration_seconds
FROM query_log WHERE start_time >= TIMESTAMP '{as_of}' - INTERVAL 1 DAY
ORDER BY duration_seconds DESC NULLS LAST, query_id LIMIT {k}
"""
