"""Orders with the address that their customer had at the time of purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.history import RECORD, address_versions, observed_records
from ordermart.operators.joins import hot_key_salts, salted_sides, task_share


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, at: str,
               hot_share: float | None = None) -> DataFrame:
    """Every row of ``rows`` once, with the version of its ``key`` that held at time ``at``.

    ``versions`` has one row per key and period, from ``valid_from`` up to, not
    including, ``valid_to`` (missing: without end); periods of a key neither
    overlap nor leave gaps.  Times before the first period take the first
    version, a missing time the last one.  Rows whose key has no version get
    missing columns.  Keys with at least ``hot_share`` of the rows, by default
    about one task's share, are spread over several tasks.
    """
    columns = [F.col(f"l.{c}") for c in rows.columns] + [F.col(f"r.{c}") for c in versions.columns if c != key]
    first = F.min("valid_from").over(Window.partitionBy(key))
    versions = versions.withColumn("_from", F.when(F.col("valid_from") > first, F.col("valid_from")))
    salts = hot_key_salts(rows.select(key), key, hot_share or task_share(rows.sparkSession))
    rows, versions = salted_sides(rows, versions, key, salts)
    time, begins, ends = F.col(f"l.{at}"), F.col("r._from"), F.col("r.valid_to")
    begun, going = begins.isNull() | (time >= begins), ends.isNull() | (time < ends)
    held = F.when(time.isNull(), ends.isNull()).otherwise(begun & going)
    same = (F.col(f"l.{key}") == F.col(f"r.{key}")) & (F.col("l._salt") == F.col("r._salt"))
    return rows.alias("l").join(versions.alias("r"), same & held, "left").select(*columns)


def orders_with_address(cleaned_orders: DataFrame, raw_customers: DataFrame,
                        hot_share: float | None = None) -> DataFrame:
    """Cleaned orders with their customer's record as of the purchase, so later moves change no past order.

    No order is lost or repeated.  Customer rows that repeat change nothing.
    """
    versions = address_versions(observed_records(raw_customers)).select(
        "customer_id", *RECORD, "valid_from", "valid_to")
    return (as_of_join(cleaned_orders, versions, "customer_id", "order_purchase_timestamp", hot_share)
            .select(*cleaned_orders.columns, *RECORD, F.col("valid_from").alias("address_valid_from")))


# Reference SQL (DuckDB): the latest version that began by the purchase, found by a subquery per order.
ORDERS_WITH_ADDRESS_SQL = """
WITH co AS ({clean_orders}), h AS ({history})
SELECT co.*, h.customer_unique_id, h.customer_zip_code, h.customer_city, h.customer_state,
       h.valid_from AS address_valid_from
FROM co LEFT JOIN h ON h.customer_id = co.customer_id AND h.valid_from = coalesce(
  (SELECT max(v.valid_from) FROM h v WHERE v.customer_id = co.customer_id
   AND v.valid_from <= coalesce(co.order_purchase_timestamp, TIMESTAMP '9999-01-01')),
  (SELECT min(v.valid_from) FROM h v WHERE v.customer_id = co.customer_id))
"""
