"""History of customer records: which address held from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.operators.cleaning import clean_customers
from ordermart.sources.catalog import (
    commit_version, current_version, read_published, stage_version, write_version_table)

# Compared in this order when different records share a load time.
RECORD = ("customer_unique_id", "customer_zip_code", "customer_city", "customer_state")
HISTORY_TABLE = "customer_address_history"
OBSERVED_TABLE = "observed_records"


def observed_records(raw_customers: DataFrame) -> DataFrame:
    """The record of each customer id at each load time, as ``record`` and ``valid_from``.

    Of different records with the same time, the greatest counts (NULL lowest).
    """
    return _greatest(clean_customers(raw_customers, "_loaded_at").filter(F.col("customer_id") != "")
                     .select("customer_id", F.col("_loaded_at").alias("valid_from"),
                             F.struct(*RECORD).alias("record")))


def _greatest(observed: DataFrame) -> DataFrame:
    return observed.groupBy("customer_id", "valid_from").agg(F.max("record").alias("record"))


def address_versions(observed: DataFrame) -> DataFrame:
    """One row per run of equal successive records of a customer id, with its validity period."""
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    before = F.lag("record").over(in_time)
    starts = observed.withColumn("_new", before.isNull() | ~F.col("record").eqNullSafe(before)).filter("_new")
    return starts.withColumn("valid_to", F.lead("valid_from").over(in_time)).select(
        "customer_id", "record.*", "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def extend_address_history(spark: SparkSession, root: str, raw_customers: DataFrame) -> None:
    """Add loaded customer rows to the history kept under ``root``.

    All observed records are kept beside the history, so rows may come late and
    in any order: one that lies within a known period splits it.  Rows seen
    before change nothing.  Readers switch to the extended history at once.
    """
    observed = observed_records(raw_customers)
    if current_version(spark, root) is not None:
        observed = _greatest(observed.unionByName(read_published(spark, root, OBSERVED_TABLE)))
    version = stage_version(spark, root, {OBSERVED_TABLE: observed})
    observed = spark.read.parquet(f"{version}/{OBSERVED_TABLE}")
    write_version_table(version, HISTORY_TABLE, address_versions(observed))
    commit_version(spark, version)


def read_address_history(spark: SparkSession, root: str) -> DataFrame:
    return read_published(spark, root, HISTORY_TABLE)


# Reference SQL (DuckDB) over all customer rows ever loaded.
CUSTOMER_ADDRESS_HISTORY_SQL = """
WITH seen AS (
  SELECT trim(customer_id, ' ') AS customer_id, trim(customer_unique_id, ' ') AS customer_unique_id,
         trim(customer_zip_code, ' ') AS customer_zip_code, trim(customer_city, ' ') AS customer_city,
         upper(trim(customer_state, ' ')) AS customer_state, _loaded_at AS valid_from
  FROM raw_customers WHERE coalesce(trim(customer_id, ' '), '') <> ''
  QUALIFY row_number() OVER (
    PARTITION BY trim(customer_id, ' '), _loaded_at
    ORDER BY 2 DESC NULLS LAST, customer_unique_id DESC NULLS LAST, customer_zip_code DESC NULLS LAST,
             customer_city DESC NULLS LAST, customer_state DESC NULLS LAST) = 1),
marked AS (
  SELECT *, (customer_unique_id, customer_zip_code, customer_city, customer_state)
              IS DISTINCT FROM lag((customer_unique_id, customer_zip_code, customer_city, customer_state))
              OVER w OR lag(valid_from) OVER w IS NULL AS is_start
  FROM seen WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
SELECT customer_id, customer_unique_id, customer_zip_code, customer_city, customer_state, valid_from,
       lead(valid_from) OVER v AS valid_to, lead(valid_from) OVER v IS NULL AS is_current
FROM marked WHERE is_start WINDOW v AS (PARTITION BY customer_id ORDER BY valid_from)
"""
