"""Upsert daily order files into a current-state orders table.

The table is stored as Parquet partitioned by a hash bucket of the trimmed
order id.  Merging a batch rewrites only the buckets the batch touches:
their stored rows and the batch rows are combined, the row with the
greatest ``_loaded_at`` wins per id (a batch row wins ties, so replaying a
batch changes nothing), and those buckets are replaced by dynamic
partition overwrite.  Stored rows of other ids are copied as they are read;
only those that a batch may replace are moved to meet its rows.  The merged
rows are checkpointed first so the write never reads the files it replaces.
The number of buckets is fixed when the table is created and kept beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.text import trim_spaces
from ordermart.operators.cleaning import RAW_ORDER_COLUMNS
from ordermart.operators.joins import SENT_KEYS, by_key_hash
from ordermart.session import shuffle_partitions
from ordermart.sources.csv_files import path_exists

DEFAULT_BUCKETS = 64
# Folder beside the buckets that holds their number; readers skip it.
LAYOUT = "_layout"


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")


def _latest(rows: DataFrame) -> DataFrame:
    """The winning row of each id; rows with ``_new`` set win ties."""
    version = F.struct("_loaded_at", "_new", F.xxhash64(*RAW_ORDER_COLUMNS))
    return (rows.groupBy("order_id", "_bucket").agg(F.max_by(F.struct(*RAW_ORDER_COLUMNS), version).alias("row"))
            .select("row.*", "_bucket"))


def merge_order_batch(spark: SparkSession, table_path: str, batch: DataFrame,
                      buckets: int = DEFAULT_BUCKETS) -> None:
    """Apply one batch of raw order rows to the current-state table at ``table_path``.

    ``buckets`` counts only when this call creates the table.  A stored table
    that lacks a column raises an error and stays as it is.
    """
    # Written last when a table is created, so a first batch that fails or is empty leaves none.
    layout = f"{table_path}/{LAYOUT}"
    exists = path_exists(spark, layout)
    if exists:
        buckets = spark.read.json(layout).first()["buckets"]
    incoming = (batch.withColumn("order_id", trim_spaces("order_id"))
                .filter(F.col("order_id").isNotNull() & (F.col("order_id") != ""))
                .select(*RAW_ORDER_COLUMNS).withColumn("_bucket", _bucket(buckets))
                .withColumn("_new", F.lit(1)))
    merged = _latest(incoming).checkpoint()
    touched = [r[0] for r in merged.select("_bucket").distinct().collect()]
    if not touched:
        return
    if exists:
        stored = (spark.read.parquet(table_path).filter(F.col("_bucket").isin(touched))
                  .select(*RAW_ORDER_COLUMNS, "_bucket").withColumn("_new", F.lit(0)))
        incoming, ids = merged.withColumn("_new", F.lit(1)), merged.select("order_id")
        # Each merge adds small files to a bucket; once they are many, all rows are grouped anew.
        few_files = len(stored.inputFiles()) <= 2 * len(touched) * shuffle_partitions(spark)
        if few_files and merged.count() <= SENT_KEYS:
            merged = _latest(by_key_hash(stored, ids).unionByName(incoming)).unionByName(
                by_key_hash(stored, ids, "left_anti").drop("_new"))
        else:
            merged = _latest(stored.unionByName(incoming))
        merged = merged.checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket").parquet(table_path))
    if not exists:
        spark.range(1).select(F.lit(buckets).alias("buckets")).write.json(layout)


def read_current_orders(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*RAW_ORDER_COLUMNS)
