"""Load landed CSV datasets into the raw tables, replacing each table whole."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.sources.bulk_load import DEFAULT_MAX_REJECTS, load_table, parse_landed
from ordermart.sources.catalog import create_layers, replace_raw_table
from ordermart.sources.datasets import DATASETS

LOAD_SUMMARY_SCHEMA = "table_name string, loaded_rows bigint, rejected_rows bigint, status string"


def load_raw_tables(spark: SparkSession, landing: dict[str, str], root: str, loaded_at,
                    max_rejects: int = DEFAULT_MAX_REJECTS,
                    rejects_root: str | None = None) -> DataFrame:
    """Bulk-load each landed dataset into its raw table; one summary row per table.

    Schemas and tables are created if absent.  A table with ``max_rejects``
    or more rejected rows keeps its previous contents (status 'failed').
    Rejected rows are written under ``rejects_root`` (default
    ``<root>/rejects``) for inspection.
    """
    create_layers(spark, root)
    rejects_root = rejects_root or f"{root.rstrip('/')}/rejects"

    def load_one(spec):
        result = load_table(
            spark, landing[spec.name], spec, loaded_at,
            lambda df: replace_raw_table(spark, root, spec, df), max_rejects)
        result.rejects.write.mode("overwrite").parquet(f"{rejects_root}/{spec.table}")
        return result.table_name, result.loaded_rows, result.rejected_rows, result.status

    # The tables are independent, so their Spark jobs are submitted side by side.
    with ThreadPoolExecutor(max_workers=len(DATASETS)) as pool:
        rows = list(pool.map(load_one, DATASETS))
    return spark.createDataFrame(rows, LOAD_SUMMARY_SCHEMA)


def malformed_rows(spark: SparkSession, rejects_root: str) -> DataFrame:
    """Quarantined rows with more or fewer fields than their table, as the last load left them."""
    parts = [spark.read.parquet(f"{rejects_root}/{spec.table}") for spec in DATASETS]
    return reduce(DataFrame.unionByName, parts).filter(
        F.col("reason").isin("too_few_fields", "too_many_fields")
    ).select("table_name", "first_field", "field_count", "reason")


def rejected_rows(spark: SparkSession, landing: dict[str, str], loaded_at) -> DataFrame:
    """Every row a typed load would reject: table_name, first_field, reason."""
    parts = []
    for spec in DATASETS:
        parsed = parse_landed(spark, landing[spec.name], spec, loaded_at)
        parts.append(parsed.filter("_reject IS NOT NULL").selectExpr(
            f"'{spec.table}' AS table_name", "_first_field AS first_field", "_reject AS reason"))
    return reduce(DataFrame.unionByName, parts)
