"""Readers for the raw tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_orders")


def raw_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_customers")


def raw_payments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_payments")


def raw_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_products")


def raw_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_order_items")


def raw_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_reviews")


def query_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "query_log")
