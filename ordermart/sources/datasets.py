"""Declarations of the five landed datasets.

Each dataset has a landing name, a raw table, columns in file order with
their load types and byte widths, the columns a file must carry, and the
key the raw table is laid out by.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType, IntegerType, StringType, StructField, StructType, TimestampNTZType)


@dataclass(frozen=True)
class Column:
    name: str
    type: str            # 'string', 'int' or 'double'
    width: int | None = None   # maximum UTF-8 bytes for text columns


@dataclass(frozen=True)
class DatasetSpec:
    name: str                    # landing dataset name, e.g. 'orders'
    table: str                   # raw table name, e.g. 'raw_orders'
    columns: tuple[Column, ...]  # file columns in order (no audit columns)
    required: tuple[str, ...]    # columns a landed file must contain
    layout_key: str | None       # distribution key of the raw table
    sort_key: str | None = None
    has_source_file: bool = False

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def text_schema(self) -> StructType:
        """Every file column as text, for lossless reading."""
        return StructType([StructField(c.name, StringType(), True) for c in self.columns])

    def typed_schema(self) -> StructType:
        """File columns with their load types."""
        types = {"string": StringType(), "int": IntegerType(), "double": DoubleType()}
        return StructType([StructField(c.name, types[c.type], True) for c in self.columns])

    def table_schema(self) -> StructType:
        """Raw table schema: typed file columns plus audit columns."""
        fields = list(self.typed_schema().fields)
        fields.append(StructField("_loaded_at", TimestampNTZType(), True))
        if self.has_source_file:
            fields.append(StructField("_source_file", StringType(), True))
        return StructType(fields)

    @property
    def audit_columns(self) -> list[str]:
        return ["_loaded_at"] + (["_source_file"] if self.has_source_file else [])


def _s(name: str, width: int) -> Column:
    return Column(name, "string", width)


ORDERS = DatasetSpec(
    name="orders", table="raw_orders",
    columns=(
        _s("order_id", 50), _s("customer_id", 50), _s("order_status", 20),
        _s("order_purchase_timestamp", 30), _s("order_approved_at", 30),
        _s("order_delivered_carrier_date", 30), _s("order_delivered_customer_date", 30),
        _s("order_estimated_delivery_date", 30),
    ),
    required=("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    layout_key="customer_id", sort_key="order_purchase_timestamp", has_source_file=True,
)

CUSTOMERS = DatasetSpec(
    name="customers", table="raw_customers",
    columns=(
        _s("customer_id", 50), _s("customer_unique_id", 50), _s("customer_zip_code", 10),
        _s("customer_city", 100), _s("customer_state", 5),
    ),
    required=("customer_id", "customer_unique_id", "customer_city", "customer_state"),
    layout_key="customer_id", sort_key="customer_unique_id",
)

PRODUCTS = DatasetSpec(
    name="products", table="raw_products",
    columns=(
        _s("product_id", 50), _s("product_category_name", 100),
        Column("product_name_length", "int"), Column("product_description_length", "int"),
        Column("product_photos_qty", "int"), Column("product_weight_g", "double"),
        Column("product_length_cm", "double"), Column("product_height_cm", "double"),
        Column("product_width_cm", "double"),
    ),
    required=("product_id", "product_category_name"),
    layout_key=None,  # small catalog: kept unbucketed so joins can broadcast it
)

PAYMENTS = DatasetSpec(
    name="payments", table="raw_payments",
    columns=(
        _s("order_id", 50), Column("payment_sequential", "int"), _s("payment_type", 30),
        Column("payment_installments", "int"), Column("payment_value", "double"),
    ),
    required=("order_id", "payment_type", "payment_value"),
    layout_key="order_id", sort_key="order_id",
)

REVIEWS = DatasetSpec(
    name="reviews", table="raw_reviews",
    columns=(
        _s("review_id", 50), _s("order_id", 50), Column("review_score", "int"),
        _s("review_comment_title", 500), _s("review_comment_message", 5000),
        _s("review_creation_date", 30), _s("review_answer_timestamp", 30),
    ),
    required=("review_id", "order_id", "review_score"),
    layout_key="order_id", sort_key="order_id",
)

# All landed datasets, in load order.
DATASETS: tuple[DatasetSpec, ...] = (ORDERS, CUSTOMERS, PRODUCTS, PAYMENTS, REVIEWS)
BY_NAME = {d.name: d for d in DATASETS}
BY_TABLE = {d.table: d for d in DATASETS}
