"""Reports over order items: sales by product category and seller, and products bought together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.money import money, money_out
from ordermart.functions.text import is_blank, trim_spaces
from ordermart.functions.times import month_start


def clean_items(raw_order_items: DataFrame) -> DataFrame:
    """Items with a present order id, ids trimmed; rows repeated by a reloaded file count once."""
    return raw_order_items.filter(~is_blank("order_id")).select(
        trim_spaces("order_id").alias("order_id"), "order_item_id",
        trim_spaces("product_id").alias("product_id"),
        F.nullif(trim_spaces("seller_id"), F.lit("")).alias("seller_id"),
        money("price").alias("price"), money("freight_value").alias("freight_value"),
    ).distinct()


def delivered_items(raw_order_items: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Clean items of the orders that were delivered, however many rows an order has."""
    delivered = clean_orders.filter(F.col("order_status") == "DELIVERED").select("order_id")
    return clean_items(raw_order_items).join(delivered, "order_id", "left_semi")


def _item_sales(items: DataFrame, key: str) -> DataFrame:
    """Sales per ``key``; items without a positive price count as items but add no revenue."""
    paid = F.when(F.col("price") > 0, F.col("price"))
    return items.groupBy(key).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("product_id").alias("products"),
        money_out(F.coalesce(F.sum(paid), F.lit(0))).alias("revenue"),
        money_out(F.coalesce(F.sum("freight_value"), F.lit(0))).alias("freight"),
        (money_out(F.sum(paid)) / F.count(paid)).alias("avg_item_price"),
    )


def sales_by_product_category(raw_order_items: DataFrame, clean_orders: DataFrame,
                              raw_products: DataFrame) -> DataFrame:
    """Delivered orders, items, revenue and freight per normalized product category.

    NULL is the category of products that are missing from the catalog or
    have none there.  A product listed twice has its latest category.
    """
    category = F.lower(trim_spaces("product_category_name"))
    products = raw_products.groupBy(trim_spaces("product_id").alias("product_id")).agg(
        F.max(F.struct("_loaded_at", category.alias("category")))["category"].alias("category"))
    items = delivered_items(raw_order_items, clean_orders)
    return _item_sales(items.join(products, "product_id", "left"), "category")


def sales_by_seller(raw_order_items: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Delivered orders, items, revenue and freight per seller; NULL where the item names none."""
    return _item_sales(delivered_items(raw_order_items, clean_orders), "seller_id")


def sales_cube(raw_order_items: DataFrame, addressed_orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Delivered item sales by product category, customer state and month, with every subtotal.

    All eight groupings come from one pass.  A dimension that a row sums over
    is NULL and its ``all_`` flag true, which tells it from a NULL value.
    ``addressed_orders`` are orders with the address at purchase; an order
    with several rows has the greatest state and the earliest month of them.
    """
    orders = addressed_orders.groupBy("order_id").agg(
        F.max("customer_state").alias("customer_state"),
        month_start(F.min("order_purchase_timestamp")).alias("order_month"),
        F.bool_or(F.col("order_status") == "DELIVERED").alias("_delivered"),
    ).filter("_delivered")
    products = raw_products.groupBy(trim_spaces("product_id").alias("product_id")).agg(
        F.max(F.lower(trim_spaces("product_category_name"))).alias("product_category"))
    # One row per order and category is enough for every grouping.
    sold = (raw_order_items.select(trim_spaces("order_id").alias("order_id"),
                                   trim_spaces("product_id").alias("product_id"),
                                   money("price").alias("price"), money("freight_value").alias("freight"))
            .join(products, "product_id", "left").groupBy("order_id", "product_category")
            .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("price"), F.sum("freight").alias("freight"))
            .join(orders, "order_id"))

    def total(column: str) -> Column:
        return money_out(F.coalesce(F.sum(column), F.lit(0)))

    # An order has one state and month, so only its categories could count it twice.
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("product_category")) == 1
    sold = sold.withColumn("first", F.when(first, 1).otherwise(0))
    orders_sold = F.when(F.grouping("product_category") == 1, F.sum("first")).otherwise(F.count(F.lit(1)))
    dimensions = {"product_category": "all_categories", "customer_state": "all_states", "order_month": "all_months"}
    return sold.cube(*dimensions).agg(
        *((F.grouping(c) == 1).alias(flag) for c, flag in dimensions.items()),
        orders_sold.alias("orders"), F.sum("items").alias("items"),
        total("price").alias("revenue"), total("freight").alias("freight"))


def products_bought_together(raw_order_items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with their shares and lift over chance.

    An order holds a product once.  Orders with a single product form no
    pair and leave before the join; they still count toward the shares.
    """
    baskets = raw_order_items.filter(~is_blank("order_id") & ~is_blank("product_id")).select(
        trim_spaces("order_id").alias("order_id"),
        trim_spaces("product_id").alias("product_id")).distinct()
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    several = baskets.join(sizes.filter("n > 1").select("order_id"), "order_id", "left_semi")
    left = several.withColumnRenamed("product_id", "product_a")
    right = several.withColumnRenamed("product_id", "product_b")
    pairs = (left.join(right, "order_id").filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("orders"))
    held_a = held.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    held_b = held.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    orders = sizes.agg(F.count(F.lit(1)).cast("double")).scalar()
    together = F.col("orders_together")
    return pairs.join(held_a, "product_a").join(held_b, "product_b").select(
        "product_a", "product_b", "orders_together",
        (together / F.col("orders_a")).alias("share_of_a"),
        (together / F.col("orders_b")).alias("share_of_b"),
        (together * orders / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))


# Reference SQL (DuckDB); {clean} is the clean-orders reference query.
_DELIVERED_ITEMS_SQL = """
items AS (
  SELECT DISTINCT trim(order_id, ' ') AS order_id, order_item_id, trim(product_id, ' ') AS product_id,
         nullif(trim(seller_id, ' '), '') AS seller_id, CAST(price AS DECIMAL(18, 2)) AS price,
         CAST(freight_value AS DECIMAL(18, 2)) AS freight_value
  FROM raw_order_items WHERE coalesce(trim(order_id, ' '), '') <> ''),
sold AS (
  SELECT * FROM items
  WHERE order_id IN (SELECT order_id FROM ({clean}) WHERE order_status = 'DELIVERED'))
"""

_ITEM_SALES_SQL = """
count(DISTINCT order_id) AS orders, count(*) AS items, count(DISTINCT product_id) AS products,
CAST(coalesce(sum(price) FILTER (WHERE price > 0), 0) AS DOUBLE) AS revenue,
CAST(coalesce(sum(freight_value), 0) AS DOUBLE) AS freight,
CAST(sum(price) FILTER (WHERE price > 0) AS DOUBLE) / count(*) FILTER (WHERE price > 0) AS avg_item_price
"""

SALES_BY_PRODUCT_CATEGORY_SQL = f"""
WITH {_DELIVERED_ITEMS_SQL}, categories AS (
  SELECT trim(product_id, ' ') AS product_id, lower(trim(product_category_name, ' ')) AS category
  FROM raw_products
  QUALIFY row_number() OVER (PARTITION BY trim(product_id, ' ')
                             ORDER BY _loaded_at DESC, category DESC NULLS LAST) = 1)
SELECT category, {_ITEM_SALES_SQL}
FROM (SELECT sold.*, category FROM sold LEFT JOIN categories USING (product_id)) GROUP BY category
"""

SALES_BY_SELLER_SQL = f"""
WITH {_DELIVERED_ITEMS_SQL}
SELECT seller_id, {_ITEM_SALES_SQL} FROM sold GROUP BY seller_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT trim(order_id, ' ') AS order_id, trim(product_id, ' ') AS product_id
  FROM raw_order_items
  WHERE coalesce(trim(order_id, ' '), '') <> '' AND coalesce(trim(product_id, ' '), '') <> ''),
held AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL)
SELECT product_a, product_b, orders_together, orders_together / a.orders AS share_of_a,
       orders_together / b.orders AS share_of_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM pairs JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b
"""

SALES_CUBE_SQL = """
WITH a AS ({addressed}),
o AS (SELECT order_id, max(customer_state) AS customer_state,
             CAST(date_trunc('month', min(order_purchase_timestamp)) AS TIMESTAMP) AS order_month
      FROM a GROUP BY order_id HAVING bool_or(order_status = 'DELIVERED')),
p AS (SELECT trim(product_id, ' ') AS product_id, max(lower(trim(product_category_name, ' '))) AS product_category
      FROM raw_products GROUP BY 1)
SELECT p.product_category, o.customer_state, o.order_month,
       grouping(p.product_category) = 1 AS all_categories, grouping(o.customer_state) = 1 AS all_states,
       grouping(o.order_month) = 1 AS all_months,
       count(DISTINCT o.order_id) AS orders, count(*) AS items,
       CAST(sum(coalesce(CAST(i.price AS DECIMAL(18,2)), 0)) AS DOUBLE) AS revenue,
       CAST(sum(coalesce(CAST(i.freight_value AS DECIMAL(18,2)), 0)) AS DOUBLE) AS freight
FROM raw_order_items i JOIN o ON o.order_id = trim(i.order_id, ' ')
LEFT JOIN p ON p.product_id = trim(i.product_id, ' ')
GROUP BY CUBE (p.product_category, o.customer_state, o.order_month)
"""
