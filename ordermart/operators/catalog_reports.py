"""Reports over the loaded product and review tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.text import trim_spaces


def product_catalog_summary(raw_products: DataFrame) -> DataFrame:
    """Products, mean weight and mean photos per normalized category (NULL is a category)."""
    return raw_products.groupBy(
        F.lower(trim_spaces("product_category_name")).alias("category")
    ).agg(
        F.count_distinct("product_id").alias("products"),
        F.avg("product_weight_g").alias("avg_weight_g"),
        F.avg("product_photos_qty").alias("avg_photos"),
    )


def review_scores_by_delivery(raw_reviews: DataFrame, staged: DataFrame) -> DataFrame:
    """Review counts, mean score and low-score share by on-time delivery of the reviewed order.

    A review of an order whose delivered rows disagree counts under each
    value; the order side is reduced to distinct (order, on-time) pairs
    before the join.
    """
    on_time = (staged.filter(F.col("order_status") == "DELIVERED")
               .select("order_id", "delivered_on_time").distinct())
    reviews = raw_reviews.select(trim_spaces("order_id").alias("order_id"), "review_score")
    scored = F.col("review_score").between(1, 5)
    joined = reviews.join(on_time, "order_id", "inner")
    return joined.groupBy("delivered_on_time").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.when(scored, F.col("review_score"))).alias("avg_review_score"),
        (F.count_if(F.col("review_score").isin(1, 2)) / F.nullif(F.count_if(scored), F.lit(0)))
        .alias("low_score_share"),
    )


# Reference SQL (DuckDB); {staged} is the staged-orders reference query.
PRODUCT_CATALOG_SUMMARY_SQL = """
SELECT lower(trim(product_category_name, ' ')) AS category, count(DISTINCT product_id) AS products,
       avg(product_weight_g) AS avg_weight_g, avg(product_photos_qty) AS avg_photos
FROM raw_products GROUP BY 1
"""

REVIEW_SCORES_BY_DELIVERY_SQL = """
WITH d AS (SELECT DISTINCT order_id, delivered_on_time FROM ({staged})
           WHERE order_status = 'DELIVERED')
SELECT d.delivered_on_time, count(*) AS reviews,
       avg(CASE WHEN review_score BETWEEN 1 AND 5 THEN review_score END) AS avg_review_score,
       count(*) FILTER (WHERE review_score IN (1, 2))
         / nullif(count(*) FILTER (WHERE review_score BETWEEN 1 AND 5), 0) AS low_score_share
FROM raw_reviews r JOIN d ON trim(r.order_id, ' ') = d.order_id
GROUP BY d.delivered_on_time
"""
