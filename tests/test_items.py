"""Products bought together, on a few hand-made baskets."""

from __future__ import annotations

import pytest

from ordermart.operators.items import products_bought_together, sales_cube


def test_shares_and_lift(spark):
    # Made up for the test: padded ids, a repeated item, an order of one product, missing ids.
    rows = [("o1", "a"), ("o1 ", "b"), ("o1", " b"), ("o2", "a"), ("o2", "b"), ("o2", "c"), ("o3", "a"),
            ("o4", "c"), (None, "a"), (" ", "b"), ("o5", None)]
    pairs = products_bought_together(spark.createDataFrame(rows, "order_id string, product_id string"))
    got = {(r[0], r[1]): tuple(r)[2:] for r in pairs.collect()}
    # Four orders count: a is in three of them, b and c in two each.
    assert got == {("a", "b"): (2, pytest.approx(2 / 3), 1.0, pytest.approx(8 / 6)),
                   ("a", "c"): (1, pytest.approx(1 / 3), 0.5, pytest.approx(4 / 6)),
                   ("b", "c"): (1, 0.5, 0.5, 1.0)}


def test_cube_keeps_no_list_of_orders(spark):
    items = spark.createDataFrame(
        [("o1", "p1", 1.0), ("o1", "p2", 2.0), ("o1", "p3", 3.0), ("o2", "p1", 4.0)],
        "order_id string, product_id string, price double").selectExpr("*", "0.5D AS freight_value")
    orders = spark.sql("SELECT * FROM VALUES ('o1'), ('o2') AS t(order_id)").selectExpr(
        "order_id", "'SP' AS customer_state", "TIMESTAMP_NTZ'2024-01-02 00:00:00' AS order_purchase_timestamp",
        "'DELIVERED' AS order_status")
    products = spark.createDataFrame([("p1", "toys"), ("p2", "books")], "product_id string, product_category_name string")
    cube = sales_cube(items, orders, products)
    found = {r.product_category or r.all_categories: (r.orders, r["items"]) for r in cube.where("all_states AND all_months").collect()}
    assert found == {"toys": (2, 2), "books": (1, 1), False: (1, 1), True: (2, 4)}
    assert "distinct" not in cube._jdf.queryExecution().analyzed().toString().lower()
