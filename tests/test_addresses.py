"""Orders carry the address that held at their purchase."""

from __future__ import annotations

import datetime as dt

from ordermart.operators.addresses import as_of_join, orders_with_address
from ordermart.operators.integrity import orphan_reviews
from ordermart.operators.items import sales_cube

_CUSTOMERS = ("customer_id string, customer_unique_id string, customer_zip_code string, "
              "customer_city string, customer_state string, _loaded_at timestamp_ntz")


def _day(month, day=1):
    return dt.datetime(2024, month, day)


def _addressed(spark, hot_share=None):
    # Made up: c1 moves twice and buys most often, c2 has one address, c3 none.
    customers = spark.createDataFrame(
        [("c1", "p1", "1", "x", state, _day(month)) for month, state in ((3, "A"), (5, "B"), (7, "C"))] * 2
        + [("c2 ", "p2", None, "y", "d", _day(6))], _CUSTOMERS)
    bought = [("c1", _day(2), "A"), ("c1", _day(3), "A"), ("c1", dt.datetime(2024, 4, 30, 23, 59, 59), "A"),
              ("c1", _day(5), "B"), ("c1", _day(5), "B"), ("c1", _day(8), "C"), ("c1", None, "C"),
              ("c2", _day(1), "D"), ("c3", _day(1), None)]
    orders = spark.createDataFrame([(f"o{i}", c, "DELIVERED", t) for i, (c, t, _) in enumerate(bought)],
                                   "order_id string, customer_id string, order_status string, "
                                   "order_purchase_timestamp timestamp_ntz")
    return bought, orders_with_address(orders, customers, hot_share)


def test_each_order_has_the_address_of_its_purchase(spark):
    for hot_share in (None, 0.1):
        bought, found = _addressed(spark, hot_share)
        assert sorted((r.order_id, r.customer_state) for r in found.collect()) == [
            (f"o{i}", state) for i, (_, _, state) in enumerate(bought)]


def test_a_hot_key_is_spread(spark):
    rows = spark.range(1000).selectExpr("id", "if(id < 900, 'hot', 'k' || id) AS k", "TIMESTAMP_NTZ'2024-01-01' AS t")
    versions = rows.select("k").distinct().selectExpr(
        "k", "TIMESTAMP_NTZ'2023-01-01' AS valid_from", "CAST(NULL AS TIMESTAMP_NTZ) AS valid_to")
    joined = as_of_join(rows, versions, "k", "t", hot_share=0.1)
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "_salt" in plan
    assert joined.count() == 1000
    assert joined.where("valid_from is null").count() == 0


def test_cube_tells_subtotals_from_missing_values(spark):
    _, addressed = _addressed(spark)
    # Made up: o0 (state A) has two categories, o8 has no state, o9 doesn't exist.
    items = spark.createDataFrame([("o0", "a", 1.0, 0.1), ("o0", "b", 2.0, None), (" o0", "b", 2.0, 0.2),
                                   ("o8", "z", None, 0.3), ("o9", "a", 9.0, 9.0)],
                                  "order_id string, product_id string, price double, freight_value double")
    products = spark.createDataFrame([("a", "Toys "), ("b", "books"), ("b", None)],
                                     "product_id string, product_category_name string")
    rows = {(r.product_category, r.customer_state, r.all_categories, r.all_states): r
            for r in sales_cube(items, addressed, products).where("all_months").collect()}
    assert {k: (r.orders, r.items, r.revenue, r.freight) for k, r in rows.items()} == {
        (None, None, True, True): (2, 4, 5.0, 0.6),
        (None, "A", True, False): (1, 3, 5.0, 0.3), (None, None, True, False): (1, 1, 0.0, 0.3),
        ("toys", None, False, True): (1, 1, 1.0, 0.1), ("books", None, False, True): (1, 2, 4.0, 0.2),
        (None, None, False, True): (1, 1, 0.0, 0.3), ("toys", "A", False, False): (1, 1, 1.0, 0.1),
        ("books", "A", False, False): (1, 2, 4.0, 0.2), (None, None, False, False): (1, 1, 0.0, 0.3)}


def test_reviews_of_unusable_orders_are_orphans(spark):
    # Made up: o2 has no purchase time and o3 a blank customer.
    orders = spark.createDataFrame(
        [("o1 ", "c", "2024-01-01 00:00:00"), ("o2", "c", None), ("o3", " ", "2024-01-01 00:00:00"), (" ", "c", "x")],
        "order_id string, customer_id string, order_purchase_timestamp string").selectExpr(
        "*", "'x' AS order_status", "'' AS order_approved_at", "'' AS order_delivered_carrier_date",
        "'' AS order_delivered_customer_date", "'' AS order_estimated_delivery_date",
        "TIMESTAMP_NTZ'2024-01-02' AS _loaded_at")
    reviews = spark.createDataFrame([(f"r{i}", o, 5) for i, o in enumerate(["o1", " o1", "o2", "o3", "o4", " ", None])],
                                    "review_id string, order_id string, review_score int")
    assert sorted(r.review_id for r in orphan_reviews(reviews, orders).collect()) == ["r2", "r3", "r4", "r5", "r6"]
