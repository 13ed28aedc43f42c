"""Hand-written edge cases with literal expected values (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from ordermart.operators import cleaning, mart, payments, quality, rfm, sales, staging

ORDER_SCHEMA = ("order_id string, customer_id string, order_status string, "
                "order_purchase_timestamp string, order_approved_at string, "
                "order_delivered_carrier_date string, order_delivered_customer_date string, "
                "order_estimated_delivery_date string, _loaded_at timestamp_ntz, _source_file string")
CUSTOMER_SCHEMA = ("customer_id string, customer_unique_id string, customer_zip_code string, "
                   "customer_city string, customer_state string, _loaded_at timestamp_ntz")
PAYMENT_SCHEMA = ("order_id string, payment_sequential int, payment_type string, "
                  "payment_installments int, payment_value double, _loaded_at timestamp_ntz")
LOADED = dt.datetime(2024, 7, 1, 6, 40)


def _order(oid, cid, status="delivered", bought="2024-06-10 10:00:00",
           delivered="2024-06-12 10:00:00", estimate="2024-06-20 00:00:00"):
    return (oid, cid, status, bought, "2024-06-10 11:00:00", None, delivered, estimate, LOADED,
            "orders/orders_20240701.csv")


def _payments(spark, rows):
    return spark.createDataFrame([(*r, LOADED) for r in rows], PAYMENT_SCHEMA)


def test_payment_facts(spark):
    raw = _payments(spark, [
        ("a", 1, "voucher", 1, 10.0), ("a", 2, "voucher", 1, 10.0), ("a", 3, "boleto", 1, 15.0),
        ("b", 1, "boleto", 1, 50.0), ("b", 2, "voucher", 1, 50.0),
        ("c", 1, None, 1, 30.0), ("c", 2, "boleto", 1, 20.0),
        ("7", 1, "boleto", 1, 90.0), (" 7", 1, "voucher", 2, 10.0),
        ("z", 1, "boleto", 1, 0.0), ("z", 2, "boleto", 1, -5.0)])
    got = {r["order_id"]: r for r in payments.order_payments(raw).collect()}
    assert (got["a"]["total_payment_value"], got["a"]["payment_methods_used"],
            got["a"]["primary_payment_type"]) == (35.0, 2, "boleto")
    assert got["b"]["primary_payment_type"] == "voucher"
    assert got["c"]["primary_payment_type"] is None
    assert (got["7"]["total_payment_value"], got["7"]["primary_payment_type"],
            got["7"]["max_installments"]) == (100.0, "voucher", 2)
    assert "z" not in got


def test_staging_repeats_and_zero_values(spark):
    orders = spark.createDataFrame([
        _order("o1", "c1", status=" delivered "), _order("o2", "c2"), _order("o3", "c3"),
        _order("o4", "c4", bought=" "), _order("o5", "c5", bought="2018-02-30 00:00:00")],
        ORDER_SCHEMA)
    customers = spark.createDataFrame([
        ("c1", "p1", "01234", "vila nova", " sp ", LOADED), ("c1", "p1", "01234", "vila nova", " sp ", LOADED),
        ("c2", "p2", "1234", "Vila Nova", "rj", LOADED), ("c3", "p3", None, None, None, LOADED),
        ("c5", "p5", None, "x", "MG", LOADED)], CUSTOMER_SCHEMA)
    pays = _payments(spark, [("o1", 1, "boleto", 1, 100.0), ("o2", 1, "boleto", 1, 0.0),
                             ("o3", 1, "credit_card", 1, 499.99)])
    staged = staging.stage_orders(orders, customers, pays).collect()
    rows = {}
    for r in staged:
        rows.setdefault(r["order_id"], []).append(r)
    assert len(rows["o1"]) == 2 and rows["o1"][0]["order_status"] == "DELIVERED"
    assert rows["o1"][0]["customer_state"] == "SP" and rows["o1"][0]["customer_zip_code"] == "01234"
    assert rows["o2"][0]["order_value"] == 0.0 and rows["o2"][0]["order_value_tier"] == "ZERO_VALUE"
    assert rows["o2"][0]["primary_payment_type"] is None
    assert rows["o3"][0]["order_value_tier"] == "MEDIUM_VALUE"
    assert "o4" not in rows
    assert rows["o5"][0]["order_purchase_timestamp"] is None and rows["o5"][0]["order_date"] is None

    staged_df = staging.stage_orders(orders, customers, pays)
    values = {r["customer_unique_id"]: r for r in rfm.rfm_values(staged_df, "2024-06-30 12:00:00")
              .collect()}
    # The repeated customer row doubles money but not the order count.
    assert (values["p1"]["frequency_orders"], values["p1"]["monetary_total"]) == (1, 200.0)
    assert "p2" not in values  # zero value: not in RFM ...
    summary = sales.sales_by_state_month(staged_df).collect()
    assert any(r["customer_state"] == "RJ" and r["total_orders"] == 1 for r in summary)  # ... but sold


def test_on_time_and_day_boundaries(spark):
    orders = spark.createDataFrame([
        _order("o1", "c1", delivered="2024-06-20 00:00:00", estimate="2024-06-20 00:00:00"),
        _order("o2", "c1", delivered="2024-06-20 10:00:00", estimate="2024-06-20 00:00:00"),
        _order("o3", "c1", delivered=None),
        ("o4", "c1", "delivered", "2024-06-10 23:59:00", "2024-06-11 00:01:00", None,
         "2024-06-11 00:01:00", "2024-06-20 00:00:00", LOADED, "f")], ORDER_SCHEMA)
    got = {r["order_id"]: r for r in cleaning.clean_orders(orders).collect()}
    assert got["o1"]["delivered_on_time"] is True
    assert got["o2"]["delivered_on_time"] is False
    assert got["o3"]["delivered_on_time"] is False and got["o3"]["delivery_days"] is None
    assert (got["o4"]["approval_lag_hours"], got["o4"]["delivery_days"]) == (1, 1)


def test_median_interpolates_in_cents(spark):
    orders = spark.createDataFrame([_order("o1", "c1"), _order("o2", "c2")], ORDER_SCHEMA)
    customers = spark.createDataFrame([("c1", "p1", "1", "x", "SP", LOADED),
                                       ("c2", "p2", "1", "x", "SP", LOADED)], CUSTOMER_SCHEMA)
    pays = _payments(spark, [("o1", 1, "boleto", 1, 1.01), ("o2", 1, "boleto", 1, 1.02)])
    row = sales.sales_by_state_month(staging.stage_orders(orders, customers, pays)).first()
    assert row["median_order_value"] == 1.015 and row["total_revenue"] == 2.03


def test_mart_state_columns_null_without_sales_that_month(spark):
    orders = spark.createDataFrame([_order("o1", "c1", bought="2024-05-10 10:00:00"),
                                    _order("o2", "c2", bought="2024-06-10 10:00:00")], ORDER_SCHEMA)
    customers = spark.createDataFrame([("c1", "p1", "1", "x", "SP", LOADED),
                                       ("c2", "p2", "1", "y", "RJ", LOADED)], CUSTOMER_SCHEMA)
    pays = _payments(spark, [("o1", 1, "boleto", 1, 10.0), ("o2", 1, "boleto", 1, 20.0)])
    staged = staging.stage_orders(orders, customers, pays)
    as_of = "2024-06-30 12:00:00"
    out = {r["customer_unique_id"]: r for r in mart.customer_mart(
        mart.segmented_customers(staged, as_of), sales.sales_by_state_month(staged), as_of).collect()}
    assert out["p1"]["state_orders_this_month"] is None
    assert (out["p2"]["state_orders_this_month"], out["p2"]["state_revenue_this_month"]) == (1, 20.0)


def test_null_share_warning_threshold(spark):
    from ordermart.sources.datasets import PRODUCTS

    def table(nulls):
        return spark.createDataFrame([(None if i < nulls else "x", "c") for i in range(100)],
                                     "product_id string, product_category_name string")
    ten = quality.dataset_profile({"products": table(10)}, (PRODUCTS,)).collect()
    eleven = quality.dataset_profile({"products": table(11)}, (PRODUCTS,)).collect()
    assert [r["warn"] for r in ten if r["column_name"] == "product_id"] == [False]
    assert [r["warn"] for r in eleven if r["column_name"] == "product_id"] == [True]
    assert [r["null_pct"] for r in eleven if r["column_name"] == "product_id"] == [11.0]


def test_reject_budget_boundary(spark, tmp_path):
    from ordermart.sources.bulk_load import load_table
    from ordermart.sources.datasets import PAYMENTS

    def landed(bad):
        folder = tmp_path / f"payments_{bad}"
        folder.mkdir()
        lines = ["order_id,payment_sequential,payment_type,payment_installments,payment_value"]
        lines += [f"o{i},1,boleto,1,{'abc' if i < bad else '10.5'}" for i in range(150)]
        (folder / "p.csv").write_text("\n".join(lines) + "\n")
        return str(folder)

    written = []
    ok = load_table(spark, landed(99), PAYMENTS, "2024-07-01 06:40:00", written.append)
    assert (ok.status, ok.loaded_rows, ok.rejected_rows) == ("loaded", 51, 99)
    assert ok.rejects.first()["reason"] == "payment_value:type"
    failed = load_table(spark, landed(100), PAYMENTS, "2024-07-01 06:40:00", written.append)
    assert (failed.status, failed.loaded_rows, failed.rejected_rows) == ("failed", 0, 100)
    assert len(written) == 1
