"""The daily refresh publishes only after every rule passes, and a failed run changes nothing."""

from __future__ import annotations

from ordermart.plans.refresh import daily_refresh
from ordermart.sources.catalog import committed_versions, read_published
from ordermart.sources.csv_files import publish_csv

AS_OF = "2024-06-30 12:00:00"
STATES = ("SP", "RJ", "MG")


def _land(spark, root, orders):
    """Made-up landed files: twelve clean orders, their customers and payments."""
    customers = [(f"c{i}", f"p{i}", f"0{i:04d}", f"city {i % 4}", STATES[i % 3]) for i in range(12)]
    payments = [(f"o{i}", 1, "credit_card" if i % 2 else "boleto", 1 + i % 3, 10.0 * i + 0.5)
                for i in range(12)]
    products = [("pr1", "casa", 10, 100, 1, 500.0, 10.0, 10.0, 10.0)]
    reviews = [("r1", "o1", 5, None, "bom, \"ótimo\"\nsim", "2024-06-02 00:00:00", None)]
    frames = {
        "orders": (orders, "order_id string, customer_id string, order_status string, "
                   "order_purchase_timestamp string, order_approved_at string, "
                   "order_delivered_carrier_date string, order_delivered_customer_date string, "
                   "order_estimated_delivery_date string"),
        "customers": (customers, "customer_id string, customer_unique_id string, "
                      "customer_zip_code string, customer_city string, customer_state string"),
        "payments": (payments, "order_id string, payment_sequential int, payment_type string, "
                     "payment_installments int, payment_value double"),
        "products": (products, "product_id string, product_category_name string, "
                     "product_name_length int, product_description_length int, "
                     "product_photos_qty int, product_weight_g double, product_length_cm double, "
                     "product_height_cm double, product_width_cm double"),
        "reviews": (reviews, "review_id string, order_id string, review_score int, "
                    "review_comment_title string, review_comment_message string, "
                    "review_creation_date string, review_answer_timestamp string"),
    }
    out = {}
    for name, (rows, schema) in frames.items():
        publish_csv(spark.createDataFrame(rows, schema), f"{root}/{name}")
        out[name] = f"{root}/{name}"
    return out


def _orders(status_of_first="delivered"):
    rows = []
    for i in range(12):
        day = 1 + i * 2
        rows.append((f"o{i}", f"c{i}", status_of_first if i == 0 else "delivered",
                     f"2024-05-{day:02d} 10:00:00", f"2024-05-{day:02d} 11:00:00",
                     f"2024-05-{day + 1:02d} 09:00:00", f"2024-05-{day + 3:02d} 09:00:00",
                     f"2024-05-{day + 5:02d} 00:00:00"))
    return rows


def test_refresh_publishes_then_keeps_version_on_failure(spark, tmp_path):
    root = str(tmp_path)
    clean = _land(spark, f"{root}/landing1", _orders())
    summary = {r["step"]: r for r in daily_refresh(
        spark, clean, f"{root}/warehouse", f"{root}/published", AS_OF, "2024-07-01 06:40:00",
        min_mib=0.0).collect()}
    assert all(r["status"] == "succeeded" for r in summary.values()), summary
    assert summary["load"]["rows"] == 12 + 12 + 12 + 1 + 1
    assert summary["tests"]["rows"] == 0
    first = sorted(tuple(r) for r in read_published(spark, f"{root}/published",
                                                    "mart_sales_analytics").collect())
    assert len(first) == 12

    # A NULL status breaks a raw not-null rule: nothing new may be published.
    dirty = _land(spark, f"{root}/landing2", _orders(status_of_first=None))
    summary = {r["step"]: r for r in daily_refresh(
        spark, dirty, f"{root}/warehouse", f"{root}/published", "2024-07-31 12:00:00",
        "2024-08-01 06:40:00", min_mib=0.0).collect()}
    assert summary["tests"]["status"] == "failed"
    assert summary["publish"]["status"] == "skipped" and summary["publish"]["rows"] is None
    assert len(committed_versions(spark, f"{root}/published")) == 1
    again = sorted(tuple(r) for r in read_published(spark, f"{root}/published",
                                                    "mart_sales_analytics").collect())
    assert again == first


def test_size_check_stops_the_refresh(spark, tmp_path):
    root = str(tmp_path)
    landing = _land(spark, f"{root}/landing", _orders())
    summary = {r["step"]: r["status"] for r in daily_refresh(
        spark, landing, f"{root}/warehouse", f"{root}/published", AS_OF, "2024-07-01 06:40:00",
        min_mib=0.1).collect()}
    assert summary == {"size": "failed", "load": "skipped", "stage": "skipped", "mart": "skipped",
                       "tests": "skipped", "publish": "skipped"}


def test_refresh_keeps_quarantine_and_run_log(spark, tmp_path):
    root = str(tmp_path)
    orders = _orders() + [("", "c1", "delivered", "2024-05-01 10:00:00", None, None, None, None)]
    landing = _land(spark, f"{root}/landing", orders)
    daily_refresh(spark, landing, f"{root}/warehouse", f"{root}/published", AS_OF,
                  "2024-07-01 06:40:00", min_mib=0.0).collect()
    quarantine = spark.read.parquet(f"{root}/warehouse/staging.db/unusable_orders").collect()
    assert [r["reason"] for r in quarantine] == ["order_id"]
    runs = spark.read.parquet(f"{root}/warehouse/_runs").collect()
    # The empty id loads as NULL and breaks a raw not-null rule, so nothing is published.
    assert len(runs) == 1 and runs[0]["completed_steps"] == ["size", "load", "stage", "mart"]
