"""Ready-to-run jobs: each reads the raw tables under ``folder`` and returns a DataFrame.

These are the named reports of the library.  Each takes a session and the
folder holding the raw tables (``raw_orders.parquet`` and so on), applies
the operators with the reporting parameters below, and returns a lazy
DataFrame (some jobs run small probing actions, e.g. to find hot keys).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import (
    addresses, catalog_reports, cleaning, cohorts, delays, delivery_times, dependencies, history, integrity,
    items, mart, monitoring, payments, quality, reviews, rfm, sales, sellers, staging, workload)
from ordermart.session import checkpoint_dir, prepare
from ordermart.sources import raw
from ordermart.sources.catalog import publish_tables, read_published

# Reporting date of the current history: the day the latest loads cover.
REPORT_AS_OF = "2024-06-30 12:00:00"
# Quarter ends compared by the segment migration report.
MIGRATION_FROM_AS_OF = "2024-03-31 12:00:00"
MIGRATION_TO_AS_OF = "2024-06-30 12:00:00"
# Month ends rebuilt by the backfill: July 2023 to June 2024.
BACKFILL_AS_OF = (
    "2023-07-31 12:00:00", "2023-08-31 12:00:00", "2023-09-30 12:00:00",
    "2023-10-31 12:00:00", "2023-11-30 12:00:00", "2023-12-31 12:00:00",
    "2024-01-31 12:00:00", "2024-02-29 12:00:00", "2024-03-31 12:00:00",
    "2024-04-30 12:00:00", "2024-05-31 12:00:00", "2024-06-30 12:00:00",
)
TOP_K = 100
# Orders purchased from here on get a risk of late delivery, learned from deliveries before.
RISK_CUTOFF = "2024-01-01 00:00:00"


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return staging.stage_orders(raw.raw_orders(spark, folder), raw.raw_customers(spark, folder),
                                raw.raw_payments(spark, folder))


def _staged_pinned(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders written once to the checkpoint folder, for jobs that read them repeatedly."""
    return _staged(spark, folder).checkpoint(eager=True)


def _stored(spark: SparkSession, tables: str | None, name: str, rows: DataFrame) -> DataFrame:
    """Replace table ``name`` whole and read it back.

    Tables lie under ``tables``, by default in the session's shared folder.
    """
    root = f"{tables or checkpoint_dir(spark)}/{name}"
    publish_tables(spark, root, {name: rows})
    return read_published(spark, root, name)


# --- cleaning -----------------------------------------------------------------

def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders trimmed, status normalized, unusable rows dropped, times parsed, delivery facts
    derived.
    """
    return cleaning.clean_orders(raw.raw_orders(prepare(spark), folder))


def unusable_orders(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Raw order rows that cleaning drops, unchanged, each with the first reason; kept as a table."""
    return _stored(spark, tables, "unusable_orders",
                   cleaning.unusable_orders(raw.raw_orders(prepare(spark), folder)))


def unparseable_order_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per order time column: kept rows whose present text does not parse, with the smallest
    example.
    """
    return cleaning.unparseable_order_times(raw.raw_orders(prepare(spark), folder))


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customers with NULL ids dropped, text trimmed and states upper-cased; repeats kept."""
    return cleaning.clean_customers(raw.raw_customers(prepare(spark), folder))


def valid_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows that count toward an order: a present order id and a positive amount."""
    return cleaning.valid_payments(raw.raw_payments(prepare(spark), folder))


def order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: exact payment total, most installments, distinct methods and the largest
    payment's type.
    """
    return payments.order_payments(raw.raw_payments(prepare(spark), folder))


# --- staging and mart ---------------------------------------------------------

def stage_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The staged orders, also exposed as the view ``stg_orders`` (recomputed when read)."""
    staged = _staged(spark, folder)
    staged.createOrReplaceTempView("stg_orders")
    return staged


def rfm_values(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Recency, frequency, monetary and delivery facts per person, state and city at ``as_of``."""
    return rfm.rfm_values(_staged(spark, folder), as_of)


def rfm_scores(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """RFM values with exact quintile scores and their total."""
    return rfm.rfm_scores(rfm.rfm_values(_staged(spark, folder), as_of))


def rfm_segments(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Scored RFM rows with their segment from the first matching rule."""
    return mart.segmented_customers(_staged(spark, folder), as_of)


def approx_rfm_scores(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """RFM scores from approximate quintile cut-offs, where equal measures score equal."""
    # Pinned: the cut-offs and the scores read the same values.
    values = rfm.rfm_values(_staged(spark, folder), as_of).checkpoint(eager=True)
    return rfm.approx_rfm_scores(values)


def sales_by_state_month(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Delivered orders by customer state and purchase month: counts, revenue, mean and median,
    tiers, delivery, payment types; kept as a table.
    """
    return _stored(spark, tables, "sales_by_state_month",
                   sales.sales_by_state_month(_staged(spark, folder)))


def monthly_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders per purchase month across all states."""
    return sales.monthly_sales_totals(_staged(spark, folder))


def state_sales_this_month(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Each state's delivered orders, revenue and on-time share for the month of ``as_of``."""
    return sales.state_sales_this_month(sales.sales_by_state_month(_staged(spark, folder)), as_of)


def delivery_performance_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """On-time share, mean delivery days and deliveries missing a time, per state."""
    return sales.delivery_performance_by_state(_staged(spark, folder))


def approx_median_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median order value per state and month, with bounded rank error."""
    return sales.approx_median_order_value(_staged(spark, folder))


def approx_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buying persons per state and month (HyperLogLog++)."""
    return sales.approx_unique_customers(_staged(spark, folder))


def customer_mart(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF,
                  tables: str | None = None) -> DataFrame:
    """The customer RFM mart with the state's sales this month, in segment-priority order.

    It is kept as table ``mart_sales_analytics``.
    """
    staged = _staged_pinned(spark, folder)
    rows = mart.customer_mart(mart.segmented_customers(staged, as_of),
                              sales.sales_by_state_month(staged), as_of)
    return _stored(spark, tables, "mart_sales_analytics", rows).orderBy(*mart.priority_order())


def top_priority_customers(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF,
                           k: int = TOP_K) -> DataFrame:
    """The first ``k`` mart customers in priority order, numbered, for a call list."""
    staged = _staged(spark, folder)
    segmented = mart.segmented_customers(staged, as_of)
    return mart.top_priority_customers(segmented, k)


def segment_counts(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Customers, spend and mean total score per state and segment."""
    return mart.segment_counts(mart.segmented_customers(_staged(spark, folder), as_of))


def rfm_score_grid(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Customers per score triple, with the triple's segment."""
    return mart.rfm_score_grid(mart.segmented_customers(_staged(spark, folder), as_of))


def duplicate_person_rows(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Persons with several mart rows because their orders carry different addresses."""
    # The mart's extra columns do not change which persons repeat.
    return mart.duplicate_person_rows(mart.segmented_customers(_staged(spark, folder), as_of))


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """How customers moved between segments from one quarter end to the next."""
    return mart.segment_migration(_staged(spark, folder), MIGRATION_FROM_AS_OF, MIGRATION_TO_AS_OF)


def mart_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Segment sizes and mean spend for each past month end, as a catch-up run would give them."""
    return mart.mart_backfill(_staged(spark, folder), BACKFILL_AS_OF)


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Retention of buyers by first-purchase month and months since."""
    return cohorts.customer_cohorts(_staged_pinned(spark, folder))


def payment_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders, revenue and installments per month and primary payment type."""
    return sales.payment_mix_by_month(_staged(spark, folder))


def delivery_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered rows per state and delay class against the promised date."""
    return sales.delivery_delay_profile(_staged(spark, folder))


# --- data rules and integrity -------------------------------------------------

def _raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    from ordermart.sources.datasets import DATASETS
    return {d.table: raw.read_table(spark, folder, d.table) for d in DATASETS}


def data_tests(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """The 34 data rules on raw, staged and mart rows, one row per rule with its failure count."""
    staged = _staged_pinned(spark, folder)
    # The mart's rules read only columns of its segmented rows; the mart adds the
    # state columns through a join with at most one row per state, so the rows match.
    mart_df = mart.segmented_customers(staged, as_of)
    return quality.evaluate_rules({
        "raw_orders": raw.raw_orders(spark, folder),
        "raw_customers": raw.raw_customers(spark, folder),
        "raw_payments": raw.raw_payments(spark, folder),
        "stg_orders": staged,
        "mart_sales_analytics": mart_df,
    })


def not_null_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows breaking a not-null rule, naming the empty columns."""
    return quality.not_null_failures(_staged(spark, folder))


def unique_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids staged more than once, with the raw rows carrying them."""
    return quality.unique_failures(_staged(spark, folder), raw.raw_orders(spark, folder))


def accepted_values_failures(spark: SparkSession, folder: str,
                             as_of: str = REPORT_AS_OF) -> DataFrame:
    """Values outside the accepted lists for status, value tier and segment, with row counts."""
    staged = _staged_pinned(spark, folder)
    # Segment values come from the segmented rows the mart is built from.
    return quality.accepted_values_failures(staged, mart.segmented_customers(staged, as_of))


def nonpositive_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders with no positive value, with how many raw payment rows they have."""
    return quality.nonpositive_orders(_staged(spark, folder), raw.raw_payments(spark, folder))


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset and required column: rows, columns, presence, NULL share and warning."""
    from ordermart.sources.datasets import DATASETS
    prepare(spark)
    return quality.dataset_profile({d.name: raw.read_table(spark, folder, d.table) for d in DATASETS})


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Valid payments whose order never arrived, per order id."""
    prepare(spark)
    return integrity.orphan_payments(raw.raw_payments(spark, folder), raw.raw_orders(spark, folder))


def orphan_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews whose order never arrived or has no usable row."""
    prepare(spark)
    return integrity.orphan_reviews(raw.raw_reviews(spark, folder), raw.raw_orders(spark, folder))


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders whose customer id matches no customer record."""
    prepare(spark)
    return integrity.orphan_orders(cleaning.clean_orders(raw.raw_orders(spark, folder)),
                                   cleaning.clean_customers(raw.raw_customers(spark, folder)))


def duplicate_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids on several customer rows, with versions and orders affected."""
    prepare(spark)
    return integrity.duplicate_customer_ids(
        cleaning.clean_customers(raw.raw_customers(spark, folder)),
        cleaning.clean_orders(raw.raw_orders(spark, folder)))


def customer_data_rules(spark: SparkSession, folder: str, tables: str | None = None) -> DataFrame:
    """Which customer columns determine others; rows breaking these rules go to ``customer_rule_breaks``."""
    customers = clean_customers(spark, folder)
    rules = dependencies.find_rules(customers)
    _stored(spark, tables, "customer_rule_breaks", dependencies.breaking_rows(customers, rules))
    return rules


def duplicate_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows per raw table."""
    return integrity.duplicate_raw_rows(_raw_tables(prepare(spark), folder))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's valid payment total against its staged order value."""
    staged = _staged(spark, folder)
    return integrity.payment_reconciliation(
        payments.order_payments(raw.raw_payments(spark, folder)), staged)


def order_value_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders per value tier with counts, totals and value ranges."""
    return integrity.order_value_tiers(_staged(spark, folder))


def order_lifecycle_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase month, median hour lags between order milestones; negative lags apart."""
    return integrity.order_lifecycle_lags(cleaning.clean_orders(raw.raw_orders(prepare(spark), folder)))


def order_status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders and rows per purchase month and normalized status."""
    return integrity.order_status_by_month(cleaning.clean_orders(raw.raw_orders(prepare(spark), folder)))


# --- monitoring and catalog reports ------------------------------------------

def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and latest load time per raw table."""
    return monitoring.load_audit(_raw_tables(prepare(spark), folder))


def skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """How unevenly each raw table spreads over its distribution key."""
    from pyspark.sql import functions as F
    tables = _raw_tables(prepare(spark), folder)
    slices = {name: F.trim(F.col(key)) for name, key in monitoring.RAW_TABLE_KEYS.items()}
    return monitoring.skew_report(tables, slices)


def slowest_queries(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF,
                    k: int = 20) -> DataFrame:
    """The longest warehouse queries started in the day before ``as_of``."""
    return monitoring.slowest_queries(raw.query_log(prepare(spark), folder), as_of, k)


def query_load_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The most warehouse queries running at once in each hour, to plan capacity."""
    return workload.query_load_by_hour(raw.query_log(prepare(spark), folder))


def product_catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Products, mean weight and photos per normalized category."""
    return catalog_reports.product_catalog_summary(raw.raw_products(prepare(spark), folder))


def review_scores_by_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Review counts, mean score and low-score share by on-time delivery."""
    staged = _staged(spark, folder)
    return catalog_reports.review_scores_by_delivery(raw.raw_reviews(spark, folder), staged)


# --- reference SQL ------------------------------------------------------------

def review_response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Hours that reviews wait for an answer, per score and month of creation."""
    return reviews.review_response_times(raw.raw_reviews(prepare(spark), folder))


# --- order items --------------------------------------------------------------

def sales_by_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders, items, revenue and freight per product category."""
    return items.sales_by_product_category(
        raw.raw_order_items(spark, folder), clean_orders(spark, folder), raw.raw_products(spark, folder))


def sales_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders, items, revenue and freight per seller."""
    return items.sales_by_seller(raw.raw_order_items(spark, folder), clean_orders(spark, folder))


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Cancellations, late deliveries and review scores per seller, to find those who need attention."""
    return sellers.seller_scorecard(raw.raw_order_items(spark, folder), clean_orders(spark, folder),
                                    raw.raw_reviews(spark, folder))


def orders_with_address(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders with the address that their customer had at the time of purchase."""
    return addresses.orders_with_address(clean_orders(spark, folder), raw.raw_customers(spark, folder))


def delivery_time_curve(spark: SparkSession, folder: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Share of each state's orders still undelivered after each number of days."""
    return delivery_times.delivery_time_curve(orders_with_address(spark, folder), as_of)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered item sales by product category, customer state and month, with every subtotal."""
    return items.sales_cube(raw.raw_order_items(prepare(spark), folder), orders_with_address(spark, folder),
                            raw.raw_products(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that share orders, with how much more often than by chance."""
    return items.products_bought_together(raw.raw_order_items(prepare(spark), folder))


def late_delivery_risk(spark: SparkSession, folder: str, cutoff: str = RISK_CUTOFF) -> DataFrame:
    """How likely each order purchased since ``cutoff`` is to arrive after its promised date."""
    return delays.late_delivery_risk(clean_orders(spark, folder), raw.raw_customers(spark, folder),
                                     raw.raw_order_items(spark, folder), cutoff)


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating what each job returns, over the raw tables registered as views.

    Used to test the jobs; jobs whose output depends on files, streams or
    estimates have no entry.
    """
    staged = staging.STAGE_ORDERS_SQL
    segments = rfm.RFM_SEGMENTS_SQL.format(staged=staged, as_of=REPORT_AS_OF)
    sales_sql = sales.SALES_BY_STATE_MONTH_SQL.format(staged=staged)
    ctx = dict(staged=staged, as_of=REPORT_AS_OF, clean_orders=cleaning.CLEAN_ORDERS_SQL,
               clean_customers=cleaning.CLEAN_CUSTOMERS_SQL,
               order_payments=payments.ORDER_PAYMENTS_SQL, segments=segments, sales=sales_sql,
               k=TOP_K)
    addressed = addresses.ORDERS_WITH_ADDRESS_SQL.format(
        clean_orders=cleaning.CLEAN_ORDERS_SQL, history=history.CUSTOMER_ADDRESS_HISTORY_SQL)
    return {
        "clean_orders": cleaning.CLEAN_ORDERS_SQL,
        "unusable_orders": cleaning.UNUSABLE_ORDERS_SQL,
        "unparseable_order_times": cleaning.UNPARSEABLE_ORDER_TIMES_SQL,
        "clean_customers": cleaning.CLEAN_CUSTOMERS_SQL,
        "valid_payments": cleaning.VALID_PAYMENTS_SQL,
        "order_payments": payments.ORDER_PAYMENTS_SQL,
        "stage_orders": staged,
        "rfm_values": rfm.RFM_VALUES_SQL.format(**ctx),
        "rfm_scores": rfm.RFM_SCORES_SQL.format(**ctx),
        "rfm_segments": segments,
        "sales_by_state_month": sales_sql,
        "monthly_sales_totals": sales.MONTHLY_SALES_TOTALS_SQL.format(**ctx),
        "state_sales_this_month": sales.STATE_SALES_THIS_MONTH_SQL.format(**ctx),
        "delivery_performance_by_state": sales.DELIVERY_PERFORMANCE_BY_STATE_SQL.format(**ctx),
        "customer_mart": mart.CUSTOMER_MART_SQL.format(**ctx),
        "top_priority_customers": mart.TOP_PRIORITY_CUSTOMERS_SQL.format(**ctx),
        "segment_counts": mart.SEGMENT_COUNTS_SQL.format(**ctx),
        "rfm_score_grid": mart.RFM_SCORE_GRID_SQL.format(**ctx),
        "duplicate_person_rows": mart.DUPLICATE_PERSON_ROWS_SQL.format(**ctx),
        "not_null_failures": quality.NOT_NULL_FAILURES_SQL.format(**ctx),
        "unique_failures": quality.UNIQUE_FAILURES_SQL.format(**ctx),
        "nonpositive_orders": quality.NONPOSITIVE_ORDERS_SQL.format(**ctx),
        "dataset_profile": quality.DATASET_PROFILE_SQL,
        "orphan_payments": integrity.ORPHAN_PAYMENTS_SQL,
        "orphan_reviews": integrity.ORPHAN_REVIEWS_SQL.format(**ctx),
        "orphan_orders": integrity.ORPHAN_ORDERS_SQL.format(**ctx),
        "duplicate_customer_ids": integrity.DUPLICATE_CUSTOMER_IDS_SQL.format(**ctx),
        "customer_data_rules": dependencies.CUSTOMER_DATA_RULES_SQL.format(**ctx),
        "duplicate_raw_rows": integrity.DUPLICATE_RAW_ROWS_SQL,
        "payment_reconciliation": integrity.PAYMENT_RECONCILIATION_SQL.format(**ctx),
        "order_value_tiers": integrity.ORDER_VALUE_TIERS_SQL.format(**ctx),
        "order_status_by_month": integrity.ORDER_STATUS_BY_MONTH_SQL.format(**ctx),
        "order_lifecycle_lags": integrity.ORDER_LIFECYCLE_LAGS_SQL.format(**ctx),
        "load_audit": monitoring.LOAD_AUDIT_SQL,
        "skew_report": monitoring.SKEW_REPORT_SQL,
        "slowest_queries": monitoring.SLOWEST_QUERIES_SQL.format(as_of=REPORT_AS_OF, k=20),
        "product_catalog_summary": catalog_reports.PRODUCT_CATALOG_SUMMARY_SQL,
        "review_scores_by_delivery": catalog_reports.REVIEW_SCORES_BY_DELIVERY_SQL.format(**ctx),
        "review_response_times": reviews.REVIEW_RESPONSE_TIMES_SQL,
        "sales_by_product_category": items.SALES_BY_PRODUCT_CATEGORY_SQL.format(
            clean=cleaning.CLEAN_ORDERS_SQL),
        "sales_by_seller": items.SALES_BY_SELLER_SQL.format(clean=cleaning.CLEAN_ORDERS_SQL),
        "seller_scorecard": sellers.SELLER_SCORECARD_SQL.format(**ctx),
        "orders_with_address": addressed,
        "delivery_time_curve": delivery_times.DELIVERY_TIME_CURVE_SQL.format(
            addressed=addressed, as_of=REPORT_AS_OF),
        "query_load_by_hour": workload.QUERY_LOAD_BY_HOUR_SQL,
        "sales_cube": items.SALES_CUBE_SQL.format(addressed=addressed),
        "products_bought_together": items.PRODUCTS_BOUGHT_TOGETHER_SQL,
        "customer_cohorts": cohorts.CUSTOMER_COHORTS_SQL.format(**ctx),
        "payment_mix_by_month": sales.PAYMENT_MIX_BY_MONTH_SQL.format(**ctx),
        "delivery_delay_profile": sales.DELIVERY_DELAY_PROFILE_SQL.format(**ctx),
        "data_tests": quality.data_tests_sql(staged, mart.CUSTOMER_MART_SQL.format(**ctx)),
        "accepted_values_failures": quality.ACCEPTED_VALUES_FAILURES_SQL.format(**ctx),
        "mart_backfill": mart.MART_BACKFILL_SQL.format(staged=staged, dates=_values(BACKFILL_AS_OF)),
        "segment_migration": mart.SEGMENT_MIGRATION_SQL.format(
            staged=staged, dates=_values((MIGRATION_FROM_AS_OF, MIGRATION_TO_AS_OF)),
            from_as_of=MIGRATION_FROM_AS_OF, to_as_of=MIGRATION_TO_AS_OF),
    }


def _values(dates) -> str:
    return ", ".join(f"(TIMESTAMP '{d}')" for d in dates)
