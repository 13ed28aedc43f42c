"""Keep the customer mart up to date batch by batch, from new rows and stored results only.

Each batch adds one version folder under a root and never changes an older one:

- ``orders``, ``customers``, ``payments``: what the mart needs of the batch's own rows;
- ``facts``: joined order rows that the batch brings (positive ``copies``) or
  takes back (negative), so that their sum over all versions is what holds now;
- ``values``: RFM values of the persons whose facts changed; the latest version counts;
- ``batch``: the batch's name and number.

Late rows need no special case: an order, payment or customer row that touches
old orders takes their facts back and brings the new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.money import money, money_out
from ordermart.functions.tiers import value_tier
from ordermart.functions.times import days_between, month_start, ts_literal
from ordermart.operators.cleaning import clean_customers, clean_orders, valid_payments
from ordermart.operators.joins import SENT_KEYS, by_key_hash
from ordermart.operators.mart import customer_mart
from ordermart.operators.rfm import GRAIN, RFM_VALUE_COLUMNS, rfm_scores, rfm_segments, rfm_values
from ordermart.operators.sales import delivered, sales_by_state_month
from ordermart.session import prepare
from ordermart.sources.catalog import commit_version, committed_versions, new_version, write_version_table

ORDER_FACTS = ("order_id", "order_status", "order_purchase_timestamp", "order_month", "order_year",
               "delivered_on_time", "delivery_days")
FACTS = (*ORDER_FACTS, *GRAIN, "order_value", "order_value_tier", "primary_payment_type")
STORED_VALUES = tuple(c for c in RFM_VALUE_COLUMNS if c not in (*GRAIN, "recency_days"))
# Equal rows are written out in blocks of this many, so no array grows with their number.
BLOCK = 10_000


def _own_rows(raw_orders: DataFrame, raw_customers: DataFrame, raw_payments: DataFrame) -> dict[str, DataFrame]:
    """What the mart needs of a batch: delivered orders, customers, and payment sums per spelling of an id."""
    return {
        "orders": delivered(clean_orders(raw_orders)).filter(F.col("order_purchase_timestamp").isNotNull())
        .select("customer_id", *ORDER_FACTS),
        "customers": clean_customers(raw_customers).select("customer_id", *GRAIN),
        "payments": valid_payments(raw_payments).groupBy("order_id", "raw_order_id").agg(
            F.sum(money("payment_value")).alias("total"),
            F.max(F.struct("payment_value", "payment_type")).alias("largest")),
    }


def _joined(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Order facts as the staged orders state them."""
    # The largest payment counts per spelling, and batches may share a spelling.
    paid = (payments.groupBy("order_id", "raw_order_id").agg(F.sum("total").alias("total"),
                                                             F.max("largest").alias("largest"))
            .groupBy("order_id").agg(F.sum("total").alias("total"),
                                     F.max("largest.payment_type").alias("primary_payment_type")))
    value = F.coalesce(money("total"), F.lit(0).cast("decimal(18,2)"))
    return (orders.join(customers, "customer_id", "left").join(paid, "order_id", "left")
            .withColumn("order_value", money_out(value)).withColumn("order_value_tier", value_tier(value))
            .select(*FACTS))


def _matching(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """Rows whose ``columns`` occur in ``keys``; missing values match each other.

    A batch has few keys beside the stored rows, so rows are first filtered by
    the keys' hashes where they are read, and only those that pass are moved.
    """
    keys = keys.select(*columns).distinct().checkpoint()
    if keys.count() <= SENT_KEYS:
        rows = by_key_hash(rows, keys)
    keys = keys.withColumnsRenamed({c: f"_{c}" for c in columns})
    return rows.join(keys, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns], "left_semi")


def _current(facts: DataFrame) -> DataFrame:
    """The facts that hold after all versions, each as often as it occurs."""
    return _repeated(facts.groupBy(*FACTS).agg(F.sum("copies").alias("copies")).filter("copies > 0"))


def _repeated(facts: DataFrame) -> DataFrame:
    blocks = facts.withColumn("_block", F.explode(F.expr(f"sequence(0, (copies - 1) div {BLOCK})")))
    return blocks.withColumn("_copy", F.explode(F.expr(
        f"sequence(1, least(copies - _block * {BLOCK}, {BLOCK}))"))).select(*FACTS)


def _read(spark: SparkSession, versions: list[str], table: str) -> DataFrame:
    return spark.read.parquet(*[f"{version}/{table}" for version in versions])


def _versions(spark: SparkSession, root: str) -> list[str]:
    return [f"{root.rstrip('/')}/{name}" for name in committed_versions(spark, root)]


def add_batch(spark: SparkSession, root: str, name: str, raw_orders: DataFrame, raw_customers: DataFrame,
              raw_payments: DataFrame) -> None:
    """Bring the results stored under ``root`` up to date with the rows of batch ``name``.

    Any of the three tables may be empty.  A batch whose name was added before
    changes nothing.  One that fails leaves the results as they were and can be
    run again.  One writer at a time may work on a root.
    """
    prepare(spark)
    before = _versions(spark, root)
    if before and _read(spark, before, "batch").filter(F.col("name") == name).count():
        return
    version = new_version(root)
    for table, rows in _own_rows(raw_orders, raw_customers, raw_payments).items():
        write_version_table(version, table, rows)

    def stored(table: str) -> DataFrame:
        return _read(spark, [*before, version], table)

    orders, customers, payments = stored("orders"), stored("customers"), stored("payments")
    if before:
        new = {table: _read(spark, [version], table) for table in ("orders", "customers", "payments")}
        changed = (new["orders"].select("order_id").union(new["payments"].select("order_id"))
                   .union(_matching(orders, new["customers"], "customer_id").select("order_id"))
                   .distinct().checkpoint())
        orders = _matching(orders, changed, "order_id")
        customers = _matching(customers, orders, "customer_id")
        payments = _matching(payments, changed, "order_id")
    facts = _joined(orders, customers, payments).withColumn("copies", F.lit(1).cast("bigint"))
    if before:
        known = _matching(_read(spark, before, "facts"), changed, "order_id")
        facts = facts.unionByName(known.withColumn("copies", -F.col("copies")))
    write_version_table(version, "facts", facts.groupBy(*FACTS).agg(F.sum("copies").alias("copies"))
                        .filter("copies <> 0"))

    new_facts = _read(spark, [version], "facts")
    # The first batch's facts are summed already.
    facts = _current(_matching(stored("facts"), new_facts, *GRAIN)) if before else _repeated(new_facts)
    # Days since the last order depend on the day of reading, so they aren't stored.
    values = rfm_values(facts, F.current_date())
    if before:
        # Persons left without a counted order keep a row without values, which hides their older ones.
        values = new_facts.select(*GRAIN).distinct().join(
            values.withColumnsRenamed({c: f"_{c}" for c in GRAIN}),
            [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in GRAIN], "left")
    write_version_table(version, "values", values.select(*GRAIN, *STORED_VALUES,
                                                         F.lit(len(before)).alias("number")))
    write_version_table(version, "batch", spark.range(1).select(F.lit(name).alias("name"),
                                                                F.lit(len(before)).alias("number")))
    commit_version(spark, version)


def stored_customer_mart(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    """The customer mart at ``as_of`` from the stored results: what a run over all raw rows would give."""
    versions = _versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no batch was added under {root}")
    latest = (_read(spark, versions, "values").groupBy(*GRAIN)
              .agg(F.max_by(F.struct(*STORED_VALUES), "number").alias("v")).select(*GRAIN, "v.*")
              .filter(F.col("frequency_orders").isNotNull()))
    values = latest.withColumn("recency_days", days_between("last_order_date", ts_literal(as_of)))
    this_month = _read(spark, versions, "facts").filter(F.col("order_month") == month_start(ts_literal(as_of)))
    sales = sales_by_state_month(_current(this_month))
    return customer_mart(rfm_segments(rfm_scores(values.select(*RFM_VALUE_COLUMNS))), sales, as_of)
