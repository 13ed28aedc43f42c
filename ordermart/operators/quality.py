"""Declarative data rules and the reports that trace their failures.

The 34 rules of the daily run are data (:data:`DATA_RULES`).  Evaluation
builds one aggregation per relation for its not-null and accepted-values
rules, plus one grouped count per unique rule, and unions the small
results, so all rules come back from a single Spark job.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.money import percent_half_up
from ordermart.functions.segments import SEGMENTS
from ordermart.functions.text import trim_spaces
from ordermart.functions.tiers import VALUE_TIERS
from ordermart.sources.datasets import DATASETS, DatasetSpec

# Accepted order statuses after cleaning.
ORDER_STATUSES = ("DELIVERED", "SHIPPED", "CANCELED", "UNAVAILABLE", "INVOICED", "PROCESSING",
                  "APPROVED", "CREATED")


@dataclass(frozen=True)
class Rule:
    relation: str
    column: str
    kind: str                      # 'not_null', 'unique' or 'accepted_values'
    values: tuple[str, ...] = ()


def _not_null(relation: str, *columns: str) -> list[Rule]:
    return [Rule(relation, c, "not_null") for c in columns]


STAGED_NOT_NULL = ("order_id", "customer_id", "customer_unique_id", "order_status", "order_value",
                   "order_value_tier", "delivered_on_time", "order_purchase_timestamp", "order_date")

# The rules checked after every build, grouped by relation.
DATA_RULES: tuple[Rule, ...] = (
    *_not_null("raw_orders", "order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    *_not_null("raw_customers", "customer_id", "customer_unique_id"),
    *_not_null("raw_payments", "order_id", "payment_value"),
    *_not_null("stg_orders", *STAGED_NOT_NULL),
    Rule("stg_orders", "order_id", "unique"),
    Rule("stg_orders", "order_status", "accepted_values", ORDER_STATUSES),
    Rule("stg_orders", "order_value_tier", "accepted_values", VALUE_TIERS),
    *_not_null("mart_sales_analytics", "customer_unique_id", "customer_segment", "recency_score",
               "frequency_score", "monetary_score", "rfm_total_score", "recency_days",
               "frequency_orders", "monetary_total", "customer_state", "last_order_date",
               "first_order_date"),
    Rule("mart_sales_analytics", "customer_unique_id", "unique"),
    Rule("mart_sales_analytics", "customer_segment", "accepted_values", SEGMENTS),
)

REPORT_SCHEMA = "relation string, column_name string, rule string, failures bigint"


def _rule_row(rule: Rule, failures) -> F.Column:
    return F.struct(F.lit(rule.relation).alias("relation"), F.lit(rule.column).alias("column_name"),
                    F.lit(rule.kind).alias("rule"), failures.cast("bigint").alias("failures"))


def evaluate_rules(relations: dict[str, DataFrame], rules=DATA_RULES) -> DataFrame:
    """One row per rule: relation, column_name, rule, failures, passed.

    not_null counts NULL rows; unique counts distinct non-NULL values seen
    more than once; accepted_values counts distinct non-NULL unlisted values.
    """
    parts = []
    for relation, df in relations.items():
        own = [r for r in rules if r.relation == relation]
        single = []
        for r in own:
            c = F.col(r.column)
            if r.kind == "not_null":
                single.append(_rule_row(r, F.count_if(c.isNull())))
            elif r.kind == "accepted_values":
                single.append(_rule_row(r, F.count_distinct(F.when(~c.isin(*r.values), c))))
        if single:
            parts.append(df.agg(F.array(*single).alias("r")).select(F.inline("r")))
        for r in own:
            if r.kind == "unique":
                dupes = (df.filter(F.col(r.column).isNotNull()).groupBy(r.column).count()
                         .filter(F.col("count") > 1))
                parts.append(dupes.agg(F.count(F.lit(1)).alias("n"))
                             .select(F.inline(F.array(_rule_row(r, F.col("n"))))))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)


class DataTestFailure(RuntimeError):
    """Raised when a data rule fails; carries the failing rows."""

    def __init__(self, failing: list):
        self.failing = failing
        names = ", ".join(f"{r['relation']}.{r['column_name']} {r['rule']} ({r['failures']})"
                          for r in failing)
        super().__init__(f"{len(failing)} data rule(s) failed: {names}")


def require_passing(report: DataFrame) -> list:
    """Collect the (small) rule report and raise when any rule failed."""
    rows = report.collect()
    failing = [r for r in rows if not r["passed"]]
    if failing:
        raise DataTestFailure(failing)
    return rows


def not_null_failures(staged: DataFrame, columns=STAGED_NOT_NULL) -> DataFrame:
    """Staged rows with any not-null column empty, naming the empty ones in rule order."""
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return (staged.select("order_id", "customer_id", names.alias("failed_columns"))
            .filter(F.size("failed_columns") > 0))


def unique_failures(staged: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Order ids staged more than once, with the raw rows carrying them."""
    dupes = staged.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("order_status").alias("distinct_statuses"),
    ).filter(F.col("occurrences") > 1)
    raw_counts = (raw_orders.select(trim_spaces("order_id").alias("order_id"))
                  .filter(F.col("order_id").isNotNull()).groupBy("order_id")
                  .agg(F.count(F.lit(1)).alias("raw_rows")))
    return dupes.join(raw_counts, "order_id", "left").select(
        "order_id", "occurrences", "distinct_statuses",
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"))


def accepted_values_failures(staged: DataFrame, mart: DataFrame) -> DataFrame:
    """Unlisted non-NULL values of the accepted-values rules, with their row counts."""
    checks = [("stg_orders", staged, r) for r in DATA_RULES
              if r.relation == "stg_orders" and r.kind == "accepted_values"]
    checks += [("mart_sales_analytics", mart, r) for r in DATA_RULES
               if r.relation == "mart_sales_analytics" and r.kind == "accepted_values"]
    parts = []
    for relation, df, rule in checks:
        c = F.col(rule.column)
        parts.append(df.filter(c.isNotNull() & ~c.isin(*rule.values)).groupBy(
            c.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(relation).alias("relation"), F.lit(rule.column).alias("column_name"),
            "value", "rows"))
    return reduce(DataFrame.unionByName, parts)


def nonpositive_orders(staged: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """Staged rows with value not above 0, with how many raw payment rows their id has."""
    bad = staged.filter(~(F.col("order_value") > 0)).select(
        "order_id", "order_status", "order_value")
    counts = (raw_payments.select(trim_spaces("order_id").alias("order_id"))
              .filter(F.col("order_id").isNotNull()).groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("raw_payment_rows")))
    return bad.join(counts, "order_id", "left").select(
        "order_id", "order_status", "order_value",
        F.coalesce("raw_payment_rows", F.lit(0)).cast("bigint").alias("raw_payment_rows"))


def dataset_profile(tables: dict[str, DataFrame], specs: tuple[DatasetSpec, ...] = DATASETS,
                    warn_share: float = 0.10) -> DataFrame:
    """Per dataset and required column: rows, columns, presence, NULL count and share, warning.

    One aggregation per table counts rows and NULLs of all its required
    columns together.  A column warns when its NULL share is strictly above
    ``warn_share``; warnings never fail a dataset.
    """
    warn_num, warn_den = _share_fraction(warn_share)
    parts = []
    for spec in specs:
        df = tables[spec.name]
        columns = [c for c in df.columns if c not in ("_loaded_at", "_source_file")]
        structs = []
        for col in spec.required:
            present = col in df.columns
            nulls = F.count_if(F.col(col).isNull()) if present else F.lit(None).cast("bigint")
            structs.append(F.struct(F.lit(col).alias("column_name"), F.lit(present).alias("present"),
                                    nulls.cast("bigint").alias("null_count")))
        part = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*structs).alias("c")).select(
            F.lit(spec.name).alias("dataset"), "rows", F.inline("c"))
        parts.append(part.withColumn("columns", F.lit(len(columns))))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "dataset", "column_name", "rows", "columns", "present", "null_count",
        percent_half_up("null_count", "rows", 2).alias("null_pct"),
        F.coalesce(F.col("null_count") * warn_den > F.col("rows") * warn_num, F.lit(False))
        .alias("warn"),
    )


def _share_fraction(share: float) -> tuple[int, int]:
    den = 10_000
    return round(share * den), den


# Reference SQL (DuckDB); {staged} is the staged-orders reference query.
NOT_NULL_FAILURES_SQL = """
SELECT order_id, customer_id, failed_columns FROM (
  SELECT order_id, customer_id, list_filter([
    CASE WHEN order_id IS NULL THEN 'order_id' END,
    CASE WHEN customer_id IS NULL THEN 'customer_id' END,
    CASE WHEN customer_unique_id IS NULL THEN 'customer_unique_id' END,
    CASE WHEN order_status IS NULL THEN 'order_status' END,
    CASE WHEN order_value IS NULL THEN 'order_value' END,
    CASE WHEN order_value_tier IS NULL THEN 'order_value_tier' END,
    CASE WHEN delivered_on_time IS NULL THEN 'delivered_on_time' END,
    CASE WHEN order_purchase_timestamp IS NULL THEN 'order_purchase_timestamp' END,
    CASE WHEN order_date IS NULL THEN 'order_date' END], lambda x: x IS NOT NULL) AS failed_columns
  FROM ({staged})) WHERE len(failed_columns) > 0
"""

UNIQUE_FAILURES_SQL = """
WITH s AS ({staged})
SELECT order_id, count(*) AS occurrences, count(DISTINCT order_status) AS distinct_statuses,
       (SELECT count(*) FROM raw_orders r WHERE trim(r.order_id, ' ') = s.order_id) AS raw_rows
FROM s WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

NONPOSITIVE_ORDERS_SQL = """
SELECT order_id, order_status, order_value,
       (SELECT count(*) FROM raw_payments p WHERE trim(p.order_id, ' ') = s.order_id)
         AS raw_payment_rows
FROM ({staged}) s WHERE NOT (order_value > 0)
"""

_PROFILE_ONE = """SELECT '{d}' AS dataset, '{c}' AS column_name, count(*) AS rows, {n} AS columns,
       true AS present, count(*) FILTER (WHERE {c} IS NULL) AS null_count,
       CASE WHEN count(*) > 0 THEN ((20000 * count(*) FILTER (WHERE {c} IS NULL) + count(*))
                                    // (2 * count(*))) / 100.0 END AS null_pct,
       count(*) FILTER (WHERE {c} IS NULL) * 10 > count(*) AS warn
FROM {t}"""

DATASET_PROFILE_SQL = "\nUNION ALL\n".join(
    _PROFILE_ONE.format(d=d.name, c=c, n=len(d.columns), t=d.table)
    for d in DATASETS for c in d.required)


def _rule_sql(rule: Rule, relation_sql: str) -> str:
    head = f"SELECT '{rule.relation}' AS relation, '{rule.column}' AS column_name, '{rule.kind}' AS rule, "
    c = rule.column
    if rule.kind == "not_null":
        return head + f"count(*) FILTER (WHERE {c} IS NULL) AS failures FROM ({relation_sql})"
    if rule.kind == "unique":
        return head + (f"count(*) AS failures FROM (SELECT {c} FROM ({relation_sql}) "
                       f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)")
    listed = ", ".join(f"'{v}'" for v in rule.values)
    return head + (f"count(DISTINCT {c}) FILTER (WHERE {c} NOT IN ({listed})) AS failures "
                   f"FROM ({relation_sql})")


def data_tests_sql(staged_sql: str, mart_sql: str) -> str:
    """Reference SQL (DuckDB) of the rule report over the raw, staged and mart queries."""
    relations = {"raw_orders": "SELECT * FROM raw_orders",
                 "raw_customers": "SELECT * FROM raw_customers",
                 "raw_payments": "SELECT * FROM raw_payments",
                 "stg_orders": staged_sql, "mart_sales_analytics": mart_sql}
    parts = [_rule_sql(r, relations[r.relation]) for r in DATA_RULES]
    return ("SELECT *, failures = 0 AS passed FROM (\n" + "\nUNION ALL\n".join(parts) + ")")


ACCEPTED_VALUES_FAILURES_SQL = """
SELECT 'stg_orders' AS relation, 'order_status' AS column_name, order_status AS value, count(*) AS rows
FROM ({staged}) WHERE order_status NOT IN (""" + ", ".join(f"'{v}'" for v in ORDER_STATUSES) + """)
GROUP BY order_status
UNION ALL
SELECT 'stg_orders', 'order_value_tier', order_value_tier, count(*)
FROM ({staged}) WHERE order_value_tier NOT IN (""" + ", ".join(f"'{v}'" for v in VALUE_TIERS) + """)
GROUP BY order_value_tier
UNION ALL
SELECT 'mart_sales_analytics', 'customer_segment', customer_segment, count(*)
FROM ({segments}) WHERE customer_segment NOT IN (""" + ", ".join(f"'{v}'" for v in SEGMENTS) + """)
GROUP BY customer_segment
"""
