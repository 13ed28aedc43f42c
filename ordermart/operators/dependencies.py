"""Rules found in the data: which columns determine which others, and the rows that break them."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Rule = tuple[tuple[str, ...], str]
MIN_SHARE = 0.9
CUSTOMER_COLUMNS = ("customer_city", "customer_id", "customer_state", "customer_unique_id", "customer_zip_code")
_KEY = ("rule", "key", "key2")


def _cases(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """Each row once per rule that it has all values for, with the rule's place in the list."""
    cases = [F.struct(F.lit(i).alias("rule"), F.col(by[0]).alias("key"),
                      (F.col(by[1]) if len(by) > 1 else F.lit("-")).alias("key2"), F.col(of).alias("value"))
             for i, (by, of) in enumerate(rules)]
    return rows.select("*", F.inline(F.array(*cases))).filter("key <> '' AND key2 <> '' AND value <> ''")


def _counted(rows: DataFrame, rules: list[Rule]) -> list[tuple[DataFrame, list[str]]]:
    """Rows per rule, determining and determined value, and the columns that name a determining value.

    Rules are counted together where they share their column with the most
    values, and apart if it is the determined one.  Rows dealt out by that
    column hold all rows of its values, so a row moves once for all these rules.
    """
    sizes = rows.agg(F.count(F.lit(1)).alias("_all"),
                     *[F.approx_count_distinct(c).alias(c) for c in rows.columns]).first()
    together = {}
    for i, (by, of) in enumerate(rules):
        together.setdefault(max((*by, of), key=lambda c: (sizes[c], c)), []).append(i)
    parts = []
    for shared, numbers in together.items():
        columns = sorted({c for i in numbers for c in (*rules[i][0], rules[i][1])})
        present = rows.filter(F.col(shared) != "").select(*columns)
        if 2 * sizes[shared] < sizes["_all"]:
            # Many rows are equal: combine them before they move.
            present = present.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
        else:
            present = present.withColumn("rows", F.lit(1).cast("bigint"))
        dealt = present.repartition(shared)
        for determining in (True, False):
            own = [i for i in numbers if (shared in rules[i][0]) == determining]
            if own:
                values = _cases(dealt, [rules[i] for i in own]).withColumn(
                    "rule", F.get(F.array(*[F.lit(i) for i in own]), F.col("rule"))).groupBy(
                    F.col(shared).alias("_shared"), *_KEY, "value").agg(F.sum("rows").alias("rows"))
                parts.append((values, ["_shared", *_KEY] if determining else list(_KEY)))
    return parts


def _values(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    return reduce(DataFrame.unionAll, [values.drop("_shared") for values, _ in _counted(rows, rules)])


def _holding(rows: DataFrame, rules: list[Rule], min_share: float) -> list[tuple]:
    if not rules:
        return []
    keys = reduce(DataFrame.unionAll, [
        values.groupBy(*key).agg(F.sum("rows").alias("rows"), F.max("rows").alias("keeping"))
        .select("rule", "rows", "keeping") for values, key in _counted(rows, rules)])
    found = keys.groupBy("rule").agg(F.sum("rows").alias("rows"), F.sum("keeping").alias("keeping"))
    # At most one row per rule.
    return [("+".join(rules[r.rule][0]), rules[r.rule][1], r.rows, r.rows - r.keeping, r.keeping / r.rows)
            for r in found.collect() if r.keeping / r.rows >= min_share]


def find_rules(rows: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Rules by which one text column, or two, determine another in at least ``min_share`` of the rows.

    For each determining value the rows with its most frequent determined
    value keep the rule; rows with a missing or empty value aren't looked at.
    Two columns are only tried where neither determines the third alone.
    """
    columns = sorted(rows.columns)
    single = _holding(rows, [((by,), of) for by in columns for of in columns if by != of], min_share)
    known = {(by, of) for by, of, *_ in single}
    pairs = [(by, of) for by in combinations(columns, 2) for of in columns
             if of not in by and not any((b, of) in known for b in by)]
    return rows.sparkSession.createDataFrame(
        single + _holding(rows, pairs, min_share),
        "determinant string, dependent string, checked_rows bigint, breaking_rows bigint, share double")


def breaking_rows(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Every row that breaks one of ``rules``, with the rule and the value it ``expected``.

    Among equally frequent values the greatest is expected.
    """
    found = [(tuple(r.determinant.split("+")), r.dependent)
             for r in rules.filter("breaking_rows > 0").select("determinant", "dependent").collect()]
    if not found:
        return rows.limit(0).select(*[F.lit("").alias(c) for c in ("determinant", "dependent", "expected")], "*")
    values = _values(rows, found)
    expected = values.groupBy(*_KEY).agg(F.max(F.struct("rows", "value")).alias("top"))
    broken = values.join(expected, list(_KEY)).filter("value <> top.value").select(
        *_KEY, "value", F.col("top.value").alias("expected"))
    names = F.array(*[F.struct(F.lit("+".join(by)).alias("determinant"), F.lit(of).alias("dependent"))
                      for by, of in found])
    return _cases(rows, found).join(broken, [*_KEY, "value"]).select(
        F.get(names, F.col("rule")).alias("_rule"), "expected", *rows.columns).select(
        "_rule.*", "expected", *rows.columns)


# Reference SQL (DuckDB): every rule measured by itself; {clean_customers} is the cleaned customers' query.
_MEASURED = """SELECT '{name}' AS determinant, '{of}' AS dependent, sum(n) AS checked_rows,
       sum(n) - sum(m) AS breaking_rows
FROM (SELECT sum(n) AS n, max(n) AS m FROM (
  SELECT {by}, {of}, count(*) AS n FROM c WHERE {present} GROUP BY ALL) GROUP BY {by})"""


def _measured(*by: str) -> str:
    return "\nUNION ALL\n".join(
        _MEASURED.format(name="+".join(by), by=", ".join(by), of=of,
                         present=" AND ".join(f"{c} <> ''" for c in (*by, of)))
        for of in CUSTOMER_COLUMNS if of not in by)


CUSTOMER_DATA_RULES_SQL = (
    "WITH c AS ({clean_customers}),\nsingle AS (" + "\nUNION ALL\n".join(_measured(c) for c in CUSTOMER_COLUMNS)
    + "),\npair AS (" + "\nUNION ALL\n".join(_measured(*p) for p in combinations(CUSTOMER_COLUMNS, 2)) + """),
held AS (SELECT *, (checked_rows - breaking_rows) / checked_rows AS share FROM single
         WHERE (checked_rows - breaking_rows) / checked_rows >= 0.9)
SELECT determinant, dependent, CAST(checked_rows AS BIGINT), CAST(breaking_rows AS BIGINT), share FROM held
UNION ALL
SELECT determinant, dependent, CAST(checked_rows AS BIGINT), CAST(breaking_rows AS BIGINT),
       (checked_rows - breaking_rows) / checked_rows
FROM pair WHERE (checked_rows - breaking_rows) / checked_rows >= 0.9 AND NOT EXISTS (
  SELECT 1 FROM held WHERE held.dependent = pair.dependent
  AND list_contains(string_split(pair.determinant, '+'), held.determinant))
""")
