"""Rules found in hand-made rows, and the rows that break them."""

from __future__ import annotations

from ordermart.operators.dependencies import _values, breaking_rows, find_rules


def test_rules_and_their_breaks(spark):
    # Made up: a zip code has its city three times of four, and of zip code, street and house any two give the third.
    rows = spark.createDataFrame(
        [("1", "A", "x", "p"), ("1", "A", "y", "q"), ("1", "A", "x", "p"), ("1", "B", "y", "q"), ("2", "A", "x", "q"),
         ("2", "A", "y", "p"), ("3", "", "x", None)], "zip string, city string, street string, house string")
    found = find_rules(rows.select("zip", "city"), 0.7)
    assert {(r.determinant, r.dependent, r.checked_rows, r.breaking_rows) for r in found.collect()} == {
        ("zip", "city", 6, 1)}
    assert [tuple(r) for r in breaking_rows(rows.select("zip", "city"), found).collect()] == [
        ("zip", "city", "A", "1", "B")]
    exact = {(r.determinant, r.dependent) for r in find_rules(rows.drop("city"), 1.0).collect()}
    assert exact == {("street+zip", "house"), ("house+zip", "street"), ("house+street", "zip")}
    assert find_rules(rows.limit(0)).count() == breaking_rows(rows, find_rules(rows.limit(0))).count() == 0


def test_rows_are_not_moved_once_per_rule(spark):
    rows = spark.createDataFrame([("1", "a", "x"), ("2", "a", "x"), ("3", "b", "x"), ("3", "c", "x")],
                                 "id string, city string, state string")
    values = _values(rows, [(("id",), "city"), (("city",), "id"), (("id", "city"), "state")])
    assert sorted(map(tuple, values.where("rule = 0").collect())) == [
        (0, "1", "-", "a", 1), (0, "2", "-", "a", 1), (0, "3", "-", "b", 1), (0, "3", "-", "c", 1)]
    assert "hashpartitioning(rule" not in values._jdf.queryExecution().executedPlan().toString()
