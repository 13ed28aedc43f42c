"""Publication switches all tables of a version at once, in the order of commits."""

from __future__ import annotations

import pytest

from ordermart import jobs
from ordermart.sources.catalog import (
    commit_version, committed_versions, new_version, publish_tables, read_published,
    read_published_tables, write_version_table)
from tests.conftest import data_folder


def _number(spark, n):
    return spark.createDataFrame([(n,)], "n int")


def _published(spark, root):
    return {t: df.first()["n"] for t, df in read_published_tables(spark, root, ["a", "b"]).items()}


def test_readers_keep_the_old_version_between_two_table_writes(spark, scratch):
    publish_tables(spark, scratch, {"a": _number(spark, 1), "b": _number(spark, 1)})
    version = new_version(scratch)
    write_version_table(version, "a", _number(spark, 2))
    assert _published(spark, scratch) == {"a": 1, "b": 1}
    write_version_table(version, "b", _number(spark, 2))
    assert _published(spark, scratch) == {"a": 1, "b": 1}
    commit_version(spark, version)
    assert _published(spark, scratch) == {"a": 2, "b": 2}


def test_the_last_commit_wins_whatever_version_was_started_first(spark, scratch):
    early, late = new_version(scratch), new_version(scratch)
    for version, n in ((early, 1), (late, 2)):
        for table in ("a", "b"):
            write_version_table(version, table, _number(spark, n))
    commit_version(spark, late)
    commit_version(spark, early)
    assert _published(spark, scratch) == {"a": 1, "b": 1}
    assert committed_versions(spark, scratch) == [v.rsplit("/", 1)[1] for v in (late, early)]


def test_nothing_published(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_published(spark, scratch, "a")


@pytest.mark.parametrize("job, table", [
    ("unusable_orders", "unusable_orders"), ("sales_by_state_month", "sales_by_state_month"),
    ("customer_mart", "mart_sales_analytics")])
def test_jobs_keep_their_result_as_a_table(spark, scratch, job, table):
    result = getattr(jobs, job)(spark, data_folder("sf0.001"), tables=scratch)
    stored = read_published(spark, f"{scratch}/{table}", table)
    assert stored.count() == result.count() > 0
    assert stored.exceptAll(result).isEmpty()
