from __future__ import annotations

import pytest

from ordermart.llm.shuffles import removed_after_each_query

SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_the_setting_returns_even_after_a_failure(spark):
    before = spark.conf.get(SETTING)
    with pytest.raises(ValueError), removed_after_each_query(spark):
        assert spark.conf.get(SETTING) == "true"
        raise ValueError
    assert spark.conf.get(SETTING) == before
