"""Large CSV files read in parts give the rows that Spark's own reader gives."""

from __future__ import annotations

import pytest

from ordermart.sources import csv_files
from ordermart.sources.csv_files import read_text_csv
from ordermart.sources.datasets import PAYMENTS

# Made up for the test: quotes, commas and line breaks wherever a value may hold them.
VALUES = ["plain", "a,b", 'say "hi"', "two\nlines", '"\n"', "\n\n", 'end"', ",\n,", " spaced ", None, "é\r\nü", '5" pipe', "cr\r"]


@pytest.fixture
def small_parts(spark, monkeypatch):
    def use(size):
        monkeypatch.setattr(csv_files, "ONE_TASK_BYTES", size)
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
    kept = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    yield use
    for key, value in kept.items():
        spark.conf.set(key, value)


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_unusual_lines_read_as_before(spark, tmp_path, small_parts, end):
    lines = ["h,h,h,h,h", "o1,1,x,1,1.5", "o2,1,x,1", '"o,3",1,x,1,2,y', "", 'o4,5" pipe,x,1,1', '"o5"x,"a" ,"b""",1,""',
             f'o6,"a{end}b",x,1,1', 'o7,1,x,1,"never closed', "o8,1,x,1,1"]
    (tmp_path / "a b.csv").write_bytes(end.join(lines).encode())
    def read():
        return _rows(read_text_csv(spark, str(tmp_path), PAYMENTS.text_schema(), "file", "bad"))
    want = read()
    small_parts(30)
    assert read() == want
