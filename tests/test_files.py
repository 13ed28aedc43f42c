"""Landed files, raw tables and the order merge keep their rows when something fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermart.functions.times import parse_timestamp
from ordermart.operators.cleaning import RAW_ORDER_COLUMNS
from ordermart.sources import catalog
from ordermart.sources.bulk_load import parse_landed
from ordermart.sources.csv_files import header_columns, read_text_csv
from ordermart.sources.datasets import BY_NAME
from ordermart.streaming import merge


def _orders(spark, *rows):
    made = spark.createDataFrame(rows, "order_id string, order_status string, _loaded_at timestamp")
    return made.select(*(c if c in made.columns else F.lit(None).cast("string").alias(c)
                         for c in RAW_ORDER_COLUMNS))


def test_merge_keeps_its_bucket_count_and_one_row_per_order(spark, scratch):
    import datetime as dt
    day = [dt.datetime(2024, 1, d) for d in (1, 2)]
    path = f"{scratch}/orders"
    merge.merge_order_batch(spark, path, _orders(spark, *((f"o{i}", "created", day[0]) for i in range(40))), 4)
    merge.merge_order_batch(spark, path, _orders(spark, ("o1", "shipped", day[1]), ("o40", "created", day[1])), 8)
    rows = {r.order_id: r.order_status for r in merge.read_current_orders(spark, path).collect()}
    assert merge.read_current_orders(spark, path).count() == len(rows) == 41
    assert rows["o1"] == "shipped"


@pytest.mark.parametrize("sent_keys, grouped", [(merge.SENT_KEYS, 3), (0, 42)])
def test_merge_moves_only_rows_that_a_small_batch_may_replace(spark, scratch, monkeypatch, sent_keys, grouped):
    import datetime as dt
    day = [dt.datetime(2024, 1, d) for d in (1, 2)]
    path, moved, latest = f"{scratch}/orders", [], merge._latest
    monkeypatch.setattr(merge, "SENT_KEYS", sent_keys)
    monkeypatch.setattr(merge, "_latest", lambda rows: moved.append(rows.count()) or latest(rows))
    merge.merge_order_batch(spark, path, _orders(spark, *((f"o{i}", "created", day[0]) for i in range(40))), 1)
    merge.merge_order_batch(spark, path, _orders(spark, ("o1", "shipped", day[1]), ("o40", "created", day[1])))
    rows = sorted((r.order_id, r.order_status) for r in merge.read_current_orders(spark, path).collect())
    assert rows == sorted((f"o{i}", "shipped" if i == 1 else "created") for i in range(41))
    assert moved == [40, 2, grouped]


def test_failed_reload_keeps_the_old_rows(spark, scratch):
    spec = BY_NAME["payments"]
    spark.sql(f"DROP TABLE IF EXISTS raw.{spec.table}")
    catalog.create_layers(spark, scratch, (spec,))
    rows = spark.range(5).select(*(F.lit(1).cast(f.dataType).alias(f.name) if f.name != "_loaded_at"
                                   else F.current_timestamp().cast(f.dataType).alias(f.name)
                                   for f in spec.table_schema()))
    catalog.replace_raw_table(spark, scratch, spec, rows)
    broken = rows.withColumn("payment_value", F.raise_error(F.lit("made to fail")).cast("double"))
    with pytest.raises(Exception, match="made to fail"):
        catalog.replace_raw_table(spark, scratch, spec, broken)
    assert spark.table(f"raw.{spec.table}").count() == 5
    spark.sql(f"DROP TABLE raw.{spec.table}")


def test_raw_tables_store_hex_ids_in_half_their_length(spark, scratch):
    spec = BY_NAME["payments"]
    spark.sql(f"DROP TABLE IF EXISTS raw.{spec.table}")
    catalog.create_layers(spark, scratch, (spec,))
    rows = spark.range(20000).select(*(
        F.md5(F.col("id").cast("string")).alias(f.name) if f.name == "order_id" else F.lit(None).cast(f.dataType).alias(f.name)
        for f in spec.table_schema()))
    catalog.replace_raw_table(spark, scratch, spec, rows)
    files = spark.read.format("binaryFile").load(spark.table(f"raw.{spec.table}").inputFiles())
    assert files.agg(F.sum("length")).first()[0] < 20000 * 32 * 0.75
    assert spark.table(f"raw.{spec.table}").select("order_id").distinct().count() == 20000
    spark.sql(f"DROP TABLE raw.{spec.table}")


def test_malformed_rows_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text('h,h,h,h,h\no1,1,x,1,1.5\no2,1,x,1\n"o,3",1,x,1,2,y\no4,1,x,1,10.5d\no5,1,x,1,NaN\n')
    rows = parse_landed(spark, str(tmp_path), BY_NAME["payments"], "2024-01-01 00:00:00").collect()
    assert {r._first_field: (r._reject, r._field_count) for r in rows} == {
        "o1": (None, None), "o2": ("too_few_fields", 4), "o,3": ("too_many_fields", 6),
        "o4": ("payment_value:type", None), "o5": ("payment_value:type", None)}


def test_headers_of_all_files_and_dotted_names(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,size.cm\n1,2\n")
    (tmp_path / "b.csv").write_text("id,more\n" + "1,2\n" * 50)
    assert sorted(header_columns(spark, str(tmp_path))) == [["id", "more"], ["id", "size.cm"]]
    assert read_text_csv(spark, str(tmp_path / "a.csv")).columns == ["id", "size.cm"]


def test_external_table_sees_new_files(spark, tmp_path):
    spec = BY_NAME["payments"]
    for name, rows in (("a", 1), ("b", 2)):
        (tmp_path / f"{name}.csv").write_text("h,h,h,h,h\n" + "o,1,x,1,1\n" * rows)
        if name == "a":
            catalog.register_external_csv(spark, "landed_payments", str(tmp_path), spec)
    assert catalog.read_external(spark, "landed_payments").count() == 3


def test_time_with_a_trailing_line_break_is_no_time(spark):
    rows = spark.createDataFrame([("2024-01-01 00:00:00\n",), ("2024-01-01 00:00:00",)], "t string")
    assert [r[0] is None for r in rows.select(parse_timestamp("t")).collect()] == [True, False]
