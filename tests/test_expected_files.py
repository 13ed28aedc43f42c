"""A missing daily file raises one alarm, also when the watch is stopped and started again."""

from __future__ import annotations

import datetime as dt

from ordermart.streaming.expected_files import alarm_missing_files, expected_days, file_arrivals

_ROWS = "_source_file string, _loaded_at timestamp_ntz"


def _at(day, hour):
    return dt.datetime(2024, 2, day, hour)


def _file(day):
    return f"orders/orders_202402{day:02d}.csv"


# Made up: day 2 comes late, days 3 and 6 never, the 4th exactly at the deadline; other names don't count.
_WAVES = [
    [(_file(1), _at(1, 6)), (_file(1), _at(1, 9)), (_file(2), _at(2, 9))],
    [("orders/orders_20240203.csv.bak", _at(4, 6)), ("orders/orders_20240230.csv", _at(4, 6)), (_file(4), _at(4, 8))],
    [(_file(5), _at(5, 7)), (_file(2), _at(6, 7)), (_file(7), _at(7, 6))],
    [(_file(7), _at(8, 7))],
]


def test_each_missing_file_is_reported_once(spark, scratch):
    every = spark.createDataFrame([row for wave in _WAVES for row in wave], _ROWS)
    assert [r.file_day.day for r in expected_days(every).orderBy("file_day").collect()] == [*range(1, 8)]
    seen = []
    for wave, days in zip([*_WAVES, []], ("1 2 3", "4 5", "6 7", "8", "9")):
        planned = [(dt.date(2024, 2, int(d)),) for d in days.split()]
        spark.createDataFrame(planned, "file_day date").write.mode("append").parquet(f"{scratch}/calendar")
        calendar = spark.readStream.schema("file_day date").parquet(f"{scratch}/calendar")
        spark.createDataFrame(wave, _ROWS).write.mode("append").parquet(f"{scratch}/rows")
        rows = spark.readStream.schema(_ROWS).parquet(f"{scratch}/rows")
        alarm_missing_files(calendar, rows, f"{scratch}/alarms", f"{scratch}/state").awaitTermination()
        alarms = spark.read.schema("file_day date").parquet(f"{scratch}/alarms")
        seen.append(sorted(r.file_day.day for r in alarms.collect()))
    assert seen == [[2], [2, 3], [2, 3, 6], [2, 3, 6], [2, 3, 6]]
    report = file_arrivals(expected_days(every), every, alarms).orderBy("file_day").collect()
    assert [(r.file_day.day, r.order_rows, r.status) for r in report] == [
        (1, 2, "on_time"), (2, 2, "late"), (3, 0, "missing"), (4, 1, "on_time"), (5, 1, "on_time"),
        (6, 0, "missing"), (7, 2, "on_time")]
    assert [r.arrived_at for r in report][1:3] == [_at(2, 9), None]
