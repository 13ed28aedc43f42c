"""Timestamp parsing and calendar arithmetic on TIMESTAMP_NTZ values.

Everything here is independent of the session time zone: timestamps are
built from their text fields and differences are computed on calendar
dates and clock fields, so a daylight-saving gap can never shift a value.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted timestamp text: 'yyyy-MM-dd HH:mm:ss', 24-hour clock.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
DAY_TEXT = r"^\d{4}-\d{2}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Parse exact 'yyyy-MM-dd HH:mm:ss' text with a real date and time, else NULL.

    Padded, date-only, fractional, 'T'-separated or day-first text, and
    impossible dates or times (Feb 30, hour 24, second 60) all give NULL.
    One regular expression fixes the layout; Spark's own string to
    TIMESTAMP_NTZ conversion then checks the calendar, without any time zone.
    """
    text = _col(text)
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def parse_day_or_timestamp(text: Column | str) -> Column:
    """Like ``parse_timestamp``, but exact 'yyyy-MM-dd' text also counts, as that day's midnight."""
    text = _col(text)
    return F.when(text.rlike(TIMESTAMP_TEXT) | text.rlike(DAY_TEXT), text.try_cast("timestamp_ntz"))


def ts_literal(value: str | _dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal from 'yyyy-MM-dd HH:mm:ss' text or a naive datetime."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def day_start(ts: Column | str) -> Column:
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def hour_start(ts: Column | str) -> Column:
    return day_start(ts) + F.hour(_col(ts)) * F.expr("INTERVAL 1 HOUR")


def month_start(ts: Column | str) -> Column:
    return F.trunc(F.to_date(_col(ts)), "month").cast("timestamp_ntz")


def year_start(ts: Column | str) -> Column:
    return F.trunc(F.to_date(_col(ts)), "year").cast("timestamp_ntz")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar-day boundaries from start to end (23:59 -> 00:01 is 1); may be negative."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("bigint")


def hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed from start to end (10:59 -> 11:01 is 1)."""
    start, end = _col(start), _col(end)
    return (days_between(start, end) * 24 + (F.hour(end) - F.hour(start))).cast("bigint")


def second_boundaries(start: Column | str, end: Column | str) -> Column:
    """Whole-second boundaries crossed from start to end (both truncated to the second)."""
    start, end = _col(start), _col(end)

    def second_of_day(c: Column) -> Column:
        return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)

    return (days_between(start, end) * 86400 + second_of_day(end) - second_of_day(start)).cast("bigint")
