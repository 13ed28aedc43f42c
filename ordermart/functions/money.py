"""Exact money arithmetic and half-up percentages.

Amounts arrive as doubles with two decimals.  They are summed and compared
as DECIMAL(18,2) so the order of summation can never change a total, a
value tier or a quintile, and converted back to double only on output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(value: Column | str) -> Column:
    """An amount as DECIMAL(18,2)."""
    return _col(value).cast(MONEY)


def money_out(value: Column | str) -> Column:
    """A decimal amount or total as the double that outputs carry."""
    return _col(value).cast("double")


def to_cents(value: Column | str) -> Column:
    """An amount as whole cents (BIGINT), for exact medians."""
    return (money(value) * 100).cast("bigint")


def _floor_div(num: Column, den: Column) -> Column:
    """Exact floor division of non-negative integers."""
    return ((num - F.pmod(num, den)) / den).cast("bigint")


def percent_half_up(part: Column | str, whole: Column | str, places: int = 1) -> Column:
    """100 * part / whole rounded half up to ``places`` decimals; NULL when whole is 0.

    Computed in integers, so 1 of 16 gives exactly 6.3.
    """
    part, whole = _col(part).cast("bigint"), _col(whole).cast("bigint")
    scale = 10 ** places
    num = part * (200 * scale) + whole
    den = whole * 2
    return F.when(whole > 0, _floor_div(num, den) / F.lit(float(scale)))
