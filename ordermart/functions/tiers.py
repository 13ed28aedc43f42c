"""Order value tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.money import money

# The four value tiers, highest first.
VALUE_TIERS = ("HIGH_VALUE", "MEDIUM_VALUE", "LOW_VALUE", "ZERO_VALUE")

HIGH_VALUE_THRESHOLD = 500
MEDIUM_VALUE_THRESHOLD = 100


def value_tier(value: Column | str, high: float = HIGH_VALUE_THRESHOLD,
               medium: float = MEDIUM_VALUE_THRESHOLD) -> Column:
    """HIGH_VALUE at >= high, MEDIUM_VALUE at >= medium, LOW_VALUE above 0, else ZERO_VALUE.

    Compared in exact cents.
    """
    v = money(value)
    return (F.when(v >= F.lit(high).cast("decimal(18,2)"), "HIGH_VALUE")
            .when(v >= F.lit(medium).cast("decimal(18,2)"), "MEDIUM_VALUE")
            .when(v > 0, "LOW_VALUE")
            .otherwise("ZERO_VALUE"))
