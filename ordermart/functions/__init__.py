"""Column expressions shared by the operators (all JVM-side built-ins)."""

from ordermart.functions.money import money, money_out, percent_half_up, to_cents
from ordermart.functions.segments import (
    SEGMENT_PRIORITY, SEGMENT_RULES, SEGMENTS, segment_of, segment_priority)
from ordermart.functions.text import is_blank, trim_spaces
from ordermart.functions.tiers import VALUE_TIERS, value_tier
from ordermart.functions.times import (
    days_between, day_start, hour_boundaries, month_start, parse_timestamp,
    second_boundaries, ts_literal, year_start)

__all__ = [
    "money", "money_out", "percent_half_up", "to_cents",
    "SEGMENT_PRIORITY", "SEGMENT_RULES", "SEGMENTS", "segment_of", "segment_priority",
    "is_blank", "trim_spaces", "VALUE_TIERS", "value_tier",
    "days_between", "day_start", "hour_boundaries", "month_start", "parse_timestamp",
    "second_boundaries", "ts_literal", "year_start",
]
