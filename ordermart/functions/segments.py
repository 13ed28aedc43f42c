"""RFM segment rules.

Rules are tried in order and the first match wins; the order is part of
the meaning because the conditions overlap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = Callable[[Column, Column, Column], Column]

# (segment, condition on recency R, frequency F and monetary M scores), in evaluation order.
SEGMENT_RULES: list[tuple[str, Rule | None]] = [
    ("CHAMPION", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("LOYAL_CUSTOMER", lambda r, f, m: (f >= 4) & (m >= 3)),
    ("POTENTIAL_LOYALIST", lambda r, f, m: (r >= 4) & f.between(2, 3)),
    ("RECENT_CUSTOMER", lambda r, f, m: (r >= 4) & (f <= 2)),
    ("AT_RISK", lambda r, f, m: (r <= 2) & (f >= 3)),
    ("CANNOT_LOSE", lambda r, f, m: (r <= 2) & (m >= 4)),
    ("HIBERNATING", lambda r, f, m: (r <= 2) & (f <= 2)),
    ("PROMISING", lambda r, f, m: (r >= 3) & (m <= 2)),
    ("NEEDS_ATTENTION", None),  # everything else
]

SEGMENTS = tuple(name for name, _ in SEGMENT_RULES)

# Call-list priority of each segment (1 = contact first); unknown segments sort last.
SEGMENT_PRIORITY = {
    "CHAMPION": 1,
    "CANNOT_LOSE": 2,
    "AT_RISK": 3,
    "LOYAL_CUSTOMER": 4,
    "POTENTIAL_LOYALIST": 5,
    "RECENT_CUSTOMER": 6,
    "PROMISING": 7,
    "NEEDS_ATTENTION": 8,
    "HIBERNATING": 9,
}
UNKNOWN_SEGMENT_PRIORITY = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment_of(r: Column | str, f: Column | str, m: Column | str) -> Column:
    """The segment of a score triple, by the first matching rule."""
    r, f, m = _col(r), _col(f), _col(m)
    expr = None
    for name, rule in SEGMENT_RULES:
        if rule is None:
            return expr.otherwise(name) if expr is not None else F.lit(name)
        cond = rule(r, f, m)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def segment_priority(segment: Column | str) -> Column:
    """Priority rank of a segment as INT."""
    segment = _col(segment)
    expr = None
    for name, rank in SEGMENT_PRIORITY.items():
        expr = F.when(segment == name, rank) if expr is None else expr.when(segment == name, rank)
    return expr.otherwise(UNKNOWN_SEGMENT_PRIORITY).cast("int")
