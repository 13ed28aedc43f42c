"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column | str) -> Column:
    """Strip leading and trailing space characters only; tabs and line breaks stay."""
    return F.trim(col)


def is_blank(col: Column | str) -> Column:
    """True when the text is NULL or only spaces (never NULL itself)."""
    trimmed = F.trim(col)
    return trimmed.isNull() | (trimmed == F.lit(""))
