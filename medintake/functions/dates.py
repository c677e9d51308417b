"""Date bounds of look-back windows, as dates and as ``MM/DD/YYYY`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_DATE = "MM/dd/yyyy"


def lookback_start(as_of: Column, days: int) -> Column:
    """The first day of a ``days``-day look-back ending on ``as_of`` (a date column)."""
    return F.date_sub(as_of, days)


def lookback_bounds_text(as_of: Column, days: int) -> tuple[Column, Column]:
    """``(start, end)`` of the look-back as ``MM/DD/YYYY`` strings, for forms that want text dates."""
    return F.date_format(lookback_start(as_of, days), US_DATE), F.date_format(as_of, US_DATE)
