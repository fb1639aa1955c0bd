"""UTC day and week expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def truncate_to_day(seconds_col: str) -> Column:
    """Truncate Unix epoch seconds to midnight UTC, returning null on 64-bit overflow."""
    return F.expr(
        f"try_subtract(`{seconds_col}`, pmod(`{seconds_col}`, {SECONDS_PER_DAY}))"
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_week_start(timestamp_col: str) -> Column:
    """Return the Monday on or before the UTC date of a timestamp."""
    date = utc_date(timestamp_col)
    return F.date_sub(date, F.weekday(date))
