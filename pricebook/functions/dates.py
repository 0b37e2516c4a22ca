"""The two-year lookback window the store is built around."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookback_end(as_of) -> Column:
    """The day before ``as_of``: the latest close that can be final."""
    return F.date_sub(F.lit(as_of).cast("date"), 1)


def lookback_start(as_of) -> Column:
    """``as_of`` minus 24 months, the day clamped to the month's end (29 Feb -> 28 Feb)."""
    return F.add_months(F.lit(as_of).cast("date"), -24)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def lookback_dates(as_of) -> tuple[dt.date, dt.date]:
    """(start, end) of the lookback window as Python dates, same rule as the column forms."""
    day = _as_date(as_of)
    end = day - dt.timedelta(days=1)
    year, month = day.year - 2, day.month
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    start = dt.date(year, month, min(day.day, last))
    return start, end
