"""Buy-and-hold measures of one holding between a start and an end price."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fractional_shares(stake, start_price) -> Column:
    """Shares bought with ``stake`` at ``start_price``; null when the start price is null or 0."""
    return F.try_divide(_col(stake), _col(start_price))


def current_value(shares, end_price) -> Column:
    """Value of the (unrounded) shares at ``end_price``."""
    return _col(shares) * _col(end_price)


def change_percentage(start_price, end_price) -> Column:
    """Simple return in percent, ``(end - start) / start * 100``; null on a null or zero start."""
    return F.try_divide(_col(end_price) - _col(start_price), _col(start_price)) * F.lit(100.0)
