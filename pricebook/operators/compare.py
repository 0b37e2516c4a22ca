"""Buy-and-hold comparison of every holding between two dates of the price store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.measures import change_percentage, current_value, fractional_shares
from pricebook.functions.money import nan_to_null, round_money
from pricebook.operators.ranking import rank_descending
from pricebook.session import reliable_checkpoint
from pricebook.schemas import COMPARISON_COLUMNS, HOLDING_KEY

MEASURES = ["start_price", "end_price", "no_shares", "current_value", "change_percentage"]


def date_bounds(store: DataFrame) -> DataFrame:
    """One row: ``min_date`` and ``max_date`` over every row, whatever its price."""
    return store.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def collect_date_bounds(store: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """The store's (earliest, latest) date as Python values; one tiny row reaches the driver.

    Only the ``date`` column is scanned.  Turning the bounds into literals lets
    later filters reach the scan as partition or row-group filters.
    """
    row = date_bounds(store).first()
    return row["min_date"], row["max_date"]


def filter_endpoint_dates(store: DataFrame, d0=None, d1=None) -> DataFrame:
    """Rows dated on the first or last date of the store (or of the given dates), verbatim."""
    if d0 is None or d1 is None:
        b0, b1 = collect_date_bounds(store)
        d0 = b0 if d0 is None else d0
        d1 = b1 if d1 is None else d1
    if d0 is None:
        return store.where(F.lit(False))
    return store.where(F.col("date").isin(d0, d1))


def pivot_prices(store: DataFrame, dates=None) -> DataFrame:
    """Long to wide: one summed price column per date, named ``YYYY-MM-DD``, per holding.

    The pivot values are the given dates, or the store's distinct dates (found by
    one scan of the date column); passing them avoids that scan.
    """
    if dates is None:
        dates = [r["date"] for r in store.select("date").distinct().orderBy("date").collect()]
    if not dates:
        return store.select(*HOLDING_KEY).distinct()
    return store.withColumn("price", nan_to_null("price")).groupBy(*HOLDING_KEY).pivot("date", sorted(set(dates))).sum("price")


def endpoint_prices(store: DataFrame, d0, d1) -> DataFrame:
    """Per holding with a row on ``d0`` or ``d1``: the summed non-null (and non-NaN) price on each."""
    price = nan_to_null("price")
    return (
        store.where(F.col("date").isin(d0, d1))
        .groupBy(*HOLDING_KEY)
        .agg(
            F.sum(F.when(F.col("date") == F.lit(d0), price)).alias("start_price"),
            F.sum(F.when(F.col("date") == F.lit(d1), price)).alias("end_price"),
        )
    )


def measures(prices: DataFrame) -> DataFrame:
    """Shares bought, their end value and the return in percent, unrounded; null on a zero start."""
    return (
        prices.withColumn("no_shares", fractional_shares("initial_investment", "start_price"))
        .withColumn("current_value", current_value("no_shares", "end_price"))
        .withColumn("change_percentage", change_percentage("start_price", "end_price"))
    )


def compare_unrounded(store: DataFrame, d0, d1) -> DataFrame:
    """The comparison before rounding: measures and rank per stake on the exact return."""
    if d0 is None or d1 is None:
        # An empty store: no holding has a row on either date.
        none = F.lit(None).cast("double")
        prices = store.where(F.lit(False)).select(*HOLDING_KEY, none.alias("start_price"), none.alias("end_price"))
    else:
        prices = endpoint_prices(store, d0, d1)
    # One row per holding, written once: the rank's size check and the rank itself both read it,
    # so the store's endpoint dates are scanned a single time.
    measured = reliable_checkpoint(measures(prices))
    ranked = rank_descending(measured, ["initial_investment"], "change_percentage")
    return ranked.select(*COMPARISON_COLUMNS)


def round_measures(comparison: DataFrame) -> DataFrame:
    """Round every double column of the comparison to cents."""
    return comparison.withColumns(
        {c: round_money(c) for c in ["initial_investment", *MEASURES]}
    ).select(*COMPARISON_COLUMNS)


def compare_between_dates(store: DataFrame, start_date, end_date) -> DataFrame:
    """Ranked comparison between two chosen dates; a date absent from the store gives null prices."""
    return round_measures(compare_unrounded(store, start_date, end_date))


def compare_prices(store: DataFrame) -> DataFrame:
    """Ranked buy-and-hold comparison between the store's earliest and latest date."""
    d0, d1 = collect_date_bounds(store)
    return compare_between_dates(store, d0, d1)
