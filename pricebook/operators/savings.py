"""Buying in monthly parts instead of all at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.measures import fractional_shares
from pricebook.schemas import HOLDING_KEY


def agreed_prices(store: DataFrame) -> DataFrame:
    """One row per holding and date: the finite price above 0 that its rows agree on, or null.

    Rows without such a price have no say.
    """
    price = F.when((F.col("price") > 0) & (F.col("price") < float("inf")), F.col("price"))
    return store.groupBy(*HOLDING_KEY, "date").agg(F.min(price).alias("low"), F.max(price).alias("high")).select(
        *HOLDING_KEY, "date", F.when(F.col("low") == F.col("high"), F.col("low")).alias("price"))


def savings_plan(store: DataFrame) -> DataFrame:
    """What each holding's stake is worth if equal parts of it buy shares at each month's first price.

    ``lump_sum_value`` is what it is worth if all of it bought at the very first
    price.  Months without a price buy nothing, and a holding without any price
    has 0 purchases and null measures.  Each of the three groupings is finer
    than the next, so rows shrink to days, months and holdings before they move.
    """
    prices = agreed_prices(store)
    priced_day = F.when(F.col("price").isNotNull(), F.col("date"))
    monthly = prices.groupBy(*HOLDING_KEY, F.trunc(priced_day, "month").alias("month")).agg(
        F.min(priced_day).alias("first_day"), F.max(priced_day).alias("last_day"),
        F.min_by("price", priced_day).alias("first_price"), F.max_by("price", priced_day).alias("last_price"))
    per_holding = monthly.groupBy(*HOLDING_KEY).agg(
        F.count("month").alias("n_purchases"), F.sum(F.lit(1.0) / F.col("first_price")).alias("shares_per_dollar"),
        F.min_by("first_price", "first_day").alias("first_price"), F.max_by("last_price", "last_day").alias("last_price"))
    shares = F.try_divide(F.col("initial_investment"), F.col("n_purchases")) * F.col("shares_per_dollar")
    return per_holding.withColumn("no_shares", shares).select(
        *HOLDING_KEY, "n_purchases", "no_shares", (F.col("no_shares") * F.col("last_price")).alias("current_value"),
        (fractional_shares("initial_investment", "first_price") * F.col("last_price")).alias("lump_sum_value"))
