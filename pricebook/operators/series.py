"""Price series over every stored date: each holding's returns and the portfolio's value curve.

All take one price per holding and day: rows that repeat a price count once,
and where rows disagree the lowest price counts.  ``disputed_days`` tells how
many days of each holding that settles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions.measures import change_percentage, fractional_shares
from pricebook.functions.money import nan_to_null, round_money
from pricebook.operators.compare import collect_date_bounds
from pricebook.schemas import HOLDING_KEY


def daily_prices(store: DataFrame) -> DataFrame:
    """One row per holding and stored date: the lowest non-null price (null if none)."""
    return store.groupBy(*HOLDING_KEY, "date").agg(F.min(nan_to_null("price")).alias("price"))


def disputed_days(store: DataFrame) -> DataFrame:
    """Per holding, on how many dates its rows hold different prices; holdings without such dates are left out."""
    per_day = store.groupBy(*HOLDING_KEY, "date").agg(F.min(nan_to_null("price")).alias("low"), F.max(nan_to_null("price")).alias("high"))
    return per_day.where("low < high").groupBy(*HOLDING_KEY).agg(F.count(F.lit(1)).alias("n_disputed_days"))


def holding_daily_returns(store: DataFrame) -> DataFrame:
    """Each holding's return on each stored date against its latest earlier priced date.

    The window runs per holding, so a task sorts at most one holding's dates
    (bounded by the calendar, not by the data).
    """
    prices = daily_prices(store)
    earlier = Window.partitionBy(*HOLDING_KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    priced = F.when(F.col("price").isNotNull(), F.struct("date", "price"))
    prev = prices.withColumn("_prev", F.last(priced, ignorenulls=True).over(earlier))
    return prev.select(
        *HOLDING_KEY, "date", round_money("price").alias("price"),
        F.col("_prev.date").alias("prev_date"),
        round_money(change_percentage(F.col("_prev.price"), F.col("price"))).alias("return_percentage"),
    )


def portfolio_value_history(store: DataFrame) -> DataFrame:
    """Per stake and stored date: what the shares bought on the first date are worth.

    Shares are stake / price on the store's first date; holdings without a price
    then are left out.  On a date without a price a holding keeps its last known
    one.  ``n_priced`` counts the holdings with a price that day, ``n_holdings``
    those with shares.
    """
    d0, _ = collect_date_bounds(store)
    prices = daily_prices(store)
    shares = prices.where(F.col("date") == F.lit(d0)).select(
        *HOLDING_KEY, fractional_shares("initial_investment", "price").alias("shares")
    ).where(F.col("shares").isNotNull())
    days = store.select("date").distinct()
    # Every holding on every stored date; the dates are bounded by the calendar.
    dates = days.agg(F.sort_array(F.collect_list("date")).alias("dates"))
    planned = shares.join(F.broadcast(dates)).select(*HOLDING_KEY, "shares", F.explode("dates").alias("date"))
    so_far = Window.partitionBy(*HOLDING_KEY).orderBy("date")
    held = planned.join(prices, [*HOLDING_KEY, "date"], "left").withColumn("known", F.last("price", ignorenulls=True).over(so_far))
    return held.groupBy("initial_investment", "date").agg(
        round_money(F.sum(F.col("shares") * F.col("known"))).alias("portfolio_value"),
        F.count("price").alias("n_priced"), F.count(F.lit(1)).alias("n_holdings"),
    )


def max_drawdown(store: DataFrame) -> DataFrame:
    """Each holding's largest fall from an earlier peak close, in percent, with the peak and trough dates.

    A running maximum per holding (its own dates only, bounded by the
    calendar) gives each day's fall from the best close so far, the earliest
    date on equal closes.  The worst day wins, the earliest on ties; a holding
    that never falls has 0 at its first priced date.  Days whose peak is 0 have
    no fall and are skipped.
    """
    prices = daily_prices(store).where(F.col("price").isNotNull())
    so_far = Window.partitionBy(*HOLDING_KEY).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    earliest_first = -F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    peak = F.max(F.struct(F.col("price").alias("p"), earliest_first.alias("k"), F.col("date").alias("d")))
    falls = prices.withColumn("_peak", peak.over(so_far)).withColumn(
        "_fall", F.try_divide(F.col("price") - F.col("_peak.p"), F.col("_peak.p")) * F.lit(100.0)
    ).where(F.col("_fall").isNotNull())
    worst = falls.groupBy(*HOLDING_KEY).agg(
        F.min_by(F.struct(F.col("_peak.d").alias("peak_date"), F.col("date").alias("trough_date"),
                          F.col("_fall").alias("fall")),
                 F.struct("_fall", "date")).alias("w")
    )
    return worst.select(*HOLDING_KEY, "w.peak_date", "w.trough_date",
                        round_money("w.fall").alias("max_drawdown_percentage"))
