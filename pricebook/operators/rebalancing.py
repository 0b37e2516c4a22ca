"""Portfolios put back to equal parts every month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.operators.savings import agreed_prices
from pricebook.schemas import HOLDING_KEY


def trading_days(dates: list) -> list:
    """The first date of each calendar month, and the last date of all."""
    first: dict = {}
    for day in sorted(dates):
        first.setdefault((day.year, day.month), day)
    return sorted({*first.values(), max(dates)}) if dates else []


def rebalanced_portfolio(store: DataFrame) -> DataFrame:
    """Value of each portfolio on each month's first stored date and on the last one, if it is split equally every month.

    A portfolio is all holdings with one stake and starts as cash.  On each
    month's first date it is sold, at the latest prices known, and split over
    the holdings with a price that day.  From one such trade to the next, its
    value grows by the mean growth of the holdings bought, so no shares need be
    carried along: the value is a running product over a few dozen months.
    Rows shrink to one a holding and month before they move.
    """
    days = F.array(*[F.lit(d) for d in trading_days([r["date"] for r in store.select("date").distinct().collect()])]).cast("array<date>")
    prices = agreed_prices(store).withColumn("day", F.get(F.filter(days, lambda d: d >= F.col("date")), 0))
    monthly = prices.groupBy(*HOLDING_KEY, "day").agg(
        F.max_by("price", F.when(F.col("price").isNotNull(), F.col("date"))).alias("latest"),
        F.max(F.when(F.col("date") == F.col("day"), F.col("price"))).alias("price"))
    every = monthly.select(*HOLDING_KEY).distinct().select("*", F.explode(days).alias("day"))
    grid = every.join(monthly, [*HOLDING_KEY, "day"], "left")
    traded = grid.groupBy("initial_investment", "day").agg(F.count("price").alias("n_priced"))

    in_order = Window.partitionBy(*HOLDING_KEY).orderBy("day")
    bought = F.last(F.when(F.col("n_priced") > 0, F.struct("price")), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    known = F.last("latest", ignorenulls=True).over(in_order)
    held = grid.join(traded, ["initial_investment", "day"]).select("initial_investment", "day", "n_priced", (known / bought["price"]).alias("growth"))
    steps = held.groupBy("initial_investment", "day", "n_priced").agg(
        F.count(F.lit(1)).alias("n_holdings"), F.coalesce(F.avg("growth"), F.lit(1.0)).alias("growth"))
    earlier = Window.partitionBy("initial_investment").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    grown = F.coalesce(F.product(F.when(F.col("n_priced") > 0, F.col("growth"))).over(earlier), F.lit(1.0))
    return steps.select("initial_investment", F.col("day").alias("date"), "n_priced",
                        (F.col("initial_investment") * F.col("n_holdings") * grown * F.col("growth")).alias("value"))
