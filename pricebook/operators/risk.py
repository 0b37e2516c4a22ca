"""What each holding adds to the ups and downs of its portfolio."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.operators.savings import agreed_prices
from pricebook.schemas import HOLDING_KEY
from pricebook.session import reliable_checkpoint


def swings(store: DataFrame) -> DataFrame:
    """How much each holding's worth changed on each of its dates; null where it has no new price.

    A stake buys at the holding's first price.  Its worth moves only on days
    with a price, so all other steps between stored dates are 0 and need no row.
    """
    in_order = Window.partitionBy(*HOLDING_KEY).orderBy("date")
    before = F.last("price", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.first("price", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return agreed_prices(store).select(*HOLDING_KEY, "date", (F.col("initial_investment") * (F.col("price") - before) / first).alias("swing"))


def variance(swing: str, steps: int) -> Column:
    """Population variance over ``steps`` steps, of which those without a value are 0.

    It adds up the spread among the values and that between them and the zeros, so large numbers never cancel.
    """
    share = F.try_divide(F.count(swing), F.lit(steps))
    spread = F.coalesce(F.var_pop(swing), F.lit(0.0)), F.coalesce(F.avg(swing), F.lit(0.0))
    return spread[0] * share + spread[1] * spread[1] * share * (1 - share)


def risk_contributions(store: DataFrame) -> DataFrame:
    """Per holding: ``volatility``, the standard deviation of its swings in dollars, and its share of the portfolio's variance.

    A portfolio is all holdings with one stake; its shares add up to 1.  They
    are null if the portfolio never moves, and both measures are on a single date.
    """
    steps = store.select("date").distinct().count() - 1
    moves = reliable_checkpoint(swings(store))
    portfolio = moves.where(F.col("swing").isNotNull()).groupBy("initial_investment", "date").agg(F.sum("swing").alias("total"))
    spread = portfolio.groupBy("initial_investment").agg(
        variance("total", steps).alias("portfolio_variance"), F.try_divide(F.sum("total"), F.lit(steps)).alias("mean"))
    away = portfolio.join(spread, "initial_investment").select("initial_investment", "date", (F.col("total") - F.col("mean")).alias("away"))
    per_holding = moves.join(away, ["initial_investment", "date"], "left").groupBy(*HOLDING_KEY).agg(
        F.sqrt(variance("swing", steps)).alias("volatility"),
        F.try_divide(F.coalesce(F.sum(F.col("swing") * F.col("away")), F.lit(0.0)), F.lit(steps)).alias("covariance"))
    share = F.when(F.col("portfolio_variance") > 0, F.col("covariance") / F.col("portfolio_variance"))
    return per_holding.join(spread, "initial_investment", "left").select(*HOLDING_KEY, "volatility", share.alias("risk_share"))
