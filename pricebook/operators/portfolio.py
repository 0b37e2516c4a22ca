"""Answers read from the comparison: totals, top performers, profit and unpriced holdings.

Functions taking ``raw`` expect the unrounded comparison (``compare_unrounded``),
because the winner is decided on the exact return; the values they output are
rounded to cents like the comparison itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.money import round_money
from pricebook.operators.compare import round_measures
from pricebook.schemas import COMPARISON_COLUMNS


def _total_measures():
    """Aggregates shared by the whole-portfolio and per-stake totals (over the rounded comparison)."""
    n_holdings = F.count(F.lit(1))
    return [
        F.sum("initial_investment").alias("initial_total"),
        F.when(n_holdings > 0, round_money(F.coalesce(F.sum("current_value"), F.lit(0.0)))).alias("current_total"),
        F.count(F.when(F.col("current_value").isNull(), True)).alias("n_unpriced"),
        n_holdings.alias("n_holdings"),
    ]


def portfolio_totals(comparison: DataFrame) -> DataFrame:
    """One row: total stake, total rounded current value (nulls skipped), unpriced and all holdings."""
    return comparison.agg(*_total_measures())


def portfolio_totals_by_stake(comparison: DataFrame) -> DataFrame:
    """The totals per stake size, each stake being one portfolio."""
    return comparison.groupBy("initial_investment").agg(*_total_measures())


def _winner_order():
    """Greatest exact return first, then the smallest symbol, stake and name."""
    return [F.col("change_percentage").desc(), F.col("symbol").asc(), F.col("initial_investment").asc(),
            F.col("company_name").asc()]


def _contenders(raw: DataFrame) -> DataFrame:
    return raw.where((F.col("rank") == 1) & F.col("change_percentage").isNotNull())


def top_performer(raw: DataFrame) -> DataFrame:
    """The holding with the greatest relative increase (one row, or none)."""
    best = _contenders(raw).orderBy(*_winner_order()).limit(1)
    return round_measures(best)


def top_performer_per_stake(raw: DataFrame) -> DataFrame:
    """Per stake size, the rank-1 holding with the smallest symbol, then name."""
    others = [c for c in COMPARISON_COLUMNS if c not in ("symbol", "company_name", "initial_investment")]
    best = _contenders(raw).groupBy("initial_investment").agg(
        F.min(F.struct("symbol", "company_name", *others)).alias("w")
    )
    return round_measures(best.select("initial_investment", "w.*"))


def gross_profit(comparison: DataFrame) -> DataFrame:
    """Profit or loss in dollars: rounded current value minus the stake, rounded again."""
    return comparison.select(
        "company_name", "symbol", "initial_investment",
        round_money(F.col("current_value") - F.col("initial_investment")).alias("gross_profit"),
    )


def unpriced_holdings(comparison: DataFrame) -> DataFrame:
    """Holdings without a current value, with the reason: no start, zero start or no end price."""
    reason = (
        F.when(F.col("start_price").isNull(), F.lit("no_start"))
        .when(F.col("start_price") == 0, F.lit("zero_start"))
        .otherwise(F.lit("no_end"))
    )
    return comparison.where(F.col("current_value").isNull()).select(
        "company_name", "symbol", "initial_investment", "start_price", "end_price", reason.alias("reason")
    )


SUMMARY_COLUMNS = ["start_date", "end_date", "w.company_name", "w.symbol", "w.change_percentage", "w.gross_profit",
                   "initial_total", "current_total", "n_unpriced"]


def summary_measures(contender) -> list:
    """Aggregates of the summary: the winner ``w`` among the rows that are ``contender``, and the totals of all.

    The winner is the row with the smallest (-exact return, symbol, stake, name).
    """
    cv = round_money("current_value")
    key = F.when(contender, F.struct(
        (-F.col("change_percentage")).alias("k0"), "symbol", "initial_investment", "company_name"
    ))
    winner = F.min_by(
        F.struct(
            "company_name", "symbol",
            round_money("change_percentage").alias("change_percentage"),
            round_money(cv - round_money("initial_investment")).alias("gross_profit"),
        ),
        key,
    )
    return [
        winner.alias("w"),
        F.sum(round_money("initial_investment")).alias("initial_total"),
        round_money(F.coalesce(F.sum(cv), F.lit(0.0))).alias("current_total"),
        F.count(F.when(F.col("current_value").isNull(), True)).alias("n_unpriced"),
        F.count(F.lit(1)).alias("n_holdings"),
    ]


def portfolio_summary(raw: DataFrame, d0, d1) -> DataFrame:
    """Both answers in one row: the period, the winner with growth and profit, and the totals.

    One aggregation pass; the winner is among the rank-1 rows with a return.
    """
    agg = raw.agg(*summary_measures((F.col("rank") == 1) & F.col("change_percentage").isNotNull()))
    period = {"start_date": F.lit(d0).cast("date"), "end_date": F.lit(d1).cast("date")}
    return agg.where(F.col("n_holdings") > 0).withColumns(period).select(*SUMMARY_COLUMNS)
