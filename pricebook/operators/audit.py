"""What each run did to the price store, from the store's write log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions.money import nan_to_null
from pricebook.schemas import HOLDING_KEY


def run_order() -> Column:
    """Runs take effect in this order."""
    return F.struct("committed_at", "run_id")


def committed_runs(runs: DataFrame) -> DataFrame:
    """Runs that took effect, each once, with the time they did."""
    return runs.where(F.col("committed_at").isNotNull()).groupBy("run_id").agg(F.min("committed_at").alias("committed_at"))


def refresh_audit(runs: DataFrame, writes: DataFrame) -> DataFrame:
    """Per committed run: the dates it wrote, those that an earlier run had written, its rows and unpriced holdings.

    A date is replaced if a run with a smaller (committed_at, run_id) wrote it.
    A holding is unpriced if it has rows but no price on at least one date.
    """
    committed = committed_runs(runs)
    per_day = writes.groupBy("run_id", "date", *HOLDING_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.count(nan_to_null("price")).alias("n_priced"))
    per_holding = per_day.groupBy("run_id", *HOLDING_KEY).agg(F.sum("n").alias("n"), F.min("n_priced").alias("least"))
    counts = per_holding.groupBy("run_id").agg(F.sum("n").alias("n_rows"), F.count_if(F.col("least") == 0).alias("n_unpriced"))
    written = writes.where("date is not null").select("run_id", "date").distinct().join(committed, "run_id")
    first = written.groupBy("date").agg(F.min(run_order()).alias("first"))
    dates = written.join(first, "date").groupBy("run_id").agg(
        F.sort_array(F.collect_list("date")).alias("written_dates"),
        F.sort_array(F.collect_list(F.when(F.col("first") < run_order(), F.col("date")))).alias("replaced_dates"))
    none = F.array().cast("array<date>")
    return committed.join(dates, "run_id", "left").join(counts, "run_id", "left").select(
        "run_id", "committed_at", F.coalesce("written_dates", none).alias("written_dates"), F.coalesce("replaced_dates", none).alias("replaced_dates"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), F.coalesce("n_unpriced", F.lit(0)).cast("long").alias("n_unpriced"))
