"""The scheduled run: company list to refreshed store, gate, comparison, summary and exports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators.compare import compare_unrounded, collect_date_bounds, round_measures
from pricebook.operators.holdings import DEFAULT_STAKE
from pricebook.operators.portfolio import portfolio_summary
from pricebook.operators.quality import duplicate_keys, enforce_duplicate_gate, split_conflicts
from pricebook.operators.responses import usable
from pricebook.plans.store_jobs import update_store
from pricebook.session import reliable_checkpoint
from pricebook.sources.exports import export_comparison_csv, export_summary_report
from pricebook.sources.store import scan_price_store

# What the run does when the store repeats a key: stop, or compare without the rows that contradict each other.
ON_DUPLICATES = ("set_aside", "raise")


@dataclass(frozen=True)
class DailyOutputs:
    comparison_csv: str
    report: str
    set_aside: str
    names: str


def output_paths(out_dir: str) -> DailyOutputs:
    root = out_dir.rstrip("/")
    return DailyOutputs(comparison_csv=f"{root}/comparison_csv", report=f"{root}/results_txt",
                        set_aside=f"{root}/set_aside", names=f"{root}/names_with_several_tickers")


def day_after_latest_close(responses: DataFrame) -> dt.date | None:
    """The run date that makes the vendor's latest close the end of the lookback; None without any close."""
    return usable(responses).agg(F.date_add(F.max("request_date"), 1)).first()[0]


def daily_run(spark: SparkSession, listings: DataFrame, renames: DataFrame, responses: DataFrame,
              store_path: str, out_dir: str, as_of, stake: float = DEFAULT_STAKE,
              on_missing: str = "raise", on_duplicates: str = "set_aside") -> DataFrame:
    """Bootstrap or refresh the store, gate it, compare, and write the CSV and the text report.

    The duplicate gate runs over the whole store after the store step.  When a
    key repeats, ``on_duplicates="raise"`` stops the run before any export;
    ``"set_aside"`` counts exact repeats once, writes the rows that contradict
    each other to a side output and compares the rest.  The stored rows stay as
    they are either way.  A rerun with the same inputs makes no store write and
    rewrites identical exports.  Returns the comparison (checkpointed once,
    since the exports and the summary all read it).
    """
    if on_duplicates not in ON_DUPLICATES:
        raise ValueError(f"on_duplicates must be one of {ON_DUPLICATES}")
    paths = output_paths(out_dir)
    update_store(spark, listings, renames, responses, store_path, as_of, stake, on_missing, paths.names)
    store = scan_price_store(spark, store_path)
    if on_duplicates == "raise":
        enforce_duplicate_gate(store, "store")
    elif not duplicate_keys(store).isEmpty():
        store, conflicts = split_conflicts(store)
        conflicts.write.mode("overwrite").parquet(paths.set_aside)
    d0, d1 = collect_date_bounds(store)
    raw = reliable_checkpoint(compare_unrounded(store, d0, d1))
    comparison = round_measures(raw)
    export_comparison_csv(comparison, d0, d1, paths.comparison_csv)
    export_summary_report(portfolio_summary(raw, d0, d1), paths.report)
    return comparison
