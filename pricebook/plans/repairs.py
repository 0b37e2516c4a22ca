"""Repairs of a price store: filling its gaps, revising its prices and undoing runs.

Vendor prices come from the same landed responses as the store's own batches,
but only final closes count here: a price taken before the market's close would
replace a right one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators.audit import committed_runs, run_order
from pricebook.operators.holdings import DEFAULT_STAKE, build_holdings
from pricebook.operators.renames import canonicalize, resolve_ticker_asof
from pricebook.operators.responses import attach_closes, closes_from_responses, final_closes
from pricebook.schemas import PRICE_STORE, STORE_COLUMNS, conform
from pricebook.session import reliable_checkpoint
from pricebook.sources.store import append_rows, scan_price_store, write_partition_overwrite


def missing_rows(store: DataFrame, listings: DataFrame, renames: DataFrame, responses: DataFrame,
                 stake: float = DEFAULT_STAKE) -> DataFrame:
    """Store rows for the (holding, stored date) pairs that the store lacks and the vendor has a final close for.

    A holding has a date if any row of it lies there with this stake and a
    ticker that leads to the holding's current one, whatever its name or price.
    The dates are those of the store (bounded by the calendar), so they pair
    with the holdings without a join, and only their responses are read.
    """
    dates = [r["date"] for r in store.select("date").distinct().collect()]
    if not dates:
        return store.where(F.lit(False)).select(*STORE_COLUMNS)
    days = F.array(*[F.lit(d) for d in sorted(dates)])
    wanted = build_holdings(listings, renames, stake).select("*", F.explode(days).alias("date"))
    stored = store.where(F.col("initial_investment") == F.lit(float(stake))).select("symbol", "date").distinct()
    lacking = wanted.join(canonicalize(stored, renames), ["symbol", "date"], "left_anti")
    closes = final_closes(closes_from_responses(responses.where(F.col("request_date").isin(dates))))
    planned = resolve_ticker_asof(lacking, renames, "symbol", "date", "request_symbol")
    return attach_closes(planned, closes).where(F.col("price").isNotNull()).select(*STORE_COLUMNS)


def fill_store_gaps(spark: SparkSession, listings: DataFrame, renames: DataFrame, responses: DataFrame,
                    store_path: str, stake: float = DEFAULT_STAKE) -> DataFrame:
    """Add the missing days of every listed company to the store; returns the store.

    Rows are only ever added, so what is stored stays as it is and nothing is
    rewritten.  A second run adds nothing, and a run after a stop adds what the
    stopped one didn't.
    """
    added = reliable_checkpoint(missing_rows(scan_price_store(spark, store_path), listings, renames, responses, stake))
    append_rows(added, store_path)
    return scan_price_store(spark, store_path)


def corrected_prices(store: DataFrame, renames: DataFrame, responses: DataFrame) -> DataFrame:
    """Every store row with the vendor's final close as ``price`` where there is one, and what it held as ``old_price``."""
    asked = resolve_ticker_asof(store.withColumnRenamed("price", "old_price"), renames, "symbol", "date", "request_symbol")
    attached = attach_closes(asked, final_closes(closes_from_responses(responses)))
    return attached.select("company_name", "symbol", "initial_investment", "date",
                           F.coalesce("price", "old_price").alias("price"), "old_price")


def correct_store_prices(spark: SparkSession, renames: DataFrame, responses: DataFrame, store_path: str) -> DataFrame:
    """Bring the stored prices into line with the vendor's final closes; returns every row with both prices.

    Only dates on which a price changed are written again, each as a whole.  The
    rows are computed once, before the first write.
    """
    corrected = reliable_checkpoint(corrected_prices(scan_price_store(spark, store_path), renames, responses))
    changed = corrected.where(~F.col("price").eqNullSafe(F.col("old_price"))).select("date").distinct()
    batch = corrected.join(changed, "date", "left_semi").select(*STORE_COLUMNS)
    if not changed.isEmpty():
        write_partition_overwrite(batch, store_path)
    return corrected


class UnknownRun(ValueError):
    """The run to undo isn't among the runs that took effect."""


def store_before(runs: DataFrame, writes: DataFrame, run_id: str | None = None) -> DataFrame:
    """The store as it stood before ``run_id`` (by default the latest run) took effect, rebuilt from the write log.

    Each date holds what the latest earlier run that wrote it put there: all its
    rows, as written.  A date that only later runs wrote has none.  The log of
    who wrote which date is small next to the rows, so each row is shuffled at
    most once, to meet the run that its date belongs to.
    """
    committed = committed_runs(runs)
    undone = committed if run_id is None else committed.where(F.col("run_id") == run_id)
    first_undone = undone.agg(F.max(run_order()).alias("o")).first()["o"]
    if first_undone is None:
        if run_id is not None:
            raise UnknownRun(f"no run {run_id} took effect")
        return conform(writes.where(F.lit(False)), PRICE_STORE)
    at, name = F.lit(first_undone["committed_at"]), F.lit(first_undone["run_id"])
    kept = committed.where((F.col("committed_at") < at) | ((F.col("committed_at") == at) & (F.col("run_id") < name)))
    owners = writes.select("run_id", "date").distinct().join(kept, "run_id").groupBy("date").agg(
        F.max(run_order()).alias("o")).select("date", F.col("o.run_id").alias("run_id"))
    return conform(writes.join(owners, ["run_id", "date"], "left_semi"), PRICE_STORE)


def rollback_store(spark: SparkSession, runs: DataFrame, writes: DataFrame, restored_path: str,
                   run_id: str | None = None) -> DataFrame:
    """Write the store as it stood before ``run_id`` to a new folder, by date; returns it.

    ``restored_path`` must be empty: the store in use isn't touched, so readers keep a whole store until they are
    pointed at the restored one, and a rollback can itself be undone.  An empty result leaves an empty folder.
    """
    restored = store_before(runs, writes, run_id)
    restored.hint("rebalance", "date").write.mode("error").partitionBy("date").parquet(restored_path)
    return scan_price_store(spark, restored_path)
