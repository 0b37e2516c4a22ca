"""Building and refreshing the price store from landed vendor responses.

Every batch is materialised once (a reliable checkpoint), checked for missing
closes and repeated keys, and only then written, replacing whole dates.  A
failed check raises before any write of the store, so a rerun after a stop starts from the
same store and ends at the same store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook import schemas
from pricebook.functions.dates import lookback_dates, lookback_end, lookback_start
from pricebook.operators.holdings import DEFAULT_STAKE, build_holdings, plan_quote_requests
from pricebook.operators.quality import enforce_duplicate_gate
from pricebook.operators.renames import asof_intervals, resolve_ticker_asof
from pricebook.operators.responses import attach_closes, closes_from_responses
from pricebook.session import reliable_checkpoint
from pricebook.sources.store import scan_price_store, store_exists, write_partition_overwrite

ON_MISSING = ("raise", "null")


class MissingQuotesError(RuntimeError):
    """A batch has holdings without a close and missing quotes were not allowed."""


def plan_refresh(store: DataFrame, as_of) -> DataFrame:
    """Which lookback dates the store still needs: ``(reason, date)`` for 'end' and/or 'start'.

    End (``as_of`` - 1 day) is due when it is newer than the latest stored date;
    start (``as_of`` - 24 months) when it is older than the earliest.  An empty
    store needs both.  One aggregate over the ``date`` column decides.
    """
    end, start = lookback_end(as_of), lookback_start(as_of)
    bounds = store.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    candidates = F.array(
        F.struct(F.lit("end").alias("reason"), end.alias("date"), (F.col("hi").isNull() | (end > F.col("hi"))).alias("due")),
        F.struct(F.lit("start").alias("reason"), start.alias("date"), (F.col("lo").isNull() | (start < F.col("lo"))).alias("due")),
    )
    return bounds.select(F.explode(candidates).alias("c")).where("c.due").select("c.reason", "c.date")


def due_dates(store: DataFrame, as_of) -> list[tuple[str, dt.date]]:
    """``plan_refresh`` as a short Python list (at most two rows)."""
    return [(r["reason"], r["date"]) for r in plan_refresh(store, as_of).collect()]


def validate_inputs(listings: DataFrame, renames: DataFrame, responses: DataFrame) -> None:
    schemas.validate(listings, schemas.LISTINGS, "listings")
    schemas.validate(renames, schemas.TICKER_RENAMES, "ticker_renames")
    schemas.validate(responses, schemas.QUOTE_RESPONSES, "quote_responses")


def build_batch(listings: DataFrame, renames: DataFrame, responses: DataFrame, dates,
                stake: float = DEFAULT_STAKE, closes: DataFrame | None = None,
                holdings: DataFrame | None = None, ranges: DataFrame | None = None) -> DataFrame:
    """Store rows for every holding on ``dates``: the close of the ticker in use that day, or null.

    ``closes``, ``holdings`` and the rename ``ranges`` may be passed in when
    several batches share them.
    """
    holdings = holdings if holdings is not None else build_holdings(listings, renames, stake)
    planned = plan_quote_requests(holdings, renames, dates=dates, ranges=ranges)
    if closes is None:
        # Only the batch's days are read: the filter reaches the responses scan.
        days = [F.lit(d).cast("date") for d in dates]
        closes = closes_from_responses(responses.where(F.col("request_date").isin(*days)))
    return attach_closes(planned, closes).select(*schemas.STORE_COLUMNS)


def names_with_several_tickers(batch: DataFrame) -> DataFrame:
    """Company names that a batch lists under more than one current ticker, with those tickers in order."""
    tickers = batch.select("company_name", "symbol").distinct().groupBy("company_name").agg(
        F.sort_array(F.collect_list("symbol")).alias("symbols"))
    return tickers.where(F.size("symbols") > 1)


def check_batch(batch: DataFrame, on_missing: str = "raise", what: str = "batch", names_path: str | None = None) -> DataFrame:
    """Materialise the batch once and run its gates: missing closes (unless allowed), then repeated keys.

    A name with several current tickers repeats no key: each ticker has its own rows.  ``names_path`` is where
    such names are listed (JSON), before the gates, since they are the first thing to look at when one fails.
    """
    if on_missing not in ON_MISSING:
        raise ValueError(f"on_missing must be one of {ON_MISSING}")
    batch = reliable_checkpoint(batch)
    if names_path is not None:
        names_with_several_tickers(batch).write.mode("overwrite").json(names_path)
    if on_missing == "raise":
        missing = batch.where(F.col("price").isNull())
        n = missing.count()
        if n:
            sample = missing.orderBy("date", "company_name").limit(10).collect()
            names = ", ".join(f"{r['symbol']} on {r['date']}" for r in sample)
            raise MissingQuotesError(f"{what}: {n} holdings have no close ({names})")
    enforce_duplicate_gate(batch, what, key=schemas.BATCH_KEY)
    return batch


def bootstrap_store(spark: SparkSession, listings: DataFrame, renames: DataFrame, responses: DataFrame,
                    store_path: str, as_of, stake: float = DEFAULT_STAKE, on_missing: str = "raise",
                    names_path: str | None = None) -> DataFrame:
    """First load: every holding on both lookback dates, checked, written by date, read back."""
    validate_inputs(listings, renames, responses)
    start, end = lookback_dates(as_of)
    batch = check_batch(build_batch(listings, renames, responses, [start, end], stake), on_missing, "bootstrap batch",
                        names_path)
    write_partition_overwrite(batch, store_path)
    return scan_price_store(spark, store_path)


def refresh_store(spark: SparkSession, listings: DataFrame, renames: DataFrame, responses: DataFrame,
                  store_path: str, as_of, stake: float = DEFAULT_STAKE, on_missing: str = "raise",
                  names_path: str | None = None) -> DataFrame:
    """Append a newer end date and/or backfill an older start date; nothing is written when current.

    Each due date is its own batch, checked and then written over that date
    only, newest first.  A failing batch raises before touching its date.
    """
    validate_inputs(listings, renames, responses)
    due = due_dates(scan_price_store(spark, store_path), as_of)
    if due:
        holdings = build_holdings(listings, renames, stake)
        ranges = asof_intervals(renames)
        for reason, day in due:
            batch = build_batch(listings, renames, responses, [day], stake, None, holdings, ranges)
            write_partition_overwrite(check_batch(batch, on_missing, f"{reason} batch for {day}", names_path), store_path)
    return scan_price_store(spark, store_path)


def update_store(spark: SparkSession, listings: DataFrame, renames: DataFrame, responses: DataFrame,
                 store_path: str, as_of, stake: float = DEFAULT_STAKE, on_missing: str = "raise",
                 names_path: str | None = None) -> DataFrame:
    """Bootstrap a missing or empty store, otherwise refresh it."""
    if store_exists(spark, store_path):
        return refresh_store(spark, listings, renames, responses, store_path, as_of, stake, on_missing, names_path)
    return bootstrap_store(spark, listings, renames, responses, store_path, as_of, stake, on_missing, names_path)


def backfill_daily_history(spark: SparkSession, listings: DataFrame, renames: DataFrame, responses: DataFrame,
                           store_path: str, from_date, to_date, stake: float = DEFAULT_STAKE,
                           names_path: str | None = None) -> DataFrame:
    """Every holding on every day of the range with at least one close, written by date, read back.

    Days are generated from the range (a parameter) and kept when the vendor
    has a close for any ticker that day, so no table of days is broadcast or
    collected.
    """
    validate_inputs(listings, renames, responses)
    lo, hi = F.lit(from_date).cast("date"), F.lit(to_date).cast("date")
    # Computed once: the trading days and the prices both come from it.
    closes = reliable_checkpoint(closes_from_responses(responses.where(F.col("request_date").between(lo, hi))))
    trading_days = closes.select("date").distinct()
    holdings = build_holdings(listings, renames, stake)
    planned = holdings.select("*", F.explode(F.sequence(lo, hi)).alias("date")).join(trading_days, "date", "left_semi")
    planned = resolve_ticker_asof(planned.select("company_name", "symbol", "initial_investment", "date"),
                                  renames, "symbol", "date", "request_symbol")
    batch = check_batch(attach_closes(planned, closes).select(*schemas.STORE_COLUMNS), "null", "backfill batch", names_path)
    write_partition_overwrite(batch, store_path)
    # The store may hold other days of the range; only the written ones are returned.
    return scan_price_store(spark, store_path, from_date, to_date).join(batch.select("date").distinct(), "date", "left_semi").select(*schemas.STORE_COLUMNS)
