"""Every job bound to a folder of input tables: ``job(spark, tables_dir) -> DataFrame``.

The folder holds one Parquet data set per table (``listings``,
``ticker_renames``, ``quote_responses``, ``price_history``, ``history_dump``).
Jobs that write do so under a fresh folder below the session's
``spark.checkpoint.dir`` and return what they read back.  Parameters not given
take the defaults below: the lookback is anchored on ``AS_OF``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.dates import lookback_dates
from pricebook.operators import (
    audit, bars, compare, holdings, past_reports, portfolio, quality, rebalancing, renames, responses, risk, savings, series,
)
from pricebook.plans import daily, imports, repairs, store_jobs
from pricebook.session import new_work_dir
from pricebook.sources import exports, history_csv, store
from pricebook.sources.tables import read_table, table_path
from pricebook.streaming import latest_closes

# Run date of the default lookback: it ends on 2023-02-28 and starts on 2021-03-01.
AS_OF = dt.date(2023, 3, 1)
STAKE = 10000.0
# Jobs that build store batches keep holdings without a close (as null prices) rather than stop.
ON_MISSING = "null"
# Below a job's own folder: names that the company list holds under several current tickers.
NAMES = "/names_with_several_tickers"


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "price_history")


# --- the price store and its comparison -------------------------------------------------------

def date_bounds(spark, tables_dir):
    """Earliest and latest date held in the price store."""
    return compare.date_bounds(_store(spark, tables_dir))


def filter_endpoint_dates(spark, tables_dir):
    """Store rows on the store's first or last date, verbatim."""
    return compare.filter_endpoint_dates(_store(spark, tables_dir))


def pivot_prices(spark, tables_dir):
    """One summed price column per stored date for each holding."""
    return compare.pivot_prices(_store(spark, tables_dir))


def compare_prices(spark, tables_dir):
    """Ranked buy-and-hold comparison between the store's first and last date."""
    return compare.compare_prices(_store(spark, tables_dir))


def compare_between_dates(spark, tables_dir, start_date=None, end_date=None):
    """Between two chosen dates; by default the first stored dates of 2022 and of 2023."""
    s = _store(spark, tables_dir)
    if start_date is None or end_date is None:
        row = s.agg(
            F.min(F.when(F.col("date") >= F.lit(dt.date(2022, 1, 1)), F.col("date"))).alias("a"),
            F.min(F.when(F.col("date") >= F.lit(dt.date(2023, 1, 1)), F.col("date"))).alias("b"),
        ).first()
        start_date = start_date or row["a"]
        end_date = end_date or row["b"]
    return compare.compare_between_dates(s, start_date, end_date)


def _raw(spark, tables_dir):
    s = _store(spark, tables_dir)
    d0, d1 = compare.collect_date_bounds(s)
    return compare.compare_unrounded(s, d0, d1), d0, d1


def portfolio_totals(spark, tables_dir):
    """Total stake, total current value, unpriced and all holdings of the comparison."""
    return portfolio.portfolio_totals(compare_prices(spark, tables_dir))


def portfolio_totals_by_stake(spark, tables_dir):
    """The portfolio totals per stake size."""
    return portfolio.portfolio_totals_by_stake(compare_prices(spark, tables_dir))


def top_performer(spark, tables_dir):
    """The holding with the greatest relative price increase."""
    return portfolio.top_performer(_raw(spark, tables_dir)[0])


def top_performer_per_stake(spark, tables_dir):
    """The rank-1 holding of each stake size."""
    return portfolio.top_performer_per_stake(_raw(spark, tables_dir)[0])


def gross_profit(spark, tables_dir):
    """Profit or loss in dollars of each holding."""
    return portfolio.gross_profit(compare_prices(spark, tables_dir))


def unpriced_holdings(spark, tables_dir):
    """Holdings without a current value, and why."""
    return portfolio.unpriced_holdings(compare_prices(spark, tables_dir))


def portfolio_summary(spark, tables_dir):
    """Both answers in one row: period, winner with growth and profit, and the totals."""
    raw, d0, d1 = _raw(spark, tables_dir)
    return portfolio.portfolio_summary(raw, d0, d1)


def compare_canonical_prices(spark, tables_dir):
    """The comparison after rewriting stale tickers, so a renamed listing is one series."""
    canonical = renames.canonicalize(_store(spark, tables_dir), _t(spark, tables_dir, "ticker_renames"))
    return compare.compare_prices(canonical)


def holding_daily_returns(spark, tables_dir):
    """Each holding's return on every stored date against its latest earlier priced date."""
    return series.holding_daily_returns(_store(spark, tables_dir))


def max_drawdown(spark, tables_dir):
    """Each holding's largest fall from an earlier peak close, with the peak and trough dates."""
    return series.max_drawdown(_store(spark, tables_dir))


def savings_plan(spark, tables_dir):
    """What each stake is worth if equal monthly parts of it buy shares, and if all of it bought at once."""
    return savings.savings_plan(renames.canonicalize(_store(spark, tables_dir), _t(spark, tables_dir, "ticker_renames")))


def risk_contributions(spark, tables_dir):
    """Each holding's ups and downs and its share of its portfolio's."""
    return risk.risk_contributions(canonicalize_store_symbols(spark, tables_dir))


def rebalanced_portfolio(spark, tables_dir):
    """Each portfolio's value had it been put back to equal parts every month."""
    return rebalancing.rebalanced_portfolio(canonicalize_store_symbols(spark, tables_dir))


def monthly_bars(spark, tables_dir):
    """Monthly open, high, low, close and volume of each listing."""
    return bars.monthly_bars(_t(spark, tables_dir, "quote_responses"), _t(spark, tables_dir, "ticker_renames"))


def portfolio_value_history(spark, tables_dir):
    """Per stake and stored date, the value of the shares bought on the first date."""
    return series.portfolio_value_history(_store(spark, tables_dir))


# --- store quality ---------------------------------------------------------------------------

def conform_price_schema(spark, tables_dir):
    """Store rows in the declared five-column schema, NaN prices as null."""
    return quality.conform_price_schema(spark.read.parquet(table_path(tables_dir, "price_history")))


def preview_sorted(spark, tables_dir, n: int = 20):
    """The first ``n`` store rows in a fixed order, numbered."""
    return quality.preview_sorted(_store(spark, tables_dir), n)


def duplicate_keys(spark, tables_dir):
    """Store keys (date, company, stake) held by more than one row."""
    return quality.duplicate_keys(_store(spark, tables_dir))


def duplicate_gate(spark, tables_dir):
    """How many store keys repeat, and whether the store passes."""
    return quality.duplicate_gate(_store(spark, tables_dir))


def coverage_matrix(spark, tables_dir):
    """Rows per company and stored date, one column per date."""
    return quality.coverage_matrix(_store(spark, tables_dir))


def coverage_by_date(spark, tables_dir):
    """Per stored date: rows, listings, missing, zero and repeated-key prices."""
    return quality.coverage_by_date(_store(spark, tables_dir))


def interior_gaps(spark, tables_dir):
    """Stored dates missing inside each holding's own range."""
    return quality.interior_gaps(_store(spark, tables_dir))


def stale_symbols_in_store(spark, tables_dir):
    """Store rows still filed under a ticker that was later renamed."""
    return quality.stale_symbols_in_store(_store(spark, tables_dir), _t(spark, tables_dir, "ticker_renames"))


def canonicalize_store_symbols(spark, tables_dir):
    """The store with old tickers rewritten to the current ones."""
    return renames.canonicalize(_store(spark, tables_dir), _t(spark, tables_dir, "ticker_renames"))


def repair_duplicate_rows(spark, tables_dir):
    """The store with exact repeated rows collapsed."""
    return quality.repair_duplicate_rows(_store(spark, tables_dir))


def restate_date(spark, tables_dir, from_date=None, to_date=None):
    """The store with one date's rows moved to another (default: the latest date to the day before)."""
    return quality.restate_date(_store(spark, tables_dir), from_date, to_date)


# --- company list, renames and quotes ---------------------------------------------------------

def scan_universe_csv(spark, tables_dir):
    """The company list with the byte-order mark removed from names."""
    return holdings.clean_universe(_t(spark, tables_dir, "listings"))


def canonicalize_symbols(spark, tables_dir):
    """The company list with old tickers rewritten along rename chains."""
    return holdings.canonicalize_symbols(_t(spark, tables_dir, "listings"), _t(spark, tables_dir, "ticker_renames"))


def build_holdings(spark, tables_dir, stake: float = STAKE):
    """The canonical company list, one stake per listing, exact repeats collapsed."""
    return holdings.build_holdings(_t(spark, tables_dir, "listings"), _t(spark, tables_dir, "ticker_renames"), stake)


def rename_chains(spark, tables_dir):
    """Every ticker named in a rename, its current ticker and the renames in between."""
    return renames.rename_chains(_t(spark, tables_dir, "ticker_renames"))


def resolve_ticker_asof(spark, tables_dir):
    """The ticker in use on each stored (ticker, day)."""
    pairs = _store(spark, tables_dir).select("symbol", "date").distinct()
    return renames.resolve_ticker_asof(pairs, _t(spark, tables_dir, "ticker_renames"))


def plan_quote_requests(spark, tables_dir, dates=None, as_of=AS_OF, stake: float = STAKE):
    """Every holding on each wanted date (default: the lookback dates) with the ticker to request."""
    r = _t(spark, tables_dir, "ticker_renames")
    h = holdings.build_holdings(_t(spark, tables_dir, "listings"), r, stake)
    return holdings.plan_quote_requests(h, r, dates=dates, as_of=as_of)


def build_request_path(spark, tables_dir):
    """The vendor request path of each planned request."""
    return holdings.build_request_path(plan_quote_requests(spark, tables_dir))


def parse_close_json(spark, tables_dir):
    """The close in each distinct response body."""
    return responses.parse_close_json(_t(spark, tables_dir, "quote_responses"))


def closes_from_responses(spark, tables_dir):
    """One close per requested ticker and day; the latest usable response wins."""
    return responses.closes_from_responses(_t(spark, tables_dir, "quote_responses"))


def fetch_outcomes(spark, tables_dir):
    """How fetching went per requested ticker and day."""
    return responses.fetch_outcomes(_t(spark, tables_dir, "quote_responses"))


def _responses_on(spark, tables_dir, dates) -> DataFrame:
    """Landed responses for the given days only; the filter reaches the scan."""
    days = [F.lit(d).cast("date") for d in dates]
    return _t(spark, tables_dir, "quote_responses").where(F.col("request_date").isin(*days))


def attach_closes(spark, tables_dir, dates=None, as_of=AS_OF):
    """Each planned request with its close from the landed responses, or null."""
    dates = dates if dates is not None else lookback_dates(as_of)
    planned = plan_quote_requests(spark, tables_dir, dates=dates)
    return responses.attach_closes(planned, responses.closes_from_responses(_responses_on(spark, tables_dir, dates)))


def missing_quotes(spark, tables_dir, dates=None, as_of=AS_OF):
    """Planned requests without a close, and whether the vendor answered."""
    dates = dates if dates is not None else lookback_dates(as_of)
    attached = attach_closes(spark, tables_dir, dates)
    return responses.missing_quotes(attached, _responses_on(spark, tables_dir, dates))


# --- store jobs -----------------------------------------------------------------------------

def _inputs(spark, tables_dir):
    return (_t(spark, tables_dir, "listings"), _t(spark, tables_dir, "ticker_renames"),
            _t(spark, tables_dir, "quote_responses"))


def _staged_store(spark, tables_dir, name: str, store_path: str | None = None) -> str:
    """The store a writing job works on.

    ``store_path`` names a live, date-partitioned store, used in place.  Without
    it, the stored history in ``tables_dir`` (read-only, possibly a single file)
    is copied once into a date-partitioned store in this run's own folder.
    """
    if store_path is not None:
        return store_path
    path = new_work_dir(spark, name) + "/store"
    store.write_partition_overwrite(_store(spark, tables_dir), path)
    return path


def plan_refresh(spark, tables_dir, as_of=AS_OF):
    """Which lookback dates the store still needs."""
    return store_jobs.plan_refresh(_store(spark, tables_dir), as_of)


def bootstrap_store(spark, tables_dir, as_of=AS_OF, stake: float = STAKE, on_missing: str = ON_MISSING):
    """First load of a store on both lookback dates, from landed responses."""
    root = new_work_dir(spark, "bootstrap")
    return store_jobs.bootstrap_store(spark, *_inputs(spark, tables_dir), root + "/store", as_of, stake, on_missing,
                                      root + NAMES)


def refresh_store(spark, tables_dir, as_of=AS_OF, stake: float = STAKE, on_missing: str = ON_MISSING,
                  store_path: str | None = None):
    """The stored history brought up to date: due lookback dates replaced, the rest untouched."""
    path = _staged_store(spark, tables_dir, "refresh", store_path)
    return store_jobs.refresh_store(spark, *_inputs(spark, tables_dir), path, as_of, stake, on_missing,
                                    new_work_dir(spark, "refresh") + NAMES)


def backfill_daily_history(spark, tables_dir, from_date=None, to_date=None, stake: float = STAKE):
    """Over every day the landed responses cover, unless a range is given."""
    l, r, q = _inputs(spark, tables_dir)
    if from_date is None or to_date is None:
        row = q.agg(F.min("request_date").alias("a"), F.max("request_date").alias("b")).first()
        from_date, to_date = from_date or row["a"], to_date or row["b"]
    root = new_work_dir(spark, "backfill")
    return store_jobs.backfill_daily_history(spark, l, r, q, root + "/store", from_date, to_date, stake, root + NAMES)


def daily_run(spark, tables_dir, as_of=None, stake: float = STAKE, on_missing: str = ON_MISSING,
              on_duplicates: str = "set_aside", store_path: str | None = None, out_dir: str | None = None):
    """The scheduled run over a copy of the stored history; by default dated on the day after the vendor's latest close."""
    path = _staged_store(spark, tables_dir, "daily", store_path)
    out = out_dir or new_work_dir(spark, "daily") + "/outputs"
    listings, rename_events, landed = _inputs(spark, tables_dir)
    as_of = as_of or daily.day_after_latest_close(landed) or AS_OF
    return daily.daily_run(spark, listings, rename_events, landed, path, out, as_of, stake, on_missing, on_duplicates)


def first_run(spark, tables_dir, as_of=None, stake: float = STAKE, out_dir: str | None = None):
    """The whole run without a store: company list to checked store, ranked comparison and both exports.

    By default it is dated on the day after the latest close that the vendor's responses hold.
    """
    listings, rename_events, landed = _inputs(spark, tables_dir)
    as_of = as_of or daily.day_after_latest_close(landed) or AS_OF
    out = out_dir or new_work_dir(spark, "first-run") + "/outputs"
    return daily.daily_run(spark, listings, rename_events, landed, f"{out}/store", out, as_of, stake, ON_MISSING)


def fill_store_gaps(spark, tables_dir, stake: float = STAKE, store_path: str | None = None):
    """The store after adding every listed company's missing days from the landed responses."""
    path = _staged_store(spark, tables_dir, "fill-gaps", store_path)
    return repairs.fill_store_gaps(spark, *_inputs(spark, tables_dir), path, stake)


def correct_store_prices(spark, tables_dir, store_path: str | None = None):
    """Every store row with the vendor's final close and the price that it replaced."""
    path = _staged_store(spark, tables_dir, "correct", store_path)
    return repairs.correct_store_prices(spark, _t(spark, tables_dir, "ticker_renames"), _t(spark, tables_dir, "quote_responses"), path)


def rollback_store(spark, tables_dir, run_id: str | None = None):
    """The store as it stood before a run (by default the latest) took effect, from the write log."""
    path = new_work_dir(spark, "rollback") + "/store"
    return repairs.rollback_store(spark, _t(spark, tables_dir, "store_runs"), _t(spark, tables_dir, "store_writes"), path, run_id)


def import_history_dump(spark, tables_dir, store_path: str | None = None):
    """The store after adding the days that only the old CSV export holds."""
    path = _staged_store(spark, tables_dir, "import", store_path)
    set_aside = new_work_dir(spark, "import") + "/set_aside"
    return imports.import_history_dump(spark, _t(spark, tables_dir, "history_dump"), _t(spark, tables_dir, "ticker_renames"), path, set_aside)


def report_history(spark, tables_dir):
    """What the report said after every past run."""
    return past_reports.report_history(_t(spark, tables_dir, "store_runs"), _t(spark, tables_dir, "store_writes"))


def refresh_audit(spark, tables_dir):
    """What each committed run wrote and replaced, and how many holdings it left without a price."""
    return audit.refresh_audit(_t(spark, tables_dir, "store_runs"), _t(spark, tables_dir, "store_writes"))


# --- sources and sinks ------------------------------------------------------------------------

def scan_price_store(spark, tables_dir, from_date=None, to_date=None):
    """Every stored row with the declared schema and column order."""
    return store.scan_price_store(spark, table_path(tables_dir, "price_history"), from_date, to_date)


def scan_history_csv_typed(spark, tables_dir):
    """The old CSV export cast to the store schema."""
    return history_csv.cast_history_text(_t(spark, tables_dir, "history_dump"))


def write_partition_overwrite(spark, tables_dir, store_path: str | None = None):
    """The store after upserting the typed old export by whole dates."""
    path = _staged_store(spark, tables_dir, "upsert", store_path)
    batch = scan_history_csv_typed(spark, tables_dir)
    store.write_partition_overwrite(batch, path, rejected_path=path.rsplit("/", 1)[0] + "/rejected")
    return store.scan_price_store(spark, path)


def write_snapshot_overwrite(spark, tables_dir):
    """The store written as a whole-table snapshot over earlier content, read back."""
    path = new_work_dir(spark, "snapshot") + "/snapshot"
    store.write_snapshot_overwrite(_store(spark, tables_dir), path)
    return store.read_snapshot(spark, path)


def load_history_dump(spark, tables_dir):
    """A snapshot rebuilt from the old CSV export, read back."""
    path = new_work_dir(spark, "history-dump") + "/snapshot"
    store.write_snapshot_overwrite(scan_history_csv_typed(spark, tables_dir), path)
    return store.read_snapshot(spark, path)


def union_snapshots(spark, tables_dir):
    """The store plus the typed old export, every row kept."""
    return store.union_snapshots(_store(spark, tables_dir), scan_history_csv_typed(spark, tables_dir))


def export_comparison_csv(spark, tables_dir):
    """The comparison written as CSV with date-named price columns, read back."""
    s = _store(spark, tables_dir)
    d0, d1 = compare.collect_date_bounds(s)
    path = new_work_dir(spark, "comparison-csv") + "/comparison"
    exports.export_comparison_csv(compare.compare_between_dates(s, d0, d1), d0, d1, path)
    return exports.read_comparison_csv(spark, path, d0, d1)


def export_history_csv(spark, tables_dir):
    """The whole store dumped to CSV, read back."""
    path = new_work_dir(spark, "history-csv") + "/history"
    exports.export_history_csv(_store(spark, tables_dir), path)
    return exports.read_history_csv(spark, path)


def export_summary_report(spark, tables_dir):
    """The 11-line text report, written and returned as numbered lines."""
    path = new_work_dir(spark, "report") + "/results_txt"
    return exports.export_summary_report(portfolio_summary(spark, tables_dir), path)


def stream_latest_closes(spark, tables_dir):
    """The close table after streaming every landed response through the upsert."""
    root = new_work_dir(spark, "latest-closes")
    return latest_closes.run_to_completion(
        spark, latest_closes.exact_glob(table_path(tables_dir, "quote_responses")), root + "/table",
        root + "/checkpoint"
    )

