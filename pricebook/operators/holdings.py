"""The company list as holdings, and the quote requests planned for them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.dates import lookback_dates
from pricebook.functions.quotes import request_path
from pricebook.operators.renames import canonicalize, resolve_ticker_asof

DEFAULT_STAKE = 10000.0

# The byte-order mark a spreadsheet export leaves in front of the first name.
BYTE_ORDER_MARK = "\ufeff"


def clean_universe(listings: DataFrame) -> DataFrame:
    """The company list with a leading byte-order mark removed from each name; nothing else changes."""
    name = F.col("company_name")
    stripped = F.when(F.startswith(name, F.lit(BYTE_ORDER_MARK)), F.substring(name, 2, 1 << 30)).otherwise(name)
    return listings.select(stripped.alias("company_name"), F.col("symbol"))


def canonicalize_symbols(listings: DataFrame, renames: DataFrame) -> DataFrame:
    """The company list with every old ticker rewritten to the current one; names untouched, repeats kept."""
    return canonicalize(clean_universe(listings), renames, "symbol")


def assign_stake(df: DataFrame, stake: float = DEFAULT_STAKE) -> DataFrame:
    """Give every row the same ``initial_investment``."""
    return df.withColumn("initial_investment", F.lit(float(stake)))


def build_holdings(listings: DataFrame, renames: DataFrame, stake: float = DEFAULT_STAKE) -> DataFrame:
    """One holding per distinct (company_name, current symbol), each with the same stake."""
    canonical = canonicalize_symbols(listings, renames).dropDuplicates(["company_name", "symbol"])
    return assign_stake(canonical, stake).select("company_name", "symbol", "initial_investment")


def _distinct_dates(dates: Iterable) -> list[dt.date]:
    out = set()
    for d in dates:
        out.add(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))
    return sorted(out)


def plan_quote_requests(holdings: DataFrame, renames: DataFrame, dates=None, as_of=None,
                        ranges: DataFrame | None = None) -> DataFrame:
    """One request per holding and wanted date, naming the ticker in use on that date.

    ``dates`` is a list of days (repeats count once); by default the start and
    end of the lookback window for ``as_of``.  The list is a parameter, so
    pairing is an ``explode`` of a literal array: no join and no shuffle.
    """
    if dates is None:
        if as_of is None:
            raise ValueError("plan_quote_requests needs dates or as_of")
        dates = lookback_dates(as_of)
    days = _distinct_dates(dates)
    planned = holdings.select(
        "company_name", "symbol", "initial_investment",
        F.explode(F.array(*[F.lit(d) for d in days]) if days else F.array().cast("array<date>")).alias("date"),
    )
    return resolve_ticker_asof(planned, renames, "symbol", "date", "request_symbol", ranges)


def build_request_path(planned: DataFrame) -> DataFrame:
    """Add the vendor request path of each planned request."""
    return planned.withColumn("request_path", request_path("request_symbol", "date"))
