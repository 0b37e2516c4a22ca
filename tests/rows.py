"""Small hand-built tables for the unit tests; every name, ticker and price in them is made up."""

from __future__ import annotations

import datetime as dt

from pricebook import schemas

D = dt.date


def store(spark, rows):
    """Price store rows: (company_name, symbol, initial_investment, date, price)."""
    return spark.createDataFrame(rows, schemas.PRICE_STORE)


def renames(spark, rows):
    return spark.createDataFrame(rows, schemas.TICKER_RENAMES)


def listings(spark, rows):
    return spark.createDataFrame(rows, schemas.LISTINGS)


def responses(spark, rows):
    """Vendor responses: (response_id, symbol, request_date, status, attempt, received_at, body)."""
    return spark.createDataFrame(rows, schemas.QUOTE_RESPONSES)


def body(close) -> str:
    """A 200 body with one result whose close is ``close`` (written as given)."""
    return '{"ticker":"X","resultsCount":1,"results":[{"v":1.0,"c":%s}],"status":"OK"}' % close
