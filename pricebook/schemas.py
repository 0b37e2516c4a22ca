"""Declared schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTINGS = T.StructType([
    T.StructField("company_name", T.StringType()),
    T.StructField("symbol", T.StringType()),
])

TICKER_RENAMES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("old_symbol", T.StringType()),
    T.StructField("changed_on", T.DateType()),
])

QUOTE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("request_date", T.DateType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PRICE_STORE = T.StructType([
    T.StructField("company_name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("initial_investment", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("price", T.DoubleType()),
])

HISTORY_DUMP = T.StructType([
    T.StructField("_c0", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("initial_investment", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("price", T.StringType()),
])

STORE_RUNS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("committed_at", T.TimestampType()),
])

STORE_WRITES = T.StructType([T.StructField("run_id", T.StringType()), *PRICE_STORE.fields])

COMPARISON = T.StructType([
    T.StructField("company_name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("initial_investment", T.DoubleType()),
    T.StructField("start_price", T.DoubleType()),
    T.StructField("end_price", T.DoubleType()),
    T.StructField("no_shares", T.DoubleType()),
    T.StructField("current_value", T.DoubleType()),
    T.StructField("change_percentage", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
])

SUMMARY = T.StructType([
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("change_percentage", T.DoubleType()),
    T.StructField("gross_profit", T.DoubleType()),
    T.StructField("initial_total", T.DoubleType()),
    T.StructField("current_total", T.DoubleType()),
    T.StructField("n_unpriced", T.LongType()),
])

STORE_COLUMNS = [f.name for f in PRICE_STORE.fields]
COMPARISON_COLUMNS = [f.name for f in COMPARISON.fields]
HOLDING_KEY = ["company_name", "symbol", "initial_investment"]
# What a store is expected to hold once: one price a day for each company and stake.
STORE_KEY = ["date", "company_name", "initial_investment"]
# What a batch must not repeat: a company may be listed under several tickers, each with rows of its own.
BATCH_KEY = ["date", *HOLDING_KEY]


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with an incompatible type."""


def validate(df: DataFrame, schema: T.StructType, name: str = "table") -> None:
    """Fail fast when ``df`` lacks a column of ``schema`` or holds it with another type.

    Integral widths may differ (an int where a bigint is declared is accepted),
    everything else must match exactly.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
            continue
        got = actual[field.name]
        integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
        if isinstance(got, integral) and isinstance(field.dataType, integral):
            continue
        if isinstance(field.dataType, T.TimestampType) and isinstance(got, T.TimestampNTZType):
            continue
        if got != field.dataType:
            problems.append(f"{field.name} is {got.simpleString()}, expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, in its order, cast to its types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
