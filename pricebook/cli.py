"""Command line for scheduled runs: ``python -m pricebook <command> ...`` (or through ``spark-submit``).

The session comes from the launcher (``spark-submit`` settings, or a local
session when run directly); set ``spark.checkpoint.dir`` to shared storage on a
cluster.
"""

from __future__ import annotations

import argparse
import datetime as dt
import functools
import os

from pyspark.sql import SparkSession

from pricebook import schemas
from pricebook.operators.compare import collect_date_bounds, compare_between_dates
from pricebook.operators.holdings import DEFAULT_STAKE
from pricebook.plans.daily import ON_DUPLICATES, daily_run
from pricebook.plans.fetching import fetch_and_report
from pricebook.sources.exports import export_comparison_csv
from pricebook.sources.store import scan_price_store
from pricebook.sources.vendor import HttpTransport
from pricebook.streaming.latest_closes import start_latest_closes


def _read(spark: SparkSession, path: str, schema):
    df = spark.read.parquet(path)
    schemas.validate(df, schema, path)
    return schemas.conform(df, schema)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="pricebook", description="Daily closes and buy-and-hold comparison on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    daily = sub.add_parser("daily", help="refresh the store, gate it, write the comparison CSV and the report")
    daily.add_argument("--listings", required=True, help="company list (Parquet)")
    daily.add_argument("--renames", required=True, help="ticker rename events (Parquet)")
    daily.add_argument("--responses", required=True, help="landed vendor responses (Parquet)")
    daily.add_argument("--store", required=True, help="date-partitioned price store")
    daily.add_argument("--out", required=True, help="folder for the CSV and the report")
    daily.add_argument("--as-of", default=None, help="run date, YYYY-MM-DD (default: today)")
    daily.add_argument("--stake", type=float, default=DEFAULT_STAKE)
    daily.add_argument("--on-missing", choices=["raise", "null"], default="raise")
    daily.add_argument("--on-duplicates", choices=ON_DUPLICATES, default="set_aside")

    fetch = sub.add_parser("fetch", help="from a CSV company list to the report: fetch what the store lacks, update it, compare and export")
    fetch.add_argument("--companies", required=True, help="company list (CSV with a header: name, ticker)")
    fetch.add_argument("--renames", default=None, help="ticker rename events (Parquet; default: none)")
    fetch.add_argument("--store", required=True, help="date-partitioned price store, made if it doesn't exist")
    fetch.add_argument("--answers", required=True, help="folder that keeps the vendor's raw answers")
    fetch.add_argument("--out", required=True, help="folder for the CSV and the report")
    fetch.add_argument("--host", required=True, help="address of the vendor's service, with https://")
    fetch.add_argument("--key-variable", default="VENDOR_API_KEY", help="environment variable that holds the API key")
    fetch.add_argument("--requests-per-minute", type=float, default=5.0)
    fetch.add_argument("--as-of", default=None, help="run date, YYYY-MM-DD (default: today)")
    fetch.add_argument("--stake", type=float, default=DEFAULT_STAKE)
    fetch.add_argument("--on-missing", choices=["raise", "null"], default="null")

    cmp = sub.add_parser("compare", help="write the ranked comparison of a store as CSV")
    cmp.add_argument("--store", required=True)
    cmp.add_argument("--out", required=True)
    cmp.add_argument("--start", default=None, help="start date (default: the store's first)")
    cmp.add_argument("--end", default=None, help="end date (default: the store's last)")

    stream = sub.add_parser("stream", help="keep the latest-close table up to date as responses land")
    stream.add_argument("--responses", required=True, help="landing folder of vendor responses")
    stream.add_argument("--table", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--buckets", type=int, default=1)
    stream.add_argument("--max-files-per-trigger", type=int, default=None)
    stream.add_argument("--once", action="store_true", help="process what has landed, then stop")
    return p


def main(argv=None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"pricebook-{args.command}").getOrCreate()
    if args.command == "daily":
        as_of = dt.date.fromisoformat(args.as_of) if args.as_of else dt.date.today()
        daily_run(spark, _read(spark, args.listings, schemas.LISTINGS), _read(spark, args.renames, schemas.TICKER_RENAMES),
                  _read(spark, args.responses, schemas.QUOTE_RESPONSES), args.store, args.out, as_of,
                  args.stake, args.on_missing, args.on_duplicates)
    elif args.command == "fetch":
        as_of = dt.date.fromisoformat(args.as_of) if args.as_of else dt.date.today()
        renames = _read(spark, args.renames, schemas.TICKER_RENAMES) if args.renames else spark.createDataFrame([], schemas.TICKER_RENAMES)
        transport = functools.partial(HttpTransport, args.host, os.environ[args.key_variable])
        fetch_and_report(spark, args.companies, renames, args.store, args.answers, args.out, transport, as_of,
                         args.stake, args.on_missing, requests_per_minute=args.requests_per_minute)
    elif args.command == "compare":
        store = scan_price_store(spark, args.store)
        d0, d1 = collect_date_bounds(store)
        d0 = dt.date.fromisoformat(args.start) if args.start else d0
        d1 = dt.date.fromisoformat(args.end) if args.end else d1
        export_comparison_csv(compare_between_dates(store, d0, d1), d0, d1, args.out)
    else:
        query = start_latest_closes(spark, args.responses, args.table, args.checkpoint,
                                    args.max_files_per_trigger, available_now=args.once, buckets=args.buckets)
        query.awaitTermination()
    return 0
