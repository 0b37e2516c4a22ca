"""Runs that fetch what a store lacks from the vendor before they build on it.

Every raw answer is kept, throttled ones included, below a landing folder.  These
answers are also the ledger of what has been asked: a run, restarted or new,
sends only requests that no kept answer settles.  Requests go out in waves, and each
wave's answers are committed together, so a stop loses one wave at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook import schemas
from pricebook.functions.dates import lookback_dates
from pricebook.operators.holdings import DEFAULT_STAKE, build_holdings, plan_quote_requests
from pricebook.operators.responses import received_after_close
from pricebook.plans.daily import daily_run
from pricebook.plans.store_jobs import due_dates, update_store
from pricebook.session import new_work_dir, reliable_checkpoint
from pricebook.sources.store import scan_price_store, store_exists
from pricebook.sources.universe import read_universe_csv
from pricebook.sources.vendor import NO_ANSWER, QUOTA_EXCEEDED, fetch_daily_closes, has_landed, read_landed

#: Requests whose answers are committed together.  At 5 requests a minute, this is 10 minutes' work.
WAVE_REQUESTS = 50


def settled_requests(landed: DataFrame) -> DataFrame:
    """``(request_symbol, date)`` that need not be sent again.

    Quota errors, server errors and missing answers settle nothing; nor do answers
    from before the day's trading had ended, which may lack the close.
    """
    answers = landed.withColumnRenamed("request_date", "date")
    final = ~F.col("status").isin(NO_ANSWER, QUOTA_EXCEEDED) & (F.col("status") < 500) & received_after_close()
    return answers.where(final).select(F.col("symbol").alias("request_symbol"), "date").distinct()


def _wave(wanted: DataFrame, waves: int) -> Column:
    """The wave of each request: waves are of about one size, and a ticker's requests go out in as few as that allows."""
    most, total = wanted.groupBy("request_symbol").count().agg(F.max("count"), F.sum("count")).first()
    place = F.crc32(F.coalesce("request_symbol", F.lit(""))) / 2.0**32
    within = F.pmod(F.xxhash64("request_symbol", "date"), F.lit(1 << 20)) / 2.0**20
    return F.pmod(F.floor((place + within * (most / total)) * waves), F.lit(waves))


def fetch_open_requests(planned: DataFrame, transport_factory: Callable[[], object], landing_path: str,
                        wave_requests: int = WAVE_REQUESTS, **fetch_options) -> DataFrame:
    """Send the planned requests that kept answers don't settle, wave by wave; returns all kept answers.

    Holdings that share a ticker share its request.  ``fetch_options`` go to ``fetch_daily_closes``.
    """
    spark = planned.sparkSession
    wanted = planned.select("request_symbol", "date").distinct()
    if has_landed(spark, landing_path):
        wanted = wanted.join(settled_requests(read_landed(spark, landing_path)), ["request_symbol", "date"], "left_anti")
    wanted = reliable_checkpoint(wanted)
    waves = -(-wanted.count() // wave_requests)
    # Each wave has a folder of its own, so that sending it reads no other wave's requests.
    dealt = new_work_dir(spark, "requests")
    if waves:
        numbered = wanted.withColumn("wave", _wave(wanted, waves))
        numbered.repartition("wave").write.partitionBy("wave").parquet(dealt)
        for row in numbered.select("wave").distinct().orderBy("wave").collect():
            wave = spark.read.schema(wanted.schema).parquet(f"{dealt}/wave={row['wave']}")
            fetch_daily_closes(wave, transport_factory, landing_path, **fetch_options)
    return read_landed(spark, landing_path) if waves or has_landed(spark, landing_path) else spark.createDataFrame([], schemas.QUOTE_RESPONSES)


def fetch_refresh(spark: SparkSession, listings: DataFrame, renames: DataFrame, store_path: str, landing_path: str,
                  transport_factory: Callable[[], object], as_of, stake: float = DEFAULT_STAKE, on_missing: str = "raise",
                  names_path: str | None = None, **fetch_options) -> DataFrame:
    """Ask the vendor for the lookback dates that the store lacks, then bootstrap or refresh the store; returns the store.

    Nothing is asked for when the store is current.
    """
    if store_exists(spark, store_path):
        dates = [day for _, day in due_dates(scan_price_store(spark, store_path), as_of)]
        if not dates:
            return scan_price_store(spark, store_path)
    else:
        dates = list(lookback_dates(as_of))
    planned = plan_quote_requests(build_holdings(listings, renames, stake), renames, dates=dates)
    responses = fetch_open_requests(planned, transport_factory, landing_path, **fetch_options)
    return update_store(spark, listings, renames, responses, store_path, as_of, stake, on_missing, names_path)


def fetch_and_report(spark: SparkSession, universe_csv: str, renames: DataFrame, store_path: str, landing_path: str, out_dir: str,
                     transport_factory: Callable[[], object], as_of, stake: float = DEFAULT_STAKE, on_missing: str = "null",
                     **fetch_options) -> DataFrame:
    """From a company list in CSV to the report: fetch what the store lacks, update it, compare and export.

    Returns the ranked comparison.  The exports are those of the daily run.
    """
    listings = reliable_checkpoint(read_universe_csv(spark, universe_csv))
    schemas.validate(listings, schemas.LISTINGS, universe_csv)
    fetch_refresh(spark, listings, renames, store_path, landing_path, transport_factory, as_of, stake, on_missing, **fetch_options)
    no_responses = spark.createDataFrame([], schemas.QUOTE_RESPONSES)  # the store is current by now
    return daily_run(spark, listings, renames, no_responses, store_path, out_dir, as_of, stake, on_missing)
