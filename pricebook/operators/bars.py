"""Monthly price bars from the vendor's daily answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.functions.quotes import bar_from_body
from pricebook.operators.renames import canonicalize, resolve_ticker_asof
from pricebook.operators.responses import final_closes


def daily_bars(responses: DataFrame) -> DataFrame:
    """One bar per (ticker, day), from the response that sets the day's close: the last one received that has a close."""
    answered = responses.where(F.col("status") == 200)
    with_close = F.filter(F.array(bar_from_body("body")), lambda b: b["close"].isNotNull())
    latest = F.max_by(F.struct("bar", "received_at"), F.struct("received_at", "response_id"))
    return (
        answered.select("symbol", F.col("request_date").alias("date"), "received_at", "response_id", F.explode(with_close).alias("bar"))
        .groupBy("symbol", "date").agg(latest.alias("w"))
        .select("symbol", "date", "w.received_at", "w.bar.*")
    )


def monthly_bars(responses: DataFrame, renames: DataFrame) -> DataFrame:
    """One bar per listing and calendar month, under the listing's current ticker.

    Days whose latest answer came before the market's close don't count, nor do
    answers for a ticker that the listing didn't have on that day.  Measures that
    the vendor left out are skipped: a month opens at its first known opening price.
    """
    asked = final_closes(daily_bars(responses)).withColumn("asked", F.col("symbol"))
    days = resolve_ticker_asof(canonicalize(asked, renames), renames, "symbol", "date", "in_use").where("asked = in_use")
    return days.groupBy("symbol", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("date"))).alias("open"),
        F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"), F.sum("volume").alias("volume"))
