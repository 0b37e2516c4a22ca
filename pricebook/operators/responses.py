"""From raw vendor responses to daily closes, fetch outcomes and missing quotes.

The responses table is append-only and may hold each response twice (same
``response_id``, identical row).  The winner of a (ticker, day) is a maximum,
which repeated rows cannot change, so the close table needs no separate
de-duplication shuffle; counts of responses do, and get it from a first
aggregation on (ticker, day, response_id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions.quotes import close_from_body

# Hour (UTC) from which a day's close is final.
CLOSING_HOUR = 21

CLOSE_COLUMNS = ["symbol", "date", "price", "response_id", "received_at"]


def usable(responses: DataFrame) -> DataFrame:
    """Responses with status 200 and a close: the only ones that may set a day's price.

    The status test comes first (and reaches the Parquet scan), so only bodies
    of successful answers are parsed.  A filter on the close would parse each
    body a second time; exploding a list without nulls drops the same rows.
    """
    answered = responses.where(F.col("status") == 200)
    return answered.select("*", F.explode(F.array_compact(F.array(close_from_body("body")))).alias("price"))


def parse_close_json(responses: DataFrame) -> DataFrame:
    """One row per distinct response: its ticker, day and parsed close (null when the body has none).

    Bodies are parsed before copies are dropped, so the shuffle that drops them
    carries four small columns instead of whole bodies.
    """
    return (
        responses.select("response_id", "symbol", F.col("request_date").alias("date"),
                         close_from_body("body").alias("price"))
        .dropDuplicates(["response_id"])
    )


def closes_from_responses(responses: DataFrame) -> DataFrame:
    """One close per (ticker, day): the usable response received last (then the larger id) wins."""
    winner = F.max_by(
        F.struct("price", "response_id", "received_at"), F.struct("received_at", "response_id")
    )
    return (
        usable(responses)
        .groupBy("symbol", F.col("request_date").alias("date"))
        .agg(winner.alias("w"))
        .select("symbol", "date", "w.price", "w.response_id", "w.received_at")
    )


def received_after_close() -> Column:
    """Whether a close was received after trading had ended on its day (21:00 UTC); an earlier one covers part of the day."""
    return F.unix_seconds("received_at") >= F.unix_date("date").cast("long") * 86400 + CLOSING_HOUR * 3600


def final_closes(closes: DataFrame) -> DataFrame:
    """Closes that the vendor won't revise any more as the day goes on."""
    return closes.where(received_after_close())


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Per (ticker, day): distinct responses, how many were throttled, the last status and whether a close exists."""
    has_close = (F.col("status") == 200) & F.when(F.col("status") == 200, close_from_body("body")).isNotNull()
    per_response = (
        responses.groupBy("symbol", "request_date", "response_id")
        .agg(
            F.first("status").alias("status"),
            F.first("received_at").alias("received_at"),
            F.max(has_close).alias("usable"),
        )
    )
    return per_response.groupBy("symbol", F.col("request_date").alias("date")).agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count(F.when(F.col("status") == 429, True)).alias("n_throttled"),
        F.max_by("status", F.struct("received_at", "response_id")).cast("int").alias("last_status"),
        F.coalesce(F.max("usable"), F.lit(False)).alias("has_close"),
    )


def attach_closes(planned: DataFrame, closes: DataFrame) -> DataFrame:
    """Each planned request with the close of its (request_symbol, date), or null; every request kept once."""
    c = closes.select(F.col("symbol").alias("_cs"), F.col("date").alias("_cd"), F.col("price"))
    joined = planned.join(
        c, (planned["request_symbol"] == c["_cs"]) & (planned["date"] == c["_cd"]), "left"
    )
    return joined.select(*planned.columns, "price")


def missing_quotes(attached: DataFrame, responses: DataFrame) -> DataFrame:
    """Planned requests without a close, and whether the vendor answered at all."""
    answered = responses.select(
        F.col("symbol").alias("_rs"), F.col("request_date").alias("_rd")
    ).distinct()
    missing = attached.where(F.col("price").isNull())
    joined = missing.join(
        answered, (missing["request_symbol"] == answered["_rs"]) & (missing["date"] == answered["_rd"]), "left"
    )
    reason = F.when(F.col("_rs").isNull(), F.lit("no_response")).otherwise(F.lit("no_usable"))
    return joined.select(
        "company_name", "symbol", "initial_investment", "date", "request_symbol", reason.alias("reason")
    )
