"""Bringing old CSV exports into the price store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.operators.renames import canonicalize
from pricebook.schemas import HOLDING_KEY, STORE_COLUMNS
from pricebook.session import reliable_checkpoint
from pricebook.sources.history_csv import parse_grouped_number, parse_written_date
from pricebook.sources.store import append_rows, scan_price_store

DAY_KEY = [*HOLDING_KEY, "date"]


def settle_dump(dump: DataFrame, renames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The export's rows as store rows under current tickers, and those that can't be used, as written.

    Rows repeated by overlapping dumps count once.  Set aside are rows without
    a stake, date or price that can be read, and all that disagree on a price.
    """
    parsed = canonicalize(dump.select(
        F.struct(*map(dump.__getitem__, dump.columns)).alias("text"), "company_name", "symbol",
        parse_grouped_number("initial_investment").alias("initial_investment"),
        parse_written_date("date").alias("date"), parse_grouped_number("price").alias("price")), renames)
    readable = F.col("initial_investment").isNotNull() & F.col("date").isNotNull() & F.col("price").isNotNull()
    days = parsed.where(readable).groupBy(*DAY_KEY).agg(F.min("price").alias("price"), F.max("price").alias("high"))
    disputed = parsed.where(readable).join(days.where("price < high"), DAY_KEY, "left_semi")
    return days.where("price = high").select(*STORE_COLUMNS), parsed.where(~readable).select("text.*").union(disputed.select("text.*"))


def import_history_dump(spark: SparkSession, dump: DataFrame, renames: DataFrame, store_path: str, set_aside_path: str) -> DataFrame:
    """Add the days that only an old export holds to the store; returns the store.

    A listing has a day if the store holds any row of its stake and current
    ticker there, whatever its name or price.  Stored rows stay as they are, so
    importing again adds nothing.  Rows that can't be used are written to
    ``set_aside_path``, a new folder, before the store changes.
    """
    usable, set_aside = settle_dump(dump, renames)
    stored = canonicalize(scan_price_store(spark, store_path).select("symbol", "initial_investment", "date").distinct(), renames)
    added = reliable_checkpoint(usable.join(stored, ["symbol", "initial_investment", "date"], "left_anti").select(*STORE_COLUMNS))
    set_aside.write.parquet(set_aside_path)
    append_rows(added, store_path)
    return scan_price_store(spark, store_path)
