"""Checks and repairs of the price store: duplicates, coverage, gaps and stale tickers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions.money import nan_to_null
from pricebook.operators.renames import rename_chains
from pricebook.schemas import BATCH_KEY, HOLDING_KEY, PRICE_STORE, STORE_COLUMNS, STORE_KEY, conform
from pricebook.session import new_work_dir


class DuplicateKeyError(RuntimeError):
    """The store, or a batch bound for it, repeats a key."""


def duplicate_keys(store: DataFrame, key: Sequence[str] = STORE_KEY) -> DataFrame:
    """Keys (by default date, company_name and initial_investment) held by more than one row, with their row count."""
    return store.groupBy(*key).count().where(F.col("count") > 1)


def duplicate_gate(store: DataFrame, key: Sequence[str] = STORE_KEY) -> DataFrame:
    """One row: how many keys repeat, and whether the store passes (none does)."""
    n = duplicate_keys(store, key).agg(F.count(F.lit(1)).alias("n_duplicate_keys"))
    return n.select("n_duplicate_keys", (F.col("n_duplicate_keys") == 0).alias("passed"))


def enforce_duplicate_gate(store: DataFrame, what: str = "store", show: int = 20, key: Sequence[str] = STORE_KEY) -> None:
    """Raise ``DuplicateKeyError`` when the gate fails.

    All repeated keys are written as JSON to a folder that the error names; its
    text lists the first ``show``.
    """
    row = duplicate_gate(store, key).first()
    if row["passed"]:
        return
    path = new_work_dir(store.sparkSession, "repeated-keys")
    duplicate_keys(store, key).write.json(path)
    sample = duplicate_keys(store, key).orderBy(*key).limit(show).collect()
    keys = ", ".join(f"({', '.join(map(str, r[:-1]))}) x{r['count']}" for r in sample)
    raise DuplicateKeyError(f"{what} repeats {row['n_duplicate_keys']} keys, listed in {path}: {keys}")


def split_conflicts(store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The store without exact repeats, in two parts: rows whose price is undisputed, and rows that contradict each other.

    Rows contradict each other when they share date, company, ticker and stake but not the price; a missing
    price differs from any other, NaN equals NaN.  One aggregation finds out, so a key repeated any number of
    times shrinks before the shuffle.
    """
    low, high = F.min("price"), F.max("price")
    priced, rows = F.count("price"), F.count(F.lit(1))
    agree = ((priced == rows) & (low == high)) | (priced == 0)
    keys = store.groupBy(*BATCH_KEY).agg(low.alias("price"), agree.alias("_agree"))
    disputed = keys.where(~F.col("_agree")).select(*[F.col(c).alias(f"_{c}") for c in BATCH_KEY])
    same_key = [store[c].eqNullSafe(disputed[f"_{c}"]) for c in BATCH_KEY]
    conflicts = store.join(disputed, same_key, "left_semi").select(*STORE_COLUMNS).distinct()
    return keys.where("_agree").select(*STORE_COLUMNS), conflicts


def conform_price_schema(df: DataFrame) -> DataFrame:
    """The five store columns, in order and with the declared types; a NaN price becomes null."""
    return conform(df, PRICE_STORE).withColumn("price", nan_to_null("price"))


def repair_duplicate_rows(store: DataFrame) -> DataFrame:
    """Collapse rows equal in all five columns (null equals null, NaN equals NaN); keep disagreeing rows."""
    return store.select(*STORE_COLUMNS).distinct()


def restate_date(store: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Move every row of ``from_date`` (default: the latest date) to ``to_date`` (default: the day before)."""
    if from_date is None:
        from_date = store.agg(F.max("date")).first()[0]
        if from_date is None:
            return store.select(*STORE_COLUMNS)
    src = F.lit(from_date).cast("date")
    dst = F.lit(to_date).cast("date") if to_date is not None else F.date_sub(src, 1)
    return store.select(
        "company_name", "symbol", "initial_investment",
        F.when(F.col("date") == src, dst).otherwise(F.col("date")).alias("date"),
        "price",
    )


def preview_sorted(store: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order (name, date, symbol, stake, price nulls first), numbered from 1."""
    order = [F.col("company_name").asc(), F.col("date").asc(), F.col("symbol").asc(),
             F.col("initial_investment").asc(), F.col("price").asc_nulls_first()]
    first = store.select(*STORE_COLUMNS).orderBy(*order).limit(n)
    # ``n`` rows at most: numbering them in one task is bounded by the parameter.
    numbered = first.withColumn("row_no", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("row_no", *STORE_COLUMNS)


def coverage_matrix(store: DataFrame, dates=None) -> DataFrame:
    """Rows per company and date, one column per stored date (null where a company has none)."""
    if dates is None:
        dates = [r["date"] for r in store.select("date").distinct().orderBy("date").collect()]
    if not dates:
        return store.select("company_name").distinct()
    return store.groupBy("company_name").pivot("date", sorted(set(dates))).count()


def coverage_by_date(store: DataFrame) -> DataFrame:
    """Per stored date: rows, listings, missing, zero and repeated-key prices."""
    price = F.col("price")
    per_key = store.groupBy("date", "company_name", "initial_investment").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(price.isNull() | F.isnan(price), True)).alias("n_null"),
        F.count(F.when(price == 0, True)).alias("n_zero"),
    )
    per_name = per_key.groupBy("date", "company_name").agg(
        F.sum("n").alias("n"), F.sum("n_null").alias("n_null"), F.sum("n_zero").alias("n_zero"),
        F.count(F.when(F.col("n") > 1, True)).alias("n_dup"),
    )
    return per_name.groupBy("date").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_listings"),
        F.sum("n_null").cast("long").alias("n_null_price"),
        F.sum("n_zero").cast("long").alias("n_zero_price"),
        F.sum("n_dup").cast("long").alias("n_duplicate_keys"),
    )


def interior_gaps(store: DataFrame) -> DataFrame:
    """Stored dates missing inside each holding's own first-to-last range.

    Dates are numbered once (their count is bounded by the calendar span), each
    holding's present dates become index runs, and only the holes between
    consecutive present dates are generated.
    """
    dates = store.select("date").distinct()
    indexed = dates.select("date", (F.row_number().over(Window.orderBy("date")) - 1).alias("idx"))
    present = store.select(*HOLDING_KEY, "date").distinct().join(indexed, "date")
    nxt = Window.partitionBy(*HOLDING_KEY).orderBy("idx")
    runs = present.withColumn("next_idx", F.lead("idx").over(nxt)).where(F.col("next_idx") - F.col("idx") > 1)
    holes = runs.select(*HOLDING_KEY, F.explode(F.sequence(F.col("idx") + 1, F.col("next_idx") - 1)).alias("idx"))
    return holes.join(indexed, "idx").select(*HOLDING_KEY, "date")


def stale_symbols_in_store(store: DataFrame, renames: DataFrame) -> DataFrame:
    """(company, ticker) pairs of the store filed under a ticker that has since been renamed."""
    old = renames.select(F.col("old_symbol").alias("symbol")).distinct()
    chains = rename_chains(renames).select(F.col("ticker").alias("symbol"), "current_symbol")
    stale = store.join(old, "symbol", "left_semi").groupBy("company_name", "symbol").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return stale.join(chains, "symbol", "left").select(
        "company_name", "symbol", "n_rows", "first_date", "last_date", "current_symbol"
    )
