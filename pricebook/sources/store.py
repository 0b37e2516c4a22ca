"""The price store: a Parquet table partitioned by ``date``, rewritten one whole date at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pricebook.schemas import PRICE_STORE, STORE_COLUMNS, conform

# Bound on rows per written file, so a hot date becomes several files.
MAX_RECORDS_PER_FILE = 5_000_000


class LiveStoreTarget(ValueError):
    """A whole-table snapshot was pointed at the live partitioned store."""


def scan_price_store(spark: SparkSession, path: str, from_date=None, to_date=None) -> DataFrame:
    """The store's rows with the declared schema and column order, optionally within a date range.

    Bounds are literals, so on a date-partitioned store they prune whole
    partitions and on a plain file they become Parquet row-group filters.
    """
    df = spark.read.schema(PRICE_STORE).parquet(path)
    return filter_date_range(conform(df, PRICE_STORE), from_date, to_date)


def filter_date_range(df: DataFrame, from_date=None, to_date=None) -> DataFrame:
    if from_date is not None:
        df = df.where(F.col("date") >= F.lit(from_date).cast("date"))
    if to_date is not None:
        df = df.where(F.col("date") <= F.lit(to_date).cast("date"))
    return df


def store_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable store with at least one row."""
    try:
        df = spark.read.schema(PRICE_STORE).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return False
        raise
    return not df.limit(1).isEmpty()


def quotes_from_records(spark: SparkSession, records) -> DataFrame:
    """Caller-supplied quote records (dicts or tuples in store column order) as store rows.

    Meant for a handful of hand-entered corrections; bulk data should be read
    from files.  Values are cast to the store schema, a NaN price kept as is.
    """
    loose = "company_name string, symbol string, initial_investment double, date string, price double"
    rows = [tuple(r[c] for c in STORE_COLUMNS) if isinstance(r, dict) else tuple(r) for r in records]
    df = spark.createDataFrame(rows, loose)
    return df.select("company_name", "symbol", "initial_investment", F.col("date").try_cast("date").alias("date"),
                     "price")


def write_partition_overwrite(batch: DataFrame, path: str, rejected_path: str | None = None) -> DataFrame:
    """Upsert whole dates: each date present in the batch replaces that date's stored rows.

    Dates absent from the batch are not touched (dynamic partition overwrite).
    Rows with a null date cannot be filed; they are returned as a side output
    and, when ``rejected_path`` is given, written there.
    Writing the same batch twice leaves the same store.  ``rebalance`` lets
    adaptive execution split a date holding a large share of rows over several
    tasks instead of one.
    """
    rows = conform(batch, PRICE_STORE)
    rejected = rows.where(F.col("date").isNull())
    (
        rows.where(F.col("date").isNotNull())
        .hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("date")
        .parquet(path)
    )
    if rejected_path is not None:
        rejected.write.mode("overwrite").parquet(rejected_path)
    return rejected


def append_rows(rows: DataFrame, path: str) -> None:
    """Add rows to the store's dates; stored rows and files stay as they are."""
    (
        conform(rows, PRICE_STORE)
        .hint("rebalance", "date")
        .write.mode("append")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("date")
        .parquet(path)
    )


def write_snapshot_overwrite(df: DataFrame, path: str, live_store: str | None = None) -> None:
    """Write the table, unpartitioned, replacing everything previously at ``path``.

    ``live_store`` names the partitioned store; pointing the snapshot there is
    refused, since it would replace every date at once.
    """
    if live_store is not None and path.rstrip("/") == live_store.rstrip("/"):
        raise LiveStoreTarget(f"refusing to replace the live store at {path} with a snapshot")
    conform(df, PRICE_STORE).write.mode("overwrite").parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.schema(PRICE_STORE).parquet(path), PRICE_STORE)


def union_snapshots(first: DataFrame, second: DataFrame) -> DataFrame:
    """Every row of both snapshots, columns matched by name, nothing removed."""
    return first.select(*STORE_COLUMNS).unionByName(second.select(*STORE_COLUMNS))
