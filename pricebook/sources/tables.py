"""Reading the input tables, one Parquet data set per table, against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricebook import schemas

DECLARED = {
    "listings": schemas.LISTINGS,
    "ticker_renames": schemas.TICKER_RENAMES,
    "quote_responses": schemas.QUOTE_RESPONSES,
    "price_history": schemas.PRICE_STORE,
    "history_dump": schemas.HISTORY_DUMP,
    "store_runs": schemas.STORE_RUNS,
    "store_writes": schemas.STORE_WRITES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``{folder}/{name}.parquet``, check it against its declared schema and select its columns in order."""
    schema = schema or DECLARED.get(name)
    df = spark.read.parquet(table_path(folder, name))
    if schema is None:
        return df
    schemas.validate(df, schema, name)
    return schemas.conform(df, schema)
