"""The company list (universe), as exported to CSV by a spreadsheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricebook.operators.holdings import clean_universe
from pricebook.schemas import LISTINGS


def read_universe_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the company list CSV with its declared schema; the byte-order mark is dropped from the first name.

    Quoted names may hold commas, line breaks and doubled quotes.  Nothing is trimmed or re-cased.
    """
    df = (
        spark.read.schema(LISTINGS)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return clean_universe(df)
