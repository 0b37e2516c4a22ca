"""Old CSV exports of the store: every column text, an unnamed index column first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.money import NUMBER_PATTERN, strip_space

# An ISO calendar date, YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# The same with slashes.
SLASHED_DATE_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"
# A number whose digits before the point are in groups of three.
GROUPED_NUMBER_PATTERN = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"

# Header row, doubled quotes inside quoted fields, spaces around values kept.
_READ = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def parse_number(text) -> Column:
    """Text to double when it is a plain decimal or scientific number (white space around ignored), else null."""
    t = strip_space(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_iso_date(text) -> Column:
    """Text to date when it is a valid YYYY-MM-DD calendar date (white space around ignored), else null."""
    t = strip_space(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def parse_grouped_number(text) -> Column:
    """Like ``parse_number``, also with commas between groups of three digits; numbers too large for a double are null."""
    t = strip_space(text)
    number = parse_number(F.when(t.rlike(GROUPED_NUMBER_PATTERN), F.replace(t, F.lit(","), F.lit(""))).otherwise(t))
    return F.when(F.abs(number) < float("inf"), number)


def parse_written_date(text) -> Column:
    """Like ``parse_iso_date``, also with slashes."""
    t = strip_space(text)
    return parse_iso_date(F.when(t.rlike(SLASHED_DATE_PATTERN), F.translate(t, "/", "-")).otherwise(t))


def cast_history_text(df: DataFrame) -> DataFrame:
    """The export's text columns cast to the store schema, index column dropped; bad values become null."""
    return df.select(
        F.col("company_name").cast("string").alias("company_name"),
        F.col("symbol").cast("string").alias("symbol"),
        parse_number("initial_investment").alias("initial_investment"),
        parse_iso_date("date").alias("date"),
        parse_number("price").alias("price"),
    )


def read_history_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read an export with every column as text (the index column arrives as ``_c0``)."""
    schema = "_c0 string, company_name string, symbol string, initial_investment string, date string, price string"
    return spark.read.schema(schema).options(**_READ).csv(path)


def read_history_csv_typed(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as text, cast it to the store schema and drop the index column."""
    return cast_history_text(read_history_csv_text(spark, path))


def read_history_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read an export letting the CSV reader guess each column's type (one extra pass over the file)."""
    return spark.read.options(**_READ).option("inferSchema", True).csv(path)
