"""CSV and plain-text exports of the comparison, the store and the summary report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.money import once, written_digits
from pricebook.schemas import COMPARISON_COLUMNS, PRICE_STORE, STORE_COLUMNS
from pricebook.session import reliable_checkpoint

# RFC 4180 style: a quote inside a quoted field is doubled.  Spaces around values are kept
# (Spark's CSV writer would trim them by default).
_CSV_OPTIONS = {"header": "true", "escape": '"', "encoding": "UTF-8", "nullValue": "", "emptyValue": '""',
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Fields may hold line breaks.  An unquoted empty field is null and a quoted one is empty text, so the
# reader marks nulls by a character that no field holds.
_CSV_READ_OPTIONS = _CSV_OPTIONS | {"multiLine": "true", "nullValue": "\x01", "emptyValue": ""}

# Export order of the comparison: rank, then symbol, name and stake.
COMPARISON_ORDER = ["rank", "symbol", "company_name", "initial_investment"]

REPORT_TITLE = "Stock price comparison"


def plain_decimal(c) -> Column:
    """A double as plain decimal text (never an exponent) with all its digits; NaN and infinities by name."""
    def write_out(text):
        plain = once(written_digits(text), lambda d: F.concat(d["sign"], F.when(d["whole"] == "", "0").otherwise(
            F.regexp_replace(d["whole"], r"^0+(?=[0-9])", "")), F.lit("."), F.regexp_replace(d["fraction"], "0+$", "")))
        # Only numbers that Spark writes with an exponent need their digits moved.
        return F.regexp_replace(F.when(text.contains("E"), plain).otherwise(text), r"\.0*$", "")

    return once((F.col(c) if isinstance(c, str) else c).cast("string"), write_out)


def comparison_price_headers(d0, d1) -> tuple[str, str]:
    """Header names of the two price columns: the dates, the end one suffixed when both are equal."""
    start, end = str(d0), str(d1)
    return (start, end if end != start else f"{end}_end")


def export_comparison_csv(comparison: DataFrame, d0, d1, path: str) -> None:
    """Write the comparison as CSV sorted by rank, symbol, name and stake, price columns named after their dates."""
    start_name, end_name = comparison_price_headers(d0, d1)
    text = comparison.orderBy(*COMPARISON_ORDER).select(
        "company_name", "symbol",
        plain_decimal("initial_investment").alias("initial_investment"),
        plain_decimal("start_price").alias(start_name),
        plain_decimal("end_price").alias(end_name),
        plain_decimal("no_shares").alias("no_shares"),
        plain_decimal("current_value").alias("current_value"),
        plain_decimal("change_percentage").alias("change_percentage"),
        F.col("rank").cast("string").alias("rank"),
    )
    text.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_comparison_csv(spark: SparkSession, path: str, d0, d1) -> DataFrame:
    """Read an exported comparison back with the declared types, in the written order."""
    start_name, end_name = comparison_price_headers(d0, d1)
    schema = (
        f"company_name string, symbol string, initial_investment double, `{start_name}` double, "
        f"`{end_name}` double, no_shares double, current_value double, change_percentage double, rank int"
    )
    df = spark.read.schema(schema).options(**_CSV_READ_OPTIONS).csv(path)
    renamed = df.withColumnsRenamed({start_name: "start_price", end_name: "end_price"})
    return renamed.select(*COMPARISON_COLUMNS).orderBy(*COMPARISON_ORDER)


def export_history_csv(store: DataFrame, path: str) -> None:
    """Dump every store row to CSV with a header and no index column; NaN prices are written as ``NaN``."""
    store.select(
        "company_name", "symbol",
        plain_decimal("initial_investment").alias("initial_investment"),
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        plain_decimal("price").alias("price"),
    ).write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a history export back with the store's declared types."""
    return spark.read.schema(PRICE_STORE).options(**_CSV_READ_OPTIONS).csv(path).select(*STORE_COLUMNS)


def _money_text(c) -> Column:
    """Two decimals, no grouping; null prints as ``n/a``."""
    return F.coalesce(F.format_string("%.2f", F.col(c)), F.lit("n/a"))


def _text(c) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("n/a"))


def report_lines(summary: DataFrame) -> DataFrame:
    """The 11 numbered lines of the plain-text report, one row per line (none for an empty summary)."""
    lines = F.array(
        F.lit(REPORT_TITLE),
        F.lit(""),
        F.concat(F.lit("Current date: "), _text("end_date")),
        F.concat(F.lit("Start date: "), _text("start_date")),
        F.lit(""),
        F.concat(F.lit("Greatest relative increase:  "), _text("company_name"), F.lit(" ("), _text("symbol"), F.lit(")")),
        F.concat(F.lit("Growth %:  "), _money_text("change_percentage")),
        F.concat(F.lit("Gross profit: $ "), _money_text("gross_profit"), F.lit(" ")),
        F.lit(""),
        F.concat(F.lit("Initial total investment:  "), _money_text("initial_total")),
        F.concat(F.lit("Current total investment (growth):  "), _money_text("current_total")),
    )
    return summary.select(F.posexplode(lines).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def export_summary_report(summary: DataFrame, path: str) -> DataFrame:
    """Write the report as one UTF-8 text file, lines in order; returns the lines.

    The report is 11 lines, so it is written by a single task.  An empty
    summary writes nothing.
    """
    lines = reliable_checkpoint(report_lines(summary))
    if not lines.isEmpty():
        lines.orderBy("line_no").select("line").coalesce(1).write.mode("overwrite").text(path)
    return lines
