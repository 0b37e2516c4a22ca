"""Rounding and cleaning of money columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or scientific number; no grouping separators, no NaN or infinity words.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# At most 17 digits before the point and 20 after it, without an exponent.
SHORT_NUMBER_PATTERN = r"^[+-]?[0-9]{1,17}(\.[0-9]{0,20})?$"
_NUMBER_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"
# A double has at most 309 digits before the point and 1074 after it.
_MOST_SHIFTED = 1100


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_money(c) -> Column:
    """Round a double to cents, halves away from zero.

    Spark rounds a double through its shortest decimal form, so 2.675 becomes
    2.68 as written, not 2.67 as stored in binary.
    """
    return F.round(_col(c), 2)


def nan_to_null(c) -> Column:
    """NaN becomes null; every other value, null included, is kept."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def strip_space(text) -> Column:
    """Text without white space of any kind at either end."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def once(value, use) -> Column:
    """``use(value)``, with ``value`` computed a single time however often ``use`` names it.

    Naming a column expression twice writes it into the plan twice.  A lambda's argument is a value instead.
    """
    return F.get(F.transform(F.array(value), use), 0)


def written_digits(number) -> Column:
    """A number's text as a struct of its ``sign``, the digits before the point (``whole``) and after it (``fraction``).

    The exponent is written out and no digit is lost.  The text must match ``NUMBER_PATTERN``.
    """
    names = ("sign", "whole", "fraction", "exponent")
    parts = F.struct(*[F.regexp_extract(_col(number), _NUMBER_PARTS, k).alias(name) for k, name in enumerate(names, 1)])

    def place_point(p):
        shift = F.coalesce(p["exponent"].try_cast("int"), F.when(p["exponent"].startswith("-"), F.lit(-_MOST_SHIFTED)), F.lit(0))
        point = F.length(p["whole"]) + F.greatest(F.lit(-_MOST_SHIFTED), F.least(F.lit(_MOST_SHIFTED), shift))
        return F.struct(p["sign"].alias("sign"), F.concat(p["whole"], p["fraction"]).alias("digits"), point.alias("point"))

    def fill_with_zeros(p):
        zeros = F.repeat(F.lit("0"), F.greatest(-p["point"], F.lit(0)))
        point = F.greatest(p["point"], F.lit(0))
        digits = F.concat(zeros, F.rpad(p["digits"], F.greatest(F.length(p["digits"]), point), "0"))
        return F.struct(p["sign"].alias("sign"), digits.alias("digits"), point.alias("point"))

    def split(p):
        return F.struct(p["sign"].alias("sign"), F.substring(p["digits"], F.lit(1), p["point"]).alias("whole"),
                        F.substring(p["digits"], p["point"] + 1, F.length(p["digits"])).alias("fraction"))

    return once(once(once(parts, place_point), fill_with_zeros), split)


def decimal_text_to_money(text) -> Column:
    """Text holding a decimal (or scientific) number, white space around it ignored, rounded to cents.

    The rounding is decimal, halves away from zero, on the digits as written:
    only the third one after the point decides.  Anything that is not a number
    (empty text, ``NaN``, ``n/a``, thousands separators) gives null.
    """
    def exact(number):
        cents = once(written_digits(number), lambda d: F.round(F.concat(
            d["sign"], F.lit("0"), d["whole"], F.lit("."), F.rpad(F.substring(d["fraction"], 1, 3), 3, "0")
        ).try_cast("decimal(38,3)"), 2).cast("double"))
        # A number with more digits than a decimal holds has no cents as a double either.
        return F.coalesce(cents, number.try_cast("double"))

    def money(number):
        # Nearly every price is short: a decimal then holds all its digits and needs no further look at them.
        short = F.round(number.try_cast("decimal(38,20)"), 2).cast("double")
        return F.when(number.rlike(SHORT_NUMBER_PATTERN), short).when(number.rlike(NUMBER_PATTERN), exact(number))

    return once(strip_space(text), money)
