"""Expressions over vendor quote requests and responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricebook.functions.money import NUMBER_PATTERN, decimal_text_to_money, once, strip_space

# Only the first result's close is read; as text, so its written digits survive.
RESPONSE_BODY_SCHEMA = "array<struct<results:array<struct<c:string>>>>"
BAR_BODY_SCHEMA = "array<struct<results:array<struct<o:string,h:string,l:string,c:string,v:string>>>>"

# Strict JSON: no single quotes and no NaN/Infinity tokens.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# Path of the vendor's daily aggregate endpoint; host, query string and key are added by the transport.
REQUEST_PATH_FORMAT = "/v2/aggs/ticker/%s/range/1/day/%s/%s"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_result(body, schema: str) -> Column:
    """The body's first result, or null when the body is not valid JSON or has none."""
    # Read as the only element of an array: text after the body's end then makes the whole invalid.
    parsed = F.from_json(F.concat(F.lit("["), _col(body), F.lit("]")), schema, _STRICT_JSON)
    return once(parsed, lambda p: F.when(F.size(p) == 1, F.get(F.get(p, 0)["results"], 0)))


def close_from_body(body) -> Column:
    """The first result's close rounded to cents (halves away from zero, on the written digits).

    ``c`` may be a JSON number or a string holding a decimal number; surrounding
    spaces are ignored.  Null bodies, HTML pages, cut-off JSON, a missing or
    empty ``results`` array and a non-numeric ``c`` all give null.
    """
    return decimal_text_to_money(first_result(body, RESPONSE_BODY_SCHEMA)["c"])


def bar_from_body(body) -> Column:
    """The first result's ``open``, ``high``, ``low`` and ``close``, read like ``close_from_body``, and its ``volume``, unrounded."""
    volume = lambda text: F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return once(first_result(body, BAR_BODY_SCHEMA), lambda r: F.struct(
        *[decimal_text_to_money(r[name[0]]).alias(name) for name in ("open", "high", "low", "close")],
        once(strip_space(r["v"]), volume).alias("volume")))


def request_path(symbol, date) -> Column:
    """``/v2/aggs/ticker/{symbol}/range/1/day/{date}/{date}`` with an ISO date and the ticker verbatim."""
    day = F.date_format(_col(date), "yyyy-MM-dd")
    return F.format_string(REQUEST_PATH_FORMAT, _col(symbol), day, day)
