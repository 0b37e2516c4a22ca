"""Column expressions: money rounding, vendor JSON parsing, request paths and lookback dates."""

from pricebook.functions.dates import lookback_dates, lookback_end, lookback_start
from pricebook.functions.measures import change_percentage, current_value, fractional_shares
from pricebook.functions.money import decimal_text_to_money, nan_to_null, round_money
from pricebook.functions.quotes import close_from_body, request_path

__all__ = [
    "change_percentage",
    "current_value",
    "fractional_shares",
    "close_from_body",
    "decimal_text_to_money",
    "lookback_dates",
    "lookback_end",
    "lookback_start",
    "nan_to_null",
    "request_path",
    "round_money",
]
