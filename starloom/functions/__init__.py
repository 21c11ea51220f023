"""Scalar column expressions: calendar parts, month names, date shifts and exact money."""

from starloom.functions.dates import (
    MONTH_NAMES,
    OPEN_END,
    OPEN_END_2099,
    as_date,
    at_midnight,
    case_map,
    date_parts,
    date_shift,
    day_of,
    month_name,
    month_name_case,
    ntz,
)
from starloom.functions.money import AMOUNT_TYPE, MONEY_TYPE, actual_unit_price, exact_sum

__all__ = [
    "AMOUNT_TYPE",
    "MONEY_TYPE",
    "MONTH_NAMES",
    "OPEN_END",
    "OPEN_END_2099",
    "actual_unit_price",
    "as_date",
    "at_midnight",
    "case_map",
    "date_parts",
    "date_shift",
    "day_of",
    "exact_sum",
    "month_name",
    "month_name_case",
    "ntz",
]
