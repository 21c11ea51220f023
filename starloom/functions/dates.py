"""Date expressions of the warehouse: calendar parts, month names and date arithmetic.

All are JVM-side `Column` expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first; the first draft of the order-date dimension spells them out with a CASE.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# The open end of a current dimension version, and the older open end some reloads still use.
OPEN_END = dt.datetime(9999, 12, 31)
OPEN_END_2099 = dt.datetime(2099, 12, 31)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(ts: Column | str) -> Column:
    """The calendar day of a timestamp (its date part)."""
    return F.to_date(_col(ts))


def date_parts(d: Column | str) -> dict[str, Column]:
    """Year, month number and day of month of a date or timestamp."""
    d = _col(d)
    return {"year": F.year(d), "month_number": F.month(d), "day_of_month": F.dayofmonth(d)}


def month_name(d: Column | str) -> Column:
    """Full English month name of a date ('September', not 'Sep')."""
    return F.date_format(_col(d), "MMMM")


def case_map(c: Column | str, mapping: dict, otherwise: Column | None = None) -> Column:
    """A simple CASE: each key maps to its value, anything else to NULL (or to `otherwise`)."""
    c = _col(c)
    expr = None
    for key, value in mapping.items():
        expr = F.when(c == F.lit(key), F.lit(value)) if expr is None else expr.when(c == F.lit(key), F.lit(value))
    if expr is None:
        return F.lit(None) if otherwise is None else otherwise
    return expr if otherwise is None else expr.otherwise(otherwise)


def month_name_case(month_number: Column | str) -> Column:
    """Month number to English name by CASE; numbers outside 1..12 give NULL."""
    return case_map(month_number, {i + 1: name for i, name in enumerate(MONTH_NAMES)})


def date_shift(d: Column | str, unit: str, n: int) -> Column:
    """Shift a date or timestamp by `n` years, months, days or hours.

    Hours are added to a zone-less timestamp, so the result never picks up the session time zone.
    """
    d = _col(d)
    unit = unit.lower()
    if unit in ("year", "years", "yy", "yyyy"):
        return F.add_months(d, 12 * n)
    if unit in ("month", "months", "mm"):
        return F.add_months(d, n)
    if unit in ("day", "days", "dd", "d"):
        return F.date_add(d, n)
    if unit in ("hour", "hours", "hh"):
        return d.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(n))
    raise ValueError(f"unsupported unit {unit!r}")


def ntz(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, built from its text so no session or machine time zone can shift it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def literal(value, dtype) -> Column:
    """A typed literal; wall-clock timestamps go through `ntz` so they keep their face value."""
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        return ntz(value).cast(dtype)
    return F.lit(value).cast(dtype)


def at_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
