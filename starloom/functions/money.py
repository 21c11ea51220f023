"""Exact money arithmetic on decimals; nothing goes through floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(19,4)"
AMOUNT_TYPE = "decimal(38,6)"


def actual_unit_price(price: Column | str, rate: Column | str) -> Column:
    """`price * (1 - rate)` as four-decimal money, rounded half up.

    The discount column holds a rate of four decimals, not an amount. With as narrow a factor the product keeps all its
    eight decimals, so that it is rounded only once.
    """
    price = F.col(price) if isinstance(price, str) else price
    rate = F.col(rate) if isinstance(rate, str) else rate
    return F.round(price * (F.lit(1).cast("decimal(1,0)") - rate).cast("decimal(10,4)"), 4).cast(MONEY_TYPE)


def exact_sum(c: Column | str) -> Column:
    """Sum of a money or amount column kept at decimal(38,6)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(AMOUNT_TYPE)).cast(AMOUNT_TYPE)
