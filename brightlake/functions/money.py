"""Exact decimal money arithmetic for sale lines.

Spark's decimal arithmetic is exact at these precisions: quantity x price x
(100 - discount) / 100 is a decimal(34,8) with no rounding, and a cast to
decimal(14,2) rounds half away from zero (and fails on overflow under ANSI
mode rather than producing null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(14, 2)
EXACT = DecimalType(34, 8)
TOTAL = DecimalType(24, 2)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gross_amount(quantity, unit_price) -> Column:
    """quantity x unit_price rounded to cents."""
    return (_c(quantity) * _c(unit_price)).cast(AMOUNT)


def net_amount(quantity, unit_price, discount_percent) -> Column:
    """quantity x unit_price x (100 - discount) / 100, computed exactly, rounded to cents."""
    return (_c(quantity) * _c(unit_price) * (F.lit(100) - _c(discount_percent)) / F.lit(100)).cast(AMOUNT)


def exact_net_amount(quantity, unit_price, discount_percent) -> Column:
    """quantity x unit_price x (1 - discount / 100) with no rounding, as decimal(34,8)."""
    return (_c(quantity) * _c(unit_price) * (F.lit(1) - _c(discount_percent) / F.lit(100))).cast(EXACT)
