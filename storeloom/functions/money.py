"""Exact money arithmetic.

Line revenue is ``quantity * unit_price * (1 - discount_percentage / 100)``.
The discount is scaled by a decimal literal so the whole expression stays an
exact decimal (a ``/ 100`` or ``* 0.01`` with a float would turn it into a
double). Sums are rounded once, at the end, half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_PERCENT = Decimal("0.01")
MONEY = "decimal(38,2)"


def line_revenue(quantity: Column | str = "quantity", unit_price: Column | str = "unit_price",
                 discount_percentage: Column | str = "discount_percentage") -> Column:
    """Net revenue of one order line as an exact decimal (scale 6)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    d = F.col(discount_percentage) if isinstance(discount_percentage, str) else discount_percentage
    return q * p * (F.lit(1) - d * F.lit(ONE_PERCENT))


def round_money(c: Column) -> Column:
    """Round to cents, halves away from zero, as ``decimal(38,2)``."""
    return F.round(c, 2).cast(MONEY)
