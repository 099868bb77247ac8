"""Exact decimal arithmetic for monetary amounts.

Amounts stay decimals until the final projection, so results don't depend on row order or
partitioning. Each value is rounded only once, half away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

THOUSAND = 1_000
MILLION = 1_000_000


def line_revenue(
    price_col: str = "unit_price",
    quantity_col: str = "quantity",
    discount_col: str = "discount",
) -> Column:
    """Compute an order line's revenue after discount; null if any input is null."""
    return F.col(price_col) * F.col(quantity_col) * (1 - F.col(discount_col))


def zero_fill(value: Column | str) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(value, F.lit(0))


def as_double(name: str) -> Column:
    """Cast the decimal column ``name`` to double for reporting, replacing nulls with 0."""
    return zero_fill(name).cast("double").alias(name)


def scale_and_round(amount: Column | str, unit: int = 1, places: int = 0) -> Column:
    """Divide a decimal amount by ``unit``, a power of ten, rounding to ``places``.

    Rounding is applied first, because scaling a high-precision decimal would cause double rounding.
    """
    exponent = len(str(unit)) - 1
    if unit != 10**exponent:
        raise ValueError(f"unit must be a power of ten, not {unit}")
    scaled = F.round(amount, places - exponent) * F.lit(Decimal(1).scaleb(-exponent))
    return scaled.cast(f"decimal(38,{places})")


def rounded_mean(amount: Column, count: Column, places: int = 2) -> Column:
    """Divide a decimal amount by ``count`` and round to ``places``; null if ``count`` is 0.

    Spark rounds a high-precision quotient to six places, which can make 0.0049996 round up twice.
    Subtracting the remainder first truncates the quotient to ``places + 1`` decimals instead.
    """
    divisor = F.nullif(count, F.lit(0))
    step = divisor * F.lit(Decimal(1).scaleb(-places - 1))
    return F.round((amount - amount % step) / divisor, places)
