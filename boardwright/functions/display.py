"""Locale-independent number formatting for dashboard tiles and charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boardwright.functions.money import MILLION, THOUSAND, scale_and_round, zero_fill


def format_dollars(amount: Column, suffix: str = "") -> Column:
    """Format a decimal at full scale with a ``$`` prefix and optional suffix, e.g. ``$1.50M``."""
    return F.concat(F.lit("$"), amount.cast("string"), F.lit(suffix))


def format_currency(amount: Column | str) -> Column:
    """Format an amount compactly: ``$1.5M``, ``$12K`` or ``$12.5``. Null becomes ``$0``.

    The unit is chosen before scaling, and negative amounts are never abbreviated.
    """
    value = zero_fill(amount).cast("decimal(38,2)")
    trimmed = F.rtrim(F.rtrim(format_dollars(value), F.lit("0")), F.lit("."))
    return (
        F.when(
            value >= MILLION, format_dollars(scale_and_round(value, MILLION, 1), "M")
        )
        .when(
            value >= THOUSAND, format_dollars(scale_and_round(value, THOUSAND, 0), "K")
        )
        .otherwise(trimmed)
    )


def format_count(count: Column | str, grouped: bool = True) -> Column:
    """Format a count, with thousands separators if ``grouped``. Null becomes ``0``."""
    value = zero_fill(count)
    return F.format_number(value, 0) if grouped else value.cast("string")
