"""Sort and reshape aggregated results for charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwright.functions.money import zero_fill


def period_order(period_col: str) -> list[Column]:
    """Return sort keys for ``period_col`` ascending, with nulls last."""
    return [F.asc_nulls_last(period_col)]


def measure_order(measure_col: str, tiebreak_col: str) -> list[Column]:
    """Return sort keys: ``measure_col`` descending, then ``tiebreak_col``, nulls last in both."""
    return [F.desc_nulls_last(measure_col), F.asc_nulls_last(tiebreak_col)]


def sort_by_period(df: DataFrame, period_col: str) -> DataFrame:
    """Sort by :func:`period_order`."""
    return df.orderBy(*period_order(period_col))


def sort_by_measure(df: DataFrame, measure_col: str, tiebreak_col: str) -> DataFrame:
    """Sort by :func:`measure_order`."""
    return df.orderBy(*measure_order(measure_col, tiebreak_col))


def build_chart_series(
    points_df: DataFrame, label_col: str, value_col: str, sort_keys: Sequence[Column]
) -> DataFrame:
    """Build a chart series with ``position``, ``label`` and ``value`` columns.

    Null labels become the string ``null`` and null values become 0. Rows are numbered in a single
    partition, so pass only the few rows to plot, and rank large tables with ``add_running_totals``.
    """
    return points_df.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("position"),
        F.coalesce(F.col(label_col).cast("string"), F.lit("null")).alias("label"),
        zero_fill(value_col).alias("value"),
    )
