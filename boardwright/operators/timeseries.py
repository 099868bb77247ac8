"""Gap-free time series. Aggregate first, then fill gaps by joining to a date spine."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.calendar import truncate_to_month, trailing_months


def explode_series(
    rows: DataFrame, series: Column | str, name: str = "month"
) -> DataFrame:
    """Explode the ``series`` array into column ``name``, producing one row per element."""
    return rows.withColumn(name, F.explode(series))


def month_spine(
    spark: SparkSession, as_of: date | None = None, months: int = 12
) -> DataFrame:
    """Build a date spine with one row per trailing ``month``."""
    single_row_df = spark.range(1, numPartitions=1)
    return explode_series(single_row_df, trailing_months(as_of, months)).select("month")


def join_spine(
    spine: DataFrame, rows: DataFrame, date_column: str = "month"
) -> DataFrame:
    """Left join ``rows`` onto the spine by the month of ``date_column``, keeping empty months.

    Pass monthly aggregates: raw rows would all be shuffled onto about a dozen join keys.
    """
    return spine.join(
        rows.withColumn("month", truncate_to_month(date_column)), "month", "left"
    )
