"""Detect daily revenue anomalies against a same-weekday baseline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.calendar import in_trailing_months
from boardwright.functions.money import as_double, zero_fill
from boardwright.operators.sales import order_revenue, filter_recent_sales, roll_up
from boardwright.operators.timeseries import explode_series
from boardwright.plans import REPORTING_DATE
from boardwright.sources.shares import SalesTables
from boardwright.sources.tables import Source

BASELINE_WEEKS = 7
_MONTHS_FOR_BASELINE = 2


def daily_revenue_anomalies(
    spark: SparkSession,
    source: Source,
    as_of: date | None = REPORTING_DATE,
    months: int = 12,
    factor: int = 2,
) -> DataFrame:
    """Return days when a country's revenue is more than ``factor`` times above or below baseline.

    The baseline is the median for the same weekday over the previous seven weeks. Each daily total
    is exploded to the seven later dates whose baselines include it, so days without orders are
    also evaluated.
    """
    sales = SalesTables(spark, source)
    orders, lines = filter_recent_sales(
        sales.orders, sales.lines, as_of, months + _MONTHS_FOR_BASELINE
    )
    group_keys = ["ship_country", F.to_date("order_date").alias("day")]
    daily_revenue = roll_up(
        order_revenue(orders, lines, group_keys), ["ship_country", "day"]
    )
    current_revenue, *lagged_revenues = [
        zero_fill(F.sum(F.when(F.col("weeks_ago") == lag_weeks, F.col("revenue"))))
        for lag_weeks in range(BASELINE_WEEKS + 1)
    ]
    median = F.sort_array(F.array(*lagged_revenues))[BASELINE_WEEKS // 2]
    revenue = F.col("revenue")
    baseline = F.col("baseline")
    direction = F.when(revenue > baseline * factor, "high").when(
        revenue * factor < baseline, "low"
    )
    return (
        explode_series(
            daily_revenue, F.sequence(F.lit(0), F.lit(BASELINE_WEEKS)), "weeks_ago"
        )
        .withColumn("day", F.date_add("day", F.col("weeks_ago") * 7))
        .where(in_trailing_months("day", as_of, months))
        .groupBy("ship_country", "day")
        .agg(current_revenue.alias("revenue"), median.alias("baseline"))
        .withColumn("direction", direction)
        .where("baseline > 0 AND direction IS NOT NULL")
        .select(
            "ship_country",
            "day",
            as_double("revenue"),
            as_double("baseline"),
            "direction",
        )
    )
