"""Seasonal forecast of category revenue.

Each month's forecast is a weighted mean of the category's past months, adjusted for overall revenue
growth. The same calendar month in earlier years has the highest weight, and neighbouring months
smooth the estimate. Months with no sales at all are treated as outages and excluded.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.calendar import (
    calendar_months_between,
    trailing_window_start,
)
from boardwright.functions.money import zero_fill
from boardwright.operators.joins import in_key_range
from boardwright.operators.sales import category_month_revenue
from boardwright.sources.shares import SalesTables
from boardwright.sources.tables import Source
from boardwright.sources.workspace import materialize

# Decay applied to a past month's weight for each month of seasonal distance from the target.
SEASON_DECAY = 0.3


def forecast_category_revenue(
    spark: SparkSession,
    source: Source,
    learn_until: date = date(2023, 12, 31),
    history: int = 36,
    horizon: int = 3,
) -> DataFrame:
    """Forecast the ``horizon`` months after ``learn_until``, alongside the actual revenue.

    Training uses only the ``history`` months up to ``learn_until``, so comparing ``actual`` with
    ``forecast`` is an out-of-sample backtest for each category.
    """
    sales = SalesTables(spark, source)
    last_train_month = trailing_window_start(learn_until, 1)
    start = trailing_window_start(learn_until, history)
    stop = F.add_months(last_train_month, horizon + 1)
    orders = sales.orders.where(
        (F.col("order_date") >= start) & (F.col("order_date") < stop)
    )
    lines = sales.lines.where(in_key_range(orders, "order_id"))
    monthly_revenue = materialize(
        category_month_revenue(orders, lines, sales.products, sales.categories).select(
            "category_name",
            calendar_months_between(last_train_month, "month").alias("step"),
            zero_fill("revenue").alias("revenue"),
        )
    )
    step, revenue = F.col("step"), F.col("revenue")
    overall_revenue = (
        monthly_revenue.where(step <= 0)
        .groupBy(step)
        .agg(F.sum(revenue).cast("double"))
    )
    totals = {
        month: total for month, total in sorted(overall_revenue.collect()) if total > 0
    }

    forecast_points = []
    for target in range(1, horizon + 1):
        weights = month_weights(totals, target)
        weight = F.get(F.lit([weights.get(-lag, 0.0) for lag in range(history)]), -step)
        forecast_points.append(
            F.struct(
                F.add_months(last_train_month, target).alias("month"),
                zero_fill(F.sum(F.when(step == target, revenue)))
                .cast("double")
                .alias("actual"),
                F.round(F.sum(revenue * weight), 2).alias("forecast"),
            )
        )
    return (
        monthly_revenue.groupBy("category_name")
        .agg(
            F.bool_or(step <= 0).alias("has_history"),
            F.array(*forecast_points).alias("points"),
        )
        .where("has_history")
        .select("category_name", F.inline("points"))
    )


def yearly_growth(totals: Mapping[int, float]) -> float:
    """Return the year-over-year revenue ratio, using only months that have prior-year data."""
    comparable = [month for month in totals if month - 12 in totals]
    if not comparable:
        return 1.0
    return sum(totals[month] for month in comparable) / sum(
        totals[m - 12] for m in comparable
    )


def month_weights(totals: Mapping[int, float], target: int) -> dict[int, float]:
    """Return each past month's growth-adjusted weight in the forecast for month ``target``."""
    growth = yearly_growth(totals)
    seasonal_weights = {
        month: SEASON_DECAY ** min((target - month) % 12, (month - target) % 12)
        for month in totals
    }
    total_weight = sum(seasonal_weights.values())
    return {
        month: weight / total_weight * growth ** ((target - month) / 12)
        for month, weight in seasonal_weights.items()
    }
