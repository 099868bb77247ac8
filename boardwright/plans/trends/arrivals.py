"""Track metrics by load date. An order and line pair counts once both rows have been loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwright.functions.calendar import truncate_to_month, calendar_months_between
from boardwright.functions.money import as_double
from boardwright.operators.dashboard import kpi_columns
from boardwright.operators.sales import (
    join_order_lines,
    count_order_copies,
    order_month,
    revenue_by,
    roll_up,
    apply_weight,
)
from boardwright.operators.timeseries import explode_series
from boardwright.sources.shares import SalesTables
from boardwright.sources.tables import Source


def kpi_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the dashboard KPIs as of the end of each past day.

    Each order and country is counted on the day it first appears, so distinct counts become
    running sums. The window for those sums has only one row per day.
    """
    sales = SalesTables(spark, source)
    country_window = Window.partitionBy("ship_country").orderBy("day")
    day_window = Window.orderBy("day")
    days_unchanged = F.coalesce(
        F.datediff(F.lead("day").over(day_window), "day") - 1, F.lit(0)
    )
    running_totals = (
        _compute_daily_increments(sales.orders, sales.lines)
        .withColumn("is_new", F.row_number().over(country_window) == 1)
        .groupBy("day")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("orders").alias("total_orders"),
            F.count(F.when(F.col("is_new"), F.col("ship_country"))).alias("countries"),
        )
        .withColumns(
            {
                name: F.sum(name).over(day_window)
                for name in ("revenue", "total_orders", "countries")
            }
        )
        .withColumn("days_unchanged", days_unchanged)
    )
    return explode_series(
        running_totals, F.sequence(F.lit(0), "days_unchanged"), "offset"
    ).select(F.date_add("day", "offset").alias("day"), *kpi_columns(), "countries")


def revenue_restatements(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue restatements caused by late-arriving rows.

    This shows how long a month's revenue takes to stabilize. For each order ``month`` and delay in
    ``months_late``, the result has the ``added_revenue`` and the cumulative ``stated_revenue`` that
    the dashboard showed at that point.
    """
    sales = SalesTables(spark, source)
    dated_orders = sales.orders.where(F.col("order_date").isNotNull())
    load_month = truncate_to_month("loaded_at")
    order_lines = join_order_lines(
        count_order_copies(
            dated_orders, [order_month(), load_month.alias("order_loaded")]
        ),
        revenue_by(sales.lines, ["order_id", load_month.alias("line_loaded")]),
    )
    months_late = calendar_months_between(
        "month", F.greatest("month", "order_loaded", "line_loaded")
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("month").orderBy("months_late")
    )
    return (
        roll_up(
            apply_weight(order_lines, "copies"),
            ["month", months_late.alias("months_late")],
        )
        .withColumns(
            {"added_revenue": F.col("revenue"), "stated_revenue": cumulative_revenue}
        )
        .select(
            "month",
            "months_late",
            "lines",
            as_double("added_revenue"),
            as_double("stated_revenue"),
        )
    )


def _compute_daily_increments(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute incremental ``revenue`` and ``orders`` per ``day`` and country.

    Each order's rows and lines are processed in load order, and each is multiplied by the other
    side's running sum. This is linear in the number of rows, whereas a join would be quadratic for
    an order that is resent many times.
    """
    day = F.to_date("loaded_at").alias("day")
    arrivals = count_order_copies(orders, [day, "ship_country"]).unionByName(
        revenue_by(lines, ["order_id", day]), allowMissingColumns=True
    )
    order_window = Window.partitionBy("order_id").orderBy(
        "day", "ship_country", "copies"
    )
    running_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_order_day, first_line_day = (
        F.min(F.when(F.col(count_col).isNotNull(), F.col("day"))).over(full_window)
        for count_col in ("copies", "lines")
    )
    revenue_delta = F.coalesce(
        F.col("copies") * F.sum("revenue").over(running_window),
        F.col("revenue") * F.sum("copies").over(running_window),
    )
    return (
        arrivals.where(F.col("order_id").isNotNull())
        .select(
            F.greatest("day", first_order_day, first_line_day).alias("day"),
            "ship_country",
            revenue_delta.alias("revenue"),
            (F.row_number().over(order_window) == 1).alias("is_first"),
            (first_order_day.isNotNull() & first_line_day.isNotNull()).alias(
                "is_paired"
            ),
        )
        .where("is_paired")
        .groupBy("day", "ship_country")
        .agg(F.sum("revenue").alias("revenue"), F.count_if("is_first").alias("orders"))
    )
