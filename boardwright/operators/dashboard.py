"""Build the sales dashboard panels: KPI tiles, monthly line chart and category bar chart."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwright.functions.calendar import in_trailing_months, month_labels
from boardwright.functions.display import format_dollars, format_count, format_currency
from boardwright.functions.money import (
    MILLION,
    rounded_mean,
    scale_and_round,
    zero_fill,
)
from boardwright.operators.charts import (
    build_chart_series,
    measure_order,
    period_order,
    sort_by_measure,
    sort_by_period,
)
from boardwright.operators.sales import (
    category_totals,
    is_first_of_order,
    order_month,
    order_revenue,
    revenue_by,
    roll_up,
)
from boardwright.operators.timeseries import join_spine, month_spine


def distinct_counts(columns: Mapping[str, Column | str]) -> list[Column]:
    """Build exact counts of the distinct non-null values in ``columns``, each aliased to its key."""
    return [F.count_distinct(column).alias(name) for name, column in columns.items()]


def avg_order_value(order_count_col: str = "total_orders") -> Column:
    """Divide unrounded ``revenue`` by the order count (not the line count) and round to cents."""
    return (
        rounded_mean(F.col("revenue"), F.col(order_count_col))
        .cast("double")
        .alias("avg_order_value")
    )


def kpi_columns(order_count_col: str = "total_orders") -> list[Column]:
    """Return ``total_revenue``, the order count and ``avg_order_value`` from exact ``revenue``."""
    total_revenue = scale_and_round("revenue").cast("double").alias("total_revenue")
    return [total_revenue, F.col(order_count_col), avg_order_value(order_count_col)]


def revenue_in_millions(places: int) -> Column:
    """Convert exact ``revenue`` to millions as ``revenue_m``, rounded to ``places`` decimals."""
    return scale_and_round("revenue", MILLION, places).cast("double").alias("revenue_m")


def sales_kpis(orders_df: DataFrame, order_lines_df: DataFrame) -> DataFrame:
    """Compute a single row of all-time KPIs over orders that have at least one line."""
    order_totals_df = order_revenue(
        orders_df, order_lines_df, ["ship_country"]
    ).withColumn("total_orders", is_first_of_order(["ship_country"]).cast("bigint"))
    return compute_overall_kpis(aggregate_by_country(order_totals_df))


def aggregate_by_country(subtotals_df: DataFrame) -> DataFrame:
    """Sum ``revenue`` and ``total_orders`` by country. The input must count each order once."""
    return subtotals_df.groupBy("ship_country").agg(*_revenue_and_order_sums())


def compute_overall_kpis(country_totals_df: DataFrame) -> DataFrame:
    """Compute all-time KPIs from the output of :func:`aggregate_by_country`."""
    totals_df = country_totals_df.agg(
        *_revenue_and_order_sums(), F.count("ship_country").alias("countries")
    )
    return totals_df.select(*kpi_columns(), "countries")


def monthly_revenue(
    orders_df: DataFrame,
    order_lines_df: DataFrame,
    as_of: date | None = None,
    months: int = 12,
) -> DataFrame:
    """Compute revenue in millions for the trailing ``months`` up to ``as_of`` (default today)."""
    recent_orders_df = orders_df.where(in_trailing_months("order_date", as_of, months))
    monthly_totals_df = roll_up(
        order_revenue(recent_orders_df, order_lines_df, [order_month()]), ["month"]
    )
    return build_monthly_series(monthly_totals_df, as_of, months)


def build_monthly_series(
    monthly_totals_df: DataFrame, as_of: date | None = None, months: int = 12
) -> DataFrame:
    """Build the labelled trailing series from exact monthly totals, zero-filling missing months."""
    spine_df = month_spine(monthly_totals_df.sparkSession, as_of, months)
    filled_df = join_spine(spine_df, monthly_totals_df).withColumn(
        "revenue", zero_fill("revenue")
    )
    return sort_by_period(
        filled_df.select(*month_labels("month"), revenue_in_millions(2)), "month"
    )


def category_revenue(
    order_lines_df: DataFrame, products_df: DataFrame, categories_df: DataFrame
) -> DataFrame:
    """Compute all-time revenue in millions by category name, descending, without joining orders."""
    totals_df = category_totals(
        revenue_by(order_lines_df, ["product_id"]), products_df, categories_df
    )
    revenue_df = totals_df.select("category_name", revenue_in_millions(1))
    return sort_by_measure(revenue_df, "revenue_m", "category_name")


def build_dashboard_panels(
    kpis_df: DataFrame, monthly_revenue_df: DataFrame, category_revenue_df: DataFrame
) -> DataFrame:
    """Union the three panels into one DataFrame with a row per tile or chart point."""
    line_chart_df = build_chart_series(
        monthly_revenue_df, "label", "revenue_m", period_order("month")
    )
    bar_chart_df = build_chart_series(
        category_revenue_df,
        "category_name",
        "revenue_m",
        measure_order("revenue_m", "category_name"),
    )
    return (
        _build_kpi_tiles(kpis_df)
        .unionByName(_build_chart_panel("monthly", line_chart_df, places=2))
        .unionByName(_build_chart_panel("category", bar_chart_df, places=1))
    )


def _revenue_and_order_sums() -> list[Column]:
    order_count = zero_fill(F.sum("total_orders"))
    return [F.sum("revenue").alias("revenue"), order_count.alias("total_orders")]


def _build_kpi_tiles(kpis_df: DataFrame) -> DataFrame:
    tiles = [
        ("Total Revenue", "total_revenue", format_currency("total_revenue")),
        ("Total Orders", "total_orders", format_count("total_orders")),
        ("Avg Order Value", "avg_order_value", format_currency("avg_order_value")),
        ("Countries", "countries", format_count("countries", grouped=False)),
    ]
    tile_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(label).alias("label"),
            zero_fill(kpi_col).cast("double").alias("value"),
            display.alias("display"),
        )
        for position, (label, kpi_col, display) in enumerate(tiles, start=1)
    ]
    return kpis_df.select(F.lit("kpi").alias("panel"), F.inline(F.array(*tile_structs)))


def _build_chart_panel(panel_name: str, points_df: DataFrame, places: int) -> DataFrame:
    display = format_dollars(F.col("value").cast(f"decimal(38,{places})"), "M")
    return points_df.select(
        F.lit(panel_name).alias("panel"), "*", display.alias("display")
    )
