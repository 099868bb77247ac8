"""Gap-free monthly series for the whole business, countries, products and categories."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwright.functions.calendar import (
    in_trailing_months,
    month_labels,
    month_series,
    trailing_months,
)
from boardwright.functions.money import as_double, line_revenue, zero_fill
from boardwright.operators.dashboard import avg_order_value, distinct_counts
from boardwright.operators.sales import (
    category_month_revenue,
    is_first_of_order,
    join_order_lines,
    count_order_copies,
    order_month,
    order_revenue,
    filter_recent_sales,
    roll_up,
)
from boardwright.operators.timeseries import join_spine, month_spine, explode_series
from boardwright.plans import REPORTING_DATE
from boardwright.sources.shares import SalesTables
from boardwright.sources.tables import Source


def monthly_kpis(
    spark: SparkSession,
    source: Source,
    as_of: date | None = REPORTING_DATE,
    months: int = 12,
) -> DataFrame:
    """Return the KPIs and the number of orders without lines for each trailing month.

    ``empty_orders`` identifies months with missing order lines. A month without sales has zero
    totals and a null average. An order dated in two months is counted in both.
    """
    sales = SalesTables(spark, source)
    orders, lines = filter_recent_sales(sales.orders, sales.lines, as_of, months)
    has_lines = F.col("lines").isNotNull()
    monthly_totals = (
        order_revenue(orders, lines, [order_month(), "ship_country"], keep_empty=True)
        .withColumn("counts", is_first_of_order(["ship_country"], per=["month"]))
        .groupBy("month")
        .agg(
            F.count_if(F.col("counts") & has_lines).alias("orders"),
            F.count(F.when(F.col("counts") & ~has_lines, F.col("order_id"))).alias(
                "empty_orders"
            ),
            *distinct_counts({"countries": F.when(has_lines, F.col("ship_country"))}),
            F.sum("revenue").alias("revenue"),
        )
    )
    count_cols = ("orders", "empty_orders", "countries")
    return (
        join_spine(month_spine(spark, as_of, months), monthly_totals)
        .withColumns({name: zero_fill(name) for name in (*count_cols, "revenue")})
        .select("month", *count_cols, as_double("revenue"), avg_order_value("orders"))
    )


def country_month_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return each country's monthly and cumulative revenue, from its first order to its last.

    Months without sales are zero-filled so that charts don't interpolate across them. Orders
    without lines still extend a country's date range.
    """
    sales = SalesTables(spark, source)
    dated_orders = sales.orders.where(F.col("order_date").isNotNull())
    order_totals = order_revenue(
        dated_orders, sales.lines, ["ship_country", order_month()], keep_empty=True
    )
    window = Window.partitionBy("ship_country").orderBy("month")
    range_end = F.coalesce(F.add_months(F.lead("month").over(window), -1), "month")
    month_ranges = roll_up(order_totals, ["ship_country", "month"]).withColumns(
        {"last_month": range_end, "running_revenue": F.sum("revenue").over(window)}
    )
    return (
        explode_series(month_ranges, month_series("month", "last_month"), "shown")
        .withColumn(
            "revenue", F.when(F.col("shown") == F.col("month"), F.col("revenue"))
        )
        .select(
            "ship_country",
            *month_labels("shown"),
            as_double("revenue"),
            as_double("running_revenue"),
        )
    )


def product_monthly_revenue(
    spark: SparkSession,
    source: Source,
    as_of: date | None = REPORTING_DATE,
    months: int = 12,
) -> DataFrame:
    """Return units and revenue for every catalogue product in each trailing month.

    Each product gets exactly ``months`` rows, even if it is duplicated in the catalogue. Months
    without sales are included to show which products have stopped selling.
    """
    sales = SalesTables(spark, source)
    orders, lines = filter_recent_sales(sales.orders, sales.lines, as_of, months)
    product_sales = (
        join_order_lines(count_order_copies(orders, [order_month()]), lines)
        .groupBy("product_id", "month")
        .agg(
            F.sum(F.col("quantity").cast("bigint") * F.col("copies")).alias("units"),
            F.sum(line_revenue() * F.col("copies")).alias("revenue"),
        )
        .groupBy("product_id")
        .agg(_collect_monthly_map(F.struct("units", "revenue")))
    )
    product_ids = sales.products.select("product_id").dropna().distinct()
    return (
        explode_series(
            product_ids.join(product_sales, "product_id", "left"),
            trailing_months(as_of, months),
        )
        .select(
            "product_id", "month", F.try_element_at("by_month", "month").alias("sold")
        )
        .select("product_id", "month", "sold.*")
        .select(
            "product_id",
            "month",
            zero_fill("units").alias("units"),
            as_double("revenue"),
        )
    )


def category_revenue_growth(
    spark: SparkSession,
    source: Source,
    as_of: date | None = REPORTING_DATE,
    months: int = 12,
) -> DataFrame:
    """Return each category's monthly revenue, year-over-year growth and rolling 12-month total.

    Both derived metrics remove seasonality. ``growth`` is a fraction of ``prior_year``, and is null
    unless ``prior_year`` is positive.
    """
    sales = SalesTables(spark, source)
    category_revenue = (
        category_month_revenue(
            sales.orders, sales.lines, sales.products, sales.categories
        )
        .groupBy("category_name")
        .agg(_collect_monthly_map(F.col("revenue")))
    )
    window = Window.partitionBy("category_name").orderBy("month")
    yoy_change = (F.col("revenue") - F.col("prior_year")).cast("double")
    return (
        explode_series(category_revenue, trailing_months(as_of, months + 12))
        .withColumn("revenue", zero_fill(F.try_element_at("by_month", "month")))
        .withColumns(
            {
                "prior_year": F.lag("revenue", 12).over(window),
                "rolling_revenue": F.sum("revenue").over(window.rowsBetween(-11, 0)),
            }
        )
        .where(in_trailing_months("month", as_of, months))
        .select(
            "category_name",
            "month",
            as_double("revenue"),
            as_double("prior_year"),
            F.when(F.col("prior_year") > 0, yoy_change / F.col("prior_year")).alias(
                "growth"
            ),
            as_double("rolling_revenue"),
        )
    )


def _collect_monthly_map(value: Column) -> Column:
    """Collect a group's totals into a map keyed by month, so the month count bounds its size."""
    entry = F.when(F.col("month").isNotNull(), F.struct("month", value))
    return F.map_from_entries(F.collect_list(entry)).alias("by_month")
