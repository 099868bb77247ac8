"""KPIs and their display text, per country and per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.display import format_count, format_currency
from boardwright.functions.money import as_double, scale_and_round, zero_fill
from boardwright.operators.dashboard import kpi_columns
from boardwright.operators.joins import lookup_join
from boardwright.operators.sales import order_revenue, revenue_by
from boardwright.sources.shares import SalesTables
from boardwright.sources.tables import Source


def country_kpi_tiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, order count and average order value per country, as numbers and tile text.

    This is the dashboard's top row for each ``ship_country``. An order recorded with two
    countries is counted in both.
    """
    sales = SalesTables(spark, source)
    return (
        order_revenue(sales.orders, sales.lines, ["ship_country"])
        .groupBy("ship_country")
        .agg(F.sum("revenue").alias("revenue"), F.count("*").alias("total_orders"))
        .select("ship_country", *kpi_columns())
        .withColumns(
            {
                "revenue_text": format_currency("total_revenue"),
                "orders_text": format_count("total_orders"),
                "average_text": format_currency("avg_order_value"),
            }
        )
    )


def order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return every order row with its line count and revenue, including orders without lines.

    This is the order-level drill-down for the tiles. Duplicate order rows are preserved.
    ``revenue`` is rounded to cents, and ``display`` is its abbreviated display text.
    """
    sales = SalesTables(spark, source)
    revenue_per_order = revenue_by(sales.lines, ["order_id"]).withColumn(
        "revenue", scale_and_round("revenue", places=2)
    )
    return lookup_join(sales.orders, revenue_per_order, ["order_id"]).select(
        "order_id",
        "order_date",
        "ship_country",
        zero_fill("lines").alias("lines"),
        as_double("revenue"),
        format_currency("revenue").alias("display"),
    )
