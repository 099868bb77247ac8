"""Product revenue rankings and order value percentiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.money import as_double, line_revenue, zero_fill
from boardwright.operators.ordered import add_running_totals, top_n_per_group
from boardwright.operators.sales import (
    join_order_lines,
    count_order_copies,
    order_revenue,
    revenue_by,
)
from boardwright.sources.shares import SalesTables
from boardwright.sources.tables import Source

PERCENTILES = (50, 90, 99)


def product_revenue_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all sold products by revenue, with their cumulative share of the total.

    ``position`` has no gaps, and ties are broken by ascending id. ``running_share`` is the fraction
    of total revenue up to that position; it can exceed 1 if later products have negative revenue.
    """
    lines = SalesTables(spark, source).lines.where(F.col("product_id").isNotNull())
    product_totals = revenue_by(lines, ["product_id"]).select(
        "product_id", zero_fill("revenue").alias("revenue")
    )
    running_share = F.try_divide(
        F.col("running_revenue").cast("double"), "group_revenue"
    )
    return add_running_totals(
        product_totals, [], _revenue_rank_order(), ["revenue"]
    ).select(
        "product_id",
        as_double("revenue"),
        "position",
        running_share.alias("running_share"),
    )


def top_products_by_country(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return each country's top products by revenue, with their names.

    Each country has up to ``limit`` rows, and ties are broken by ascending id. Products missing
    from the products table are still ranked, with a null name.
    """
    sales = SalesTables(spark, source)
    valid_lines = sales.lines.dropna(
        subset=["product_id", "unit_price", "quantity", "discount"]
    )
    totals = (
        join_order_lines(
            count_order_copies(sales.orders, ["ship_country"]), valid_lines
        )
        .groupBy("ship_country", "product_id")
        .agg(F.sum(line_revenue() * F.col("copies")).alias("revenue"))
    )
    names = sales.products.groupBy("product_id").agg(
        F.min("product_name").alias("product_name")
    )
    return (
        top_n_per_group(totals, ["ship_country"], _revenue_rank_order(), limit)
        .join(names, "product_id", "left")
        .select(
            "ship_country",
            "position",
            "product_id",
            "product_name",
            as_double("revenue"),
        )
    )


def order_value_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the minimum, maximum and exact percentiles of order value per country.

    Percentiles use the nearest-rank method. Orders are first counted by value, so only distinct
    values need to be sorted.
    """
    sales = SalesTables(spark, source)
    value_counts = (
        order_revenue(sales.orders, sales.lines, ["ship_country"])
        .where(F.col("revenue").isNotNull())
        .groupBy("ship_country", as_double("revenue"))
        .agg(F.count("*").alias("orders"))
    )

    def percentile(percent: int) -> Column:
        reaches_rank = F.col("running_orders") * 100 >= F.col("group_orders") * percent
        return F.min(F.when(reaches_rank, F.col("revenue"))).alias(f"p{percent}")

    return (
        add_running_totals(value_counts, ["ship_country"], ["revenue"], ["orders"])
        .groupBy("ship_country")
        .agg(
            F.sum("orders").alias("orders"),
            F.min("revenue").alias("smallest"),
            *map(percentile, PERCENTILES),
            F.max("revenue").alias("largest"),
        )
    )


def _revenue_rank_order() -> list[Column]:
    return [F.desc("revenue"), F.asc("product_id")]
