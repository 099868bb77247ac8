"""Precomputed aggregates for every combination of dashboard filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.money import as_double
from boardwright.operators.sales import (
    is_first_of_order,
    join_order_lines,
    order_category_revenue,
    count_order_copies,
    order_month,
    apply_weight,
)
from boardwright.sources.shares import SalesTables
from boardwright.sources.store import TableStore
from boardwright.sources.tables import Source

DIMENSIONS = ("month", "ship_country", "category_name")

# Grouping sets, labelled by dimension initials and ordered by Spark's grouping id.
LEVELS = ("msc", "ms-", "m-c", "m--", "-sc", "-s-", "--c", "---")


def revenue_cube(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Save a cube of line counts, exact order counts and revenue by month, country and category.

    Distinct counts are not additive, and a naive cube would shuffle every order once per level.
    Instead, exactly one row per order is flagged in each cell of each level. The flag counts are
    additive, so the cube runs on a small table pre-aggregated to the finest grain.
    """
    sales = SalesTables(spark, source)
    order_headers = count_order_copies(
        sales.orders, [order_month(), "ship_country"]
    ).withColumns(
        {
            "ms": F.lit(True),
            "m-": is_first_of_order(["ship_country"], per=["month"]),
            "-s": is_first_of_order(["month"], per=["ship_country"]),
            "--": is_first_of_order(["month", "ship_country"]),
        }
    )
    order_categories = order_category_revenue(
        sales.lines, sales.products, sales.categories
    ).withColumns({"c": F.lit(True), "-": is_first_of_order(["category_name"])})
    sums = [F.sum(name).alias(name) for name in ("lines", "revenue")]
    order_counts = [
        F.count_if(F.col(level[:2]) & F.col(level[2])).alias(level) for level in LEVELS
    ]
    level_index = F.grouping_id().cast("int")
    cube = (
        apply_weight(join_order_lines(order_headers, order_categories), "copies")
        .groupBy(*DIMENSIONS)
        .agg(*sums, *order_counts)
        .cube(*DIMENSIONS)
        .agg(
            *sums,
            F.get(F.lit(list(LEVELS)), level_index).alias("level"),
            F.get(F.array(*map(F.sum, LEVELS)), level_index).alias("orders"),
        )
        .select("level", *DIMENSIONS, "lines", "orders", as_double("revenue"))
    )
    return TableStore(spark, output).save("revenue_cube", cube)
