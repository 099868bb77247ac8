"""Find dashboard revenue that is dropped or double counted due to missing or duplicate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.money import as_double, zero_fill
from boardwright.operators.joins import lookup_join
from boardwright.operators.sales import (
    count_order_copies,
    count_product_listings,
    revenue_by,
    roll_up,
)
from boardwright.sources.shares import SalesTables
from boardwright.sources.tables import Source
from boardwright.sources.workspace import materialize


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the revenue KPI with the revenue-by-category chart.

    The KPI counts a line once per matching order row, while the chart counts it once per product
    listing. Lines are grouped by the cardinality of each join: ``none``, ``one`` or ``many``.
    ``kpi_revenue`` sums to the KPI, ``category_revenue`` sums to the chart total, and
    ``line_revenue`` counts each line once.
    """
    sales = SalesTables(spark, source)
    listing_counts = materialize(
        count_product_listings(sales.products, sales.categories)
        .groupBy("product_id")
        .agg(F.sum("listings").alias("listings"))
    )
    enriched_lines = lookup_join(sales.lines, listing_counts, ["product_id"])
    return (
        revenue_by(enriched_lines, ["order_id", "listings"])
        .join(count_order_copies(sales.orders), "order_id", "left")
        .groupBy(
            _match_cardinality("copies").alias("order_match"),
            _match_cardinality("listings").alias("category_match"),
        )
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("revenue").alias("line_revenue"),
            F.expr("sum(revenue * copies) AS kpi_revenue"),
            F.expr("sum(revenue * listings) AS category_revenue"),
        )
        .select(
            "order_match",
            "category_match",
            "lines",
            *map(as_double, ("line_revenue", "kpi_revenue", "category_revenue")),
        )
    )


def repeated_key_inflation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each duplicate order, product and category id with the dashboard revenue it adds.

    Join fan-out counts an id's lines once more for each duplicate row. Sort by ``extra_revenue``
    to prioritize deduplication.
    """
    sales = SalesTables(spark, source)
    order_totals = revenue_by(sales.lines, ["order_id"])
    product_totals = revenue_by(sales.lines, ["product_id"])
    category_lookup = sales.products.select("product_id", "category_id").distinct()
    category_totals = roll_up(
        category_lookup.join(product_totals, "product_id"), ["category_id"]
    )
    return (
        _compute_revenue_inflation(
            "sales_orders", sales.orders, "order_id", order_totals
        )
        .unionByName(
            _compute_revenue_inflation(
                "products", sales.products, "product_id", product_totals
            )
        )
        .unionByName(
            _compute_revenue_inflation(
                "categories", sales.categories, "category_id", category_totals
            )
        )
    )


def _match_cardinality(count_col: str) -> Column:
    return (
        F.when(F.col(count_col) == 1, "one")
        .when(F.col(count_col) > 1, "many")
        .otherwise("none")
    )


def _compute_revenue_inflation(
    table_name: str, df: DataFrame, key: str, totals: DataFrame
) -> DataFrame:
    duplicate_keys = (
        df.groupBy(key).agg(F.count(key).alias("copies")).where("copies > 1")
    )
    return (
        duplicate_keys.join(totals, key, "left")
        .withColumn("extra_revenue", F.expr("revenue * (copies - 1)"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).alias("id"),
            "copies",
            zero_fill("lines").alias("lines"),
            as_double("extra_revenue"),
        )
    )
