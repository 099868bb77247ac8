"""Measure the effect of discounts on revenue and quantity ordered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardwright.functions.money import as_double
from boardwright.operators.sales import join_categories
from boardwright.sources.shares import SalesTables
from boardwright.sources.tables import Source


def discount_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cost of discounts per category and discount rate.

    ``gross`` is the amount at list price: the discount amount ``given_away`` plus net ``revenue``.
    ``gross_share`` is the fraction of the category's gross sold at that rate.
    """
    sales = SalesTables(spark, source)
    product_totals = (
        sales.lines.dropna(subset=["unit_price", "quantity", "discount"])
        .groupBy("product_id", "discount")
        .agg(F.count("*").alias("lines"), F.expr("sum(unit_price * quantity) AS gross"))
    )
    gross = F.col("gross")
    discount = F.col("discount")
    category_gross = F.sum(gross).over(Window.partitionBy("category_name"))
    return (
        join_categories(product_totals, sales.products, sales.categories)
        .groupBy("category_name", "discount")
        .agg(
            F.expr("sum(lines * listings) AS lines"),
            F.expr("sum(gross * listings) AS gross"),
        )
        .withColumns(
            {
                "given_away": gross * discount,
                "revenue": gross * (1 - discount),
                "gross_share": F.try_divide(gross.cast("double"), category_gross),
            }
        )
        .select(
            "category_name",
            "discount",
            "lines",
            *map(as_double, ("gross", "given_away", "revenue")),
            "gross_share",
        )
    )


def discount_response(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares linear regression of log quantity on discount for each category.

    Lines are pre-aggregated by discount and quantity, which have low cardinality. The fit uses
    centred sums weighted by the line counts, so it stays numerically stable on large inputs.
    """
    sales = SalesTables(spark, source)
    valid_lines = sales.lines.where("quantity > 0 AND discount >= 0 AND discount < 1")
    line_counts = (
        join_categories(
            valid_lines, sales.products, sales.categories, measure_first=True
        )
        .groupBy("category_name", "discount", "quantity")
        .agg(F.sum("listings").alias("lines"))
        .withColumns({"x": F.col("discount").cast("double"), "y": F.ln("quantity")})
    )
    window = Window.partitionBy("category_name")

    def weighted_mean(col_name: str) -> Column:
        return F.sum(F.col(col_name) * F.col("lines")).over(window) / F.sum(
            "lines"
        ).over(window)

    return (
        line_counts.withColumns(
            {"mean_x": weighted_mean("x"), "mean_y": weighted_mean("y")}
        )
        .groupBy("category_name", "mean_x", "mean_y")
        .agg(
            F.sum("lines").alias("lines"),
            F.expr("sum(lines * (x - mean_x) * (y - mean_y)) AS xy"),
            F.expr("if(min(x) < max(x), sum(lines * pow(x - mean_x, 2)), NULL) AS xx"),
            F.expr("if(min(y) < max(y), sum(lines * pow(y - mean_y, 2)), NULL) AS yy"),
        )
        .selectExpr(
            "category_name",
            "lines",
            "mean_y - mean_x * xy / xx AS intercept",
            "xy / xx AS slope",
            "xy * xy / (xx * yy) AS r_squared",
        )
    )
